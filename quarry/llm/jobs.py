"""Jobs that apply the text operators to a folder of ``<name>.parquet`` tables.

Each takes ``(spark, tables_dir)`` and returns a DataFrame with one row per
document or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (alignment, bloom_lm, byte_bpe, chat_trees, decontamination, host_rules, line_crf, line_dedup,
                        lsh_forest, merkle, recompression, sharding, token_counts)
from quarry.llm.components import stored
from quarry.sources.tables import read_table


def encode_documents(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Encode every text with a byte-level BPE vocabulary, decode it again, and give digests of both.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` over the decoded bytes.
    """
    vocabulary = byte_bpe.read_vocabulary(
        ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode_text(read_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary)
    return byte_bpe.decode_ids(encoded.select("doc_id", "tokens"), vocabulary).select(
        "doc_id", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the quality rules to every document, with its source as host."""
    docs = read_table(spark, tables_dir, "documents")
    measured = stored(host_rules.measure(docs).select("doc_id", "source", "measures"), "measures")
    judged = host_rules.judge(measured, host_rules.host_verdicts(measured))
    return judged.select("doc_id", "measures.*", "base_failed", "kept")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and read turns and loss mask back from the formatted text."""
    formatted = chat_trees.format_trees(chat_trees.turns_as_replies(conversations))
    read = formatted.select(
        F.col("tree").alias("conv_id"), "formatted", chat_trees.read_turns(F.col("formatted")).alias("turns"),
        chat_trees.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Deal all documents to shards of nearly equal bytes, tokens and rows."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    assigned = sharding.assign(stored(sharding.measure(docs).drop("text"), "sizes"), shards)
    return assigned.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                           F.lit(None).cast("int").alias("grown_shard"), "n_tokens")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words of every document that lie inside a passage of ten words of a benchmark item."""
    found = decontamination.contamination(read_table(spark, tables_dir, "documents"),
                                          read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every text, learned from the six sevenths that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bloom_lm.score_texts(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2))


def rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every text by a model of labelled texts; a fifth of the documents is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = line_crf.learn(docs.where(~held_out), read_table(spark, tables_dir, "labels").where(~held_out))
    return line_crf.score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 20 words and more that an earlier place of the corpus already has."""
    kept = recompression.remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of two-word shingles agree in at least 80 percent."""
    return lsh_forest.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete lines that repeat a run of lines of the corpus with 50 words or more."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def verify_received(docs: DataFrame) -> DataFrame:
    """Prove every document against a manifest of all, and check the text in which it was ``received``.

    The manifest covers the documents as sent, with a tree per language.
    ``folded_root`` is where the received document leads along the proof of
    the sent one; it equals ``root`` only if nothing changed.
    """
    head = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "lang", merkle.leaf_digest(*head, F.col("text")).alias("leaf"),
                         merkle.leaf_digest(*head, F.col("received")).alias("received"))
    folded = merkle.manifest(leaves, "lang", "doc_id").withColumn("folded_root", merkle.fold(F.col("received"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", merkle.path_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Size of every text in bytes and tokens, and whether it has more than ``limit`` tokens."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    # Sizes are taken first, so that no text has to travel to its count.
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return token_counts.count_tokens(docs, tokenizer).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def align_tokenizers(spark: SparkSession, tables_dir: str, bytewise_file: str | None = None,
                     pieces_file: str | None = None) -> DataFrame:
    """Align every text's tokens by two tokenizers and weigh its links by how many documents share them."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(bytewise_file or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as bytewise, \
            open(pieces_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as pieces:
        both = alignment.Tokenizers(bytewise.read(), pieces.read())
    encoded = alignment.encode_both(read_table(spark, tables_dir, "documents"), both)
    counts = alignment.link_counts(encoded, alignment.count_table(encoded, both), both)
    texts = alignment.groups(encoded, both).withColumn(
        "groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
    return texts.join(counts, "row").select(F.col("key").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best",
                                            "count_sum", "groups_sha256")
