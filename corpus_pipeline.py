"""From raw documents to token ids: a chain of stages, each written before the next one reads it.

A null text counts as empty, so the quality rules drop it; null ids are one document.  Further
columns of any name are kept, but ``tokens`` is replaced by the last stage.  An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, decontamination, host_rules, line_dedup, lsh_forest
from quarry.llm.columns import unused
from quarry.session import scratch_path
from quarry.sources.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are short or repetitive, and all of hosts that mostly fail."""
    return host_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete lines that earlier documents have too; documents that lose all their text go."""
    kept = line_dedup.remove_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    changed = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", changed.cast("long")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group whose five-word shingles agree in 80 percent or more."""
    copy = unused(docs, "_copy")
    copies = lsh_forest.near_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias(copy)).distinct()
    return docs.join(copies, F.col("doc_id").eqNullSafe(F.col(copy)), "left_anti")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten successive words of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts; ``tokens.ids`` holds packed 32-bit ids, which decode to the text again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode_text(docs, byte_bpe.read_vocabulary(path))


STAGES = [
    ("quality_rules", drop_poor),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_text),
    ("byte_bpe", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
