"""Find benchmark passages in documents by an exact, prefix-filtered join.

An item is cut into windows of consecutive words.  A document can only hold a
window if it holds the window's rarest word, so just that word is looked up.
Its position says where the window would have to start; bounds on that place
and a comparison of all words settle the match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import unused

#: Windows that are sent to all workers at once, at most.
BLOCK = 100_000


def words_of(text: Column) -> Column:
    """Words of a text: runs of ASCII letters and digits and all other non-ASCII characters, A-Z in lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def windows_of(benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Distinct windows of the items: ``window`` (words) and ``items`` (their ids).

    An item with fewer words than ``size`` is one window, one without words has none.
    """
    words = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - size + 1, F.lit(1))
    return (words.select("item_id", F.explode(F.transform(F.sequence(F.lit(1), last),
                                                          lambda i: F.slice("words", i, size))).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("items")))


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Documents that hold a window of an item: ``doc_id``, ``text_hash``, ``n_hit`` and ``items``.

    ``n_hit`` counts words inside any occurrence, ``items`` are the ids of the
    items found, as sorted strings.  Items without an id count in ``n_hit``
    only.  Rows with equal ``doc_id`` and text are reported once.
    """
    windows = windows_of(benchmark, size).withColumn("number", F.xxhash64("window")).persist()
    blocks = -(-windows.count() // BLOCK)
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))

    hits = None
    for k in range(max(blocks, 1)):
        block = windows.where(F.pmod("number", F.lit(max(blocks, 1))) == k)
        rarest = _rarest_words(words, block)
        found = (words.select("doc_id", "text_hash", "words", F.posexplode("words").alias("at", "word"))
                 .join(F.broadcast(rarest), "word")
                 .withColumn("start", F.col("at") - F.col("offset"))
                 .where((F.col("start") >= 0) & (F.col("start") + F.size("window") <= F.size("words")))
                 .where(F.slice("words", F.col("start") + 1, F.size("window")) == F.col("window"))
                 .select("doc_id", "text_hash", "start", (F.col("start") + F.size("window")).alias("end"), "items"))
        hits = found if hits is None else hits.unionByName(found)

    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate("spans", nothing, lambda done, s: F.struct(
        F.greatest(done.end, s.end).alias("end"),
        (done.n + F.greatest(s.end - F.greatest(done.end, s.start), F.lit(0))).alias("n")), lambda done: done.n)
    return (hits.groupBy("doc_id", "text_hash")
            .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
                 F.flatten(F.collect_set("items")).alias("items"))
            .select("doc_id", "text_hash", covered.cast("long").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.transform("items", lambda i: i.cast("string")))).alias("items")))


def _rarest_words(words: DataFrame, windows: DataFrame) -> DataFrame:
    """Per window, the word that the documents hold least often, and its place in the window."""
    listed = windows.select("number", F.posexplode("window").alias("offset", "word"))
    wanted = F.broadcast(listed.select("word").distinct())
    counts = words.select(F.explode("words").alias("word")).join(wanted, "word", "left_semi").groupBy("word").count()
    ranked = listed.join(counts, "word", "left").groupBy("number").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "word")).alias("rarest"))
    return ranked.where(F.col("rarest.count") > 0).join(windows, "number").select(
        "rarest.word", "rarest.offset", "window", "items")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document row: ``doc_id``, ``n_words``, ``n_hit`` and ``items``."""
    found = find_passages(docs, benchmark, size).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
            .join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The documents that hold no window of any item, with all their columns."""
    key, text_hash = unused(docs, "_id"), unused(docs, "_hash")
    found = find_passages(docs, benchmark, size).select(F.col("doc_id").alias(key), F.col("text_hash").alias(text_hash))
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(key)) & (F.xxhash64("text") == F.col(text_hash)), "left_anti")
