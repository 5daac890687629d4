"""Delete runs of lines that the corpus already has.

Lines become numbers, and runs of 1, 2, 4, ... lines get names by doubling: a
run's name is made from the names of its two halves.  Texts that share a run
then share its name, which groups all places that go on with the same lines,
as an interval of a suffix array does.  Only the first place keeps them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import unused

_WORD = r"[^\x20\x09-\x0D]+"


def _lengths(words: Column, at: Column, least: int, step: int) -> Column:
    """How many lines it takes, going up (1) or down (-1) from line ``at``, to have ``least`` words; 0 if there are too few."""
    if step > 0:
        near = F.slice(words, at + 1, least)
    else:
        near = F.reverse(F.slice(words, F.greatest(at + 2 - least, F.lit(1)), F.least(at + 1, F.lit(least))))
    start = F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).alias("n"))
    return F.aggregate(near, start, lambda got, w: F.when(got["sum"] >= least, got).otherwise(
        F.struct((got["sum"] + w).alias("sum"), (got.n + 1).alias("n"))),
        lambda got: F.when(got["sum"] >= least, got.n).otherwise(0))


def repeated_runs(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Per text with repeated runs: ``place``, ``text_hash`` and ``spans``, the first and last line of each."""
    lines = docs.select(
        F.coalesce("doc_id", F.lit(-2**63)).alias("place"), F.xxhash64("text").alias("text_hash"),
        F.filter(F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line, i: F.struct(
            i.alias("line"), F.xxhash64(line).alias("name"), F.regexp_count(line, F.lit(_WORD)).cast("long").alias("words"))),
            lambda x: x.words > 0).alias("lines")).where(F.size("lines") > 0)
    names = [F.transform("lines", lambda x: x["name"])]
    lines = lines.withColumn("names0", names[0]).withColumn("words", F.transform("lines", lambda x: x.words))
    levels = (least_words - 1).bit_length()
    for k in range(levels):
        known = F.col(f"names{k}")
        lines = lines.withColumn(f"names{k + 1}", F.transform(
            F.slice(known, 1, F.greatest(F.size(known) - (1 << k), F.lit(0))),
            lambda name, i: F.xxhash64(name, F.get(known, i + (1 << k)))))

    # The shortest runs with enough words, from each line up and from each line down, cover every longer one.
    up = F.transform("words", lambda w, i: F.struct(i.alias("start"), F.when(w >= least_words, 1).otherwise(
        _lengths(F.col("words"), i, least_words, 1)).alias("n")))
    down = F.transform("words", lambda w, i: F.when(w >= least_words, 0).otherwise(_lengths(F.col("words"), i, least_words, -1)))
    down = F.transform(down, lambda n, i: F.struct((i - n + 1).alias("start"), n.alias("n")))
    lines = lines.withColumn("up", up).withColumn("down", down)

    def named(run: Column) -> Column:
        """A run with its name: two overlapping runs of a doubled length make up any length."""
        name = F.lit(None).cast("long")
        for k in range(levels + 1):
            known = F.col(f"names{k}")
            name = F.when((run.n >= 1 << k) & (run.n < 2 << k), F.xxhash64(
                run.n, F.get(known, run.start), F.get(known, run.start + run.n - (1 << k)))).otherwise(name)
        return F.struct(run.start.alias("start"), name.alias("run"), F.get("lines", run.start).line.alias("first"),
                        F.get("lines", run.start + run.n - 1).line.alias("last"))

    new = F.filter("down", lambda r: (r.n > 0) & (F.get("up", r.start).n != r.n))
    runs = lines.select("place", "text_hash", F.inline(F.transform(
        F.concat(F.filter("up", lambda r: r.n > 0), new), named)))

    earliest = (runs.groupBy("run").agg(F.min(F.struct("place", "start")).alias("earliest"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    later = runs.join(earliest, "run").where(F.struct("place", "start") > F.col("earliest"))
    spans = F.array_sort(F.collect_set(F.struct("first", "last")))
    joined = F.aggregate("spans", F.array().cast("array<struct<first:int,last:int>>"), lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1).last + 1 >= s.first),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1).first.alias("first"), F.greatest(F.element_at(done, -1).last, s.last).alias("last")))))
        .otherwise(F.concat(done, F.array(s))))
    return later.groupBy("place", "text_hash").agg(spans.alias("spans")).withColumn("spans", joined)


def remove_lines(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Delete every line inside a repeated run, and add ``n_lines`` and ``n_removed``.

    A run is a number of successive lines with at least ``least_words`` words
    together; blank lines count for nothing and always stay.  It is deleted where the same lines already
    stand in a document with a smaller ``doc_id`` or before in the same one.
    Null ids count as the smallest.  Rows that repeat an id are one place, so
    repeated rows stay alike.  A null text has no lines and stays null.  All
    columns of ``docs`` are kept; those named like the new ones are replaced.
    """
    place, text_hash, spans, left = (unused(docs, name) for name in ("_place", "_hash", "_spans", "_kept"))
    found = repeated_runs(docs, least_words).select(
        F.col("place").alias(place), F.col("text_hash").alias(text_hash), F.col("spans").alias(spans))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line, i: ~F.exists(
        spans, lambda s: (s.first <= i) & (i <= s.last)) | ~line.rlike(_WORD))
    joined = docs.join(found, (F.coalesce("doc_id", F.lit(-2**63)) == F.col(place))
                       & (F.xxhash64("text") == F.col(text_hash)), "left")
    return (joined.withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)))
            .withColumn(left, F.when(F.col(spans).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .withColumn("n_removed", F.when(F.col(spans).isNull(), 0).otherwise(F.col("n_lines") - F.size(kept)))
            .withColumn("text", F.col(left)).drop(place, text_hash, spans, left))
