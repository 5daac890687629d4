"""Shards that are even in bytes, tokens and rows at once.

Rows are gathered into a bounded number of cells, the copies of one text in
the same cell.  The cells are packed as vectors: each goes where its product
with the room that is left is largest.  Only the cells' sums reach the driver.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cells a shard consists of, at least; also how fine a large group is cut.
CELLS = 1024
_SIZES = ["size", "n_tokens", "n_rows"]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``size`` (UTF-8 bytes and one for the separator), ``n_tokens`` (words), ``text_crc32`` and ``text_group``.

    Null counts as empty.  Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({
        "size": (F.octet_length(whole) + 1).cast("long"),
        "n_tokens": F.regexp_count(whole, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"),
        "text_crc32": F.crc32(whole.cast("binary")), "text_group": F.xxhash64(whole)})


def place(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; rows of ``items`` are its sizes as shares of one shard."""
    room = np.ones((shards, items.shape[1]))
    out = np.empty(len(items), np.int64)
    for i in np.argsort(-items.max(axis=1), kind="stable"):
        out[i] = k = int(np.argmax(room @ items[i]))
        room[k] -= items[i]
    return out


def assign(measured: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a number from 0 without gaps within the shard.

    ``measured`` comes from :func:`measure`; it is read four times, so pass a
    stored frame.  Equal texts share a shard unless together they are larger
    than one; such a group is cut by ``key`` into small pieces.  Rows
    with equal or null keys stay together in any case.
    """
    spark = measured.sparkSession
    columns = [c for c in measured.columns if c not in ("shard", "slot")]
    measured = measured.select(F.struct(*columns).alias("row"), F.col(key).alias("key"), "text_group", *_SIZES[:2])
    sums = [F.sum("size").alias("size"), F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_rows")]
    total = measured.agg(*sums).first()
    if not total.n_rows:
        return measured.select("row.*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    shard_size = {name: max(total[name] or 0, 1) / shards for name in _SIZES}

    # At most three times this many groups can hold so large a share in one of the sizes.
    share = F.greatest(*(F.col(name) / size for name, size in shard_size.items()))
    large = (measured.groupBy("text_group").agg(*sums).withColumn("share", share)
             .where(F.col("share") > 4 / CELLS)
             .select("text_group", F.ceil(F.col("share") * (CELLS / 16)).alias("pieces")))
    cell = F.when(F.col("pieces").isNull(), F.pmod("text_group", F.lit(CELLS * shards))).otherwise(
        F.pmod(F.xxhash64("key"), F.col("pieces")))
    celled = (measured.join(F.broadcast(large), "text_group", "left")
              .withColumn("cell", cell)
              .withColumn("large_group", F.when(F.col("pieces").isNotNull(), F.col("text_group"))))

    found = celled.groupBy("large_group", "cell").agg(*sums).orderBy("large_group", "cell").collect()
    sizes = np.array([[row[name] / shard_size[name] for name in _SIZES] for row in found])
    groups = defaultdict(list)
    for i, row in enumerate(found):
        groups[row.large_group if row.large_group is not None else (i,)].append(i)
    items = [part for members in groups.values()
             for part in ([members] if sizes[members].sum(axis=0).max() <= 1 else [[i] for i in members])]
    shard_of = np.empty(len(found), np.int64)
    for members, shard in zip(items, place(np.array([sizes[x].sum(axis=0) for x in items]), shards)):
        shard_of[members] = shard
    used, placed = [0] * shards, []
    for row, shard in zip(found, shard_of.tolist()):
        placed.append((row.large_group, row.cell, shard, used[shard]))
        used[shard] += row.n_rows
    cells = spark.createDataFrame(placed, "_group long, _cell long, shard int, first_slot long")

    within = Window.partitionBy("large_group", "cell").orderBy("key", "text_group")
    return (celled.join(F.broadcast(cells), F.col("large_group").eqNullSafe(F.col("_group"))
                        & (F.col("cell") == F.col("_cell")))
            .select("row.*", "shard", (F.col("first_slot") + F.row_number().over(within) - 1).alias("slot")))
