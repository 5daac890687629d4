"""Connected components of a graph that lives in a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_path

#: Links that a task groups at a time, before groups of different tasks are joined.
LINKS_AT_ONCE = 1 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared scratch folder and read it back, to compute it once."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _resolve(parents: DataFrame) -> DataFrame:
    """Replace each node's parent by its root; parents are smaller than their children."""
    while True:
        up = parents.select(F.col("node").alias("_node"), F.col("parent").alias("_parent"))
        jumped = stored(parents.join(up, F.col("parent") == F.col("_node"), "left").select(
            "node", F.coalesce("_parent", "parent").alias("parent"),
            F.coalesce(F.col("_parent") != F.col("parent"), F.lit(False)).alias("moved")), "parents")
        parents = jumped.select("node", "parent")
        if jumped.where("moved").isEmpty():
            return parents


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ends of some links, and for each the smallest one it is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _grouped(links: DataFrame, at_once: int) -> DataFrame:
    """Each portion of links as links from its nodes to the smallest node of their group."""
    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def found() -> pa.RecordBatch:
            nodes, smallest = smallest_linked(*map(np.concatenate, zip(*held)))
            held.clear()
            return pa.record_batch({"a": smallest, "b": nodes})

        for batch in batches:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
            if sum(len(a) for a, _ in held) >= at_once:
                yield found()
        if held:
            yield found()

    return links.mapInArrow(group, "a long, b long")


def components(links: DataFrame, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for the ends of links ``a`` - ``b``.

    Tasks first group ``at_once`` links each, which is all there is to do for
    so few.  Groups of different tasks are then joined in rounds: each points
    every node at its smallest neighbour, follows the pointers to their ends
    and goes on with the links between those ends.
    """
    links = stored(links.where("a <> b").select("a", "b"), "links")
    count = links.count()
    portions = _grouped(links.coalesce(-(-count // at_once) or 1), at_once)
    if count < at_once:
        return stored(portions.select(F.col("b").alias("node"), F.col("a").alias("component")), "components")
    found = None
    links = stored(portions.where("a <> b"), "links")
    while found is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = _resolve(stored(both.groupBy(F.col("a").alias("node")).agg(
            F.least(F.min("b"), F.col("a")).alias("parent")), "parents"))
        to = parents.select(F.col("node").alias("_node"), F.col("parent").alias("_parent"))
        if found is None:
            found = parents.withColumnRenamed("parent", "component")
        else:
            found = stored(found.join(to, F.col("component") == F.col("_node"), "left").select(
                "node", F.coalesce("_parent", "component").alias("component")), "components")
        a, b = to.withColumnsRenamed({"_node": "a", "_parent": "pa"}), to.withColumnsRenamed({"_node": "b", "_parent": "pb"})
        links = stored(links.join(a, "a").join(b, "b").where("pa <> pb")
                       .select(F.col("pa").alias("a"), F.col("pb").alias("b")).distinct(), "links")
    return found
