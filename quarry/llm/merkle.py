"""A Merkle manifest of a dataset: one digest for all rows, and a proof for every row.

Rows are leaves.  Each group of rows (a language, say) has a tree of its own,
whose leaves ascend by the row's key; the groups' roots are the leaves of one
last tree.  Eight consecutive nodes, or what is left of them at the end, become
their parent until one node remains.

Only every third level is written.  A proof needs the levels between as well:
for each aligned subtree of up to 512 stored nodes they are computed again,
give every node its siblings, and are dropped.  No task holds more than one
subtree at a time, however large a group is.

Null groups form a tree of their own, which comes first.  Null and repeated
keys are leaves like others, in the order of key and digest.  An empty table
gives no trees and no proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import stored

#: Nodes under one parent, as a power of two, and levels from one written level to the next.
ARITY_BITS = 3
STORED_EVERY = 3


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as text after its size in bytes and a colon, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    sized = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.sha2(F.concat(*[F.coalesce(text, F.lit("-")) for text in sized]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along the siblings of a proof."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level from the leaf and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.left, step.right)), ""), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Number the nodes of each tree from 0 and add the height of the tree.

    Sorted ranges are written with a running number each; a node's place is
    its number within its range plus the nodes of the tree in earlier ranges.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumn("row", F.monotonically_increasing_id()), "merkle-leaves")
    part = F.shiftright("row", 33).alias("part")
    tree = Window.partitionBy("tree")
    runs = ranged.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("size")).select(
        "tree", "part", "first", F.sum("size").over(tree).alias("leaves"),
        (F.sum("size").over(tree.orderBy("part")) - F.col("size")).alias("before"))
    octal = F.conv((F.col("leaves") - 1).cast("string"), 10, 1 << ARITY_BITS)
    return ranged.select("*", part).join(runs, ["tree", "part"]).select(
        *nodes.columns, (F.col("row") - F.col("first") + F.col("before")).alias("place"),
        F.when(F.col("leaves") > 1, F.length(octal)).otherwise(0).alias("height"))


def _parents(nodes: Column) -> Column:
    """The digests of runs of eight nodes."""
    runs = F.sequence(F.lit(0), F.shiftright(F.size(nodes) - 1, ARITY_BITS))
    return F.transform(runs, lambda run: F.sha2(F.array_join(
        F.slice(nodes, F.shiftleft(run, ARITY_BITS) + 1, 1 << ARITY_BITS), ""), 256))


def _subtrees(level: DataFrame) -> DataFrame:
    """The aligned subtrees under the next written level, with their interior levels ``level0`` to ``level3``."""
    span = ARITY_BITS * STORED_EVERY
    own = [column for column in level.columns if column not in ("tree", "height")]
    found = level.groupBy("tree", "height", F.shiftright("place", span).alias("subtree")).agg(
        F.array_sort(F.collect_list(F.struct("place", *[c for c in own if c != "place"]))).alias("nodes"))
    found = found.withColumn("level0", F.col("nodes.node"))
    for k in range(STORED_EVERY):
        below = F.col(f"level{k}")
        found = found.withColumn(f"level{k + 1}", F.when(F.col("height") > k, _parents(below)).otherwise(below))
    return found


def build(nodes: DataFrame, order: list[str]) -> list[DataFrame]:
    """The written levels of all trees, from the leaves to one root per tree.

    ``nodes`` has the columns ``tree`` (never null), ``node`` (a digest) and
    others, which stay with the leaves; leaves are in the order of ``order``.
    """
    levels = [stored(_placed(nodes, order), "merkle-level")]
    height = levels[0].agg(F.max("height")).first()[0] or 0
    for _ in range(0, height, STORED_EVERY):
        levels.append(stored(_subtrees(levels[-1]).select(
            "tree", F.col("subtree").alias("place"), F.col(f"level{STORED_EVERY}")[0].alias("node"),
            F.greatest(F.col("height") - STORED_EVERY, F.lit(0)).alias("height")), "merkle-level"))
    return levels


def _step(nodes: Column, place: Column) -> Column:
    """The siblings of the node at ``place`` among its run of eight, those before it and those after it."""
    start = F.shiftleft(F.shiftright(place, ARITY_BITS), ARITY_BITS)
    return F.struct(F.array_join(F.slice(nodes, start + 1, place - start), "").alias("left"),
                    F.array_join(F.slice(nodes, place + 2, start + (1 << ARITY_BITS) - 1 - place), "").alias("right"))


def prove(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """All leaves with a ``path`` of siblings up to their tree's root and on.

    ``roots`` has one row per tree: ``tree``, ``path`` (from that root on) and
    further columns, which every leaf of the tree gets.
    """
    extra = [column for column in roots.columns if column not in ("tree", "path")]
    above = roots.withColumn("subtree", F.lit(0).cast("long"))
    nothing = F.array().cast("array<struct<left: string, right: string>>")
    for level in reversed(levels[:-1] or levels):
        own = [column for column in level.columns if column not in ("tree", "height", "place")]

        def proved(node: Column) -> Column:
            at = (node.place % (1 << ARITY_BITS * STORED_EVERY)).cast("int")
            steps = [F.when(F.col("height") > k, F.array(_step(F.col(f"level{k}"), F.shiftright(at, ARITY_BITS * k))))
                     .otherwise(nothing) for k in range(STORED_EVERY)]
            return F.struct(node.place.alias("subtree"), *[node[column].alias(column) for column in own],
                            F.concat(*steps, F.col("path")).alias("path"))

        above = _subtrees(level).join(above.drop("node"), ["tree", "subtree"]).select(
            "tree", *extra, F.inline(F.transform("nodes", proved)))
    return above.drop("subtree")


def manifest(leaves: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` (of all rows) and ``path`` (the row's proof) to leaves.

    ``leaves`` has a digest per row in ``leaf`` and should hold little else:
    all its columns are kept and travel with the digests.
    """
    row = F.struct(*leaves.columns)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    levels = build(leaves.select(tree.alias("tree"), F.col(leaf).alias("node"), F.col(key).alias("key"),
                                 row.alias("row_")), ["key", "node"])
    groups = build(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node"), ["group"])
    top = groups[-1].select("tree", F.array().cast("array<struct<left: string, right: string>>").alias("path"),
                            F.col("node").alias("root"))
    subroots = prove(groups, top).select(F.col("group").alias("tree"), "path", F.col("node").alias("subroot"), "root")
    return prove(levels, subroots).select("row_.*", "subroot", "root", "path")
