"""Reply trees to training conversations.

A message names the one it answers, so a tree holds as many conversations as
it has leaves.  Joining the messages with themselves, each time over twice the
distance, gives every message its ancestors at 1, 2, 4, ... steps and its
branch's score in a number of joins that grows with the logarithm of the depth.
The best branches are then written as text in which turns are marked and the
parts to train on are known by position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """Part every ``<`` from a following ``|`` by one more backslash, so that no marker is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    turns = F.slice(F.split(formatted, r"<\|turn\|>"), 2, 1 << 30)
    part = lambda turn, i: unescape(F.element_at(F.split(turn, r"<\|text\|>|<\|end\|>"), i))
    return F.transform(turns, lambda turn: F.struct(part(turn, 1).alias("role"), part(turn, 2).alias("text")))


def read_loss(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, joined with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s.start + 1, s.length))), "")


def _together(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def turns_as_replies(conversations: DataFrame) -> DataFrame:
    """Plain conversations as trees with one branch: each row answers the one before it.

    Rows are in order of turn, those of one turn in order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("message"),
        (F.row_number().over(order) - 1).cast("long").alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))


def format_trees(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """The best branches of each tree as formatted conversations.

    ``messages`` has ``tree``, ``message``, ``parent``, ``role``, ``text`` and
    ``score``; further columns are ignored.  A message whose parent is null or
    missing is a root.  Branches rank by their mean score (null counts as 0),
    ties by the leaf's id.  Null roles and texts count as empty.  Rows that
    repeat a message id of their tree, null ids included, count once: the
    least by parent, role and text.  Messages that answer each other in a
    circle raise an error.

    Returns ``tree``, ``leaf``, ``rank``, ``formatted`` and ``loss_spans``,
    the start and length of each text to train on in characters of
    ``formatted``.
    """
    rows = stored(
        messages.groupBy("tree", "message")
        .agg(F.min(F.struct("parent", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"),
                            F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))).alias("m"))
        .select("tree", "message", "m.*"), "messages")
    m, p = rows.alias("m"), rows.select("tree", "message").alias("p")
    step = m.join(p, F.col("m.tree").eqNullSafe(F.col("p.tree")) & (F.col("m.parent") == F.col("p.message")), "left")
    step = stored(step.select("m.tree", "m.message", F.col("p.message").alias("up"), "m.score",
                               F.lit(1).cast("long").alias("length")), "steps")
    # Messages whose branch has reached its root are done; only the others are joined on.
    climbing, done, size = [step.where(F.col("up").isNotNull())], [step.where(F.col("up").isNull())], None
    while not climbing[-1].isEmpty():
        size = size or rows.count()
        if 1 << len(climbing) > 2 * size:
            raise ValueError("messages answer each other in a circle")
        a, b = climbing[-1].alias("a"), _together([climbing[-1], *done]).alias("b")
        further = a.join(b, F.col("a.tree").eqNullSafe(F.col("b.tree")) & (F.col("a.up") == F.col("b.message")))
        step = stored(further.select(
            "a.tree", "a.message", F.col("b.up").alias("up"), (F.col("a.score") + F.col("b.score")).alias("score"),
            (F.col("a.length") + F.col("b.length")).alias("length")), "steps")
        climbing.append(step.where(F.col("up").isNotNull()))
        done.append(step.where(F.col("up").isNull()))

    answered = climbing[0].select("tree", F.col("up").alias("message")).distinct()
    leaves = _together(done).alias("a").join(answered.alias("b"), F.col("a.tree").eqNullSafe(F.col("b.tree"))
                                             & F.col("a.message").eqNullSafe(F.col("b.message")), "left_anti")
    best = Window.partitionBy("tree").orderBy((F.col("score") / F.col("length")).desc(), "message")
    chosen = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)

    # Knowing a path's first 2^k messages, their ancestors at 2^k steps are the next ones.
    parts = [stored(chosen.select("tree", F.col("message").alias("leaf"), "rank", "message", "length",
                                   F.lit(0).cast("long").alias("back")), "paths")]
    for k, known in enumerate(climbing[:-1]):
        p, up = _together(parts).alias("p"), known.alias("up")
        parts.append(stored(
            p.join(up, F.col("p.tree").eqNullSafe(F.col("up.tree")) & F.col("p.message").eqNullSafe(F.col("up.message")))
            .select("p.tree", "leaf", "rank", F.col("up.up").alias("message"), "p.length",
                    (F.col("back") + (1 << k)).alias("back")), "paths"))
    path = _together(parts)

    said = rows.select(F.col("tree").alias("_tree"), F.col("message").alias("_message"), "role", "text")
    turns = path.join(said, F.col("tree").eqNullSafe(F.col("_tree")) & F.col("message").eqNullSafe(F.col("_message")))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    turns = turns.select("tree", "leaf", "rank", (F.col("length") - F.col("back")).alias("at"), "role",
                         head.alias("head"), escape(F.col("text")).alias("body"))
    turns = turns.withColumn("piece", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("tree", "leaf", "rank").orderBy("at")
    turns = turns.withColumn("start", F.sum(F.char_length("piece")).over(before)
                             - F.char_length("body") - len(END))
    whole = turns.groupBy("tree", "leaf", "rank").agg(F.array_sort(F.collect_list(F.struct(
        "at", "piece", "start", F.char_length("body").cast("long").alias("length"),
        (F.col("role") == trained_role).alias("trained")))).alias("turns"))
    return whole.select(
        "tree", "leaf", "rank", F.array_join(F.transform("turns", lambda t: t.piece), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t.trained),
                    lambda t: F.struct(t.start.alias("start"), t.length.alias("length"))).alias("loss_spans"))
