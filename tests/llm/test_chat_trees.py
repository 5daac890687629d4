"""Branches are followed, ranked and formatted so that turns and trained text can be read back."""

import pytest
from pyspark.sql import functions as F

from quarry.llm import chat_trees, jobs

MESSAGES = "tree long, message long, parent long, role string, text string, score double, leaf string"


def read(df):
    rows = df.select("tree", "rank", chat_trees.read_turns(F.col("formatted")).alias("turns"),
                     chat_trees.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    return {(r.tree, r.rank): ([(t.role, t.text) for t in r.turns], r.loss) for r in rows}


def test_best_branches(spark):
    # Made-up chat turns: tree 1 forks twice.
    rows = [(1, 1, None, "user", "q", 0.0, "x"), (1, 2, 1, "assistant", "bad", 0.1, "x"),
            (1, 3, 1, "assistant", "good", 0.9, "x"), (1, 4, 3, "user", "more", 0.5, None),
            (1, 5, 4, "assistant", "yes", 0.9, None), (1, 6, 4, "assistant", None, 0.7, None),
            (1, 6, 4, "assistant", None, 0.7, None), (2, 9, 77, None, "root without parent", None, None),
            (None, 1, None, "user", "no tree id", 1.0, None), (None, 2, 1, "assistant", "fine", 1.0, None)]
    got = read(chat_trees.format_trees(spark.createDataFrame(rows, MESSAGES), branches=2))
    start = [("user", "q"), ("assistant", "good"), ("user", "more")]
    assert got == {(1, 1): (start + [("assistant", "yes")], "goodyes"), (1, 2): (start + [("assistant", "")], "good"),
                   (2, 1): ([("", "root without parent")], ""),
                   (None, 1): ([("user", "no tree id"), ("assistant", "fine")], "fine")}


def test_control_strings_survive(spark):
    # Made-up texts that look like markup.
    odd = ["<|end|>", "<\\|end|>", "<", "\\", "<\\\\|turn|><|text|>", "a<|turn|>b\n", "", "😀<|", "x" * 80_000]
    rows = [(5, i, i - 1, "assistant" if i % 2 else "us<|text|>er", t, 0.0, None) for i, t in enumerate(odd)]
    turns, loss = read(chat_trees.format_trees(spark.createDataFrame(rows, MESSAGES)))[5, 1]
    assert turns == [(r[3], r[4]) for r in rows]
    assert loss == "".join(odd[1::2])


def test_circles_are_refused(spark):
    rows = [(1, 1, 2, "user", "a", 0.0, None), (1, 2, 1, "user", "b", 0.0, None)]
    with pytest.raises(ValueError):
        chat_trees.format_trees(spark.createDataFrame(rows, MESSAGES))


def test_plain_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, None, None)]
    got = {r.conv_id: r for r in jobs.format_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (3, 1, 1, 0)
    assert jobs.format_conversations(spark.createDataFrame([], schema)).count() == 0
