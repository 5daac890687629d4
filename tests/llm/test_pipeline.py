"""The stages one after another, on made-up documents that each stage has something to do with."""

import os
import random
import tempfile

import numpy as np
import pytest

import corpus_pipeline
from quarry.llm import byte_bpe

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, _id int, _hash int, _host string, _copy int, "
          "_place int, _spans int, _kept int, _measures int")


def words(pick, count):
    return " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(count))


def run(spark, rows, items):
    folder = tempfile.mkdtemp(prefix="pipeline-")
    docs = spark.createDataFrame([(i, t, "en", s, len(t or ""), *[None] * 8) for i, t, s in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder)
        path = f"{folder}/{name}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns[:len(before.columns)] == before.columns
    return docs.collect()


def test_each_stage_takes_effect(spark):
    pick = random.Random(1)
    fresh = [words(pick, 200) for _ in range(12)]
    notice = words(pick, 60)
    item = words(pick, 15)
    rows = [(i, text, f"host{i % 3}") for i, text in enumerate(fresh)]
    rows += [(100, "too short", "host1"), (101, None, "host1"), (102, "", None), (103, fresh[3] + " more", "host2"),
             (104, fresh[3], "host2"), (105, words(pick, 100) + "\n" + notice, None), (106, words(pick, 100) + "\n" + notice, None),
             (107, words(pick, 90) + " " + item + " " + words(pick, 90), "host0"), (None, words(pick, 150), "host0")]
    got = {r.doc_id: r for r in run(spark, rows, [("b1", item), (None, None)])}
    assert set(got) == {*range(12), 105, 106, None}
    assert notice in got[105].text and notice not in got[106].text
    assert got[106].n_chars == len(got[106].text) and got[0].text == fresh[0]
    vocabulary = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert all(byte_bpe.decode(np.frombuffer(r.tokens.ids, "<u4"), vocabulary).decode() == r.text for r in got.values())


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_nothing_left(spark, rows):
    assert run(spark, rows, []) == []
