"""Shards are even, slots have no gaps, copies stay together, and no row is lost."""

from collections import Counter, defaultdict

import numpy as np

from quarry.llm import sharding

SCHEMA = "doc_id long, text string, shard string, pieces int"


def deal(spark, rows, shards):
    docs = spark.createDataFrame(rows, SCHEMA)
    return sharding.assign(sharding.measure(docs), shards).collect()


def test_even_in_every_size(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "word " * int(rng.integers(1, 60)) + str(i % 900), None, 7) for i in range(1500)]
    rows += [(5000 + i, "one text that many rows share", None, None) for i in range(700)]  # a third
    got = deal(spark, rows, 4)
    assert sorted((r.doc_id, r.text) for r in got) == sorted((r[0], r[1]) for r in rows)
    slots, sizes, where = defaultdict(list), defaultdict(Counter), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        where[r.text].add(r.shard)
        for name in ("size", "n_tokens"):
            sizes[name][r.shard] += r[name]
        sizes["rows"][r.shard] += 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and len(slots) == 4
    assert all(max(x.values()) < 1.03 * min(x.values()) for x in sizes.values())
    assert all(len(x) == 1 for text, x in where.items() if text != "one text that many rows share")


def test_odd_rows(spark):
    got = deal(spark, [(None, None, None, None), (1, "", "a", 1), (1, "", "a", 1), (2, "é" * 90_000, "b", 2)], 16)
    assert sorted(r.size for r in got) == [1, 1, 1, 180_001]
    assert all(r.text_crc32 == 0 for r in got if not r.text)
    assert deal(spark, [], 16) == []
