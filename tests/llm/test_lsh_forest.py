"""Groups of near-duplicates match a comparison of all sets."""

import random
from itertools import combinations

import numpy as np

from quarry.llm import lsh_forest
from quarry.llm.bit_tables import bit_table, marked
from quarry.llm.components import components

SCHEMA = "doc_id long, text string, component long, n string"


def plain(rows, size):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = sorted([group[a], group[b]], reverse=True)
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_groups(spark):
    pick = random.Random(6)
    rows = []
    for i in range(40):
        words = [f"w{pick.randint(0, 400)}" for _ in range(pick.randint(1, 120))]
        for k in range(pick.choice([1, 2, 5, 12])):
            rows.append((i * 100 + k, " ".join(words)))
            words = [f"new{pick.random()}" if pick.random() < 0.03 else w for w in words]
    rows += [(9000 + i, rows[3][1].upper()) for i in range(60)] + [(8001, None), (8002, ""), (8003, " \n"), (9900, "x " * 60_000)]
    for size in (2, 5):
        docs = spark.createDataFrame([(*r, None, "x") for r in rows], SCHEMA)
        got = lsh_forest.near_duplicates(docs, size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == plain(rows, size)


def test_template_and_its_pages(spark):
    template = [f"t{k}" for k in range(84)]
    rows = [(i, " ".join(template + [f"p{i}.{k}" for k in range(15 if i else 0)]), None, "x") for i in range(1001)]
    got = lsh_forest.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 1001 and {r.component_id for r in got} == {0}


def test_neighbours_in_different_partitions(spark):
    few = {"spark.sql.shuffle.partitions": "48", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = {name: spark.conf.get(name) for name in few}
    words = [f"w{k}" for k in range(100)]
    docs = spark.createDataFrame([(1, " ".join(words), None, "x"), (2, " ".join(words[3:]), None, "x")], SCHEMA)
    try:
        for name, value in few.items():
            spark.conf.set(name, value)
        assert {r.component_id for r in lsh_forest.near_duplicates(docs).collect()} == {1}
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)


def test_a_table_of_bits_takes_few_jobs(spark):
    slots = spark.range(0, 1 << 22, 100_000).selectExpr("CAST(id AS INT) AS slot").repartition(40, "slot")
    spark.sparkContext.setJobGroup("bits", "a table of bits")
    try:
        table = bit_table(slots, 22)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert np.flatnonzero(marked(table, np.arange(1 << 22))).tolist() == list(range(0, 1 << 22, 100_000))
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("bits")) < 5


def test_repeated_and_empty_rows(spark):
    docs = spark.createDataFrame([(None, "a b", None, None), (4, "a b", None, None), (4, "a b", None, None)], SCHEMA)
    got = sorted(((r.doc_id or 0, r.component_id, r.kept) for r in lsh_forest.near_duplicates(docs).collect()))
    assert got == [(0, None, True), (4, None, False), (4, None, False)]
    assert lsh_forest.near_duplicates(docs.limit(0)).count() == 0


def test_long_chains(spark):
    links = [(i, i + 1) for i in range(60)] + [(200, 100), (150, 200), (7, 7)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(61)} | {100: 100, 150: 100, 200: 100}
