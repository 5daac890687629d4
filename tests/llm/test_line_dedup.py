"""Deleted lines match a search through all runs of lines."""

import random

from quarry.llm import line_dedup

SCHEMA = "doc_id long, text string, n_lines string, spans int"


def plain(rows, least):
    lines = {i: [(k, x, len(x.split())) for k, x in enumerate((t or "").split("\n")) if x.split()] for i, t in rows}
    first, runs = {}, []
    for i in sorted(lines):
        for s in range(len(lines[i])):
            for e in range(s + 1, len(lines[i]) + 1):
                run = lines[i][s:e]
                if sum(w for _, _, w in run) >= least:
                    key = tuple(x for _, x, _ in run)
                    if first.setdefault(key, (i, s)) != (i, s):
                        runs.append((i, run))
    gone = {(i, k) for i, run in runs for k, _, _ in run}
    return {i: None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone) for i, t in rows}


def test_matches_all_runs(spark):
    pick = random.Random(8)
    pool = [" ".join(pick.choices("abcdefg", k=n)) for n in (1, 2, 3, 4, 5, 6, 12, 20)] + ["", " "]
    rows = [(i, "\n".join(pick.choices(pool, k=pick.randint(0, 14)))) for i in range(80)]
    rows += [(200, None), (201, ""), (202, rows[5][1]), (203, "long " * 40_000), (204, "long " * 40_000)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = line_dedup.remove_lines(docs, 12)
    assert {r.doc_id: r.text for r in got.collect()} == plain(rows, 12)
    assert set(got.columns) == {*docs.columns, "n_removed"}


def test_repeated_rows_and_null_ids(spark):
    text = "one two three\nfour five"
    rows = [(None, text, None, None), (1, text, None, None), (1, text, None, None), (2, "new\n" + text, None, None)]
    got = line_dedup.remove_lines(spark.createDataFrame(rows, SCHEMA), 5).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_removed) for r in got) == [(0, text, 0), (1, "", 2), (1, "", 2), (2, "new", 2)]
    assert line_dedup.remove_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_very_many_lines(spark):
    lines = [f"line {i} " + "x " * (i % 7) for i in range(30_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(lines[10_000:] + ["new"]))], "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.remove_lines(docs).collect()}
    assert (got[1].n_removed, got[2].n_removed, got[2].text) == (0, 20_000, "new")
