"""The removed words match a search through all windows."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import recompression
from quarry.llm import wordarrays as wa

SCHEMA = "doc_id long, text string, place string, starts int"


def plain(rows, size):
    seen, out = {}, []
    split = {i: (text or "").split() for i, text in rows}
    for i in sorted(split):
        for s in range(len(split[i]) - size + 1):
            seen.setdefault(tuple(split[i][s:s + size]), (i, s))
    for i, words in split.items():
        gone = {s + k for s in range(len(words) - size + 1)
                if seen[tuple(words[s:s + size])] < (i, s) for k in range(size)}
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def check(spark, rows, size=20):
    docs = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)
    got = recompression.remove_repeats(docs, size).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got) == plain(rows, size)


def test_shared_passages(spark):
    pick = random.Random(2)
    new = lambda n: [pick.choice("abcdefghijklmnopqrstuvwxyz") + str(pick.randint(0, 99)) for _ in range(n)]
    passages = [new(n) for n in (19, 20, 21, 50, 200)]
    rows = []
    for i in range(250):
        words = new(pick.randint(0, 60))
        for _ in range(pick.randint(0, 2)):
            words += pick.choice(passages) + new(pick.randint(0, 5))
        rows.append((i * 7 - 300, " ".join(words) + pick.choice(["", "\n", " "])))
    check(spark, rows + [(5000 + i, rows[40][1]) for i in range(100)] + [(9000, None), (9001, "")])


def test_few_words_and_long_runs(spark):
    pick = random.Random(4)
    rows = [(i, " ".join(w for w in pick.choices("ab", k=pick.randint(1, 40)) for _ in range(pick.choice([1, 1, 9, 30]))))
            for i in range(60)]
    check(spark, rows + [(100, "é " * 30_000)])
    check(spark, rows, size=8)


def test_repeated_rows_are_one_place(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text, None, None), (1, text, None, None), (2, text, None, None)], SCHEMA)
    assert sorted(r.n_removed for r in recompression.remove_repeats(docs).collect()) == [0, 0, 30]
    assert recompression.remove_repeats(docs.limit(0)).count() == 0


def test_order_of_rows_does_not_matter(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(i, text, None, None) for i in range(40)], SCHEMA)
    # A random order that differs from one read to the next.
    shuffled = docs.repartition(3).orderBy(F.rand())
    got = recompression.remove_repeats(shuffled).collect()
    assert [r.doc_id for r in got if r.n_removed == 0] == [0] and len(got) == 40


def test_equal_passages_have_equal_symbols():
    pick = random.Random(6)
    new = lambda n: pick.choices("abcdefgh", k=n)
    seen = {}
    for passage in [new(20) for _ in range(30)] + [["a"] * 20, ["a", "b"] * 10]:
        for _ in range(20):
            before, after = new(pick.randint(0, 9)), new(pick.randint(0, 9))
            texts = next(wa.chunks(pa.array([" ".join(before + passage + after)])))
            symbol = int(recompression.largest_symbols(wa.words(texts), 20)[len(before)])
            assert seen.setdefault(tuple(passage), symbol) == symbol
    assert sum(s > 0 for s in seen.values()) >= 30


def test_other_text_under_the_same_id(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, text, None, None), (2, text, None, None), (2, "short text", None, None),
                                  (3, "another one", None, None)], SCHEMA).coalesce(1)
    got = recompression.remove_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_words, r.kept_text) for r in got if r.n_words < 60)[-1] == (3, 2, "another one")
    assert sorted((r.doc_id, r.n_removed) for r in got if r.n_words == 60) == [(1, 0), (2, 60)]
