"""Hit words match a search through every window."""

import random

from quarry.llm import decontamination

DOCS = "doc_id long, text string, items string, word string, n_hit int"
ITEMS = "item_id long, text string, words string"


def plain(texts, items, size=10):
    out = []
    for doc_id, text in texts:
        words, hit, found = (text or "").lower().split(), set(), set()
        for item_id, item in items:
            item = (item or "").lower().split()
            for k in range(max(len(item) - size + 1, 1)):
                window = item[k:k + size]
                for i in range(len(words) - len(window) + 1):
                    if window and words[i:i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        found |= {str(item_id)} - {"None"}
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return out


def test_matches_every_window(spark, monkeypatch):
    pick = random.Random(11)
    text = lambda n: " ".join(pick.choices("a b c d E f g the The of".split(), k=n))
    items = [(i, text(pick.choice([3, 8, 10, 14]))) for i in range(12)] + [(50, None), (51, ""), (None, "a b c the a b"), (0, "x y")]
    texts = []
    for i in range(150):
        middle = pick.choice(items)[1] or ""
        texts.append((i, f"{text(pick.randint(0, 30))} {middle} {text(pick.randint(0, 9))}"))
    texts += [(None, None), (900, ""), (901, "x Y x y"), (901, "x Y x y"), (902, "z " * 50_000 + "x y")]
    docs = spark.createDataFrame([(*t, None, "w", 1) for t in texts], DOCS)
    bench = spark.createDataFrame([(*i, "w") for i in items], ITEMS)
    expected = sorted(plain(texts, items), key=str)
    for block in (100_000, 7):
        monkeypatch.setattr(decontamination, "BLOCK", block)
        got = decontamination.contamination(docs, bench).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_hit, r.items) for r in got), key=str) == expected
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert kept.count() == sum(n == 0 for _, _, n, _ in expected)


def test_only_ascii_letters_fold(spark):
    docs = spark.createDataFrame([(1, "ÉA b", None, None, None), (2, "éa B", None, None, None)], DOCS)
    got = decontamination.contamination(docs, spark.createDataFrame([(1, "Éa-b", None)], ITEMS))
    assert {r.doc_id: r.n_hit for r in got.collect()} == {1: 2, 2: 0}


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b", None, None, None)], DOCS), spark.createDataFrame([], ITEMS)
    assert decontamination.contamination(docs, none).first().n_hit == 0
    assert decontamination.contamination(docs.limit(0), none).count() == 0
