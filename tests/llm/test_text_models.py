"""The quality model separates unseen texts; the language model beats single words on unseen text."""

import math
import random
from collections import Counter

import pytest

from quarry.llm import bloom_lm, line_crf

WORDS = "the of and to in is that for it as was with be by on not he his but at are this have from or had".split()


def sentence(pick):
    at, out = pick.randrange(len(WORDS)), []
    for _ in range(pick.randint(6, 14)):
        out.append(WORDS[at])
        at = (at * 3 + pick.choice([1, 1, 1, 5])) % len(WORDS)
    return " ".join(out).capitalize() + "."


def test_quality_of_unseen_texts(spark):
    pick = random.Random(1)
    good = lambda: "\n".join(sentence(pick) for _ in range(pick.randint(1, 8)))
    bad = lambda: "\n".join(" | ".join(pick.choices(WORDS, k=9)) for _ in range(pick.randint(2, 8)))
    texts = [(i, good() if i % 3 else bad(), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in texts] + [(None, None, None), (900, "", None)],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in texts[:300]] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in line_crf.score(docs, line_crf.learn(docs, labels)).collect()}
    assert all((got[i] >= 0.3) == bool(q) for i, _, q in texts[300:])
    assert 0 <= got[None] <= 1 and got[None] == got[900]
    assert line_crf.score(docs.limit(0), line_crf.learn(docs.limit(0), labels)).count() == 0


@pytest.mark.parametrize("pack_bytes", [4 << 20, 3000])
def test_language_model(spark, monkeypatch, pack_bytes):
    monkeypatch.setattr(bloom_lm, "PACK_BYTES", pack_bytes)
    pick = random.Random(3)
    rows = [(i, "\n".join(sentence(pick) for _ in range(5)), i % 7 == 2) for i in range(400)]
    rows += [(1000, None, None), (1001, "", True), (1002, "unseen words", True), (1002, "unseen words", True),
             (1003, "long " * 50_000, False)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, held_out boolean, n string")
    got = bloom_lm.score_texts(docs).collect()
    tokens = lambda text: (text or "").lower().split() + [None]
    counts = Counter(w for _, text, out in rows if not out for w in tokens(text))
    total = sum(counts.values())
    expected = sorted((i, len(tokens(t)), sum(w in counts for w in tokens(t)), total, round(sum(
        math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(t)), 3)) for i, t, _ in rows)
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in got) == expected
    unseen = [r for r in got if r.held_out and r.doc_id < 1000]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)
    assert bloom_lm.score_texts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("pack_bytes", [4 << 20, 1000])
def test_pair_counts_at_any_size(spark, monkeypatch, pack_bytes):
    monkeypatch.setattr(bloom_lm, "PACK_BYTES", pack_bytes)
    pick = random.Random(4)
    rows = [(i, sentence(pick) + f" rare{i // 2} word{i // 3}", i % 5 == 2) for i in range(300)] + [(900, None, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    tokens = lambda text: (text or "").lower().split() + [None]
    pairs = lambda text: list(zip([None] + tokens(text), tokens(text)))
    words, bigrams = (Counter(x for _, text, out in rows if not out for x in of(text)) for of in (tokens, pairs))
    room = sum(words.values()) + len(words) + 1
    least = lambda n: max((m for m in [0, 1, *(m << k for k in range(20) for m in (2, 3))] if m <= n))
    chance = lambda a, b: (least(bigrams[a, b]) + 4 * (words[b] + 1) / room) / (words[a] + 4)
    got = {r.doc_id: r.score for r in bloom_lm.score_texts(docs).collect()}
    right = sum(abs(got[i] - sum(math.log10(chance(*pair)) for pair in pairs(text))) < 1e-6 for i, text, _ in rows)
    # The filter takes a few pairs for others.
    assert len(got) == len(rows) and right > 0.9 * len(rows)


def test_chances_after_a_word_add_up_to_one(spark):
    # 31 new words follow the same word: each text of two words asks for one of them.
    rows = [(i, f"same new{i}", False) for i in range(31)] + [(100, "same", True), (101, "", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    got = {r.doc_id: r.score for r in bloom_lm.score_texts(docs).collect()}
    room, texts = 3 * 31 + 33 + 1, 31
    begins = (24 + 4 * 32 / room) / (texts + 4)  # 31 counts as 24
    ends = (1 + 4 * 32 / room) / (1 + 4)
    after = [10 ** got[i] / begins / ends for i in range(31)]
    assert 0.8 < sum(after) <= 1
