"""Counts from overlapping chunks equal those of whole texts, also where chunks agree late or never."""

import os
import random

import pytest

from quarry.llm import byte_bpe, token_counts


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def counts(tokenizer, texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer)
    return [len(whole.encode(text or "", add_special_tokens=False)) for text in texts]


def test_counts_match_whole_texts(spark, tokenizer):
    # Made-up strings: runs without any boundary, special tokens at every distance from a seam, blanks, emoji.
    mixed = random.Random(3)
    pool = ["<|endoftext|>", " ", "  ", "\n", "'ll", "'", " the", "word", "12", "é", "漢字", "😀", "...", "\t x"]
    texts = ["", None, " ", "<|endoftext|>", "a" * 5000, " " * 5000, "\n" * 999 + "x", "ab " * 900, "<|endoftext|>" * 300,
             "漢字😀" * 700, "x" * 2000 + " y" * 900, "'ll" * 800]
    texts += ["".join(mixed.choices(pool, k=mixed.randint(1, 900))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1, "old") for i, t in enumerate(texts)],
                                 "doc_id int, text string, text_id_ int, n_tokens string")
    got = token_counts.count_tokens(docs, tokenizer, overlap=24).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == counts(tokenizer, texts)
    assert set(got[0].asDict()) == {"doc_id", "text", "text_id_", "n_tokens"}


def test_repeated_rows_and_empty_table(spark, tokenizer):
    text = "one two  three\n" * 200
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "one")], "doc_id int, text string")
    got = sorted(r.n_tokens for r in token_counts.count_tokens(docs, tokenizer, overlap=16).collect())
    assert got == sorted(counts(tokenizer, [text, text, text, "one"]))
    assert token_counts.count_tokens(docs.limit(0), tokenizer).count() == 0


def test_only_shared_ends_need_offsets():
    chunk = "word and " * 2000
    overlap = 32
    step = overlap * token_counts.CHUNK_OVERLAPS
    chunk = chunk[:step + overlap]
    for is_first in (True, False):
        for is_last in (True, False):
            lo, hi = token_counts._inner(chunk, overlap, is_first, is_last)
            assert hi - lo > 0.9 * step
            assert lo == 0 if is_first else lo > overlap
            assert hi == len(chunk) if is_last else hi <= step
    assert token_counts._inner("x" * (step + overlap), overlap, False, False) == (0, 0)


def test_counter_forgets_old_words_only(tokenizer):
    """Made-up words: one that comes with every text is encoded once, and what is held stays bounded."""
    counter = byte_bpe.Encoder(tokenizer, count=True, room=100_000)
    learned, learn = [], counter._learn
    counter._learn = lambda parts: (learned.extend(parts), learn(parts))
    texts = [" ".join(["often", *(f"w{i}x{k}" for k in range(50)), "often"]) for i in range(100)]
    assert [counter([text])[0] for text in texts] == counts(tokenizer, texts)
    assert learned.count("often") == 1 and len(counter.known) + len(counter.older) < 600
