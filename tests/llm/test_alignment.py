"""Links, groups and counts of two tokenizers equal those of a plain version that compares byte ranges."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import alignment, pair_index

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def both():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as b:
        return alignment.Tokenizers(a.read(), b.read())


def ranges(ids, spelled):
    out, at = [], 0
    for i in ids:
        out.append((i, at, at + len(spelled(i))))
        at = out[-1][2]
    return out


def expected(both, texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_str(both.bytewise), SentencePieceProcessor(model_proto=both.pieces)
    first.encode_special_tokens = True
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    spell_a = lambda i: bytes(byte_of[c] for c in first.id_to_token(i))
    spell_b = lambda i: (bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                         else second.id_to_piece(i).replace("▁", " ").encode())
    rows = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text or "")
        if not text or any(b"".join(map(s, x)) != (" " + text).encode() for s, x in ((spell_a, a), (spell_b, b))):
            a, b = [], []
        a, b = ranges(a, spell_a), ranges(b, spell_b)
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        start, groups = 0, []
        for end in sorted({x[2] for x in a} & {y[2] for y in b}):
            groups.append("|".join(",".join(str(i) for i, lo, hi in side if start <= lo < end) for side in (a, b)))
            start = end
        rows.append((len(a), len(b), links, groups))
    count = Counter(pair for row in rows for pair in set(row[2]))
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    return [(a, b, len(groups), len(links), sum(count[pair] == best[pair[0]] for pair in links),
             sum(count[pair] for pair in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
            for a, b, links, groups in rows]


def texts():
    mixed = random.Random(9)
    # Made-up strings, among them markup that looks like special tokens.
    pool = ["<|endoftext|>", "<s>", " ", "  ", "\n", "'ll", " the", "word", "12", "é", "漢字", "😀", "...", "\t x", " of"]
    return ["", None, " ", "a", "x▁y", "\x00", "tokenization", "ﬁ ½", "the the the", "the the the"] + [
        "".join(mixed.choices(pool, k=mixed.randint(1, 80))) for _ in range(60)]


def result(encoded, both, at_once):
    table = alignment.count_table(encoded, both, at_once)
    rows = alignment.groups(encoded, both).join(alignment.link_counts(encoded, table, both, at_once), "row")
    return [tuple(r) for r in rows.orderBy("key").select(
        "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).collect()]


def test_equals_plain_version_in_one_and_many_blocks(spark, both):
    want = expected(both, texts())
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts())], "doc_id int, text string, row int, a string")
    encoded = alignment.encode_both(docs.repartition(3), both)
    assert result(encoded, both, alignment.PAIRS_AT_ONCE) == want
    assert result(encoded, both, 100) == want


def test_empty_tables_and_texts(spark, both):
    for rows in ([], [(1, None), (1, None), (None, "")]):
        encoded = alignment.encode_both(spark.createDataFrame(rows, "doc_id int, text string"), both)
        assert result(encoded, both, 100) == [(0, 0, 0, 0, 0, 0, "")] * len(rows)


def test_perfect_hash_gives_each_key_a_place():
    keys = np.unique(np.random.default_rng(4).integers(0, 1 << 45, 20_000))
    segment = pair_index.segment_of(keys)
    rows = []
    for k in np.unique(segment).tolist():
        sizes, bits, ordered = pair_index.build(keys[segment == k])
        rows.append(type("Row", (), {"segment": k, "sizes": sizes, "bits": bits, "keys": ordered.tobytes()}))
    index = pair_index.PairIndex(rows)
    assert sorted(index.places(keys).tolist()) == list(range(len(keys)))
    assert (index.places(keys + (1 << 46)) == -1).all()
