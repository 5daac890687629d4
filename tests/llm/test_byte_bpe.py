"""Token ids match tiktoken's for the same ranks, and decoding gives the bytes back."""

import os
import random
import subprocess
import sys

import numpy as np
import pytest

from quarry.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["", " ", "  ", " a", "a  b", "a \n b", "\n\n x", "it's  we're", "<|endoftext|>", "日本語 😀 é", "a  b",
       " x y", "x" * 50_000, "ab " * 20_000, "\x1c y", "﻿ ", "1234 5½"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return byte_bpe.vocabulary_of(ranks)


def expected(ranks, texts):
    import tiktoken

    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return [own.encode_ordinary(text or "") for text in texts]


def test_ids_match_and_decode(spark, ranks, vocabulary):
    mixed = random.Random(5)
    pool = [*map(chr, range(0x250)), " ", " ", "\n", " the", "'re", "漢", "🙂", "　", "́"]
    texts = ODD + [None] + ["".join(mixed.choices(pool, k=mixed.randint(1, 40))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, text string, tokens string")
    rows = byte_bpe.decode_ids(byte_bpe.encode_text(docs, vocabulary), vocabulary).orderBy("id").collect()
    assert [np.frombuffer(r.tokens.ids, "<u4").tolist() for r in rows] == expected(ranks, texts)
    assert [bytes(r.decoded).decode() for r in rows] == [t or "" for t in texts]


def test_offsets_cover_split_characters(spark, vocabulary):
    row = byte_bpe.encode_text(spark.createDataFrame([("a 😀b",)], "text string"), vocabulary, offsets=True).first()
    assert len(row.tokens.starts) == len(row.tokens.ids) // 4
    assert row.tokens.starts[0] == 0 and row.tokens.ends[-1] == 4
    assert sum(a <= 2 < b for a, b in zip(row.tokens.starts, row.tokens.ends)) > 1


def test_cut_inside_a_character_joins_again(ranks, vocabulary):
    ids = np.array(expected(ranks, ["😀é"])[0])
    pieces = [byte_bpe.decode(ids[i:i + 1], vocabulary) for i in range(len(ids))]
    assert b"".join(pieces).decode() == "😀é"


def test_white_space_without_end(vocabulary):
    text = "a" + "\n" * 1_500_000 + "b"
    assert byte_bpe.decode(np.frombuffer(byte_bpe.encode(text, vocabulary), "<u4"), vocabulary).decode() == text


def test_memory_stays_level_over_new_words(vocabulary):
    """Made-up words that never repeat: a worker must not grow with them."""
    code = """
import random, re, sys
from quarry.llm import byte_bpe
vocabulary = sys.stdin.read()
pick = random.Random(1)
peak = lambda: int(re.search(r'VmHWM:\\s+(\\d+)', open('/proc/self/status').read())[1]) / 1024
byte_bpe.encode("start", vocabulary)
before = peak()
for _ in range(200):
    byte_bpe.encode(" ".join("%x" % pick.getrandbits(40) for _ in range(1000)), vocabulary)
print(peak() - before)
"""
    done = subprocess.run([sys.executable, "-c", code], input=vocabulary, capture_output=True, text=True, check=True,
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert float(done.stdout) < 20


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "text string")
    assert byte_bpe.decode_ids(byte_bpe.encode_text(docs, vocabulary), vocabulary).count() == 0
