"""Byte-level BPE: text to token ids and back, for any vocabulary of byte ranks.

Whole texts are encoded by tiktoken.  Where offsets or special tokens matter,
the tokenizers library does it.  That one works on characters: each byte is
written as one printable character before merging, and decoding maps those
characters back to bytes.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import wordarrays as wa


def byte_characters() -> list[str]:
    """The character that stands for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: per line a token in base64 and its id.

    The file is local to the calling program, which ships its content to the workers.
    """
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts from which merging in order of rank makes the token."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        i = joined.index(min(joined))
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def vocabulary_of(ranks: dict[bytes, int]) -> str:
    """The tokenizer for these ranks, as JSON that the tokenizers library reads."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    chars = byte_characters()
    spell = lambda token: "".join(chars[b] for b in token)
    ordered = sorted(ranks, key=ranks.get)
    merges = [tuple(map(spell, _halves(token, ranks))) for token in ordered if len(token) > 1]
    tokenizer = Tokenizer(models.BPE({spell(t): ranks[t] for t in ordered}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer.to_str()


def read_vocabulary(path: str) -> str:
    """The tokenizer for a rank file."""
    return vocabulary_of(read_ranks(path))


@functools.lru_cache(2)
def load(stored: str, special: bool = True):
    """The tokenizer; with ``special`` off, strings of special tokens are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(stored)
    tokenizer.encode_special_tokens = not special
    return tokenizer


@functools.lru_cache(1)
def token_bytes(stored: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in order of id, and where each one starts."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    content = json.loads(stored)
    vocabulary = content["model"]["vocab"] | {token["content"]: token["id"] for token in content["added_tokens"]}
    tokens = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(byte_of[c] for c in token)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def spelled(ids: np.ndarray, data: np.ndarray, starts: np.ndarray) -> bytes:
    """The bytes of a run of ids, given all tokens' bytes and where each one starts."""
    ids = ids.astype(np.int64)
    sizes = starts[ids + 1] - starts[ids]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return data[np.arange(total) + np.repeat(starts[ids] - ends + sizes, sizes)].tobytes()


def decode(ids: np.ndarray, stored: str) -> bytes:
    """The bytes of a run of ids.

    A run may begin or end inside a character; joining the bytes of
    neighbouring runs restores it.
    """
    return spelled(ids, *token_bytes(stored))


#: A blank before anything but white space always opens a new piece, whatever
#: surrounds it, so the parts between such blanks can be encoded on their own.
CUT = re.compile(r" (?=\S)")
_OTHER_BLANK = re.compile(r" (?!\S)")
_KNOWN_BYTES = 16 << 20
_ENTRY_BYTES = 200
#: Bytes of new parts that the library gets at a time; it needs a hundred times as much.
_PORTION = 1 << 16
#: Texts that are decoded at a time.
_ROWS = 256


class Encoder:
    """Encodes texts part by part, remembering the parts that follow a blank.

    One encoder serves one task and holds about ``room`` bytes.  When half of
    it is full, it forgets every part that was not met since the last time.
    With ``count`` it gives and remembers numbers of tokens instead of ids.
    """

    def __init__(self, stored: str, special: bool = True, count: bool = False, room: int = _KNOWN_BYTES):
        self.stored, self.tokenizer = stored, load(stored, special)
        self.count, self.room = count, room
        self.known: dict[str, bytes | int] = {}
        self.older: dict[str, bytes | int] = {}
        self.held = 0

    def _keep(self, found: dict[str, bytes | int]) -> None:
        self.known.update(found)
        self.held += sum(map(len, found)) + _ENTRY_BYTES * len(found)
        if not self.count:
            self.held += sum(map(len, found.values()))

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts some at a time, in one go each, and tell them apart by their sizes in bytes."""
        sizes = np.array([len(part.encode()) + 1 for part in parts])
        portion = np.cumsum(sizes) // _PORTION
        starts = token_bytes(self.stored)[1]
        for lo, hi in zip(*(np.searchsorted(portion, np.unique(portion), side) for side in ("left", "right"))):
            own = parts[lo:hi]
            ids = np.array(self.tokenizer.encode_batch_fast(
                ["".join(" " + part for part in own)], add_special_tokens=False)[0].ids, "<u4")
            passed = np.cumsum((starts[1:] - starts[:-1])[ids])
            ends = np.searchsorted(passed, np.cumsum(sizes[lo:hi])) + 1
            if self.count:
                self._keep(dict(zip(own, np.diff(ends, prepend=0).tolist())))
            else:
                packed, ends = ids.tobytes(), (4 * ends).tolist()
                self._keep(dict(zip(own, (packed[a:b] for a, b in zip([0, *ends], ends)))))

    def __call__(self, texts: list[str]) -> list[bytes] | list[int]:
        """Per text, its ids as little-endian unsigned 32-bit integers, or their number."""
        split = [CUT.split(text) if _OTHER_BLANK.search(text) else text.split(" ") for text in texts]
        heads = self.tokenizer.encode_batch_fast([parts.pop(0) for parts in split], add_special_tokens=False)
        if self.held > self.room // 2:
            self.known, self.older, self.held = {}, self.known, 0
        missing = set().union(*split).difference(self.known)
        self._keep({part: self.older[part] for part in missing if part in self.older})
        new = list(missing.difference(self.known))
        if new:
            self._learn(new)
        if self.count:
            return [len(head.ids) + sum(map(self.known.__getitem__, parts)) for head, parts in zip(heads, split)]
        return [np.array(head.ids, "<u4").tobytes() + b"".join(map(self.known.__getitem__, parts))
                for head, parts in zip(heads, split)]


#: How a text is cut into pieces: the pattern of the tokenizers library's byte level, written so that long runs
#: of letters, digits or signs need no memory for ways back.
_PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@functools.lru_cache(1)
def _by_rank(stored: str):
    """The vocabulary as a tiktoken encoding."""
    import tiktoken

    data, starts = token_bytes(stored)
    tokens = (data[a:b].tobytes() for a, b in zip(starts, starts[1:]))
    return tiktoken.Encoding("ranks", pat_str=_PIECES, mergeable_ranks={t: i for i, t in enumerate(tokens) if t},
                             special_tokens={})


def encode(text: str, stored: str) -> bytes:
    """The ids of a text as little-endian unsigned 32-bit integers, for a vocabulary from a rank file."""
    try:
        ids = _by_rank(stored).encode_to_numpy(text, disallowed_special=())
    except ValueError:  # more white space in a row than tiktoken's pattern can hold
        ids = np.array(load(stored, False).encode(text, add_special_tokens=False).ids)
    return ids.astype("<u4").tobytes()


def encode_text(docs: DataFrame, vocabulary: str, text: str = "text", out: str = "tokens",
                offsets: bool = False) -> DataFrame:
    """Add a struct ``out`` with ``ids``, the whole text as little-endian unsigned 32-bit token ids.

    ``vocabulary`` comes from :func:`read_vocabulary`.  Strings of special
    tokens are ordinary text.  A null or empty text has no ids.  With
    ``offsets`` the struct also has ``starts`` and ``ends``: per token, the
    range of characters it touches (a character split over several tokens is
    in the range of each).  A column named ``out`` is replaced.
    """
    stored = docs.sparkSession.sparkContext.broadcast(vocabulary)
    fields = ["ids", "starts", "ends"] if offsets else ["ids"]

    @F.arrow_udf("struct<ids: binary" + ", starts: array<int>, ends: array<int>" * offsets + ">")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            # Ids go out with each portion: those of a whole batch would take several times its memory.
            for part in wa.chunks(column, size=wa.CHUNK_BYTES // 4):
                texts = [x or "" for x in column[part.lo:part.hi].to_pylist()]
                spans = []
                if offsets:
                    found = load(stored.value).encode_batch(texts, add_special_tokens=False)
                    ids = [np.array(x.ids, "<u4").tobytes() for x in found]
                    spans = [x.offsets for x in found]
                else:
                    ids = [encode(text, stored.value) for text in texts]
                arrays = [pa.array(ids, pa.binary())]
                arrays += [pa.array([[s[k] for s in x] for x in spans], pa.list_(pa.int32()))
                           for k in range(2) if offsets]
                yield pa.StructArray.from_arrays(arrays, names=fields)

    return docs.withColumn(out, encoded(F.col(text)))


def decode_ids(encoded: DataFrame, vocabulary: str, ids: str = "tokens.ids",
               out: str = "decoded") -> DataFrame:
    """Add the bytes that the packed ids stand for; null ids give no bytes.

    A column named ``out`` is replaced.  For ids cut at a token boundary inside
    a character, cast to string after joining the pieces.
    """
    stored = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            for lo in range(0, len(column), _ROWS):
                yield pa.array([decode(np.frombuffer(x.as_py() or b"", "<u4"), stored.value)
                                for x in column[lo:lo + _ROWS]], pa.binary())

    return encoded.withColumn(out, bytes_of(F.col(ids)))
