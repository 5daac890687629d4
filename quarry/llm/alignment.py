"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes.  A token of one is linked with every token
of the other that shares a byte with it, and places where both end a token cut
a text into groups.  How many documents link a pair of tokens tells which
tokens usually stand for each other.

Texts are encoded once; both passes align the stored ids.  The first pass
finds all distinct pairs, for which Spark builds a minimal perfect hash, and
adds up counts in dense vectors without keys, first per branch of tasks and
then over all branches.  The second pass aligns the texts again and looks the
counts up.  It takes ``PAIRS_AT_ONCE`` pairs at a time, so what workers are
sent has a fixed bound; a corpus with more pairs is read more often.

A text is aligned as a blank and the text, since the second tokenizer puts a
blank before every text.  Null and empty texts have no tokens, nor do texts
that either tokenizer changes, such as by normalising them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, wordarrays as wa
from quarry.llm.components import stored
from quarry.llm.pair_index import PairIndex, build, segment_of
from quarry.llm.wordarrays import running
from quarry.session import scratch_path

PAIRS_AT_ONCE = 4 << 20
_HELD_PAIRS = 1 << 20
#: Bytes of text or packed ids that a task works on at a time.
_PORTION = 1 << 19
_BRANCHES = 8


class Tokenizers(NamedTuple):
    """Content of a JSON file of the tokenizers library (byte-level BPE) and of a sentencepiece model."""

    bytewise: str
    pieces: bytes


class _Side(NamedTuple):
    """One vocabulary: all tokens' bytes, where each starts, and the type that ids are stored in."""

    data: np.ndarray
    starts: np.ndarray
    kind: str

    @property
    def count(self) -> int:
        return len(self.starts) - 1

    def decode(self, ids: np.ndarray) -> bytes:
        return byte_bpe.spelled(ids, self.data, self.starts)


def _side(data: np.ndarray, starts: np.ndarray) -> _Side:
    return _Side(data, starts, "<u2" if len(starts) <= 1 << 16 else "<u4")


@functools.lru_cache(1)
def _piece_processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


@functools.lru_cache(1)
def _sides(both: Tokenizers) -> tuple[_Side, _Side]:
    found = _piece_processor(both.pieces)
    pieces = [found.id_to_piece(i) for i in range(found.get_piece_size())]
    spelled = [bytes([int(piece[3:5], 16)]) if found.is_byte(i) else piece.replace("▁", " ").encode()
               for i, piece in enumerate(pieces)]
    return (_side(*byte_bpe.token_bytes(both.bytewise)),
            _side(np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)])))


class Aligned(NamedTuple):
    """The links of consecutive texts, and their tokens: ids, where each ends, and each text's first one."""

    texts: np.ndarray
    a: np.ndarray
    b: np.ndarray
    tokens: tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]
    shared: np.ndarray


def align(columns: list[wa.Texts], sides: tuple[_Side, _Side]) -> Aligned:
    """Align the packed ids of both tokenizers, all texts in one go.

    Between two neighbouring ends of tokens lies exactly one link, so links
    come from marking the bytes where tokens end.
    """
    tokens, marks = [], []
    for texts, side in zip(columns, sides):
        ids = texts.data.view(side.kind).astype(np.int64)
        ends = np.cumsum((side.starts[1:] - side.starts[:-1])[ids])
        tokens.append((ids, ends, texts.offsets // np.dtype(side.kind).itemsize))
        marks.append(np.zeros(int(ends[-1]) + 1 if len(ends) else 1, bool))
        marks[-1][ends] = True
    links = np.flatnonzero(marks[0] | marks[1])
    a, b = (ids[running(mark)[links]] for (ids, _, _), mark in zip(tokens, marks))
    text_ends = np.concatenate([[0], tokens[0][1]])[tokens[0][2][1:]]
    return Aligned(np.searchsorted(text_ends, links), a, b, tuple(tokens), marks[0] & marks[1])


def _batches(batch: pa.RecordBatch, sides: tuple[_Side, _Side]) -> Iterator[tuple[int, int, Aligned]]:
    """The texts of a batch of encoded rows, aligned in portions."""
    a, b = batch.column("a"), batch.column("b")
    for part in wa.chunks(a, size=_PORTION):
        rows = slice(part.lo, part.hi)
        yield part.lo, part.hi, align([part, next(wa.chunks(b[rows], size=1 << 62))], sides)


def encode_both(docs: DataFrame, both: Tokenizers, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write ``row`` (a number of its own), ``key`` and the packed ids ``a`` and ``b`` of every text."""
    sent = docs.sparkSession.sparkContext.broadcast(both)

    @F.arrow_udf("struct<a: binary, b: binary>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sides, pieces = _sides(sent.value), _piece_processor(sent.value.pieces)
        encoder = byte_bpe.Encoder(sent.value.bytewise, special=False)
        for column in batches:
            for part in wa.chunks(column, size=_PORTION):
                texts = [x or "" for x in column[part.lo:part.hi].to_pylist()]
                out: tuple[list, list] = [], []
                for text, a, b in zip(texts, encoder([" " + text for text in texts]), pieces.encode(texts, num_threads=1)):
                    a, b, want = np.frombuffer(a, "<u4"), np.array(b, np.int64), b" " + text.encode()
                    same = text and sides[0].decode(a) == want and sides[1].decode(b) == want
                    for side, ids, packed in zip(sides, (a, b), out):
                        packed.append(ids.astype(side.kind).tobytes() if same else b"")
                yield pa.StructArray.from_arrays([pa.array(packed, pa.binary()) for packed in out], names=["a", "b"])

    path = scratch_path(docs.sparkSession, "token-pairs")
    docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), encode(F.col(text)).alias("ids")) \
        .select("row", "key", "ids.*").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their counts added up."""
    order = np.argsort(keys, kind="stable")
    keys, total = keys[order], running(counts[order])
    last = np.flatnonzero(np.append(keys[1:] != keys[:-1], True)[:len(keys)]) + 1
    return keys[last - 1], np.diff(total[last], prepend=0)


def pair_counts(encoded: DataFrame, both: Tokenizers) -> DataFrame:
    """First pass: in how many texts each task met each pair, as ``segment``, ``branch``, ``pair`` and ``docs``.

    A pair is the first id times the size of the second vocabulary, plus the second id.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(both)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(sent.value)
        pairs = sides[0].count * sides[1].count
        branch = TaskContext.get().partitionId() % _BRANCHES
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def rows() -> pa.RecordBatch:
            keys, docs = held.pop()
            return pa.RecordBatch.from_arrays(
                [pa.array(segment_of(keys), pa.int32()), pa.array(np.full(len(keys), branch), pa.int32()),
                 pa.array(keys), pa.array(docs)], names=["segment", "branch", "pair", "docs"])

        for batch in batches:
            for _, _, found in _batches(batch, sides):
                own = np.unique(found.texts * pairs + found.a * sides[1].count + found.b) % pairs
                held.append(_merged(own, np.ones(len(own), np.int64)))
                if sum(len(keys) for keys, _ in held) > _HELD_PAIRS:
                    held[:] = [_merged(*map(np.concatenate, zip(*held)))]
                    if len(held[0][0]) > _HELD_PAIRS // 2:
                        yield rows()
        if held:
            held[:] = [_merged(*map(np.concatenate, zip(*held)))]
            yield rows()

    return stored(encoded.select("a", "b").mapInArrow(count, "segment int, branch int, pair long, docs long"), "pair-counts")


def _functions(counts: DataFrame) -> DataFrame:
    """The perfect hash of all distinct pairs, one row per segment."""
    schema = pa.schema([("segment", pa.int32()), ("sizes", pa.list_(pa.int64())), ("bits", pa.binary()),
                        ("keys", pa.binary()), ("pairs", pa.int64())])

    def hashed(table: pa.Table) -> pa.Table:
        sizes, bits, keys = build(table.column("pair").to_numpy())
        return pa.Table.from_pylist([{"segment": table.column("segment")[0].as_py(), "sizes": sizes, "bits": bits,
                                      "keys": keys.tobytes(), "pairs": len(keys)}], schema=schema)

    return stored(counts.select("segment", "pair").distinct().groupBy("segment").applyInArrow(
        hashed, "segment int, sizes array<long>, bits binary, keys binary, pairs long"), "pair-functions")


def _blocks(functions: DataFrame, at_once: int) -> list[F.Column]:
    """Ranges of segments with at most ``at_once`` pairs, or one segment."""
    ranges, held = [], 0
    for segment, pairs in sorted(functions.select("segment", "pairs").collect()):  # one row per segment
        if not ranges or held + pairs > at_once:
            ranges.append([segment, segment])
            held = 0
        ranges[-1][1], held = segment, held + pairs
    return [F.col("segment").between(*ends) for ends in ranges]


def _vectors(counts: DataFrame, functions: DataFrame, block: F.Column) -> DataFrame:
    """The counts of a block's pairs as one dense vector per segment, in the order of the pairs' places."""
    index = counts.sparkSession.sparkContext.broadcast(PairIndex(functions.where(block).collect()))

    def packed(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for segment, vector in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([vector.tobytes()])],
                                             names=["segment", "docs"])

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            segments, pairs, docs = (column.to_numpy() for column in batch.columns)
            places = index.value.places(pairs)
            for segment in np.unique(segments).tolist():
                first, size = index.value.extent(segment)
                mine = segments == segment
                np.add.at(sums.setdefault(segment, np.zeros(size, np.int64)), places[mine] - first, docs[mine])
        yield from packed(sums)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, docs in zip(*batch.columns):
                vector = np.frombuffer(docs.as_py(), np.int64)
                sums[segment.as_py()] = sums.get(segment.as_py(), 0) + vector
        yield from packed(sums)

    schema = "segment int, docs binary"
    branches = counts.where(block).repartition("segment", "branch").select("segment", "pair", "docs").mapInArrow(leaves, schema)
    return branches.repartition("segment").mapInArrow(joined, schema)


def count_table(encoded: DataFrame, both: Tokenizers, at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """All pairs with their numbers of texts, one row per segment: the perfect hash, ``keys`` and ``docs`` by place."""
    counts = pair_counts(encoded, both)
    functions = _functions(counts)
    vectors = [_vectors(counts, functions, block) for block in _blocks(functions, at_once)]
    if not vectors:
        return functions.withColumn("docs", F.col("keys"))
    return stored(functions.join(functools.reduce(DataFrame.unionByName, vectors), "segment"), "pair-table")


def linked_tokens(table: DataFrame, both: Tokenizers) -> DataFrame:
    """The table as plain rows: ids ``a`` and ``b`` and the number of texts ``docs`` that link them."""
    width = _sides(both)[1].count

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, docs in zip(*batch.columns):
                keys, docs = (np.frombuffer(x.as_py(), np.int64) for x in (keys, docs))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys // width, keys % width, docs)],
                                                 names=["a", "b", "docs"])

    return table.select("keys", "docs").mapInArrow(rows, "a long, b long, docs long")


def link_counts(encoded: DataFrame, table: DataFrame, both: Tokenizers, at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Second pass, per ``row``: ``count_sum`` of its links' counts, and ``n_best``, its links with the highest count of their first token."""
    context = encoded.sparkSession.sparkContext
    best = np.zeros(_sides(both)[0].count, np.int64)
    for token, docs in linked_tokens(table, both).groupBy("a").agg(F.max("docs")).collect():  # a row per token at most
        best[token] = docs
    sent, highest = context.broadcast(both), context.broadcast(best)

    def looked_up(block: F.Column) -> DataFrame:
        rows = table.where(block).collect()
        index = context.broadcast((PairIndex(rows), np.frombuffer(
            b"".join(row.docs for row in sorted(rows, key=lambda row: row.segment)), np.int64)))

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sides, (places, docs) = _sides(sent.value), index.value
            for batch in batches:
                for lo, hi, found in _batches(batch, sides):
                    pairs, which = np.unique(found.a * sides[1].count + found.b, return_inverse=True)
                    at = places.places(pairs)
                    count = np.where(at >= 0, docs[at], 0)[which]
                    ends = np.searchsorted(found.texts, np.arange(hi - lo + 1))
                    sums = [np.diff(running(x)[ends]) for x in ((count > 0) & (count == highest.value[found.a]), count)]
                    yield pa.RecordBatch.from_arrays([batch.column("row")[lo:hi], *map(pa.array, sums)],
                                                     names=["row", "n_best", "count_sum"])

        return encoded.select("row", "a", "b").mapInArrow(look_up, "row long, n_best long, count_sum long")

    blocks = [looked_up(block) for block in _blocks(table, at_once)]
    if not blocks:
        return encoded.select("row", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    return functools.reduce(DataFrame.unionByName, blocks).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def _written(found: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text, and where each token's text ends: ids joined by commas, ``|`` between sides, ``;`` after a group."""
    ids = np.concatenate([ids for ids, _, _ in found.tokens])
    groups = [running(found.shared)[ends] for _, ends, _ in found.tokens]
    order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
    marks = np.concatenate([np.where(found.shared[ends], ord(mark), ord(","))
                            for (_, ends, _), mark in zip(found.tokens, "|;")])[order]
    ids = ids[order]
    width = len(str(int(ids.max(initial=0))))
    powers = 10 ** np.arange(width - 1, -1, -1)
    digits = np.empty((len(ids), width + 1), np.uint8)
    digits[:, :width] = ids[:, None] // powers % 10 + ord("0")
    digits[:, width] = marks
    used = np.ones((len(ids), width + 1), bool)
    used[:, :width - 1] = ids[:, None] >= powers[:-1]
    return digits[used], np.cumsum(used.sum(axis=1))


def groups(encoded: DataFrame, both: Tokenizers) -> DataFrame:
    """Per ``row`` its numbers of tokens, groups and links, and ``groups`` as text such as ``12,7|9;3|4,5``."""
    sent = encoded.sparkSession.sparkContext.broadcast(both)
    names = ["n_a", "n_b", "n_groups", "n_links"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(sent.value)
        for batch in batches:
            for lo, hi, found in _batches(batch, sides):
                (_, ends, first), (_, _, first_b) = found.tokens
                text, passed = _written(found)
                cuts = np.concatenate([[0], passed])[first + first_b].tolist()
                bytes_before = np.concatenate([[0], ends])[first]
                counts = [np.diff(first), np.diff(first_b), np.diff(running(found.shared)[bytes_before + 1]),
                          np.diff(np.searchsorted(found.texts, np.arange(hi - lo + 1)))]
                text = text.tobytes().decode("ascii")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row")[lo:hi], batch.column("key")[lo:hi], *[pa.array(x, pa.int64()) for x in counts],
                     pa.array([text[a:max(a, b - 1)] for a, b in zip(cuts, cuts[1:])], pa.string())],
                    names=["row", "key", *names, "groups"])

    key = encoded.schema["key"].dataType.simpleString()
    return encoded.mapInArrow(write, f"row long, key {key}, {', '.join(name + ' long' for name in names)}, groups string")
