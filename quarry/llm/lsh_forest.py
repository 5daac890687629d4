"""Near-duplicate texts by an LSH forest over MinHash signatures.

Every text has one signature per tree.  Sorting a tree's signatures brings
texts together that agree on a long first part, so each text is compared with
its neighbours in every order.  How much they have to agree on is not fixed:
in a crowded region the neighbours are those with the longest common part.
Texts with more company than their neighbours are also joined by their rarest
shingles, which finds every pair of them that is similar enough.
Links count only after both full sets of shingles have been compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import wordarrays as wa
from quarry.llm.bit_tables import bit_table, marked, segment
from quarry.llm.components import components, stored

TREES, DEPTH = 24, 8
#: Neighbours must share this much of their signature.
LEAST_PREFIX = 4
#: The first trees link most copies by their next neighbours, so that then only pairs
#: of different groups are left to compare, in all trees and over a longer reach.
FIRST_TREES, REACH = 4, 16
MEMBER_BITS = 27
#: Shingles are ranked by how many of these numbers of texts they exceed.
RANKS, RANK_BITS = (1, 8, 64, 512), 25

#: How many of the four pairs of bits in a byte are zero.
_SAME_PAIRS = np.array([sum(not b >> k & 3 for k in (0, 2, 4, 6)) for b in range(256)], np.uint8)

_U = np.uint64
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) * _U(2) + _U(1)


def shingle_sets(texts: wa.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted, and where each text's begin.

    A text with fewer words than ``size`` has its whole sequence as the only one.
    """
    words = wa.words(texts)
    hashes, at = wa.window_hashes(words, size)
    text, counts = words.text[at], np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [wa.mix(np.bitwise_xor.reduce(wa.mix(words.hashes[words.first[i]:words.first[i + 1]]
                                                 + np.arange(1, counts[i] + 1, dtype=np.uint64)), keepdims=True))
             for i in short]
    hashes, text = np.concatenate([hashes, *whole]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text with shingles, one minimum for each of the hash functions."""
    starts = first[:-1][np.diff(first) > 0]
    out = np.empty((len(starts), TREES * DEPTH), ">u4")
    for k, factor in enumerate(_FACTORS if len(starts) else []):
        turned = hashes * factor
        out[:, k] = np.minimum.reduceat((turned >> _U(32)).astype(np.uint32), starts)
    return out


def _sketches(signatures: np.ndarray) -> np.ndarray:
    """Two bits of every minimum, four to a byte: enough to tell hopeless pairs without their signatures."""
    two = signatures.astype(np.uint8) & 3
    return two[:, ::4] | two[:, 1::4] << 2 | two[:, 2::4] << 4 | two[:, 3::4] << 6


def _alike(x: np.ndarray, y: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sketches agree about as often as those of similar sets, at five deviations less."""
    expected = similarity + (1 - similarity) / 4
    least = expected - 5 * (expected * (1 - expected) / (TREES * DEPTH)) ** 0.5
    return _SAME_PAIRS[x ^ y].sum(axis=1) >= least * TREES * DEPTH


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """Per row: number of shingles, two sums that name the set, the signature and a short sketch of it."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in wa.chunks(batch.column(1), lower=True):
                hashes, first = shingle_sets(texts, size)
                total = lambda x: np.diff(np.concatenate([[_U(0)], np.cumsum(x, dtype=np.uint64)])[first]).view(np.int64)
                signatures = _signatures(hashes, first)
                signed, sketched = iter(signatures), iter(_sketches(signatures))
                n = np.diff(first)
                yield pa.record_batch({
                    "doc": batch.column(0).slice(texts.lo, len(n)), "n": n, "s1": total(hashes), "s2": total(wa.mix(hashes)),
                    "signature": pa.array([next(signed).tobytes() if k else None for k in n], pa.binary()),
                    "sketch": pa.array([next(sketched).tobytes() if k else None for k in n], pa.binary())})

    return docs.select("doc", "text").mapInArrow(
        profile, "doc long, n long, s1 long, s2 long, signature binary, sketch binary")


def _neighbours(texts: DataFrame, trees: int, reach: int, similarity: float, crowds: bool = False) -> DataFrame:
    """Pairs ``a`` < ``b`` of different groups that are at most ``reach`` places apart in the order of a tree.

    Sizes and sketches travel with the keys, so pairs that cannot be similar
    enough are dropped on the spot.  With ``crowds``, a text that shares the
    first part of a signature with texts out of reach, or may share it with
    texts in another partition, is also paired with itself; within such a crowd
    only next neighbours are paired.
    """
    percent = round(100 * similarity)
    width = 4 * DEPTH
    keys = texts.select("doc", "component", "n", "sketch", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(trees - 1)),
        lambda t: F.substr(F.col("signature"), t * width + 1, F.lit(width)))).alias("tree", "key")).select(
        "doc", "component", "tree", "n", "key", "sketch")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, opening = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            key, sketch = (np.frombuffer(b"".join(x[:size] for x in batch.column(c).to_pylist()), np.uint8).reshape(
                batch.num_rows, -1) for c, size in ((4, 4 * LEAST_PREFIX), (5, None)))
            rows = [*(batch.column(k).to_numpy() for k in range(4)), key, sketch]
            new = 0 if before is None else len(before[0])
            doc, group, tree, n, key, sketch = rows = rows if before is None else [np.concatenate(x) for x in zip(before, rows)]
            run = np.cumsum(np.append(False, (tree[1:] != tree[:-1]) | (key[1:] != key[:-1]).any(axis=1)))
            crowded = (np.bincount(run)[run] > reach + 1) | (opening & (run == 0))
            for k in range(1, reach + 1):
                right = np.arange(max(new, k), len(doc))
                left = right - k
                near = (run[left] == run[right]) & (group[left] != group[right]) & (
                    100 * np.minimum(n[left], n[right]) >= percent * np.maximum(n[left], n[right]))
                if crowds and k > 1:
                    near &= ~crowded[right]
                left, right = left[near], right[near]
                near = _alike(sketch[left], sketch[right], similarity)
                left, right = doc[left[near]], doc[right[near]]
                yield pa.record_batch({"a": np.minimum(left, right), "b": np.maximum(left, right)})
            if crowds:
                yield pa.record_batch({"a": doc[crowded], "b": doc[crowded]})
            opening &= len(doc) <= reach + 1
            before = [x[-reach - 1:] for x in rows]
        if crowds and before is not None and len(before[0]):
            doc, _, tree, _, key, _ = before
            crowd = doc[(tree == tree[-1]) & (key == key[-1]).all(axis=1)]
            yield pa.record_batch({"a": crowd, "b": crowd})

    ordered = keys.repartitionByRange("tree", "key", "doc").sortWithinPartitions("tree", "key", "doc")
    return ordered.mapInArrow(pairs, "a long, b long").distinct()


@contextmanager
def _members(pairs: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A filter that keeps the rows of documents in any of the pairs, and few others, before they are shuffled.

    What it filters has to be stored within the context, which frees the workers' copies of the table.
    """
    slot = F.shiftrightunsigned(F.xxhash64("doc"), 64 - MEMBER_BITS).cast("int")
    docs = pairs.select(F.col("a").alias("doc")).union(pairs.select("b"))
    table = pairs.sparkSession.sparkContext.broadcast(
        bit_table(docs.select(slot.alias("slot")).distinct().repartition(segment("slot")), MEMBER_BITS))

    @F.arrow_udf("boolean")
    def listed(slots: pa.Array) -> pa.Array:
        return pa.array(marked(table.value, slots.to_numpy()))

    yield lambda df: df.where(listed(slot))
    table.destroy()


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    percent = round(100 * similarity)
    side = lambda name: sets.select(F.col("doc").alias(name), F.col("set").alias(f"s{name}"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sa", "sb").mapInArrow(compare, "a long, b long")


def _crowd_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """All pairs of different groups that can be similar enough, from rows of ``doc``, ``component`` and ``set``.

    Similar sets share one of their first shingles in any common order.  With the
    rarest first, how far back the first shared one stands bounds what two sets
    have in common, so sets are matched by size and place before they are paired.
    """
    percent = round(100 * similarity)
    slots = lambda hashes: (hashes >> _U(64 - RANK_BITS)).astype(np.int32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique(slots(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)), return_counts=True)
            yield pa.record_batch({"slot": found, "n": n})

    counts = stored(sets.select("set").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
                    .where(F.col("n") > RANKS[0]), "ranks")
    tables = sets.sparkSession.sparkContext.broadcast([
        bit_table(counts.where(F.col("n") > n).repartition(segment("slot")), RANK_BITS) for n in RANKS])

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, component, hashes in zip(*(batch.column(k).to_pylist() for k in range(3))):
                hashes = np.frombuffer(hashes, np.uint64)
                rank = sum(marked(table, slots(hashes)).astype(np.int8) for table in tables.value)
                order = np.argsort(rank, kind="stable")[:len(hashes) + 1 + -percent * len(hashes) // 100]
                place = np.flatnonzero(rank[order])  # the others are in no second set
                same = lambda x: np.full(len(place), x, np.int64)
                yield pa.record_batch({"shingle": hashes[order[place]].view(np.int64), "n": same(len(hashes)), "place": place,
                                       "doc": same(doc), "component": same(component)})

    kind = ["shingle", "n", "place"]
    entries = stored(sets.select("doc", "component", "set").mapInArrow(
        first_shingles, "shingle long, n long, place long, doc long, component long"), "shingles")
    tables.destroy()
    kinds = stored(entries.groupBy(*kind).agg(F.min("component").alias("lo"), F.max("component").alias("hi")), "kinds")
    x, y = (kinds.select("shingle", *(F.col(c).alias(c + side) for c in ("n", "place", "lo", "hi"))) for side in "xy")
    matched = x.join(y, "shingle").where(
        "(nx < ny or nx = ny and placex <= placey) and least(lox, loy) < greatest(hix, hiy)"
        f" and {100 + percent} * least(nx - placex, ny - placey) >= {percent} * (nx + ny)")
    a, b = (entries.select("shingle", F.col("n").alias("n" + side), F.col("place").alias("place" + side),
                           F.col("doc").alias("doc" + side), F.col("component").alias("of" + side)) for side in "xy")
    return (matched.select("shingle", "nx", "placex", "ny", "placey").join(a, ["shingle", "nx", "placex"])
            .join(b, ["shingle", "ny", "placey"]).where("ofx <> ofy")
            .select(F.least("docx", "docy").alias("a"), F.greatest("docx", "docy").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of texts that are linked by the similarity of their sets of shingles.

    Words are runs of non-blank characters, A-Z in lower case.  Texts are linked
    from ``similarity`` (in whole percent) on; a null text or one without words
    is linked with nothing.  Rows that share a ``doc_id`` are one document and
    get the same answer if their texts are equal; a null id counts as the
    smallest.  Further columns of ``docs`` are ignored.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    linked id) and ``kept``, true for the document of that id.
    """
    least = -2**63
    docs = docs.select(F.coalesce("doc_id", F.lit(least)).alias("doc"), "text")
    profiles = stored(_profiles(docs, shingle_words), "profiles")
    # Equal sets are linked without a comparison; one text stands for each.
    texts = stored(profiles.where("n > 0").groupBy("s1", "s2", "n").agg(
        F.min_by("signature", "doc").alias("signature"), F.min_by("sketch", "doc").alias("sketch"),
        F.min("doc").alias("doc")), "texts")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wa.chunks(batch.column(1), lower=True):
                hashes, first = shingle_sets(part, shingle_words)
                yield pa.record_batch({"doc": batch.column(0).slice(part.lo, part.hi - part.lo), "set": pa.array(
                    [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())})

    def sets_in(pairs: DataFrame) -> DataFrame:
        with _members(pairs) as members:
            return stored(members(docs).mapInArrow(sets_of, "doc long, set binary").dropDuplicates(["doc"]), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return stored(_confirmed(pairs, sets_in(pairs), similarity), "links")

    def grouped(groups: DataFrame) -> DataFrame:
        return texts.join(groups, F.col("doc") == F.col("node"), "left").select(
            "doc", "n", "signature", "sketch", F.coalesce("component", "doc").alias("component"))

    links = confirmed(stored(_neighbours(texts.withColumn("component", F.col("doc")), FIRST_TREES, 1, similarity), "neighbours"))
    near = stored(_neighbours(grouped(components(links)), TREES, REACH, similarity, crowds=True), "neighbours")
    links = links.unionByName(confirmed(near.where("a <> b")))
    groups = components(links)
    crowd = near.where("a = b")
    if not crowd.isEmpty():
        members = grouped(groups).join(crowd.select(F.col("a").alias("doc")), "doc").select("doc", "component")
        sets = stored(members.join(sets_in(crowd), "doc"), "crowd")
        groups = components(links.unionByName(_confirmed(_crowd_pairs(sets, similarity), sets, similarity)))

    named = (texts.join(groups, F.col("doc") == F.col("node"), "left")
             .select("s1", "s2", "n", F.coalesce("component", "doc").alias("component")))
    answer = profiles.join(named, ["s1", "s2", "n"], "left").withColumn("component", F.coalesce("component", "doc"))
    visible = lambda c: F.when(F.col(c) != least, F.col(c))
    return answer.select(visible("doc").alias("doc_id"), F.col("n").alias("n_shingles"),
                         visible("component").alias("component_id"), (F.col("doc") == F.col("component")).alias("kept"))
