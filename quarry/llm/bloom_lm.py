"""A bigram language model whose pair counts live in Bloom filters, one for each segment of all pairs.

A count is stored by its order of magnitude: a pair of level 3 is in the
filter as (pair, 1), (pair, 2) and (pair, 3).  Asking for one level after the
other until one is missing gives the level back.

The model grows with the corpus, so it is neither collected nor sent to all
workers.  Instead the texts are taken in packs, and each pack asks every
segment once for the distinct words and pairs that fall into it.  The same
questions carry the pack's own counts, from which the segment is learned.
More texts make more packs and more segments, but none of them larger.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import wordarrays as wa
from quarry.llm.components import stored

#: Bytes of text in a pack, on average; a single text is never cut.
PACK_BYTES = 4 << 20
#: Packs of text for each segment of the model.
PACKS_PER_SEGMENT = 6
BITS_PER_ENTRY = 16
PROBES = 6
#: The least counts of the levels: 1, 2, 3, 4, 6, 8, 12, 16 and so on.
LEAST = np.array([1] + [n << k for k in range(40) for n in (2, 3)], np.int64)

_U = np.uint64
_END = wa.mix(np.array([1], np.uint64))[0]
_START = wa.mix(np.array([2], np.uint64))[0]


class _Pack:
    """The tokens of some texts, as places in their sorted distinct words and pairs.

    A token is a word or the end of a text.  The distinct keys do not depend on
    the order of the texts, so a pack can be read twice in different orders.
    """

    def __init__(self, column: pa.ChunkedArray):
        [texts] = wa.chunks(pa.concat_arrays(column.chunks), lower=True, size=1 << 62)
        found = wa.words(texts)
        tokens = np.insert(found.hashes, found.first[1:], _END)
        self.first = (found.first + np.arange(len(found.first)))[:-1]
        self.sizes = np.diff(found.first) + 1
        before = np.roll(tokens, 1)
        before[self.first] = _START
        self.words, self.word_at = np.unique(tokens, return_inverse=True)
        self.pairs, self.pair_at = np.unique(wa.mix(before * _U(0xD6E8FEB86659FD93) + tokens), return_inverse=True)


def _edges(keys: np.ndarray, segments: int) -> np.ndarray:
    """Where each segment starts in sorted keys; segments share out the range of keys evenly."""
    return np.searchsorted((keys >> _U(32)) * _U(segments) >> _U(32), np.arange(segments + 1))


class _Filter:
    """Levels of 32-bit keys."""

    def __init__(self, keys: np.ndarray, levels: np.ndarray):
        self.size = int(levels.sum()) * BITS_PER_ENTRY + 64
        bits = np.zeros(self.size, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for place in self._places(keys[levels >= level], level):
                bits[place] = True
        self.bits = np.packbits(bits)

    def _places(self, keys: np.ndarray, level: int):
        h = wa.mix(keys + _U(level * 0x9E3779B97F4A7C15 % 2**64))
        step = (h >> _U(32)) | _U(1)
        for k in range(PROBES):
            yield (((h & _U(0xFFFFFFFF)) + _U(k) * step) % _U(self.size)).astype(np.int64)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The stored level of each key, 0 for those that are not held."""
        out, left, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 0
        while len(left):
            level += 1
            held = np.ones(len(left), bool)
            for place in self._places(keys[left], level):
                held &= self.bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 == 1
            left = left[held]
            out[left] = level
        return out


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _split(values: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    return [part.tobytes() for part in np.split(values, np.cumsum(sizes)[:-1])]


def _questions(packs: DataFrame, segments: int) -> DataFrame:
    """Per pack and segment: its distinct words and pairs there, with their counts in texts to learn from."""
    def ask(table: pa.Table) -> pa.Table:
        pack = _Pack(table.column("text"))
        learned = np.repeat(~table.column("held_out").to_numpy(), pack.sizes)
        found = {"segment": pa.array(np.arange(segments, dtype=np.int32)),
                 "pack": pa.array(np.full(segments, table.column("pack")[0].as_py()))}
        for name, keys, at, kind in (("words", pack.words, pack.word_at, np.uint64), ("pairs", pack.pairs, pack.pair_at, np.uint32)):
            sizes = np.diff(_edges(keys, segments))
            # Pairs of a segment differ in their low bits about as well as a filter tells them apart.
            found[name] = pa.array(_split(keys.astype(kind), sizes), pa.binary())
            found[f"n_{name}"] = pa.array(_split(np.bincount(at[learned], minlength=len(keys)).astype(np.uint32), sizes), pa.binary())
        table = pa.table(found)
        return table.filter(pa.array([bool(w or p) for w, p in zip(found["words"].to_pylist(), found["pairs"].to_pylist())]))

    return packs.groupBy("pack").applyInArrow(
        ask, "segment int, pack long, words binary, n_words binary, pairs binary, n_pairs binary")


def _answers(questions: DataFrame) -> DataFrame:
    """Per question: exact counts of its words and levels of its pairs over the whole corpus.

    One answer of each segment also has the sum of its words' counts and the
    number of words seen, ``total`` and ``distinct``; the others have 0.
    """
    def answer(table: pa.Table) -> pa.Table:
        sums, places = {}, {}
        for name, kind in (("words", np.uint64), ("pairs", np.uint32)):
            keys, places[name] = np.unique(_joined(table.column(name), kind), return_inverse=True)
            n = np.bincount(places[name], _joined(table.column(f"n_{name}"), np.uint32), len(keys)).astype(np.int64)
            sums[name] = keys.astype(np.uint64), n
        pairs, n = sums["pairs"]
        seen = n > 0
        levels = _Filter(pairs[seen], np.searchsorted(LEAST, n[seen], side="right")).levels(pairs)
        sizes = {name: np.array([len(x) // width for x in table.column(name).to_pylist()]) for name, width in (("words", 8), ("pairs", 4))}
        once = np.arange(len(table)) == 0
        n = sums["words"][1]
        return pa.table({
            "pack": table.column("pack"), "segment": table.column("segment"),
            "counts": pa.array(_split(n[places["words"]], sizes["words"]), pa.binary()),
            "levels": pa.array(_split(levels[places["pairs"]], sizes["pairs"]), pa.binary()),
            "total": np.where(once, n.sum(), 0), "distinct": np.where(once, (n > 0).sum(), 0)})

    return questions.groupBy("segment").applyInArrow(
        answer, "pack long, segment int, counts binary, levels binary, total long, distinct long")


def score_texts(docs: DataFrame, held_out: str = "held_out", weight: float = 4.0) -> DataFrame:
    """Score every text with a model of the texts that are not held out.

    ``docs`` has ``doc_id``, ``text`` and the boolean ``held_out`` (null counts
    as false); further columns are ignored.  Tokens are words in lower case
    (A-Z only) and one end per text, which is all that a null or empty text
    has.  ``base_score`` is the log10 probability under exact word counts with
    add-one smoothing, ``score`` that under the bigram model, which trusts
    ``weight`` observations to the single words.  A pair counts as the least
    count of its level, so the chances of all words after one context add up
    to 1 at most, apart from pairs that the filter takes for others.

    Packs are made by the hash of a row, so equal texts are spread over them,
    but rows that repeat both ``doc_id`` and ``text`` share one.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    count = size // PACK_BYTES + 1
    packs = docs.withColumn("pack", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)))
    answers = stored(_answers(_questions(packs, count // PACKS_PER_SEGMENT + 1)), "answers")
    total, distinct = answers.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    room = total + distinct + 1

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        pack, answers = _Pack(table.column("text")), answers.sort_by("segment")
        counts = _joined(answers.column("counts"), np.int64)
        pair = np.append(0, LEAST)[_joined(answers.column("levels"), np.uint8)][pack.pair_at]
        alone = counts[pack.word_at]
        context = np.roll(alone, 1)
        context[pack.first] = counts[np.searchsorted(pack.words, _END)]  # as many texts begin as end
        single = (alone + 1) / room
        chance = (np.minimum(pair, context) + weight * single) / (context + weight)
        per_text = lambda x: np.add.reduceat(x, pack.first)
        return pa.table({
            "doc_id": table.column("doc_id"), "held_out": table.column("held_out"), "n_tokens": pack.sizes,
            "n_known": per_text((alone > 0).astype(np.int64)), "train_tokens": np.full(len(table), total),
            "base_score": per_text(np.log10(single)), "score": per_text(np.log10(chance))})

    return packs.groupBy("pack").cogroup(answers.groupBy("pack")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
