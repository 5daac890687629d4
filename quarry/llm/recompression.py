"""Remove long passages that occurred before, found by recompression.

Each text is shortened in rounds: first runs of one symbol become one symbol,
then neighbouring symbols of opposite colour become one.  A symbol's name and
colour are computed from the words it stands for, so the same words get the
same symbol in every text, in every task, without a lookup.  Only symbols close
to the edge of a passage depend on what surrounds it.

Every passage is therefore filed under its largest inner symbol, and equal
passages under the same one.  Spark brings the symbols of the corpus together;
where texts share one, the passages filed there are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import wordarrays as wa

#: Rounds after which an inner symbol of a 20-word passage still lies well within it.
ROUNDS = 3

_U = np.uint64
_FAR = 1 << 60


class Symbols(NamedTuple):
    """Symbols of consecutive texts: name, text, number of words, and the words that decide about it."""

    names: np.ndarray
    text: np.ndarray
    size: np.ndarray
    lo: np.ndarray
    hi: np.ndarray


def _neighbour(values: np.ndarray, text: np.ndarray, step: int, outside: int) -> np.ndarray:
    """Each symbol's value of the next (1) or previous (-1) symbol of its text, or ``outside``."""
    out = np.full(len(values), outside, values.dtype)
    if step > 0:
        out[:-1] = np.where(text[1:] == text[:-1], values[1:], outside)
    else:
        out[1:] = np.where(text[1:] == text[:-1], values[:-1], outside)
    return out


def _shorten(s: Symbols, bit: int) -> Symbols:
    """One round: merge runs, then pairs of a symbol of colour 0 and one of colour 1."""
    heads = np.ones(len(s.names), bool)
    heads[1:] = (s.names[1:] != s.names[:-1]) | (s.text[1:] != s.text[:-1])
    heads = np.flatnonzero(heads)
    tails = np.append(heads[1:], len(s.names)) - 1
    times = (tails - heads + 1).astype(np.uint64)
    names = np.where(times > 1, wa.mix(s.names[heads] * _U(0xC2B2AE3D27D4EB4F) + times), s.names[heads])
    text, size = s.text[heads], np.add.reduceat(s.size, heads)
    # That a run ends is known only from the symbols next to it.
    lo = _neighbour(s.lo, s.text, -1, -_FAR)[heads]
    hi = _neighbour(s.hi, s.text, 1, _FAR)[tails]

    colour = (names >> _U(bit)) & _U(1) == 1
    opens = np.zeros(len(names), bool)
    opens[:-1] = ~colour[:-1] & colour[1:] & (text[1:] == text[:-1])
    keep = np.ones(len(names), bool)
    keep[1:] = ~opens[:-1]
    other = np.roll(names, -1)
    merged = np.where(opens, wa.mix(names * _U(0x9FB21C651E98DF25) + other), names)
    # A symbol stays alone because of its neighbour, to the right for colour 0, else to the left.
    hi = np.where(opens | ~colour, _neighbour(hi, text, 1, _FAR), hi)
    lo = np.where(colour, _neighbour(lo, text, -1, -_FAR), lo)
    size = size + np.where(opens, np.roll(size, -1), 0)
    return Symbols(merged[keep], text[keep], size[keep], lo[keep], hi[keep])


def largest_symbols(words: wa.Words, size: int, rounds: int = ROUNDS) -> np.ndarray:
    """For the passage of ``size`` words from each word on, its largest inner symbol; 0 if it has none.

    Of equally large symbols the one with the greatest name counts.
    """
    at = np.arange(len(words.hashes))
    largest = np.zeros(len(at), np.uint64)
    found = Symbols(words.hashes, words.text, np.ones(len(at), np.int64), at, at + 1)
    for k in range(rounds if len(at) else 0):
        found = _shorten(found, 40 + k)
        inner = (found.size > 1) & (found.hi - found.lo <= size)
        names = found.size[inner].astype(np.uint64) << _U(56) | found.names[inner] >> _U(8)
        # The passages around a symbol start between these two words.
        first, last = np.maximum(found.hi[inner] - size, 0), found.lo[inner]
        ends = np.cumsum(last - first + 1)
        starts = np.arange(ends[-1] if len(ends) else 0) + np.repeat(last + 1 - ends, last - first + 1)
        np.maximum.at(largest, starts, np.repeat(names, last - first + 1))
    return largest


def _first_in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    out = np.zeros(len(hashes), bool)
    out[np.unique(hashes ^ wa.mix(text.astype(np.uint64)), return_index=True)[1]] = True
    return out


def _later(keys: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each row's key also stands at an earlier place, and whether it stands at more places than one.

    Rows stay in the order of the texts, in which neighbours have much in common and shuffle files stay small.
    """
    order = np.lexsort((place, keys))
    heads = np.ones(len(keys), bool)
    heads[1:] = keys[order[1:]] != keys[order[:-1]]
    group = np.cumsum(heads) - 1
    later, several = np.empty((2, len(keys)), bool)
    later[order] = found = place[order] > place[order[heads]][group]
    several[order] = (np.bincount(group, found) > 0)[group] if len(group) else found
    return later, several


def _file(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Stretches of passages that follow each other under one symbol.

    ``shared`` says that another text of the batch has the symbol too.  One text
    per batch meets the other batches under it; the rest are spread by place.
    """
    for batch in batches:
        places, parts = batch.column(0).to_numpy(), []
        for texts in wa.chunks(batch.column(1)):
            words = wa.words(texts)
            hashes, at = wa.window_hashes(words, size)
            symbol = largest_symbols(words, size)[at]
            symbol = np.where(symbol > 0, symbol, hashes)
            heads = np.ones(len(at), bool)
            heads[1:] = (symbol[1:] != symbol[:-1]) | (at[1:] != at[:-1] + 1)
            heads = np.flatnonzero(heads)
            text = words.text[at[heads]]
            parts.append((symbol[heads], places[texts.lo:][text], at[heads] - words.first[text],
                          np.diff(np.append(heads, len(at)))))
        if not parts:
            continue
        symbol, place, start, count = (np.concatenate(x) for x in zip(*parts))
        later, shared = _later(symbol, place)
        yield pa.record_batch({"symbol": np.where(later, place, symbol.view(np.int64)), "place": place, "shared": shared,
                               "start": start.astype(np.int32), "count": count.astype(np.int32)})


def _covered(words: wa.Words, starts: pa.Array, counts: np.ndarray | int) -> np.ndarray:
    """Mark ``counts`` words from each listed word of each text on; what lies beyond the text's end is left out."""
    listed = starts.value_lengths().fill_null(0).to_numpy()
    begin, end = np.repeat(words.first[:-1], listed), np.repeat(words.first[1:], listed)
    begin = np.minimum(begin + starts.flatten().to_numpy(), end)
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, np.minimum(begin + counts, end), -1)
    return np.cumsum(change)[:-1] > 0


def _compare(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Passages under shared symbols by the hash of their words; ``known`` if the batch has them at an earlier place."""
    for batch in batches:
        places, starts, counts = (batch.column(name) for name in ("place", "starts", "counts"))
        parts = []
        for texts in wa.chunks(batch.column("text")):
            words, n = wa.words(texts), texts.hi - texts.lo
            hashes, at = wa.window_hashes(words, size)
            filed = _covered(words, starts.slice(texts.lo, n), counts.slice(texts.lo, n).flatten().to_numpy())[at]
            hashes, at = hashes[filed], at[filed]
            text = words.text[at]
            first = _first_in_text(hashes, text)
            parts.append((hashes[first], places.to_numpy()[texts.lo:][text[first]], (at - words.first[text])[first]))
        if not parts:
            continue
        hashes, place, start = (np.concatenate(x) for x in zip(*parts))
        later, _ = _later(hashes, place)
        yield pa.record_batch({"hash": np.where(later, place, hashes.view(np.int64)), "place": place,
                               "known": later, "start": start.astype(np.int32)})


def remove_repeats(docs: DataFrame, size: int = 20, out: str = "kept_text") -> DataFrame:
    """Drop every word inside a run of ``size`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the
    same one.  Runs are judged on the texts as given.  Words are separated by
    white space; the kept ones are joined by single blanks.  Rows that share a
    ``doc_id`` count as one place and are treated alike; a null id is the
    smallest.  A null text has no words.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``out``; further columns
    of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(-2**63)).alias("place"), "text")

    under = Window.partitionBy("symbol")
    filed = (docs.select("place", "text")
             .mapInArrow(lambda b: _file(b, size), "symbol long, place long, shared boolean, start int, count int")
             .withColumn("first", F.min("place").over(under)).withColumn("last", F.max("place").over(under))
             .where(F.col("shared") | (F.col("first") < F.col("last")))
             .groupBy(F.col("place").alias("_place")).agg(F.collect_list(F.struct("start", "count")).alias("filed"))
             .select("_place", F.col("filed.start").alias("starts"), F.col("filed.count").alias("counts")))

    # All columns are passed on, so that both joins read one shuffle of the texts.
    so_far = Window.partitionBy("hash").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    again = (docs.join(filed, F.col("place") == F.col("_place")).drop("_place")
             .mapInArrow(lambda b: _compare(b, size), "hash long, place long, known boolean, start int")
             .withColumn("earliest", F.min("place").over(so_far))
             .where(F.col("known") | (F.col("place") > F.col("earliest")))
             .groupBy(F.col("place").alias("_place")).agg(F.collect_set("start").alias("starts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in wa.chunks(batch.column("text")):
                words = wa.words(texts)
                hashes, at = wa.window_hashes(words, size)
                change = np.zeros(len(words.hashes) + size + 1, np.int64)
                repeated = at[~_first_in_text(hashes, words.text[at])]
                np.add.at(change, repeated, 1)
                np.add.at(change, repeated + size, -1)
                gone = np.cumsum(change)[:len(words.hashes)] > 0
                gone |= _covered(words, batch.column("starts").slice(texts.lo, texts.hi - texts.lo), size)
                raw = texts.data.tobytes()
                kept = [b" ".join(raw[words.starts[i]:words.ends[i]] for i in np.flatnonzero(~gone[a:b]) + a).decode()
                        for a, b in zip(words.first[:-1], words.first[1:])]
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(texts.lo, len(kept)), "n_words": np.diff(words.first),
                    "n_removed": np.diff(wa.running(gone)[words.first]), out: pa.array(kept, pa.string())})

    return (docs.join(again, F.col("place") == F.col("_place"), "left").select("doc_id", "place", "text", "starts")
            .mapInArrow(cut, f"doc_id long, n_words long, n_removed long, `{out}` string"))
