"""Text quality from a linear-chain conditional random field over lines.

Every line is good or bad; which one it is depends on what the line and its
two neighbours look like and on the label of the line before.  A text's score
is the chance that its lines are good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import wordarrays as wa


def _bytes(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_UPPER, _LOWER = _bytes(bytes(range(65, 91))), _bytes(bytes(range(97, 123)))
_MARKS = [_bytes(b"#*$%&|<>=_~^@+/\\{}[]"), _bytes(b"!?"), _bytes(b".,;:"), _bytes(b"0123456789")]


class Lines(NamedTuple):
    """Lines in text order: features, sizes, and each text's first line."""

    features: np.ndarray
    sizes: np.ndarray
    first: np.ndarray


class Model(NamedTuple):
    """Weights of the features for a good line, and of each pair of neighbouring labels."""

    weights: np.ndarray
    pairs: np.ndarray


def lines_of(texts: wa.Texts) -> Lines:
    """Describe every line by shares of its characters and words; an empty text is one empty line."""
    breaks = np.flatnonzero(texts.data == ord("\n"))
    count = len(texts.offsets) - 1
    owner = np.concatenate([np.arange(count), np.searchsorted(texts.offsets, breaks, side="right") - 1])
    starts = np.concatenate([texts.offsets[:-1], breaks + 1])
    order = np.lexsort((starts, owner))
    owner, starts = owner[order], starts[order]
    ends = texts.offsets[owner + 1]
    ends[:-1] = np.where(owner[1:] == owner[:-1], starts[1:] - 1, ends[:-1])
    first = np.searchsorted(owner, np.arange(count + 1))

    words = wa.words(texts)
    a, b = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    within = lambda marked, lo, hi: (lambda seen: seen[hi] - seen[lo])(wa.running(marked))
    size, n_words = ends - starts, b - a
    same = np.zeros(len(words.hashes), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    upper, lower = (within(m[texts.data], starts, ends) for m in (_UPPER, _LOWER))
    share = lambda part, whole: part / np.maximum(whole, 1)
    own = np.column_stack([
        np.log1p(size) / 5, share(size, n_words) / 20, share(upper, upper + lower), share(within(same, a, b), n_words),
        *(np.minimum(share(within(m[texts.data], starts, ends), n_words), 3) for m in _MARKS)])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return Lines(np.column_stack([np.ones(len(own)), own, before, after]), size + 1, first)


def _label_chances(lines: Lines, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts side by side: each line's label chances, and summed chances of label pairs."""
    lengths = np.diff(lines.first)
    order = np.argsort(-lengths, kind="stable")
    start, lengths = lines.first[:-1][order], lengths[order]
    good = np.clip(lines.features @ model.weights, -30, 30)
    local = np.column_stack([np.ones(len(good)), np.exp(good)])
    step = np.exp(model.pairs)
    active = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), side="right")

    ahead, behind = np.empty_like(local), np.ones_like(local)
    for t, n in enumerate(active):
        at = start[:n] + t
        now = local[at] if t == 0 else (ahead[at - 1] @ step) * local[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = start[:active[t]] + t
        later = behind[at] * local[at]
        joint = ahead[at - 1][:, :, None] * step * later[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        earlier = later @ step.T
        behind[at - 1] = earlier / earlier.sum(axis=1, keepdims=True)
    chances = ahead * behind
    return chances / chances.sum(axis=1, keepdims=True), pairs


def text_scores(lines: Lines, model: Model) -> np.ndarray:
    """Per text, the mean chance of a good line, weighted by length."""
    good = _label_chances(lines, model)[0][:, 1] * lines.sizes
    return np.clip(np.add.reduceat(good, lines.first[:-1]) / np.add.reduceat(lines.sizes, lines.first[:-1]), 0, 1)


def fit(texts: list[str], labels: list[int], rounds: int = 150, penalty: float = 1e-4) -> Model:
    """Fit on texts whose lines all carry the text's label, by gradient ascent with adaptive steps."""
    column = pa.array(texts, pa.string())
    parts = [lines_of(part) for part in wa.chunks(column)]
    ends = np.cumsum([0, *(len(p.sizes) for p in parts)])
    lines = Lines(np.concatenate([p.features for p in parts]), np.concatenate([p.sizes for p in parts]),
                  np.concatenate([[0], *(p.first[1:] + e for p, e in zip(parts, ends))]))
    counts = np.diff(lines.first)
    truth = np.repeat(np.array(labels, float), counts)
    told = np.zeros((2, 2))
    for label in (0, 1):
        told[label, label] = (counts[np.array(labels) == label] - 1).sum()
    state = np.zeros(lines.features.shape[1] + 4)
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    for t in range(1, rounds + 1):
        model = Model(state[:-4], state[-4:].reshape(2, 2))
        chances, pairs = _label_chances(lines, model)
        slope = np.concatenate([lines.features.T @ (truth - chances[:, 1]), (told - pairs).ravel()]) / len(truth)
        slope -= penalty * state
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        state = state + 0.2 * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)
    return Model(state[:-4], np.clip(state[-4:], -6, 6).reshape(2, 2))


def learn(docs: DataFrame, labels: DataFrame, sample: int = 1500) -> Model:
    """Fit on up to ``sample`` texts of each label, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality``; rows with a null in either are
    passed over.  With texts of one label only, every score is near that label.
    """
    some = Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
              .join(docs.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "quality").distinct()
              .withColumn("n", F.row_number().over(some)).where(F.col("n") <= sample).drop("n"))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()
    return fit([r.text or "" for r in rows], [r.quality for r in rows]) if rows else fit([""], [1], 1)


def score(docs: DataFrame, model: Model, text: str = "text", out: str = "score") -> DataFrame:
    """Add the quality of each whole text, from 0 to 1; null counts as empty.  A column named ``out`` is replaced."""
    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array(np.concatenate([np.empty(0), *(text_scores(lines_of(part), model)
                                                          for part in wa.chunks(column))]), pa.float64())

    return docs.withColumn(out, scores(F.col(text)))
