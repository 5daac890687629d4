"""Quality rules judged per document and per host.

A single document gives little evidence about a rule such as "half of the text
repeats itself".  The failures are therefore also summed per host, each host's
rate is drawn towards the rate of all hosts by a beta prior that is fitted to
the hosts themselves, and a host that mostly fails loses all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm import wordarrays as wa
from quarry.llm.columns import unused

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which entries have a key that occurs at least twice."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _measure(texts: wa.Texts) -> list[np.ndarray]:
    found = wa.words(texts)
    inside = wa.word_bytes(texts)
    n_texts = texts.hi - texts.lo

    cuts = np.union1d(np.flatnonzero(texts.data == ord("\n")) + 1, texts.offsets)
    starts, ends = cuts[:-1], cuts[1:].copy()
    ends[texts.data[ends - 1] == ord("\n")] -= 1
    seen = wa.running(inside)
    full = seen[ends] > seen[starts]
    starts, ends = starts[full], ends[full]
    owner = np.searchsorted(texts.offsets, starts, side="right") - 1
    keys = wa.span_hashes(texts.data, starts, ends) ^ wa.mix(owner.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    copies = np.bincount(owner, minlength=n_texts) - np.bincount(owner[first], minlength=n_texts)

    windows, at = wa.window_hashes(found, 3)
    again = at[_repeats(windows ^ wa.mix(found.text[at].astype(np.uint64)))]
    covered = np.zeros(len(found.hashes), bool)
    for k in range(3):
        covered[again + k] = True
    return [np.diff(found.first), texts.total(inside & (texts.data & 0xC0 != 0x80)),
            texts.total(_SYMBOL[texts.data]), copies, np.diff(wa.running(covered)[found.first])]


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def _measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in batches:
        parts = [_measure(texts) for texts in wa.chunks(column)]
        yield pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.empty(0, np.int64), *(p[k] for p in parts)]), pa.int64())
             for k in range(len(MEASURES))], names=MEASURES)


def measure(docs: DataFrame, text: str = "text", out: str = "measures") -> DataFrame:
    """Add a struct of counts over the whole text.

    ``n_words`` runs of non-blank characters, ``word_chars`` code points in
    them, ``n_symbols`` characters of ``#*$%&|<>``, ``n_dup_lines`` lines with a
    word that equal an earlier line of the text, and ``n_repeat_words`` words
    inside three-word windows that the text holds at least twice.  A null or
    empty text has zeros.  A column named ``out`` is replaced.
    """
    return docs.withColumn(out, _measures(F.col(text)))


def failed_rules(measures: str = "measures") -> dict[str, F.Column]:
    """The rules, each true where a document breaks it."""
    m = F.col(measures)
    return {
        "short": m.n_words < 50,
        "repetitive": 100 * m.n_repeat_words > 50 * m.n_words,
        "symbols": 100 * m.n_symbols > 10 * m.word_chars,
    }


def host_verdicts(measured: DataFrame, host: str = "source", max_rate: float = 0.5,
                  measures: str = "measures") -> DataFrame:
    """One row per host: documents, failures and shrunk rate per rule, and ``host_kept``.

    The prior of each rule is a beta distribution with the mean and variance of
    the hosts' raw rates, less the variance that chance alone gives hosts of
    their size.  A host is dropped when the shrunk rate of any rule is over
    ``max_rate``.  Documents without a host form none.
    """
    rules = failed_rules(measures)
    hosts = (measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
             .agg(F.count("*").alias("n"), *(F.count_if(c).alias(k) for k, c in rules.items())))
    moments = hosts.agg(*(x for k in rules for x in (
        (F.sum(k) / F.sum("n")).alias(f"{k}_mean"),
        F.coalesce(F.var_samp(F.col(k) / F.col("n")), F.lit(0.0)).alias(f"{k}_var"))),
        F.avg(1 / F.col("n")).alias("inverse_n"))
    rated = hosts.join(F.broadcast(moments))  # one row
    for k in rules:
        mean, spread = F.col(f"{k}_mean"), F.col(f"{k}_mean") * (1 - F.col(f"{k}_mean"))
        between = F.greatest(F.col(f"{k}_var") - spread * F.col("inverse_n"), spread * 1e-3)
        weight = F.when(spread > 0, F.greatest(spread / between - 1, F.lit(1.0))).otherwise(1.0)
        rated = rated.withColumn(f"{k}_rate", (F.col(k) + mean * weight) / (F.col("n") + weight))
    return rated.select("host", "n", *rules, *(f"{k}_rate" for k in rules),
                        (F.greatest(*(F.col(f"{k}_rate") for k in rules)) <= max_rate).alias("host_kept"))


def judge(measured: DataFrame, verdicts: DataFrame, host: str = "source",
          measures: str = "measures") -> DataFrame:
    """Add ``base_failed`` (too short or repetitive) and ``kept`` to measured documents.

    Columns of these names are replaced; the others stay as they are.
    """
    rules = failed_rules(measures)
    key = unused(measured, "_host")
    # Only dropped hosts are joined: documents of kept hosts need no partner.
    dropped = verdicts.where(~F.col("host_kept")).select(F.col("host").alias(key))
    return (measured.join(dropped, F.col(host) == F.col(key), "left")
            .withColumn("base_failed", rules["short"] | rules["repetitive"])
            .withColumn("kept", ~F.col("base_failed") & F.col(key).isNull())
            .drop(key))


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass, with the columns they came with.

    The text is measured twice, once for the hosts and once for the documents,
    which is cheaper than storing all texts in between.
    """
    hosts = host_verdicts(measure(docs.select(host, text), text), host)
    measures = unused(docs, "_measures")
    judged = judge(measure(docs, text, measures), hosts, host, measures)
    return judged.where("kept").select(*docs.columns)
