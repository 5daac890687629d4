"""Tables of bits that all workers get: of a fixed size, however many entries they mark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEGMENT_BITS = 20


def segment(slot: str) -> F.Column:
    """The part of the table that a slot lies in; frames partitioned by it are marked without another shuffle."""
    return F.shiftright(slot, _SEGMENT_BITS).alias("segment")


def bit_table(slots: DataFrame, bits: int) -> bytes:
    """2**bits bits, of which those in the int column ``slot`` are set; rows of a segment lie in one partition."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments: dict[int, np.ndarray] = {}
        for batch in batches:
            found = batch.column(0).to_numpy()
            for k in np.unique(found >> _SEGMENT_BITS).tolist():
                part = segments.setdefault(k, np.zeros(1 << _SEGMENT_BITS, bool))
                part[found[found >> _SEGMENT_BITS == k] & ((1 << _SEGMENT_BITS) - 1)] = True
        for k, part in segments.items():
            yield pa.record_batch({"segment": pa.array([k], pa.int32()), "bits": pa.array([np.packbits(part).tobytes()])})

    table, width = np.zeros(1 << bits >> 3, np.uint8), 1 << _SEGMENT_BITS >> 3
    # The segments are no larger than the table, and fetching them partition by partition would take a job for each.
    for row in slots.select("slot").mapInArrow(fill, "segment int, bits binary").collect():
        table[row.segment * width:(row.segment + 1) * width] |= np.frombuffer(row.bits, np.uint8)
    return table.tobytes()


def marked(table: bytes, slots: np.ndarray) -> np.ndarray:
    """Which slots are set."""
    return (np.frombuffer(table, np.uint8)[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1 == 1
