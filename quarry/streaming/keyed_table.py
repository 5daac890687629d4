"""A keyed table maintained by upserts from micro-batches.

The table is an append-only set of batch folders ``batches/_batch=<id>``; the
current row of a key is its newest row, by batch id (for aggregate state) or by
a version column (for replacing tables).  Writing a batch overwrites only its
own folder, so replaying a batch after a failure is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import latest_version
from quarry.sources.files import read_if_present

BATCH = "_batch"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType,
                 order: str = BATCH):
        self.spark, self.path, self.keys, self.schema, self.order = spark, path.rstrip("/"), list(keys), schema, order

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows`` (one micro-batch) as batch ``batch_id``."""
        (rows.select(*[F.col(f.name) for f in self.schema.fields])
         .write.mode("overwrite").parquet(f"{self.path}/batches/{BATCH}={int(batch_id)}"))

    def read(self) -> DataFrame:
        """Current table: one row per key, the newest by the ordering column."""
        schema = T.StructType(self.schema.fields + [T.StructField(BATCH, T.LongType())])
        batches = read_if_present(self.spark, f"{self.path}/batches", schema)
        if batches is None:
            return self.spark.createDataFrame([], self.schema)
        if self.order == BATCH:
            newest = latest_version(batches, self.keys, BATCH)
        else:
            ordered = batches.withColumn("_o", F.struct(F.col(self.order), F.col(BATCH)))
            newest = latest_version(ordered, self.keys, "_o")
        return newest.select(*[f.name for f in self.schema.fields])


def stream_path(path: str) -> str:
    """A file source path: a landing folder as is, a single Parquet file as a glob."""
    import os
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        return path[:-1] + f"[{path[-1]}]"
    return path
