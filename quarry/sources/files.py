"""File readers and report writers.

Reports are written by the executors as partitioned files (Parquet by
default, CSV with a header on request) and never pass through the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import parse_decimal_comma
from quarry.session import scratch_path


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             infer: bool = False, **options) -> DataFrame:
    """Read CSV with a header; explicit schema by default, inference opt-in."""
    reader = spark.read.option("header", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def csv_locale_scan(spark: SparkSession, path: str, decimal_cols: Sequence[str],
                    scale: int = 2, null_tokens: Sequence[str] = ("",),
                    **options) -> DataFrame:
    """Read a spreadsheet export whose amounts use a decimal comma.

    Every column is read as text, so codes such as ``NA`` (Namibia) stay
    values; only the listed ``null_tokens`` become NULL.  ``decimal_cols`` are
    then parsed with the comma as the decimal mark.
    """
    reader = spark.read.option("header", "true").option("inferSchema", "false")
    reader = reader.option("nullValue", "\u0000").option("emptyValue", "")
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    for c in df.columns:
        if null_tokens:
            df = df.withColumn(c, F.when(F.col(c).isin(*null_tokens), None).otherwise(F.col(c)))
    for c in decimal_cols:
        df = df.withColumn(c, parse_decimal_comma(c, scale=scale))
    return df


def json_schema_scan(spark: SparkSession, path: str, schema_json: str | dict,
                     multiline: bool = False) -> DataFrame:
    """Load nested JSON records under a stored Spark schema (``StructType.json``)."""
    if isinstance(schema_json, str):
        schema_json = json.loads(schema_json)
    schema = T.StructType.fromJson(schema_json)
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def flatten_struct(df: DataFrame, sep: str = "_") -> DataFrame:
    """Flatten nested struct columns: ``names.en`` becomes ``names_en``.

    Walks the schema once and emits a single ``select``; arrays and maps are
    left as they are.
    """
    cols = []

    def walk(prefix: list[str], dtype: T.DataType):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(prefix + [f.name], f.dataType)
        else:
            ref = F.col(".".join(f"`{p}`" for p in prefix))
            cols.append(ref.alias(sep.join(prefix)))

    for f in df.schema.fields:
        walk([f.name], f.dataType)
    return df.select(*cols)


def json_codelist_scan(spark: SparkSession, path: str, array_field: str,
                       sep: str = "_", multiline: bool = True) -> DataFrame:
    """Turn the array under ``array_field`` of JSON documents into flat rows.

    With ``multiline`` each file holds one (pretty-printed) document;
    otherwise each line is a document.  The array's elements become rows
    (``inline``) and nested objects become ``a_b`` columns.
    """
    doc = spark.read.option("multiLine", str(multiline).lower()).json(path)
    rows = doc.select(F.inline(F.col(array_field)))
    return flatten_struct(rows, sep=sep)


def records_scan(spark: SparkSession, records, schema: T.StructType | str | None = None) -> DataFrame:
    """Load records: a path of landed JSON files, or a small in-memory list or pandas frame.

    Files are read by the executors; in-memory records are for small inputs
    only.  NaN in numeric columns becomes NULL so comparisons never see NaN.
    """
    if isinstance(records, str):
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.json(records)
    df = spark.createDataFrame(records, schema)
    for name, dtype in df.dtypes:
        if dtype in ("double", "float"):
            df = df.withColumn(name, F.when(F.isnan(name), None).otherwise(F.col(name)))
    return df


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a qualified catalog table."""
    return spark.table(name)


def write_report(df: DataFrame, target: str, fmt: str = "parquet",
                 header: bool = True) -> str:
    """Write ``df`` to ``target``, replacing earlier output; returns ``target``."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", str(header).lower()).csv(target)
    elif fmt == "json":
        writer.json(target)
    else:
        writer.format(fmt).save(target)
    return target


def read_report(spark: SparkSession, path: str, schema: T.StructType | None = None,
                fmt: str = "parquet", header: bool = True) -> DataFrame:
    """Read a report written by :func:`write_report`, with its types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.option("header", str(header).lower()).csv(path)
    return reader.format(fmt).load(path)


def export_report(spark: SparkSession, df: DataFrame, target: str | None = None,
                  fmt: str = "parquet", name: str = "report") -> DataFrame:
    """Write ``df`` as report files and return the rows read back from them.

    When no ``target`` is given the report goes to a new folder under the
    cluster's shared checkpoint root.
    """
    target = target or scratch_path(spark, name)
    write_report(df, target, fmt=fmt)
    return read_report(spark, target, schema=df.schema, fmt=fmt)


def jdbc_scan(spark: SparkSession, url: str, table: str,
              partition_col: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None,
              properties: dict | None = None) -> DataFrame:
    """Read a database table or ``(query) alias`` over JDBC.

    With a numeric ``partition_col`` and bounds the read is split into
    ``num_partitions`` range queries that run in parallel on the executors.
    """
    props = dict(properties or {})
    if partition_col is not None:
        return spark.read.jdbc(url, table, column=partition_col,
                               lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions or 8,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def table_replace(df: DataFrame, name: str, path: str | None = None,
                  fmt: str = "parquet") -> None:
    """Replace a catalog table with the result (drop and recreate)."""
    writer = df.write.mode("overwrite").format(fmt)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """A Parquet folder, or None if there is none; any other error is raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
