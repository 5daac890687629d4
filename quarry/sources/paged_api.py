"""A Spark data source that pages through a REST API with offset paging.

``spark.read.format("paged_api")`` after :func:`register`.  Options:

* ``url`` -- base URL (``https://...``) or a folder (``file:///...``) that
  holds pages as ``<endpoint>/<skip>.json``;
* ``endpoint`` -- ``users``, ``posts``, ...; ``items_key`` -- the array in
  each page (default: the endpoint name, then ``items``);
* ``page_size`` (default 30), ``partitions`` (default 4) -- partition ``p``
  reads pages ``p, p + P, p + 2P, ...`` until it meets an empty page, so no
  total count is needed and ``P`` bounds the concurrent requests;
* ``filter_key`` / ``filter_value`` -- an equality filter sent to the API;
* ``headers`` -- JSON object of extra request headers (e.g. a token);
* ``timeout`` seconds per request.

Each row is ``(skip, item)`` with the item as JSON text; :func:`read_paged`
types it under a declared schema with ``from_json``, on the executors.
Requests are retried up to 5 times with exponential waits of 2 to 10 s on
status 429, 500, 502, 503 and 504 only.  Offset paging is not a snapshot and
tasks may be retried, so callers land the result once and deduplicate on id.
"""

from __future__ import annotations

import json
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RETRY_STATUS = (429, 500, 502, 503, 504)
MAX_ATTEMPTS = 5


def page_url(base: str, endpoint: str, page_size: int, skip: int,
             filter_key: str | None = None, filter_value: str | None = None) -> str:
    """URL of one page, with parameters encoded properly."""
    path = f"{base.rstrip('/')}/{endpoint}"
    if filter_key:
        path += "/filter"
    params = {"limit": page_size, "skip": skip}
    if filter_key:
        params = {"key": filter_key, "value": filter_value, **params}
    return f"{path}?{urllib.parse.urlencode(params)}"


def fetch_json(url: str, headers: dict | None = None, timeout: float = 30.0,
               sleep=time.sleep) -> dict:
    """GET ``url`` as JSON with bounded retries on throttling and server errors."""
    wait = 2.0
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            req = urllib.request.Request(url, headers=headers or {})
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return json.loads(resp.read().decode("utf-8"))
        except urllib.error.HTTPError as err:
            if err.code not in RETRY_STATUS or attempt == MAX_ATTEMPTS:
                raise
        sleep(min(wait, 10.0))
        wait = min(wait * 2, 10.0)
    raise RuntimeError("unreachable")


def read_page(base: str, endpoint: str, page_size: int, skip: int, items_key: str | None,
              filter_key=None, filter_value=None, headers=None, timeout=30.0) -> list:
    """Items of one page; a missing file page counts as empty."""
    if base.startswith("file:"):
        path = urllib.parse.urlparse(base).path
        name = os.path.join(path, endpoint, f"{skip}.json")
        if not os.path.exists(name):
            return []
        with open(name, encoding="utf-8") as fh:
            doc = json.load(fh)
    else:
        doc = fetch_json(page_url(base, endpoint, page_size, skip, filter_key, filter_value),
                         headers, timeout)
    for key in (items_key, endpoint, "items"):
        if key and isinstance(doc, dict) and key in doc:
            return list(doc[key] or [])
    return []


class _Stride(InputPartition):
    def __init__(self, index: int, count: int):
        super().__init__(index)
        self.index, self.count = index, count


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.base = options["url"]
        self.endpoint = options["endpoint"]
        self.items_key = options.get("items_key")
        self.page_size = int(options.get("page_size", 30))
        self.n_partitions = int(options.get("partitions", 4))
        self.filter_key = options.get("filter_key")
        self.filter_value = options.get("filter_value")
        self.headers = json.loads(options.get("headers", "{}"))
        self.timeout = float(options.get("timeout", 30))

    def partitions(self):
        return [_Stride(i, self.n_partitions) for i in range(self.n_partitions)]

    def read(self, partition: _Stride):
        page = partition.index
        while True:
            skip = page * self.page_size
            items = read_page(self.base, self.endpoint, self.page_size, skip, self.items_key,
                              self.filter_key, self.filter_value, self.headers, self.timeout)
            if not items:
                return
            for item in items:
                yield (skip, json.dumps(item))
            page += partition.count


class PagedApiDataSource(DataSource):
    @classmethod
    def name(cls):
        return "paged_api"

    def schema(self):
        return "skip long, item string"

    def reader(self, schema):
        return PagedApiReader(self.options)


def register(spark: SparkSession) -> None:
    """Register the source; its code ships to the workers by value, so they
    need not have this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedApiDataSource)


def read_paged(spark: SparkSession, schema: T.StructType, id_col: str = "id", **options) -> DataFrame:
    """Read every page of an endpoint and type the items under ``schema``.

    Items repeated across pages (offset paging while data changes, or task
    retries) are collapsed on ``id_col``.
    """
    register(spark)
    raw = spark.read.format("paged_api").options(**{k: str(v) for k, v in options.items()}).load()
    typed = raw.select(F.from_json("item", schema).alias("r")).select("r.*")
    return typed.dropDuplicates([id_col]) if id_col else typed


ADDRESS = T.StructType([
    T.StructField("address", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("stateCode", T.StringType()),
    T.StructField("postalCode", T.StringType()),
    T.StructField("coordinates", T.StructType([T.StructField("lat", T.DoubleType()),
                                               T.StructField("lng", T.DoubleType())])),
    T.StructField("country", T.StringType())])

# Declared schema of the users endpoint (nested profile records).
USER_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()), T.StructField("maidenName", T.StringType()),
    T.StructField("age", T.IntegerType()), T.StructField("gender", T.StringType()),
    T.StructField("email", T.StringType()), T.StructField("phone", T.StringType()),
    T.StructField("username", T.StringType()), T.StructField("password", T.StringType()),
    T.StructField("birthDate", T.StringType()), T.StructField("image", T.StringType()),
    T.StructField("bloodGroup", T.StringType()), T.StructField("height", T.StringType()),
    T.StructField("weight", T.StringType()), T.StructField("eyeColor", T.StringType()),
    T.StructField("hair", T.StructType([T.StructField("color", T.StringType()),
                                        T.StructField("type", T.StringType())])),
    T.StructField("ip", T.StringType()), T.StructField("address", ADDRESS),
    T.StructField("macAddress", T.StringType()), T.StructField("university", T.StringType()),
    T.StructField("bank", T.StructType([T.StructField(n, T.StringType()) for n in
                                        ("cardExpire", "cardNumber", "cardType", "currency", "iban")])),
    T.StructField("company", T.StructType([T.StructField("department", T.StringType()),
                                           T.StructField("name", T.StringType()),
                                           T.StructField("title", T.StringType()),
                                           T.StructField("address", ADDRESS)])),
    T.StructField("ein", T.StringType()), T.StructField("ssn", T.StringType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("crypto", T.StructType([T.StructField(n, T.StringType()) for n in
                                          ("coin", "wallet", "network")])),
    T.StructField("role", T.StringType())])

# Declared schema of the posts endpoint; reactions are a name -> count map.
POST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()), T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("reactions", T.MapType(T.StringType(), T.LongType())),
    T.StructField("views", T.LongType()), T.StructField("userId", T.LongType())])


def land(df: DataFrame, path: str) -> DataFrame:
    """Write API records once as Parquet and return the landed table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
