"""Bulk-load files of a search server: newline-delimited JSON, two lines a document."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstream import schemas

# Documents that one task numbers and writes, on average.
TASK_ROWS = 200_000

ACTION = '{"index":'
TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timeZone": "UTC"}

# How the server is to hold each field. Report times may be misshapen, so they are text.
_TEXT = {"type": "text", "fields": {"keyword": {"type": "keyword", "ignore_above": 256}}}
FIELD_TYPES = {
    "location": {"type": "geo_point"},
    "ingest_ts": {"type": "date"},
    "datePosition": _TEXT,
    "lastUpdate": _TEXT,
    "bikeNum": {"type": "keyword"},
    "battery": {"type": "long"},
    "coordX": {"type": "double"},
    "coordY": {"type": "double"},
    "address": _TEXT,
    "tags": {"type": "keyword"},
    "message": {"type": "text"},
}


def write_bulk_files(documents: DataFrame, path: str, max_mb: float = 10) -> None:
    """Write index documents as bulk-load files of at most `max_mb`, below the new folder `path`.

    Each document (doc_id, index_name and any other fields) is an action line, which names its index
    and id, and its fields as one JSON object. Loading a file again replaces documents by themselves.
    What the server would refuse becomes null: NaN, infinite numbers and points off the globe.

    Files hold whole documents of one index. A document larger than `max_mb` has a file of its own.
    """
    limit = int(max_mb * 2**20)
    action = F.to_json(F.struct(F.struct(F.col("index_name").alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    fields = [_accepted(c, t) for c, t in documents.dtypes if c not in ("doc_id", "index_name")]
    lines = documents.select("index_name", "doc_id", F.concat_ws("\n", action, F.to_json(F.struct(*fields), TIMES)).alias("value"))
    # Each index is cut into slices that one task can write, whatever its size.
    slices = documents.groupBy("index_name").agg(F.ceil(F.count("*") / TASK_ROWS).alias("slices"))
    sliced = lines.join(slices, "index_name").withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices"))
    size = F.octet_length("value") + 1
    # Small documents fill a file up to three quarters of the limit; the last may go beyond that by a quarter.
    small = F.when(size <= limit // 4, size).otherwise(0)
    before = F.sum(small).over(Window.partitionBy("index_name", "slice").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1))
    number = F.floor(F.coalesce(before, F.lit(0)) / max(1, limit * 3 // 4)).cast("string")
    name = F.when(size <= limit // 4, number).otherwise(F.concat(F.lit("id"), F.sha2("doc_id", 256)))
    sliced.select("index_name", F.concat_ws("-", "slice", name).alias("file"), "value").write.partitionBy("index_name", "file").text(path)


def _accepted(name: str, kind: str) -> Column:
    """A field as the server accepts it."""
    value = F.col(name)
    if name == "location":
        value = F.when(F.col("location.lat").between(-90, 90) & F.col("location.lon").between(-180, 180), value)
    elif kind in ("double", "float"):
        value = F.when(F.abs(name) < float("inf"), value)
    return value.alias(name)


def read_bulk_files(spark: SparkSession, path: str, schema: str = schemas.SERVER_DOCUMENT) -> DataFrame:
    """The documents in a folder of bulk-load files."""
    # No JSON text holds a bare line break, so this separator stands only between documents.
    documents, lines = spark.read.option("lineSep", f"\n{ACTION}").text(path), F.split("value", "\n", 2)
    # Only the first document of each file still has the start of its action.
    action = F.when(lines[0].startswith(ACTION), lines[0]).otherwise(F.concat(F.lit(ACTION), lines[0]))
    read = documents.select(
        F.from_json(action, "index struct<_index: string, _id: string>").alias("a"), F.from_json(lines[1], schema, TIMES).alias("d")
    )
    own = {"doc_id": F.col("a.index._id"), "index_name": F.col("a.index._index")}
    return read.select(*(own.get(c, F.col(f"d.{c}")).alias(c) for c in spark.createDataFrame([], schema).columns))


def write_index_template(spark: SparkSession, path: str, pattern: str = f"{schemas.DEFAULT_INDEX_PREFIX}*") -> None:
    """Write the template that tells the server the field types of indices named like `pattern`, as one JSON text."""
    template = json.dumps({"index_patterns": [pattern], "template": {"mappings": {"properties": FIELD_TYPES}}})
    spark.createDataFrame([(template,)], "value string").coalesce(1).write.text(path)
