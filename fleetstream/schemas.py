"""Schemas of the records the package reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns every topic source returns: a subset of Spark's Kafka source schema.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

ENVELOPE_DDL = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"

# Columns of the tables that jobs write.
STAGE_DOCUMENT_DDL = (
    "bikeNum string, battery int, location struct<lat: double, lon: double>, coordX double, coordY double, "
    "address string, datePosition string, lastUpdate string"
)
PUBLISHED = "source_partition int, source_offset long, key binary, value binary"
REPARTITIONED = "source_partition int, source_offset long, key binary, value binary, timestamp timestamp, partition int, offset long"
QUARANTINE = "partition int, offset long, timestamp timestamp, error string, value binary"
INDEX_DOCUMENT = (
    "partition int, offset long, index_name string, ingest_ts timestamp, bikeNum string, battery long, "
    "location struct<lat: double, lon: double>, coordX double, coordY double, address string, "
    "datePosition string, lastUpdate string, tags array<string>, message string"
)
# Documents as a search server holds them, with ids of its own.
SERVER_DOCUMENT = (
    "doc_id string, index_name string, ingest_ts timestamp, bikeNum string, battery long, location struct<lat: double, lon: double>, "
    "coordX double, coordY double, address string, datePosition string, lastUpdate string, tags array<string>, message string"
)
INDEX_ROLLUP = "index_name string, hour timestamp, zoom int, x int, y int, n bigint, n_bikes bigint, mean_battery double"
TYPED_INDEX_DOCUMENT = (
    "partition int, offset long, bikeInStation int, bikeNum string, battery int, coordX double, coordY double, "
    "address string, datePosition timestamp_ntz, lastUpdate timestamp_ntz, index_name string"
)
TYPED_TABLE = (
    "partition int, offset long, timestamp timestamp, bikeInStation int, bikeNum string, battery int, coordX double, "
    "coordY double, address string, datePosition timestamp_ntz, lastUpdate timestamp_ntz"
)
CURRENT_POSITION = (
    "bikeNum string, partition int, offset long, bikeInStation int, battery int, coordX double, coordY double, "
    "address string, datePosition timestamp_ntz, lastUpdate timestamp_ntz"
)

# Name of the column the JSON reader fills with the text of a record it cannot read.
CORRUPT = "_corrupt_record"

# The fixed read schema of a raw report. The two integer fields are read as
# DOUBLE and truncated later, so that 87.9 reads as 87 instead of failing.
RAW_REPORT = T.StructType(
    [
        T.StructField("bike_in_station", T.DoubleType()),
        T.StructField("DeviceName", T.StringType()),
        T.StructField("porcBattery", T.DoubleType()),
        T.StructField(
            "geometry",
            T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType()))]),
        ),
        T.StructField("Address", T.StringType()),
        T.StructField("datePosition", T.StringType()),
        T.StructField("lastUpdate", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

GEO_POINT = T.StructType(
    [T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]
)

# The stage document as published by the normalize job; key order is part of the output.
STAGE_DOCUMENT = T.StructType(
    [
        T.StructField("bikeNum", T.StringType()),
        T.StructField("battery", T.IntegerType()),
        T.StructField("location", GEO_POINT),
        T.StructField("coordX", T.DoubleType()),
        T.StructField("coordY", T.DoubleType()),
        T.StructField("address", T.StringType()),
        T.StructField("datePosition", T.StringType()),
        T.StructField("lastUpdate", T.StringType()),
    ]
)
STAGE_FIELDS = [f.name for f in STAGE_DOCUMENT.fields]

# How the indexing side reads a stage document: battery as a 64-bit integer.
STAGE_READ = T.StructType(
    [
        T.StructField("bikeNum", T.StringType()),
        T.StructField("battery", T.LongType()),
        T.StructField("location", GEO_POINT),
        T.StructField("coordX", T.DoubleType()),
        T.StructField("coordY", T.DoubleType()),
        T.StructField("address", T.StringType()),
        T.StructField("datePosition", T.StringType()),
        T.StructField("lastUpdate", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

# The flat typed record of the typed path.
TYPED_RECORD = T.StructType(
    [
        T.StructField("bikeInStation", T.IntegerType()),
        T.StructField("bikeNum", T.StringType()),
        T.StructField("battery", T.IntegerType()),
        T.StructField("coordX", T.DoubleType()),
        T.StructField("coordY", T.DoubleType()),
        T.StructField("address", T.StringType()),
        T.StructField("datePosition", T.TimestampNTZType()),
        T.StructField("lastUpdate", T.TimestampNTZType()),
    ]
)
TYPED_FIELDS = [f.name for f in TYPED_RECORD.fields]

# Error codes, in the order they are tested; the first match wins.
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_COORDINATES = "bad_coordinates"
BAD_TIMESTAMP = "bad_timestamp"
ERROR_CODES = [MALFORMED, MISSING_FIELD, BAD_COORDINATES, BAD_TIMESTAMP]

# Tag the indexing side puts on a message it could not decode as JSON.
PARSE_FAILURE_TAG = "_jsonparsefailure"

DEFAULT_INDEX_PREFIX = "fleet-data-"
