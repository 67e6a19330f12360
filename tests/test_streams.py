"""Streaming jobs: stream equals batch, restarts lose and repeat nothing, sinks deliver each record as stated."""

import datetime as dt
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetstream.functions.encode import decode_typed_json
from fleetstream.operators import positions, tiles
from fleetstream.plans import batch
from fleetstream.sources import read_topic, table_path
from fleetstream.streaming import jobs, runner
from fleetstream.streaming.jobs import Outputs, Topic
from tests.helpers import rows_as_set


def split_topic(spark, folder, table, dest, pieces=3, which=None):
    """Write the table as `pieces` folders of files split by offset range; returns their paths.

    `which` limits the pieces written now (all by default).
    """
    raw = read_topic(spark, table_path(folder, table))
    lo, hi = raw.agg(F.min("offset"), F.max("offset")).first()
    step = (hi - lo) // pieces + 1
    paths = []
    for i in which if which is not None else range(pieces):
        path = os.path.join(dest, f"piece-{i}")
        raw.filter((F.col("offset") >= lo + i * step) & (F.col("offset") < lo + (i + 1) * step)).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def pieces_dir(spark, sf001, tmp_path_factory):
    dest = str(tmp_path_factory.mktemp("raw-pieces"))
    split_topic(spark, sf001, "raw_reports", dest)
    return dest


def pieces_topic(pieces_dir):
    return Topic(path=os.path.join(pieces_dir, "*"), max_files_per_batch=1)


def done(q):
    runner.run_until_done(q)
    return q


def test_normalize_job_fails_on_bad_record(spark, sf001, scratch):
    q = jobs.normalize_job(spark, Topic(path=table_path(sf001, "raw_reports")), Topic(path=f"{scratch}/dest"), f"{scratch}/cp", trigger=None)
    with pytest.raises(Exception, match="rejected on the document path"):
        runner.run_until_done(q)


def test_normalize_job_quarantine_and_restart(spark, sf001, pieces_dir, scratch):
    outputs = Outputs(quarantine=f"{scratch}/q", metrics=f"{scratch}/m")
    for _ in range(2):
        done(jobs.normalize_job(spark, pieces_topic(pieces_dir), Topic(path=f"{scratch}/dest"), f"{scratch}/cp",
                                on_error="quarantine", outputs=outputs, trigger=None))
    dest = spark.read.parquet(f"{scratch}/dest")
    assert dest.filter(F.col("key").isNotNull()).count() == 0
    expected = batch.stage_json_encode(spark, sf001).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), F.encode("json", "UTF-8").alias("value")
    )
    assert rows_as_set(dest.select("source_partition", "source_offset", "value")) == rows_as_set(expected)
    quarantined = spark.read.parquet(f"{scratch}/q")
    assert rows_as_set(quarantined.select("partition", "offset", "error")) == rows_as_set(
        batch.document_quarantine_rows(spark, sf001).select("partition", "offset", "error")
    )
    metrics = spark.read.parquet(f"{scratch}/m").groupBy("path").agg(*[F.sum(c).alias(c) for c in ("received", "accepted", "sent", "malformed", "missing_field", "bad_coordinates", "bad_timestamp")]).first()
    flow = [r for r in batch.flow_counts(spark, sf001).collect() if r.path == "document"][0]
    assert tuple(metrics)[1:] == tuple(flow)[1:]


def test_typed_job_keys_partitions_and_order(spark, sf001, scratch):
    outputs = Outputs(quarantine=f"{scratch}/q")
    done(jobs.typed_job(spark, Topic(path=table_path(sf001, "raw_reports")), Topic(path=f"{scratch}/dest"), f"{scratch}/cp",
                        on_error="quarantine", outputs=outputs, trigger=None, partitions=4))
    dest = spark.read.parquet(f"{scratch}/dest")
    per_key = dest.filter(F.col("key").isNotNull()).groupBy("key").agg(F.countDistinct("partition").alias("p"))
    assert per_key.filter(F.col("p") > 1).count() == 0
    decoded = dest.select("source_offset", decode_typed_json(F.decode("value", "UTF-8")).alias("r")).select("source_offset", "r.*")
    typed = batch.typed_record(spark, sf001).drop("timestamp", "partition").withColumnRenamed("offset", "source_offset")
    assert rows_as_set(decoded) == rows_as_set(typed)
    # Within a destination partition, records keep source order.
    files = spark.read.parquet(f"{scratch}/dest").withColumn("f", F.input_file_name()).toPandas()
    for _, g in files.groupby("f"):
        assert list(g.source_offset) == sorted(g.source_offset)


def test_stage_index_job_keeps_everything(spark, sf001, scratch):
    done(jobs.stage_index_job(spark, Topic(path=table_path(sf001, "stage_messages")), f"{scratch}/idx", f"{scratch}/cp", echo=False, trigger=None))
    idx = spark.read.parquet(f"{scratch}/idx")
    stage = read_topic(spark, table_path(sf001, "stage_messages"))
    assert idx.count() == stage.count()
    failures = idx.filter(F.array_contains("tags", "_jsonparsefailure"))
    assert failures.filter(F.col("bikeNum").isNotNull() | F.col("message").isNull() & F.col("tags").isNull()).count() == 0
    days = idx.select("index_name").distinct().count()
    assert days == stage.select(F.to_date(F.col("timestamp"))).distinct().count()


def test_raw_to_daily_index_matches_batch(spark, sf001, pieces_dir, scratch):
    done(jobs.raw_to_daily_index(spark, pieces_topic(pieces_dir), f"{scratch}/idx", f"{scratch}/q", f"{scratch}/cp", trigger=None))
    got = spark.read.parquet(f"{scratch}/idx").drop("batch")
    expected = jobs.index_documents_from_raw(batch.checked(spark, sf001))
    assert rows_as_set(got, expected.columns) == rows_as_set(expected)


def test_fleet_map_refresh_equals_current_positions(spark, sf001, pieces_dir, scratch):
    for _ in range(2):
        done(jobs.fleet_map_refresh(spark, pieces_topic(pieces_dir), f"{scratch}/pos", f"{scratch}/tiles", f"{scratch}/cp", trigger=None))
    table = jobs.latest_version(spark, f"{scratch}/pos")
    assert rows_as_set(table.select(*positions.POSITION_COLUMNS)) == rows_as_set(batch.current_positions(spark, sf001))
    snapshot = jobs.latest_version(spark, f"{scratch}/tiles")
    assert rows_as_set(snapshot) == rows_as_set(tiles.fleet_tile_counts(table))


def test_backfill_replaces_touched_days_only(spark, sf001, scratch):
    table, quarantine = f"{scratch}/idx", f"{scratch}/q"
    # A made-up older day that the input does not cover, and a stale row in a day it does cover.
    old = jobs.index_documents_from_raw(batch.checked(spark, sf001)).limit(2)
    old.withColumn("index_name", F.when(F.col("offset") == F.lit(-1), "x").otherwise(F.lit("fleet-data-2025.12.31"))).write.partitionBy("index_name").parquet(table)
    old.withColumn("offset", F.col("offset") + 10_000_000).write.mode("append").partitionBy("index_name").parquet(table)
    for _ in range(2):
        jobs.raw_backfill(spark, Topic(path=table_path(sf001, "raw_reports")), table, quarantine)
    got = spark.read.parquet(table)
    expected = jobs.index_documents_from_raw(batch.checked(spark, sf001))
    assert got.filter(F.col("index_name") == "fleet-data-2025.12.31").count() == 2
    assert rows_as_set(got.filter(F.col("index_name") != "fleet-data-2025.12.31"), expected.columns) == rows_as_set(expected)


def test_direct_index_job_one_index(spark, sf001, scratch):
    done(jobs.direct_index_job(spark, Topic(path=table_path(sf001, "raw_reports")), f"{scratch}/idx", f"{scratch}/cp",
                               run_date=dt.date(2026, 1, 5), on_error="quarantine", outputs=Outputs(quarantine=f"{scratch}/q"), trigger=None))
    idx = spark.read.parquet(f"{scratch}/idx")
    assert [r.index_name for r in idx.select("index_name").distinct().collect()] == ["fleet-data-2026.01.05"]
    assert idx.count() == batch.typed_record(spark, sf001).count()


def test_stage_json_is_compact_and_ordered(spark, sf001):
    for r in batch.stage_json_encode(spark, sf001).limit(50).collect():
        assert list(json.loads(r.json)) == ["bikeNum", "battery", "location", "coordX", "coordY", "address", "datePosition", "lastUpdate"]
        assert ", " not in r.json.split('"address"')[0]


def test_command_line_normalize_once(spark, sf001, scratch):
    from fleetstream.streaming import cli

    cli.main([
        "normalize", "--source", table_path(sf001, "raw_reports"), "--destination", f"{scratch}/dest",
        "--checkpoint", f"{scratch}/cp", "--start", "earliest", "--on-error", "quarantine",
        "--quarantine", f"{scratch}/q", "--once",
    ])
    assert spark.read.parquet(f"{scratch}/dest").count() == batch.stage_document(spark, sf001).count()


def test_command_line_stage_index_and_backfill(spark, sf001, scratch):
    from fleetstream.streaming import cli

    cli.main([
        "stage-index", "--source", table_path(sf001, "stage_messages"), "--table", f"{scratch}/idx",
        "--checkpoint", f"{scratch}/cp", "--start", "earliest", "--quiet", "--once",
    ])
    assert spark.read.parquet(f"{scratch}/idx").count() == read_topic(spark, table_path(sf001, "stage_messages")).count()
    for _ in range(2):
        cli.main(["backfill", "--source", table_path(sf001, "raw_reports"), "--table", f"{scratch}/bf", "--quarantine", f"{scratch}/bq"])
    assert spark.read.parquet(f"{scratch}/bf").count() == batch.stage_document(spark, sf001).count()
    assert spark.read.parquet(f"{scratch}/bq").count() == batch.document_quarantine_rows(spark, sf001).count()
