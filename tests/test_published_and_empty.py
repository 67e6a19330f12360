"""Published files never change, feeds without valid reports give empty results, and nothing may follow a JSON object."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetstream import schemas
from fleetstream.operators import reports
from fleetstream.plans import batch, streams
from fleetstream.sources import read_table, table_path
from fleetstream.streaming import jobs, runner
from fleetstream.streaming.jobs import Outputs, Topic

# All records in this file are made up, and some deliberately corrupted.
REPORT = json.dumps(
    {"bike_in_station": 1, "DeviceName": "{[7]}", "porcBattery": 80, "geometry": {"type": "Point", "coordinates": [-3.7, 40.4]},
     "Address": 'a } ] "b" {', "datePosition": "2026-01-05T10:00:00", "lastUpdate": "2026-01-05T10:00:01.000000"}
)
DOCUMENT = '{"bikeNum":"a","battery":1,"location":{"lat":1.0,"lon":2.0}}'


def as_topic(spark, bodies):
    rows = [(None, b if b is None else bytearray(b.encode()), "t", 0, n) for n, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long").withColumn("timestamp", F.lit("2026-01-05 10:00:00").cast("timestamp"))


STREAMED = ["raw_stream_scan", "stream_dedup", "micro_batch_map", "stream_fan_out", "current_positions_stream", "tile_counts_stream", "windowed_tile_counts", "fleet_map_refresh", "silence_alerts", "normalize_job"]


@pytest.mark.parametrize("name", STREAMED)
def test_feed_without_valid_reports(spark, sf0001, tmp_path, name):
    columns = getattr(streams, name)(spark, sf0001).dtypes
    for kind, bodies in (("none", []), ("invalid", ["", "{}", None, "[1]"])):
        as_topic(spark, bodies).write.parquet(f"{tmp_path}/{kind}/raw_reports.parquet")
        got = getattr(streams, name)(spark, f"{tmp_path}/{kind}")
        assert got.dtypes == columns
        assert got.count() == (len(bodies) if name in ("raw_stream_scan", "stream_dedup") else 0)


def test_a_replayed_batch_leaves_published_files_as_they_were(spark, sf0001, scratch):
    """The batch's commit is lost after it was published; a job that reads the files must see nothing new."""
    published = Topic(path=f"{scratch}/stage")

    def run():
        outputs = Outputs(quarantine=f"{scratch}/quarantine", preview_rows=0)
        runner.run_until_done(jobs.normalize_job(spark, Topic(path=table_path(sf0001, "raw_reports")), published, f"{scratch}/cp", on_error="quarantine", outputs=outputs, trigger=None))
        runner.run_until_done(jobs.stage_index_job(spark, published, f"{scratch}/index", f"{scratch}/index-cp", echo=False, trigger=None))
        return read_table(spark, f"{scratch}/index", schemas.INDEX_DOCUMENT).count(), {str(f): f.stat().st_mtime_ns for f in Path(scratch, "stage").rglob("*.parquet")}

    first = run()
    assert first[0] == batch.stage_document(spark, sf0001).count()
    for commit in Path(scratch, "cp", "commits").iterdir():
        os.remove(commit)
    assert run() == first


def test_days_left_without_documents_are_emptied(spark, scratch):
    """A backfill whose topic now only has rejected records for a day, and copies that are a day's only documents."""
    day = lambda df, n: df.withColumn("timestamp", F.expr(f"timestamp + interval {n} days"))
    for run, bodies in enumerate(([REPORT], ["junk"])):
        topic = as_topic(spark, [REPORT]).unionByName(day(as_topic(spark, bodies), 1)).withColumn("offset", F.unix_micros("timestamp"))
        topic.write.parquet(f"{scratch}/raw{run}")
        jobs.raw_backfill(spark, Topic(path=f"{scratch}/raw{run}"), f"{scratch}/index", f"{scratch}/quarantine")
        stored = read_table(spark, f"{scratch}/index", schemas.INDEX_DOCUMENT)
        assert sorted(r.index_name for r in stored.collect()) == ["fleet-data-2026.01.05", "fleet-data-2026.01.06"][: 2 - run]

    first = stored.drop("partition", "offset", "tags").withColumns({"doc_id": F.lit("a"), "tags": F.lit(None).cast("array<string>")})
    later = first.withColumns({"doc_id": F.lit("b"), "index_name": F.lit("fleet-data-2026.01.09"), "ingest_ts": F.expr("ingest_ts + interval 4 days")})
    first.unionByName(later).write.partitionBy("index_name").parquet(f"{scratch}/copies")
    for run in range(2):
        jobs.rewrite_without_redeliveries(spark, f"{scratch}/copies", f"{scratch}/staging{run}")
        assert [r.doc_id for r in spark.read.parquet(f"{scratch}/copies").collect()] == ["a"]


def test_batches_fill_the_cores(spark, tmp_path):
    """A table of many files takes a batch for as many files as there are cores, not one for each."""
    cores = spark.sparkContext.defaultParallelism
    as_topic(spark, [REPORT] * 2 * cores).repartitionByRange(2 * cores, "offset").write.parquet(f"{tmp_path}/raw_reports.parquet")
    assert len(list(tmp_path.glob("raw_reports.parquet/*.parquet"))) > cores
    got = streams.micro_batch_map(spark, str(tmp_path))
    assert sorted(r.offset for r in got.collect()) == list(range(2 * cores))
    assert len({Path(file).parent for file in got.inputFiles()}) == 2


def test_backfill_keeps_bodies_of_rejected_records_only(spark, scratch, monkeypatch):
    as_topic(spark, [REPORT, "junk"]).write.parquet(f"{scratch}/raw")
    kind, kept = type(spark.range(1)), []
    persist = kind.persist
    monkeypatch.setattr(kind, "persist", lambda self, *level: kept.append(persist(self, *level)) or kept[-1])
    jobs.raw_backfill(spark, Topic(path=f"{scratch}/raw"), f"{scratch}/index", f"{scratch}/quarantine")
    cached = next(df for df in kept if "document_error" in df.columns)
    assert "text" not in cached.columns
    assert {r.offset: r.value and bytes(r.value) for r in cached.collect()} == {0: None, 1: b"junk"}
    assert [bytes(r.value) for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [b"junk"]
