"""Streaming jobs run over the tables of one folder, returning what they wrote.

Each function streams a topic table to completion (`availableNow`) into a
new folder under the session's checkpoint folder, then reads the result
back. The jobs themselves are the ones a deployment runs with a
one-second trigger (see `fleetstream.streaming.cli`).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream import schemas
from fleetstream.operators import history, positions, reports, trips
from fleetstream.session import work_dir
from fleetstream.sources import bulk_files, read_table, read_topic, table_path
from fleetstream.streaming import alerts, cleanup, jobs, runner, state
from fleetstream.streaming.jobs import Outputs, Topic

RAW = "raw_reports"
STAGE = "stage_messages"
INDEX = "index_documents"
RUN_DATE = dt.date(2026, 1, 5)


def _spread(path: str) -> int | None:
    """Tasks per micro-batch for a topic table that scans into fewer tasks than cores."""
    from pyspark.sql import SparkSession

    from fleetstream.sources.topics import scan_tasks

    spark = SparkSession.getActiveSession()
    want = spark.sparkContext.defaultParallelism
    return want if scan_tasks(spark.read.parquet(path)) < want else None


def _raw(folder: str, **kw) -> Topic:
    path = table_path(folder, RAW)
    return Topic(path=path, min_partitions=_spread(path), **kw)


def _stage(folder: str, **kw) -> Topic:
    path = table_path(folder, STAGE)
    return Topic(path=path, min_partitions=_spread(path), **kw)


def _run(query) -> None:
    runner.run_until_done(query)


def raw_stream_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw topic into a table, stop, restart on the same checkpoint."""
    work = work_dir(spark, "raw-scan")
    table, cp = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    for _ in range(2):
        _run(state.scan_to_table(spark, _raw(folder), table, cp, trigger=None))
    return read_table(spark, table, schemas.ENVELOPE_DDL)


def _normalize(spark: SparkSession, folder: str, name: str):
    work = work_dir(spark, name)
    paths = {k: os.path.join(work, k) for k in ("dest", "quarantine", "metrics", "checkpoint")}
    outputs = Outputs(quarantine=paths["quarantine"], metrics=paths["metrics"])
    _run(
        jobs.normalize_job(
            spark, _raw(folder), Topic(path=paths["dest"]), paths["checkpoint"],
            on_error="quarantine", outputs=outputs, trigger=None,
        )
    )
    return paths


def _typed(spark: SparkSession, folder: str, name: str, partitions: int = 4):
    work = work_dir(spark, name)
    paths = {k: os.path.join(work, k) for k in ("dest", "quarantine", "metrics", "checkpoint")}
    outputs = Outputs(quarantine=paths["quarantine"], metrics=paths["metrics"])
    _run(
        jobs.typed_job(
            spark, _raw(folder), Topic(path=paths["dest"]), paths["checkpoint"],
            on_error="quarantine", outputs=outputs, trigger=None, partitions=partitions,
        )
    )
    return paths


def normalize_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the shipped job (quarantine mode) over the raw topic; return what it published."""
    return read_table(spark, _normalize(spark, folder, "normalize")["dest"], schemas.PUBLISHED)


def stage_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Stage documents published unkeyed to a file destination; return the published records."""
    return read_table(spark, _normalize(spark, folder, "stage-sink")["dest"], schemas.PUBLISHED)


def typed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the typed job (quarantine mode) over the raw topic; return the keyed records it published."""
    return read_table(spark, _typed(spark, folder, "typed")["dest"], schemas.PUBLISHED)


def keyed_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records published keyed by device name over 4 destination partitions."""
    return read_table(spark, _typed(spark, folder, "keyed-sink")["dest"], schemas.PUBLISHED)


def document_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Run the shipped job and return its quarantine table."""
    return read_table(spark, _normalize(spark, folder, "doc-quarantine")["quarantine"], schemas.QUARANTINE)


def typed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Run the typed job and return its quarantine table."""
    return read_table(spark, _typed(spark, folder, "typed-quarantine")["quarantine"], schemas.QUARANTINE)


def flow_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per path, the counts the two jobs wrote for every batch, summed."""
    doc = spark.read.parquet(_normalize(spark, folder, "flow-document")["metrics"])
    typ = spark.read.parquet(_typed(spark, folder, "flow-typed")["metrics"])
    counts = ["received", "accepted", "sent", *schemas.ERROR_CODES]
    return doc.unionByName(typ).groupBy("path").agg(*[F.sum(c).cast("long").alias(c) for c in counts])


def direct_index_job(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Typed records appended to one index named for the run date."""
    work = work_dir(spark, "direct-index")
    table = os.path.join(work, "index")
    outputs = Outputs(quarantine=os.path.join(work, "quarantine"))
    _run(
        jobs.direct_index_job(
            spark, _raw(folder), table, os.path.join(work, "checkpoint"),
            run_date=run_date, on_error="quarantine", outputs=outputs, trigger=None,
        )
    )
    return read_table(spark, table, schemas.TYPED_INDEX_DOCUMENT)


def run_index_sink(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The one-index sink of the direct index job, for a fixed run date."""
    return direct_index_job(spark, folder, run_date)


STAGE_INDEX_COLUMNS = [
    "partition", "offset", "index_name", "ingest_ts", "bikeNum", "battery", "location",
    "coordX", "coordY", "address", "datePosition", "lastUpdate",
]


def _stage_index(spark: SparkSession, folder: str, name: str, *, echo: bool, keep_failures: bool) -> str:
    work = work_dir(spark, name)
    table = os.path.join(work, "index")
    _run(
        jobs.stage_index_job(
            spark, _stage(folder), table, os.path.join(work, "checkpoint"),
            echo=echo, keep_failures=keep_failures, trigger=None,
        )
    )
    return table


def stage_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stage topic streamed into daily index partitions, parse failures tagged."""
    table = _stage_index(spark, folder, "stage-index", echo=True, keep_failures=True)
    return read_table(spark, table, schemas.INDEX_DOCUMENT)


def daily_index_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded stage documents appended to daily index partitions."""
    table = _stage_index(spark, folder, "daily-index", echo=False, keep_failures=False)
    return read_table(spark, table, schemas.INDEX_DOCUMENT).select(*STAGE_INDEX_COLUMNS)


def raw_to_daily_index(spark: SparkSession, folder: str) -> DataFrame:
    """The shipped path end to end: raw reports to daily index partitions in one query."""
    work = work_dir(spark, "raw-to-index")
    table = os.path.join(work, "index")
    _run(
        jobs.raw_to_daily_index(
            spark, _raw(folder), table, os.path.join(work, "quarantine"), os.path.join(work, "checkpoint"), trigger=None
        )
    )
    return read_table(spark, table, schemas.INDEX_DOCUMENT).select(*STAGE_INDEX_COLUMNS)


def raw_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill twice into one table; the second run must leave it unchanged."""
    work = work_dir(spark, "backfill")
    table, quarantine = os.path.join(work, "index"), os.path.join(work, "quarantine")
    for _ in range(2):
        jobs.raw_backfill(spark, _raw(folder), table, quarantine)
    return read_table(spark, table, schemas.INDEX_DOCUMENT).select(*STAGE_INDEX_COLUMNS)


INDEX_DOC_COLUMNS = [
    "doc_id", "index_name", "ingest_ts", "bikeNum", "battery", "location", "coordX", "coordY",
    "address", "datePosition", "lastUpdate", "tags", "message",
]


def index_dedup_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Store the index documents as a day-partitioned table, then rewrite it twice."""
    work = work_dir(spark, "index-dedup")
    table = os.path.join(work, "index")
    spark.read.parquet(table_path(folder, INDEX)).write.partitionBy("index_name").parquet(table)
    for run in range(2):
        jobs.rewrite_without_redeliveries(spark, table, os.path.join(work, f"staging-{run}"))
    return spark.read.parquet(table).select(*INDEX_DOC_COLUMNS)


def micro_batch_map(spark: SparkSession, folder: str) -> DataFrame:
    """Stage documents computed batch by batch on a stream; the union of all batches.

    A batch takes a file for every core, as a batch of one file would leave the others idle.
    """
    work = work_dir(spark, "micro-batch")
    table = os.path.join(work, "out")
    source = _raw(folder, max_files_per_batch=spark.sparkContext.defaultParallelism)
    _run(state.micro_batch_map(spark, source, table, os.path.join(work, "cp"), trigger=None))
    return read_table(spark, table, f"partition int, offset long, {schemas.STAGE_DOCUMENT_DDL}")


def stream_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Which rows each batch's sink and preview received, from one computation per batch."""
    work = work_dir(spark, "fan-out")
    sink, preview = os.path.join(work, "sink"), os.path.join(work, "preview")
    _run(state.fan_out(spark, _raw(folder), sink, preview, os.path.join(work, "cp"), trigger=None))
    read = lambda path, output: read_table(spark, path, "partition int, offset long").select(F.lit(output).alias("output"), "partition", "offset")
    return read(sink, "sink").unionByName(read(preview, "preview"))


def _last_emitted(emitted: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for each key."""
    rest = [c for c in emitted.columns if c not in keys and c != "batch"]
    best = emitted.groupBy(*keys).agg(F.max(F.struct("batch", *rest)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in rest])


def current_positions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Current positions kept as streaming state; the last row emitted per bike."""
    work = work_dir(spark, "positions-stream")
    table = os.path.join(work, "emitted")
    _run(state.current_positions_stream(spark, _raw(folder), table, os.path.join(work, "cp"), trigger=None))
    return _last_emitted(read_table(spark, table, f"{schemas.CURRENT_POSITION}, batch string"), ["bikeNum"]).select(*positions.POSITION_COLUMNS)


def tile_counts_stream(spark: SparkSession, folder: str, zoom: int = 14) -> DataFrame:
    """Running report counts per tile from the stream; the last count emitted per tile."""
    work = work_dir(spark, "tiles-stream")
    table = os.path.join(work, "emitted")
    _run(state.tile_counts_stream(spark, _raw(folder), table, os.path.join(work, "cp"), zoom=zoom, trigger=None))
    return _last_emitted(read_table(spark, table, "zoom int, x int, y int, n long, batch string"), ["zoom", "x", "y"]).select("zoom", "x", "y", "n")


def windowed_tile_counts(spark: SparkSession, folder: str, zoom: int = 14) -> DataFrame:
    """Reports per tile and hour of broker time, counted by the stream; the last count emitted for each."""
    work = work_dir(spark, "windowed-tiles")
    table = os.path.join(work, "emitted")
    _run(state.windowed_tile_counts(spark, _raw(folder), table, os.path.join(work, "cp"), zoom=zoom, trigger=None))
    last = _last_emitted(read_table(spark, table, f"{state.WINDOW_COUNT}, batch string"), ["window_start", "zoom", "x", "y"])
    return last.select("window_start", "window_end", "zoom", "x", "y", "n")


def stream_dedup(spark: SparkSession, folder: str, window_seconds: int = 600) -> DataFrame:
    """Raw records kept after dropping bodies repeated within `window_seconds`."""
    work = work_dir(spark, "stream-dedup")
    table = os.path.join(work, "kept")
    _run(state.stream_dedup(spark, _raw(folder), table, os.path.join(work, "cp"), window_seconds=window_seconds, trigger=None))
    return read_table(spark, table, "partition int, offset long, timestamp timestamp, value binary")


def fleet_map_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The positions table kept up to date by the stream, as left after the last batch."""
    work = work_dir(spark, "fleet-map")
    table, snapshot = os.path.join(work, "positions"), os.path.join(work, "tiles")
    _run(jobs.fleet_map_refresh(spark, _raw(folder), table, snapshot, os.path.join(work, "cp"), trigger=None))
    return jobs.latest_version(spark, table).select(*positions.POSITION_COLUMNS)


def silence_alerts(spark: SparkSession, folder: str, limit_seconds: int = alerts.ONE_DAY) -> DataFrame:
    """Alerts for bikes that sent nothing for a day, as they stand after the last batch."""
    work = work_dir(spark, "silence-alerts")
    table, changes = os.path.join(work, "activity"), os.path.join(work, "changes")
    _run(alerts.silence_alerts(spark, _raw(folder), table, changes, os.path.join(work, "cp"), limit_seconds=limit_seconds, trigger=None))
    return alerts.current_alerts(spark, table, limit_seconds)


def index_cleanup_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily index that the stage topic gives, cleaned of redelivered copies in place."""
    table = _stage_index(spark, folder, "index-cleanup", echo=False, keep_failures=True)
    cleanup.clean_index(spark, table, os.path.join(os.path.dirname(table), "journal"))
    return read_table(spark, table, schemas.INDEX_DOCUMENT)


def quarantine_redrive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined reports that are re-admitted once their times are read by a wider rule."""
    paths = _typed(spark, folder, "redrive")
    table, journal = (os.path.join(os.path.dirname(paths["quarantine"]), name) for name in ("typed", "journal"))
    cleanup.readmit_quarantined(spark, paths["quarantine"], table, journal)
    return read_table(spark, table, schemas.TYPED_TABLE)


def position_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """One clean position history, merged from the daily indices and the raw topic."""
    work = work_dir(spark, "position-history")
    table, journal = os.path.join(work, "history"), os.path.join(work, "journal")
    typed = reports.typed_records(reports.check_reports(read_topic(spark, table_path(folder, RAW))))
    for rows in (history.from_index(spark.read.parquet(table_path(folder, INDEX))), history.from_raw(typed)):
        cleanup.update_history(spark, table, rows, journal)
    return read_table(spark, table, history.HISTORY).drop("arrived")


def open_trips_job(spark: SparkSession, folder: str, min_bikes: int = 5, max_zoom: int = 14, min_zoom: int = 10) -> DataFrame:
    """Trips published as open data, in rows that enough bikes share; read back from the published files."""
    published = os.path.join(work_dir(spark, "open-trips"), "trips")
    typed = reports.typed_records(reports.check_reports(read_topic(spark, table_path(folder, RAW))))
    trips.open_trips(trips.bike_trips(typed), min_bikes, max_zoom, min_zoom).write.partitionBy("day").parquet(published)
    return read_table(spark, published, trips.OPEN_TRIPS)


def index_rollup_job(spark: SparkSession, folder: str, keep: int = 7, zoom: int = 14) -> DataFrame:
    """Store the index documents by day, then replace the old days by hourly counts per tile; return the counts."""
    work = work_dir(spark, "index-rollup")
    table, counts, journal = (os.path.join(work, name) for name in ("index", "counts", "journal"))
    spark.read.parquet(table_path(folder, INDEX)).write.partitionBy("index_name").parquet(table)
    cleanup.roll_up_index(spark, table, counts, journal, keep, zoom)
    return read_table(spark, counts, schemas.INDEX_ROLLUP)


def topic_repartition_job(spark: SparkSession, folder: str, partitions: int = 8) -> DataFrame:
    """The raw topic moved to one with several partitions, each bike's reports in one of them; return what was published."""
    work = work_dir(spark, "repartition")
    published = os.path.join(work, "topic")
    _run(jobs.repartition_job(spark, _raw(folder), Topic(path=published), os.path.join(work, "cp"), partitions=partitions, trigger=None))
    return read_table(spark, published, schemas.REPARTITIONED)


def search_export_job(spark: SparkSession, folder: str, max_mb: float = 10) -> DataFrame:
    """The daily indices exported as bulk-load files for a search server, with a template of field types; read back from the files."""
    work = work_dir(spark, "search-export")
    files = os.path.join(work, "documents")
    bulk_files.write_index_template(spark, os.path.join(work, "template"))
    bulk_files.write_bulk_files(spark.read.parquet(table_path(folder, INDEX)), files, max_mb)
    return bulk_files.read_bulk_files(spark, files)
