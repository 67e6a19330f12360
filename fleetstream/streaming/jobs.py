"""End-to-end jobs: raw topic to stage and typed topics, and topics to daily indices.

Each job is one streaming query. Its micro-batch is computed once
(persisted), then feeds the preview, the sink, the quarantine and the flow
counts. All writes are idempotent by batch id, and the checkpoint makes a
restart resume where the last committed batch ended.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetstream import schemas
from fleetstream.functions import encode, text
from fleetstream.operators import positions, reports, stage, tiles
from fleetstream.operators.sequence import materialize
from fleetstream.sources import read_table, read_topic, read_topic_stream
from fleetstream.streaming import runner, sinks


@dataclass
class Topic:
    """Where records come from or go to: a Kafka topic or a folder of envelope files."""

    path: str | None = None
    brokers: str | None = None
    topic: str | None = None
    start: str = "earliest"
    max_files_per_batch: int | None = None
    max_records_per_batch: int | None = None
    min_partitions: int | None = None
    group_id: str | None = None
    #: Further options of the Kafka source or sink, such as kafka.security.protocol.
    options: dict[str, str] | None = None
    #: First partition that a job writes in a folder of envelope files which several producers share.
    first_partition: int = 0

    def stream(self, spark: SparkSession) -> DataFrame:
        return read_topic_stream(
            spark,
            self.path,
            brokers=self.brokers,
            topic=self.topic,
            start=self.start,
            max_files_per_batch=self.max_files_per_batch,
            max_records_per_batch=self.max_records_per_batch,
            min_partitions=self.min_partitions,
            group_id=self.group_id,
            options=self.options,
        )


@dataclass
class Outputs:
    """Optional side outputs of a job."""

    quarantine: str | None = None
    metrics: str | None = None
    preview_rows: int = 10


def _check_on_error(on_error: str, outputs: Outputs) -> None:
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    if on_error == "quarantine" and not outputs.quarantine:
        raise ValueError("on_error='quarantine' needs a quarantine table")


def _flow_observation(path: str) -> tuple[Observation, list]:
    err = F.col("error")
    exprs = [F.count(F.lit(1)).alias("rejected")] + [
        F.count_if(err == code).alias(code) for code in schemas.ERROR_CODES
    ]
    return Observation(f"{path}_rejected"), exprs


def _validated_stream(spark: SparkSession, source: Topic, path: str, on_error: str) -> DataFrame:
    checked = reports.check_reports(source.stream(spark))
    err = F.col(f"{path}_error")
    # Counts per micro-batch in the query's progress (observedMetrics).
    checked = checked.observe(
        f"{path}_flow",
        F.count(F.lit(1)).alias("received"),
        F.count_if(err.isNull()).alias("accepted"),
        *[F.count_if(err == c).alias(c) for c in schemas.ERROR_CODES],
    )
    return reports.fail_on_error(checked, path) if on_error == "fail" else checked


def _process_path(
    batch: DataFrame,
    batch_id: int,
    path: str,
    build_output: Callable[[DataFrame], DataFrame],
    write_output: Callable[[DataFrame, int], None],
    outputs: Outputs,
    label: str,
) -> None:
    batch = slim(batch, path).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = build_output(batch)
        sent = Observation(f"{path}_sent")
        rejected_counts = {"rejected": 0, **{c: 0 for c in schemas.ERROR_CODES}}
        obs = None
        # The preview, the sink and the quarantine read the same cached batch and
        # write to different places, so they run as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=2) as pool:
            side = [
                pool.submit(
                    sinks.print_preview,
                    out,
                    outputs.preview_rows,
                    f"{label} batch {batch_id}",
                    ("source_partition", "source_offset"),
                )
            ]
            if outputs.quarantine:
                obs, exprs = _flow_observation(path)
                rejected = reports.quarantine(batch, path).observe(obs, *exprs)
                side.append(pool.submit(sinks.write_quarantine, rejected, outputs.quarantine, batch_id))
            write_output(out.observe(sent, F.count(F.lit(1)).alias("sent")), batch_id)
            for task in side:
                task.result()
        if obs is not None:
            rejected_counts = obs.get
        if outputs.metrics:
            # Of the cached batch: measured apart from what was sent and rejected.
            received, accepted = batch.agg(F.count("*"), F.count_if(F.col(f"{path}_error").isNull())).first()
            row = {
                "path": path,
                "received": received,
                "accepted": accepted,
                "sent": sent.get["sent"],
                **{c: rejected_counts[c] for c in schemas.ERROR_CODES},
            }
            spark = batch.sparkSession
            sinks.write_batch(spark.createDataFrame([row], FLOW_SCHEMA), outputs.metrics, batch_id)
    finally:
        batch.unpersist()


def slim(checked: DataFrame, path: str) -> DataFrame:
    """The columns a path's outputs need, with the raw body kept only for rejected records.

    This is what a micro-batch or a backfill caches, so the decoded text and the bodies
    of accepted records are not held twice.
    """
    err = F.col(f"{path}_error")
    drop = {"text", "malformed", "value"} | {c for c in checked.columns if c.startswith("in_")}
    keep = [c for c in checked.columns if c not in drop]
    return checked.select(*keep, F.when(err.isNotNull(), F.col("value")).alias("value"))


FLOW_SCHEMA = (
    "path string, received long, accepted long, sent long, "
    "malformed long, missing_field long, bad_coordinates long, bad_timestamp long"
)


def normalize_job(
    spark: SparkSession,
    source: Topic,
    destination: Topic,
    checkpoint: str,
    *,
    on_error: str = "fail",
    outputs: Outputs | None = None,
    trigger: str | None = runner.ONE_SECOND,
    partitions: int = 1,
):
    """Raw reports to stage documents, published as unkeyed compact JSON.

    With on_error='fail' the query stops at the first rejected record; with
    'quarantine' rejected records go to `outputs.quarantine` with their code.
    """
    outputs = outputs or Outputs()
    _check_on_error(on_error, outputs)
    stream = _validated_stream(spark, source, "document", on_error)

    def build(batch: DataFrame) -> DataFrame:
        docs = reports.stage_json_documents(batch, ["partition", "offset", "timestamp"])
        return docs.select(
            F.col("partition").alias("source_partition"),
            F.col("offset").alias("source_offset"),
            "timestamp",
            F.lit(None).cast("binary").alias("key"),
            text.encode_utf8(F.col("json")).alias("value"),
        )

    def write(out: DataFrame, batch_id: int) -> None:
        sinks.publish_records(
            out, batch_id, destination.path, brokers=destination.brokers, topic=destination.topic,
            partitions=partitions, first_partition=destination.first_partition, options=destination.options,
        )

    def process(batch: DataFrame, batch_id: int) -> None:
        _process_path(batch, batch_id, "document", build, write, outputs, "stage documents")

    return runner.start(stream, process, checkpoint, trigger=trigger, name=None)


def typed_job(
    spark: SparkSession,
    source: Topic,
    destination: Topic,
    checkpoint: str,
    *,
    on_error: str = "fail",
    outputs: Outputs | None = None,
    trigger: str | None = runner.ONE_SECOND,
    partitions: int = 1,
):
    """Raw reports to typed records, published keyed by device name."""
    outputs = outputs or Outputs()
    _check_on_error(on_error, outputs)
    stream = _validated_stream(spark, source, "typed", on_error)

    def build(batch: DataFrame) -> DataFrame:
        msgs = reports.typed_messages(batch, ["partition", "offset", "timestamp"])
        return msgs.select(
            F.col("partition").alias("source_partition"),
            F.col("offset").alias("source_offset"),
            "timestamp",
            "key",
            text.encode_utf8(F.col("value")).alias("value"),
        )

    def write(out: DataFrame, batch_id: int) -> None:
        sinks.publish_records(
            out, batch_id, destination.path, brokers=destination.brokers, topic=destination.topic,
            partitions=partitions, first_partition=destination.first_partition, options=destination.options,
        )

    def process(batch: DataFrame, batch_id: int) -> None:
        _process_path(batch, batch_id, "typed", build, write, outputs, "typed records")

    return runner.start(stream, process, checkpoint, trigger=trigger)


def repartition_job(
    spark: SparkSession,
    source: Topic,
    destination: Topic,
    checkpoint: str,
    *,
    partitions: int = 8,
    trigger: str | None = runner.ONE_SECOND,
):
    """Copy a raw topic, every record once, to one with more partitions, keyed by device name.

    All reports of a bike share a partition and keep their order. Records without a readable name,
    malformed and empty ones included, have no key and are spread over all partitions. Bodies and
    broker times are unchanged.
    """
    checked = reports.check_reports(source.stream(spark))
    keyed = checked.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "timestamp",
        F.when(~F.col("malformed"), text.encode_utf8(F.col("bikeNum"))).alias("key"),
        "value",
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        sinks.publish_records(
            batch, batch_id, destination.path, brokers=destination.brokers, topic=destination.topic,
            partitions=partitions, first_partition=destination.first_partition, options=destination.options,
        )

    return runner.start(keyed, process, checkpoint, trigger=trigger)


def direct_index_job(
    spark: SparkSession,
    source: Topic,
    table: str,
    checkpoint: str,
    *,
    run_date: dt.date | None = None,
    prefix: str = schemas.DEFAULT_INDEX_PREFIX,
    on_error: str = "fail",
    outputs: Outputs | None = None,
    trigger: str | None = runner.ONE_SECOND,
):
    """Raw reports to typed records appended to one index named for the run date.

    The name is fixed when the job starts and never rolls over.
    """
    outputs = outputs or Outputs()
    _check_on_error(on_error, outputs)
    run_date = run_date or dt.date.today()
    name = f"{prefix}{run_date:%Y.%m.%d}"
    stream = _validated_stream(spark, source, "typed", on_error)

    def build(batch: DataFrame) -> DataFrame:
        recs = reports.typed_records(batch, ["partition", "offset"])
        return recs.withColumn("index_name", F.lit(name)).withColumnRenamed(
            "partition", "source_partition"
        ).withColumnRenamed("offset", "source_offset")

    def write(out: DataFrame, batch_id: int) -> None:
        restored = out.withColumnRenamed("source_partition", "partition").withColumnRenamed("source_offset", "offset")
        sinks.write_index(restored, table, batch_id)

    def process(batch: DataFrame, batch_id: int) -> None:
        _process_path(batch, batch_id, "typed", build, write, outputs, f"index {name}")

    return runner.start(stream, process, checkpoint, trigger=trigger)


def stage_index_job(
    spark: SparkSession,
    source: Topic,
    table: str,
    checkpoint: str,
    *,
    prefix: str = schemas.DEFAULT_INDEX_PREFIX,
    echo: bool = True,
    keep_failures: bool = True,
    trigger: str | None = runner.ONE_SECOND,
):
    """Stage topic to daily index partitions: one document per message.

    Undecodable messages are stored tagged, with their text; with
    `keep_failures=False` only decoded documents are appended. With `echo`,
    every document is printed, as the indexing pipeline's stdout output does.
    """
    stream = stage.scan_stage(source.stream(spark))
    if not keep_failures:
        stream = stream.filter(~F.col("parse_failure"))

    def process(batch: DataFrame, batch_id: int) -> None:
        docs = stage.stage_documents_for_index(batch, prefix)
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if echo:
                sinks.echo_rows(docs.select(F.to_json(F.struct("*")).alias("doc")), "doc")
            sinks.write_index(docs, table, batch_id)
        finally:
            batch.unpersist()

    return runner.start(stream, process, checkpoint, trigger=trigger)


def index_documents_from_raw(checked: DataFrame, prefix: str = schemas.DEFAULT_INDEX_PREFIX) -> DataFrame:
    """Document-valid raw records as daily index rows, dated by broker time."""
    docs = reports.stage_documents(checked, ["partition", "offset", "timestamp"])
    return docs.select(
        "partition",
        "offset",
        encode.index_name(F.col("timestamp"), prefix).alias("index_name"),
        F.col("timestamp").alias("ingest_ts"),
        *schemas.STAGE_FIELDS,
    )


def raw_to_daily_index(
    spark: SparkSession,
    source: Topic,
    table: str,
    quarantine_table: str,
    checkpoint: str,
    *,
    prefix: str = schemas.DEFAULT_INDEX_PREFIX,
    preview_rows: int = 10,
    trigger: str | None = runner.ONE_SECOND,
):
    """The shipped path end to end in one query: raw reports to daily index partitions."""
    checked = reports.check_reports(source.stream(spark))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = slim(batch, "document").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            docs = index_documents_from_raw(batch, prefix)
            sinks.print_preview(
                docs.select("partition", "offset", encode.stage_json().alias("json")), preview_rows, f"batch {batch_id}"
            )
            sinks.write_index(docs, table, batch_id)
            sinks.write_quarantine(reports.quarantine(batch, "document"), quarantine_table, batch_id)
        finally:
            batch.unpersist()

    return runner.start(checked, process, checkpoint, trigger=trigger)


def raw_backfill(
    spark: SparkSession,
    source: Topic,
    table: str,
    quarantine_table: str,
    *,
    prefix: str = schemas.DEFAULT_INDEX_PREFIX,
) -> None:
    """Rebuild the daily index from the whole retained raw topic, as a batch.

    Each day partition the input touches is replaced in full (dynamic
    partition overwrite); other days are left as they are, so a rerun gives
    the same table. The quarantine is replaced the same way.

    A table that streaming jobs write keeps a folder for each batch inside each
    day. There, the day's documents get one folder and all others of the day are
    emptied one by one, so merge its files first (`compaction.compact_index`)
    and let no job write to it meanwhile.
    """
    by = ["index_name", sinks.BATCH] if sinks.BATCH in read_columns(spark, table) else ["index_name"]
    checked = reports.check_reports(read_topic(spark, source.path, brokers=source.brokers, topic=source.topic, options=source.options))
    checked = slim(checked, "document").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        docs = index_documents_from_raw(checked, prefix)
        covered = checked.select(encode.index_name(F.col("timestamp"), prefix).alias("index_name")).distinct()
        stored = read_table(spark, table, ", ".join(f"{c} string" for c in by)).distinct()
        touched = materialize(stored.join(covered, "index_name", "left_semi"))
        placed = docs.withColumn(sinks.BATCH, F.lit("backfill")) if sinks.BATCH in by else docs
        sinks.replace_partitions(placed, touched, table, by)
        rejected = reports.quarantine(checked, "document").withColumn(
            "index_name", encode.index_name(F.col("timestamp"), prefix)
        )
        rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("index_name").parquet(
            quarantine_table
        )
    finally:
        checked.unpersist()


def rewrite_without_redeliveries(spark: SparkSession, table: str, staging: str) -> None:
    """Rewrite an index table without redelivered copies, replacing only the days touched.

    The kept rows of the touched days are first written to `staging` (a
    table cannot be overwritten while it is being read), then moved into
    the table with a dynamic partition overwrite. A rerun finds no copies
    and changes nothing.
    """
    from fleetstream.operators import duplicates

    docs = spark.read.parquet(table)
    dups = duplicates.index_duplicates(docs)
    dropped = dups.select(F.explode("drop_ids").alias("doc_id"))
    touched = materialize(docs.join(dropped, "doc_id", "left_semi").select("index_name").distinct())
    if touched.isEmpty():
        return
    kept = duplicates.without_redeliveries(docs).join(touched, "index_name", "left_semi")
    kept.write.mode("overwrite").partitionBy("index_name").parquet(staging)
    sinks.replace_partitions(spark.read.schema(docs.schema).parquet(staging), touched, table, ["index_name"])


VERSION = "version long, batch string, slot int"


def read_columns(spark: SparkSession, table: str) -> list[str]:
    """Columns of a stored table; none if it doesn't exist or is empty."""
    try:
        return spark.read.parquet(table).columns
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return []


def version_before(spark: SparkSession, table: str, schema: str, batch: str) -> tuple[int, DataFrame | None]:
    """Number and rows of the newest version of a two-slot table that `batch` didn't write; (0, None) if there is none."""
    versions = read_table(spark, table, f"{schema}, {VERSION}")
    last = versions.where(F.col("batch") != batch).agg(F.max("version")).first()[0]
    if last is None:
        return 0, None
    # Only that slot's files are read, so the rows can still be used once the other slot is replaced.
    return last, versions.where((F.col("slot") == last % 2) & (F.col("version") == last)).drop("version", "batch", "slot")


def write_slot(df: DataFrame, table: str, version: int, batch: str) -> None:
    (
        df.withColumns({"version": F.lit(version).cast("long"), "batch": F.lit(batch), "slot": F.lit(version % 2)})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slot")
        .parquet(table)
    )


def fleet_map_refresh(
    spark: SparkSession,
    source: Topic,
    positions_table: str,
    snapshot_table: str,
    checkpoint: str,
    *,
    zoom: int = 14,
    initial: str | None = None,
    trigger: str | None = runner.ONE_SECOND,
):
    """Keep a table of each bike's current position and a tile snapshot up to date.

    The table has two slots, written alternately (slot = version mod 2). A
    batch reads the newest version, upserts its typed records into it (a
    report replaces a stored one only if it ranks higher) and writes the
    result as the next version over the older slot, then writes the tile
    snapshot of the result the same way. Versions continue from the stored
    table, also under a new checkpoint. Each names the batch that wrote it, so
    a replayed batch starts from the same predecessor and rebuilds the same
    version. Readers take the newest version (`latest_version`).
    """
    typed = reports.typed_records(reports.check_reports(source.stream(spark)), ["partition", "offset"])

    def process(batch: DataFrame, batch_id: int) -> None:
        name = sinks.batch_name(batch_id)
        last, stored = version_before(spark, positions_table, schemas.CURRENT_POSITION, name)
        if stored is None and initial:
            stored = spark.read.parquet(initial)
        latest = positions.latest_per_bike(batch)
        merged = latest if stored is None else positions.merge_positions(stored, latest)
        version = last + 1
        write_slot(merged, positions_table, version, name)
        current = latest_version(spark, positions_table)
        write_slot(tiles.fleet_tile_counts(current, zoom), snapshot_table, version, name)

    return runner.start(typed, process, checkpoint, trigger=trigger)


def latest_version(spark: SparkSession, table: str, schema: str = schemas.CURRENT_POSITION) -> DataFrame:
    """The newest version of a two-slot table written by `fleet_map_refresh`; no rows of `schema` if it has none."""
    if not read_columns(spark, table):
        return spark.createDataFrame([], schema)
    versions = spark.read.parquet(table)
    last = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == last).drop("version", "batch", "slot")
