"""Changing stored tables in place: cleaning, repairing and rolling up the index, emptying the quarantine, and merging the position history."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream import schemas
from fleetstream.operators import history, reports, tiles
from fleetstream.operators.duplicates import redelivered_documents
from fleetstream.operators.sequence import materialize
from fleetstream.sources import read_table
from fleetstream.streaming import jobs, sinks

PART = ["index_name", sinks.BATCH]


def clean_index(spark: SparkSession, table: str, journal: str) -> int:
    """Remove redelivered copies from an index table that `stage_index_job` writes; returns their number.

    Of documents with equal content, the first stays, whatever days they lie in. Documents that
    could not be decoded all stay. A second run finds nothing to remove.

    The table keeps every batch of the stream in a folder of its own. Only folders that lose
    documents are replaced, and the stream writes none of these again, so it can run meanwhile. What
    remains of them is first written to `journal`, a folder for this job alone. If a run is cut off
    while it replaces folders, the next one finds them there and finishes that first.
    """
    schema = f"{schemas.INDEX_DOCUMENT}, {sinks.BATCH} string"
    swap = sinks.PartitionSwap(spark, table, schema, PART, journal)
    swap.finish()
    documents = read_table(spark, table, schema)
    removed = materialize(redelivered_documents(documents, ["ingest_ts", "partition", "offset", *PART]))
    count = removed.count()
    if count:
        touched = removed.select(*PART).distinct()
        kept = documents.join(touched, PART, "left_semi").join(removed, ["partition", "offset", *PART], "left_anti")
        swap.replace(kept.select(*documents.columns), touched)
    return count


def repair_index(spark: SparkSession, raw: DataFrame, table: str, journal: str, prefix: str = schemas.DEFAULT_INDEX_PREFIX) -> DataFrame:
    """Add the raw reports that never reached an index table to their days; returns the documents added.

    `raw` holds records of the raw topic. A report has arrived if a document of any day equals what
    it is reshaped into, in every field. Where a repeated report is missing, all its records are added.
    A second run finds nothing to add.

    The table is one that streaming jobs write, with a folder for each batch. What is added gets a
    batch of its own in each day, so nothing stored is touched, and the jobs can run on. Those
    rows are written to `journal` first; if a run is cut off, the next one finishes it.
    """
    schema = f"{schemas.INDEX_DOCUMENT}, {sinks.BATCH} string"
    swap = sinks.PartitionSwap(spark, table, schema, PART, journal)
    swap.finish()
    # Stored once each, so that a report sent again and again meets one row.
    arrived = read_table(spark, table, schema).select(*schemas.STAGE_FIELDS).distinct().select(F.struct("*").alias("stored"))
    documents = jobs.index_documents_from_raw(reports.check_reports(raw), prefix)
    same = reduce(Column.__and__, (F.col(f"stored.{c}").eqNullSafe(F.col(c)) for c in schemas.STAGE_FIELDS))
    missing = materialize(documents.join(arrived, same, "left_anti"))
    if not missing.isEmpty():
        rows = missing.withColumns({"tags": F.lit(None), "message": F.lit(None), sinks.BATCH: F.lit(f"repaired.{uuid.uuid4().hex}")})
        typed = spark.createDataFrame([], schema).unionByName(rows)
        swap.replace(typed, typed.select(*PART))
    return missing


def roll_up_index(spark: SparkSession, table: str, counts: str, journal: str, keep: int = 7, zoom: int = 14) -> list[str]:
    """Replace all but the `keep` newest indices of a table by hourly counts per map tile; returns their names.

    `counts` is a table of `tiles.index_rollup` rows. They are written to `journal` first, with the
    names of the indices; then to that table, and only then are the documents removed. The next run
    finishes one that was cut off, so no document is lost or counted twice.

    No job may write to the old indices meanwhile. What arrives for one after it was rolled up
    stays a document, since it can't be added to a count of distinct bikes.
    """
    _finish_roll_up(spark, table, counts, journal)
    documents = read_table(spark, table, schemas.INDEX_DOCUMENT)
    # One name a day, so few.
    names = lambda rows: [r.index_name for r in rows.select("index_name").distinct().orderBy(F.desc("index_name")).collect()]
    done = set(names(read_table(spark, counts, schemas.INDEX_ROLLUP)))
    old = [name for name in names(documents)[keep:] if name not in done]
    if old:
        tiles.index_rollup(documents.where(F.col("index_name").isin(old)), zoom).write.mode("overwrite").parquet(f"{journal}/counts")
        spark.createDataFrame([(name,) for name in old], "index_name string").coalesce(1).write.mode("overwrite").parquet(f"{journal}/indices")
        _finish_roll_up(spark, table, counts, journal)
    return old


def _finish_roll_up(spark: SparkSession, table: str, counts: str, journal: str) -> None:
    """Store the counts that the journal holds and remove the documents counted, if there are any."""
    counted = read_table(spark, f"{journal}/indices", "index_name string").collect()
    if not counted:
        return
    rows = read_table(spark, f"{journal}/counts", schemas.INDEX_ROLLUP)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("index_name").parquet(counts)
    # Without rows, a partitioned write leaves no files, whatever folders the index had inside.
    nothing = spark.createDataFrame([], f"bikeNum string, {sinks.BATCH} string")
    for index in counted:
        nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(sinks.BATCH).parquet(f"{table}/index_name={index.index_name}")
    spark.createDataFrame([], "index_name string").write.mode("overwrite").parquet(f"{journal}/indices")


def readmit_quarantined(spark: SparkSession, quarantine: str, table: str, journal: str) -> int:
    """Move reports whose only fault is how a time is spelled from a quarantine to a typed table; returns their number.

    Times may have no fraction or one of any length (see `reports.with_wider_times`); what else was
    wrong with a report stays wrong. `table` gets the typed fields with partition, offset and
    timestamp.

    What comes from one batch of the quarantine goes to one partition of the table, written before
    the batch is replaced. So a run that was cut off between is simply repeated: it writes that
    partition again and doubles nothing. A second run finds nothing more to move.
    """
    schema = f"{schemas.QUARANTINE}, {sinks.BATCH} string"
    swap = sinks.PartitionSwap(spark, quarantine, schema, [sinks.BATCH], journal)
    swap.finish()
    held = read_table(spark, quarantine, schema)
    faulty = held.where(F.col("error") == schemas.BAD_TIMESTAMP)
    readable = materialize(reports.typed_records(reports.with_wider_times(reports.check_reports(faulty)), ["partition", "offset", "timestamp", sinks.BATCH]))
    count = readable.count()
    if count:
        named = readable.withColumn(sinks.BATCH, F.concat(F.lit("readmitted."), sinks.BATCH))
        named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(sinks.BATCH).parquet(table)
        touched = readable.select(sinks.BATCH).distinct()
        left = held.join(touched, sinks.BATCH, "left_semi").join(readable, ["partition", "offset", sinks.BATCH], "left_anti")
        swap.replace(left.select(*held.columns), touched)
    return count


def update_history(spark: SparkSession, table: str, rows: DataFrame, journal: str) -> None:
    """Add reports to a position history partitioned by day; only the days that they lie in are rewritten.

    `rows` come from `history.from_raw` or `history.from_index`. Stored and new rows compete for
    each moment of a bike, so reports may be added in any order, late or twice.
    """
    swap = sinks.PartitionSwap(spark, table, history.HISTORY, ["day"], journal)
    swap.finish()
    rows = materialize(history.first_sources(rows))
    days = rows.select("day").distinct()
    stored = read_table(spark, table, history.HISTORY).join(days, "day", "left_semi")
    swap.replace(history.first_sources(rows.unionByName(stored)), days)
