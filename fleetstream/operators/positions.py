"""Where bikes are: current positions, past positions and report-level checks.

All per-bike reductions are aggregations (`max` of a struct whose leading
fields are the ordering key), which Spark combines map-side before the
shuffle, so a bike with a huge share of the reports costs one partial row
per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.functions import geo, times
from fleetstream.operators.sequence import bucketed, previous_in_order, running_max

POSITION_COLUMNS = [
    "bikeNum",
    "partition",
    "offset",
    "bikeInStation",
    "battery",
    "coordX",
    "coordY",
    "address",
    "datePosition",
    "lastUpdate",
]
# Order of precedence between two reports of one bike.
RECENCY = ["datePosition", "lastUpdate", "offset", "partition"]
_PAYLOAD = ["bikeInStation", "battery", "coordX", "coordY", "address"]
TYPED_PAYLOAD = ["bikeInStation", "bikeNum", "battery", "coordX", "coordY", "address", "datePosition", "lastUpdate"]


def latest_per_bike(typed: DataFrame) -> DataFrame:
    """One row per bikeNum: the report with the greatest (datePosition, lastUpdate, offset, partition)."""
    best = F.max(F.struct(*[F.col(c) for c in RECENCY + _PAYLOAD])).alias("best")
    agg = typed.filter(F.col("bikeNum").isNotNull()).groupBy("bikeNum").agg(best)
    return agg.select("bikeNum", *[F.col(f"best.{c}").alias(c) for c in POSITION_COLUMNS[1:]])


def current_positions(typed: DataFrame) -> DataFrame:
    return latest_per_bike(typed)


def positions_as_of(typed: DataFrame, as_of) -> DataFrame:
    """Each bike's latest report with datePosition <= as_of (a TIMESTAMP_NTZ)."""
    moment = F.lit(as_of).cast("timestamp_ntz")
    return latest_per_bike(typed.filter(F.col("datePosition") <= moment))


def merge_positions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: a stored bike is replaced only by a report that ranks higher."""
    cols = POSITION_COLUMNS
    return latest_per_bike(stored.select(*cols).unionByName(updates.select(*cols)))


def deduplicate_reports(typed: DataFrame) -> DataFrame:
    """One typed record per equal payload: the first to arrive (timestamp, partition, offset)."""
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    agg = typed.groupBy(*TYPED_PAYLOAD).agg(first)
    return agg.select("first.partition", "first.offset", "first.timestamp", *TYPED_PAYLOAD)


def stale_reports(typed: DataFrame, limit_seconds: int = 600) -> DataFrame:
    """Reports whose fix is more than `limit_seconds` older than the report."""
    age = times.ntz_seconds_floor(F.col("datePosition"), F.col("lastUpdate"))
    return typed.select(
        "partition", "offset", "bikeNum", "datePosition", "lastUpdate", age.alias("age_seconds")
    ).filter(F.col("age_seconds") > limit_seconds)


def out_of_area(typed: DataFrame, lon_min: float, lon_max: float, lat_min: float, lat_max: float) -> DataFrame:
    """Reports outside the service box (bounds inside), or with a NaN coordinate."""
    x, y = F.col("coordX"), F.col("coordY")
    inside = x.between(lon_min, lon_max) & y.between(lat_min, lat_max)
    swapped = y.between(lon_min, lon_max) & x.between(lat_min, lat_max)
    outside = F.isnan(x) | F.isnan(y) | ~inside
    return typed.filter(outside).select("partition", "offset", "bikeNum", "coordX", "coordY", swapped.alias("swapped"))


def late_reports(typed: DataFrame, target_rows: int | None = None) -> DataFrame:
    """Reports that arrive after a report of the same bike with a newer position.

    Arrival order is (timestamp, partition, offset). Rows are split into
    ranges of arrival order so that one busy bike does not sit in one task.
    """
    bikes = typed.filter(F.col("bikeNum").isNotNull()).select(
        "bikeNum", "timestamp", "partition", "offset", "datePosition", "lastUpdate"
    )
    seen = running_max(
        bikes,
        ["bikeNum"],
        ["timestamp", "partition", "offset"],
        {
            "_seen": F.struct("datePosition", "lastUpdate"),
            "newest_seen": F.col("datePosition"),
        },
        **_target(target_rows),
    )
    late = seen.filter(F.col("_seen") > F.struct("datePosition", "lastUpdate"))
    behind = times.ntz_seconds_floor(F.col("datePosition"), F.col("newest_seen"))
    return late.select(
        "partition", "offset", "bikeNum", "datePosition", "newest_seen", behind.alias("behind_seconds")
    )


def _target(target_rows: int | None) -> dict:
    return {} if target_rows is None else {"target_rows": target_rows}


def bike_sessions(typed: DataFrame, gap_seconds: int = 900, target_rows: int | None = None) -> DataFrame:
    """Activity sessions per bike: a silent gap longer than `gap_seconds` starts a new one.

    One bucketed pass (see `sequence`): rows are checkpointed and shuffled
    once by (bike, range of reports). Inside a bucket, a report more than the gap
    after its predecessor starts a session. A small summary per bucket (its
    first report, last time and latest start) is carried across buckets to
    decide whether each bucket's first report starts a session and which
    start is the latest before it. Each report then belongs to the latest
    start at or before it, and sessions are summarized by an aggregation
    that combines map-side, so a bike that reports continuously never
    gathers in one task.
    """
    bikes = typed.filter(F.col("bikeNum").isNotNull()).select(
        "bikeNum", "datePosition", "lastUpdate", "offset", "partition", "coordX", "coordY"
    )
    rows = bucketed(bikes, ["bikeNum"], RECENCY, **_target(target_rows))
    gap = gap_seconds * times.MICROS_PER_SECOND

    def gap_after(earlier: Column) -> Column:
        return times.ntz_micros_between(earlier, F.col("datePosition")) > gap

    in_bucket = Window.partitionBy("bikeNum", "_bucket").orderBy(*RECENCY)
    point = F.struct(*[F.col(c) for c in RECENCY], F.col("coordX"), F.col("coordY"))
    local = (
        rows.withColumn("_p", point)
        .withColumn("_prev_local", F.lag("datePosition").over(in_bucket))
        .withColumn("_local_start", F.when(F.col("_prev_local").isNotNull() & gap_after(F.col("_prev_local")), F.col("_p")))
    )
    summary = local.groupBy("bikeNum", "_bucket").agg(
        F.min("_p").alias("_first"), F.max("datePosition").alias("_last"), F.max("_local_start").alias("_local_latest")
    )
    over_buckets = Window.partitionBy("bikeNum").orderBy("_bucket")
    prev_last = F.lag("_last").over(over_buckets)
    summary = summary.withColumn("_prev_last", prev_last)
    first_starts = F.col("_prev_last").isNull() | (
        times.ntz_micros_between(F.col("_prev_last"), F.col("_first.datePosition")) > gap
    )
    summary = summary.withColumn(
        "_bucket_latest", F.greatest(F.col("_local_latest"), F.when(first_starts, F.col("_first")))
    )
    before = over_buckets.rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        "bikeNum", "_bucket", "_prev_last", F.max("_bucket_latest").over(before).alias("_latest_before")
    )
    joined = local.join(carried, on=["bikeNum", "_bucket"], how="inner")
    prev = F.coalesce(F.col("_prev_local"), F.col("_prev_last"))
    marker = F.when(prev.isNull() | gap_after(prev), F.col("_p"))
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labelled = joined.withColumn("session", F.greatest(F.max(marker).over(upto), F.col("_latest_before")))
    sessions = labelled.groupBy("bikeNum", "session").agg(
        F.count(F.lit(1)).alias("n_reports"), F.max("_p").alias("last")
    )
    return sessions.select(
        "bikeNum",
        F.col("session.datePosition").alias("session_start"),
        F.col("last.datePosition").alias("session_end"),
        "n_reports",
        F.col("session.coordX").alias("start_x"),
        F.col("session.coordY").alias("start_y"),
        F.col("last.coordX").alias("end_x"),
        F.col("last.coordY").alias("end_y"),
    )


def station_dwell(typed: DataFrame, target_rows: int | None = None) -> DataFrame:
    """Spans each bike spent docked: runs of consecutive reports with bikeInStation = 1.

    Reports are taken in (datePosition, lastUpdate, offset, partition) order
    per bike; a span starts at a docked report whose predecessor is not
    docked (or that has none) and ends at the last docked report before the
    next undocked one. One row per span with its first and last position
    time, its report count and the point of its first report.
    """
    bikes = typed.filter(F.col("bikeNum").isNotNull()).select(
        "bikeNum", "datePosition", "lastUpdate", "offset", "partition", "bikeInStation", "coordX", "coordY"
    )
    with_prev = previous_in_order(bikes, ["bikeNum"], RECENCY, ["bikeInStation"], **_target(target_rows))
    docked = F.col("bikeInStation") == 1
    starts = docked & (F.col("prev").isNull() | ~F.coalesce(F.col("prev.bikeInStation") == 1, F.lit(False)))
    point = F.struct(*[F.col(c) for c in RECENCY], F.col("coordX"), F.col("coordY"))
    # Span starts and undocked reports are markers, led by their position so
    # the running maximum finds the latest one: for a docked report that is
    # its span's start; an undocked marker means the report is in no span.
    marker = F.when(starts, F.struct(point.alias("p"), F.lit(1).alias("docked"))).when(
        ~docked, F.struct(point.alias("p"), F.lit(0).alias("docked"))
    )
    marked = with_prev.withColumn("_mark", marker).drop("prev")
    labelled = running_max(
        marked, ["bikeNum"], RECENCY, {"_latest": F.col("_mark")}, inclusive=True, **_target(target_rows)
    )
    spans = labelled.filter(docked & (F.col("_latest.docked") == 1)).groupBy("bikeNum", F.col("_latest.p").alias("first")).agg(
        F.count(F.lit(1)).alias("n_reports"), F.max("datePosition").alias("dock_end")
    )
    return spans.select(
        "bikeNum",
        F.col("first.datePosition").alias("dock_start"),
        "dock_end",
        "n_reports",
        F.col("first.coordX").alias("coordX"),
        F.col("first.coordY").alias("coordY"),
    )


def daily_distance(typed: DataFrame, target_rows: int | None = None) -> DataFrame:
    """Metres each bike covered per report-clock day, over consecutive reports."""
    bikes = (
        typed.filter(F.col("bikeNum").isNotNull())
        .select("bikeNum", "datePosition", "lastUpdate", "offset", "partition", "coordX", "coordY")
        .withColumn("day", F.to_date(F.col("datePosition")))
    )
    with_prev = previous_in_order(
        bikes, ["bikeNum", "day"], RECENCY, ["coordX", "coordY"], **_target(target_rows)
    )
    step = geo.haversine_m(
        F.col("prev.coordY"), F.col("prev.coordX"), F.col("coordY"), F.col("coordX")
    )
    step = F.when(F.col("prev").isNull(), F.lit(0.0)).otherwise(step)
    return with_prev.groupBy("bikeNum", "day").agg(
        F.sum(step).alias("meters"), F.count(F.lit(1)).alias("n_reports")
    )
