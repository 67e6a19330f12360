"""Trips of bikes from one docking to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.functions import geo, times
from fleetstream.operators.positions import RECENCY
from fleetstream.operators.sequence import TARGET_ROWS, bucketed, materialize


OPEN_TRIPS = "day date, zoom int, from_x int, from_y int, to_x int, to_y int, n_trips bigint, n_bikes bigint, mean_minutes double"


def bike_trips(typed: DataFrame, target_rows: int = TARGET_ROWS) -> DataFrame:
    """One row for each run of undocked reports between two docked ones of the same bike.

    Reports are taken in order of position time, update time, offset and partition. The docked
    reports around the run give the trip's start and end; `meters` sums the distances between
    consecutive reports from one to the other, and `n_reports` counts those between. A run without
    a docked report before or after it is no trip.

    Every report is labelled with the docked one before it, so a trip is a group that combines
    before the shuffle. Buckets of a bike's reports pass on their last report and last docked one
    (see `sequence`), so neither a busy bike nor a trip over many buckets gathers in one task.
    """
    bikes = typed.where("bikeNum is not null").select("bikeNum", *RECENCY, (F.col("bikeInStation") == 1).alias("docked"), "coordX", "coordY")
    rows = bucketed(bikes, ["bikeNum"], RECENCY, target_rows).withColumn("at", F.struct(*RECENCY, "coordX", "coordY"))
    dock = F.when(F.col("docked"), F.col("at"))

    ends = rows.groupBy("bikeNum", "_bucket").agg(F.max("at").alias("last"), F.max(dock).alias("last_dock"))
    buckets = Window.partitionBy("bikeNum").orderBy("_bucket")
    carried = ends.select(
        "bikeNum",
        "_bucket",
        F.lag("last").over(buckets).alias("last"),
        F.max("last_dock").over(buckets.rowsBetween(Window.unboundedPreceding, -1)).alias("last_dock"),
    )
    here = Window.partitionBy("bikeNum", "_bucket").orderBy(*RECENCY)
    labelled = rows.join(carried, ["bikeNum", "_bucket"]).select(
        "bikeNum",
        "docked",
        "at",
        F.coalesce(F.lag("at").over(here), "last").alias("previous"),
        F.greatest(F.max(dock).over(here.rowsBetween(Window.unboundedPreceding, -1)), "last_dock").alias("start"),
    )
    meters = geo.haversine_m(F.col("previous.coordY"), F.col("previous.coordX"), F.col("at.coordY"), F.col("at.coordX"))
    trips = labelled.where("start is not null").groupBy("bikeNum", "start").agg(
        F.max(dock).alias("end"), F.count_if(~F.col("docked")).alias("n_reports"), F.sum(meters).alias("meters")
    )
    return trips.where("end is not null and n_reports > 0").select(
        "bikeNum",
        F.col("start.partition").alias("start_partition"),
        F.col("start.offset").alias("start_offset"),
        F.col("start.datePosition").alias("start_time"),
        F.col("end.datePosition").alias("end_time"),
        F.col("start.coordX").alias("start_x"),
        F.col("start.coordY").alias("start_y"),
        F.col("end.coordX").alias("end_x"),
        F.col("end.coordY").alias("end_y"),
        "n_reports",
        "meters",
    )


def open_trips(trips: DataFrame, min_bikes: int = 5, max_zoom: int = 14, min_zoom: int = 10) -> DataFrame:
    """Trips counted by day and map tiles of both ends, in rows that at least `min_bikes` bikes share.

    Trips are grouped at `max_zoom` first. What too few bikes share is grouped again one zoom lower,
    and so on down to `min_zoom`; trips still alone there are left out, as are those with an end off
    the map. So each trip counts in one row at most.

    Trips are first summed for each bike, day and pair of tiles. Each step sums those sums by the
    tiles' parents, so the rows only get fewer, and a group shared by many bikes combines before
    the shuffle.
    """
    ends = {f"{end}_{axis}": tile for end, at in (("from", "start"), ("to", "end")) for axis, tile in zip("xy", geo.tile_xy(F.col(f"{at}_x"), F.col(f"{at}_y"), max_zoom))}
    group = ["day", *ends]
    day = F.to_date("start_time").alias("day")
    micros = times.ntz_micros_between(F.col("start_time"), F.col("end_time"))
    placed = trips.select("bikeNum", day, micros.alias("micros"), *(tile.alias(name) for name, tile in ends.items())).dropna(subset=list(ends))
    left = materialize(placed.groupBy("bikeNum", *group).agg(F.count("*").alias("n"), F.sum("micros").alias("micros")))

    published = []
    for zoom in range(max_zoom, min_zoom - 1, -1):
        counts = materialize(left.groupBy(*group).agg(F.sum("n").alias("n_trips"), F.count("*").alias("n_bikes"), F.sum("micros").alias("micros")))
        shared = counts.where(F.col("n_bikes") >= min_bikes)
        minutes = F.col("micros") / (60 * times.MICROS_PER_SECOND) / F.col("n_trips")
        published.append(shared.select("day", F.lit(zoom).alias("zoom"), *ends, "n_trips", "n_bikes", minutes.alias("mean_minutes")))
        if zoom > min_zoom:
            parents = [F.shiftright(name, 1).alias(name) for name in ends]
            rest = left.join(shared, group, "left_anti").select("bikeNum", "day", *parents, "n", "micros")
            left = materialize(rest.groupBy("bikeNum", *group).agg(F.sum("n").alias("n"), F.sum("micros").alias("micros")))
    return reduce(DataFrame.unionByName, published)
