"""The fleet over time: where bikes stood at every full hour, and where trips will start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND, ntz_micros_between
from fleetstream.operators.positions import RECENCY
from fleetstream.operators.sequence import materialize
from fleetstream.operators.tiles import with_tile

HISTORY_DAYS, BACKTEST_DAYS = 21, 7
#: Days that the fleet's own pattern may weigh as much as, beside a tile's counts.
WEIGHTS = (0.0, 2.0, 5.0, 10.0, 20.0, 50.0, 200.0, 1000.0)


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _hours(time: Column) -> Column:
    """Full hours from 1970 to a TIMESTAMP_NTZ, rounded down."""
    return F.floor(ntz_micros_between(_epoch(), time) / MICROS_PER_HOUR)


def _hour_time(hours: Column) -> Column:
    return F.timestamp_add("HOUR", hours.cast("int"), _epoch())


def hourly_fleet(typed: DataFrame, zoom: int = 14, max_age_seconds: int = 86_400) -> DataFrame:
    """hour, zoom, x, y, n_bikes and n_docked for every full hour and tile with bikes.

    A bike stands where its latest report up to the hour puts it, unless that is older than
    `max_age_seconds`. Hours after the newest report are left out.

    Only a bike's last report before each full hour matters, so reports are reduced to those before
    the shuffle. Each then stands for a span of hours, and a tile's count is the running sum of
    spans begun less spans ended: no row is made for a bike and hour.
    """
    bikes = typed.where("bikeNum is not null").withColumn("hour", -_hours_before(F.col("datePosition")))
    latest = F.max(F.struct(*RECENCY, "bikeInStation", "coordX", "coordY")).alias("at")
    last = materialize(bikes.groupBy("bikeNum", "hour").agg(latest))
    end = last.agg(_hours(F.max("at.datePosition"))).first()[0]
    kept_until = F.floor((ntz_micros_between(_epoch(), F.col("at.datePosition")) + max_age_seconds * MICROS_PER_SECOND) / MICROS_PER_HOUR)
    following = F.lead("hour").over(Window.partitionBy("bikeNum").orderBy("hour"))
    spans = last.select("hour", F.least(following, kept_until + 1, F.lit(end).cast("long") + 1).alias("until"), "at.*").where("hour < until")
    placed = with_tile(spans, zoom).where("x is not null").withColumn("docked", (F.col("bikeInStation") == 1).cast("long"))
    steps = F.explode(F.array(F.struct("hour", F.lit(1).alias("n")), F.struct(F.col("until").alias("hour"), F.lit(-1).alias("n"))))
    changes = placed.select("x", "y", "docked", steps.alias("step")).groupBy("x", "y", "step.hour").agg(
        F.sum("step.n").alias("n"), F.sum(F.col("step.n") * F.col("docked")).alias("docked")
    )
    tile = Window.partitionBy("x", "y").orderBy("hour")
    counts = changes.select("x", "y", "hour", F.lead("hour").over(tile).alias("until"), F.sum("n").over(tile).alias("n_bikes"), F.sum("docked").over(tile).alias("n_docked"))
    hours = counts.where("n_bikes > 0").withColumn("hour", F.explode(F.sequence("hour", F.col("until") - 1)))
    return hours.select(_hour_time(F.col("hour")).alias("hour"), F.lit(zoom).alias("zoom"), "x", "y", "n_bikes", "n_docked")


def _hours_before(time: Column) -> Column:
    """Full hours from a TIMESTAMP_NTZ to 1970, rounded down: negated, the first full hour not before it."""
    return F.floor(-ntz_micros_between(_epoch(), time) / MICROS_PER_HOUR)


def trip_demand(trips: DataFrame, week_start, zoom: int = 14) -> DataFrame:
    """hour, zoom, x, y, forecast and actual: trips that start in each tile and hour of a week.

    `trips` has start_time, start_x and start_y. The forecast learns from the HISTORY_DAYS before
    `week_start` (a full hour), for tiles with a trip in them. A tile's mean count at an hour of day
    is noisy where trips are few, so it is drawn towards what the tile's trips would be if they
    followed the whole fleet's day. How far is fitted: the last BACKTEST_DAYS are forecast from the
    days before, and the weight with the least squared error is taken.

    All of this is sums by tile and hour of day, so its size is that of the map, not of the trips.
    """
    start = F.lit(week_start).cast("timestamp_ntz")
    hour = F.floor(ntz_micros_between(start, F.col("start_time")) / MICROS_PER_HOUR)
    counts = materialize(
        with_tile(trips, zoom, "start_x", "start_y").where("x is not null").groupBy("x", "y", hour.alias("hour")).agg(F.count("*").alias("n"))
        .where(F.col("hour").between(-24 * HISTORY_DAYS, 24 * 7 - 1))
    )
    past, late = F.col("hour") < 0, F.col("hour").between(-24 * BACKTEST_DAYS, -1)
    n, none = F.col("n"), F.lit(0)
    sums = counts.where(past).groupBy("x", "y", F.pmod("hour", F.lit(24)).alias("of_day")).agg(
        F.sum(n).alias("whole"), F.sum(F.when(late, none).otherwise(n)).alias("early"), F.sum(F.when(late, n).otherwise(0)).alias("late"), F.sum(F.when(late, n * n).otherwise(0)).alias("squares")
    )
    grid = sums.select("x", "y").distinct().withColumn("of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    filled = grid.join(sums, ["x", "y", "of_day"], "left").fillna(0)
    # What the whole fleet's day gives a tile: its own trips, dealt to the hours as all trips are.
    day = sums.groupBy("of_day").agg(*(F.sum(c).alias(f"fleet_{c}") for c in ("whole", "early")))
    everything = Window.partitionBy("x", "y")
    dealt = filled.join(F.broadcast(day), "of_day", "left").fillna(0)
    for c in ("whole", "early"):
        total = F.sum(c).over(everything) / F.greatest(F.sum(f"fleet_{c}").over(everything), F.lit(1))
        dealt = dealt.withColumn(f"{c}_dealt", F.col(f"fleet_{c}") * total)
    dealt = materialize(dealt)

    def mean(c: str, days: int, weight) -> Column:
        return (F.col(c) + weight * F.col(f"{c}_dealt") / days) / (days + weight)

    trained = HISTORY_DAYS - BACKTEST_DAYS
    errors = [F.sum(BACKTEST_DAYS * mean("early", trained, w) ** 2 - 2 * mean("early", trained, w) * F.col("late") + F.col("squares")) for w in WEIGHTS]
    tried = dealt.agg(*(e.alias(str(i)) for i, e in enumerate(errors))).first()
    weight = min(zip((e if e is not None else 0.0 for e in tried), WEIGHTS, strict=True))[1]
    week = dealt.select("x", "y", "of_day", mean("whole", HISTORY_DAYS, weight).alias("forecast"), F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day"))
    rows = week.withColumn("hour", (F.col("day") * 24 + F.col("of_day")).cast("long")).join(counts.where(~past), ["x", "y", "hour"], "left")
    return rows.select(F.timestamp_add("HOUR", F.col("hour").cast("int"), start).alias("hour"), F.lit(zoom).alias("zoom"), "x", "y", "forecast", F.coalesce("n", F.lit(0)).cast("long").alias("actual"))
