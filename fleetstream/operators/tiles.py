"""Map data: tiles of points and counts per tile.

Counting is a plain aggregation on (zoom, x, y), partially combined
map-side; distinct bikes per tile use Spark's two-level distinct
aggregation, which first reduces to (tile, bike) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions import geo, times


def with_tile(df: DataFrame, zoom: int, lon: str = "coordX", lat: str = "coordY") -> DataFrame:
    x, y = geo.tile_xy(F.col(lon), F.col(lat), zoom)
    return df.withColumn("zoom", F.lit(zoom).cast("int")).withColumn("x", x).withColumn("y", y)


def map_tiles(typed: DataFrame, zoom: int = 14) -> DataFrame:
    return with_tile(typed, zoom).select("partition", "offset", "zoom", "x", "y")


def _tiled(df: DataFrame, zoom: int, lon: str = "coordX", lat: str = "coordY") -> DataFrame:
    return with_tile(df, zoom, lon, lat).filter(F.col("x").isNotNull())


def tile_counts(points: DataFrame, zoom: int = 14) -> DataFrame:
    """Points per tile; points without a tile are left out."""
    return _tiled(points, zoom).groupBy("zoom", "x", "y").agg(F.count(F.lit(1)).alias("n"))


def fleet_tile_counts(positions: DataFrame, zoom: int = 14) -> DataFrame:
    """Current bikes per tile, docked bikes and their mean battery."""
    return _tiled(positions, zoom).groupBy("zoom", "x", "y").agg(
        F.count(F.lit(1)).alias("n_bikes"),
        F.count_if(F.col("bikeInStation") == 1).alias("n_docked"),
        F.avg("battery").alias("mean_battery"),
    )


def tile_density(typed: DataFrame, zoom: int = 14) -> DataFrame:
    """Reports and distinct bikes per tile."""
    return _tiled(typed, zoom).groupBy("zoom", "x", "y").agg(
        F.count(F.lit(1)).alias("n_reports"), F.countDistinct("bikeNum").alias("n_bikes")
    )


def tile_density_approx(typed: DataFrame, zoom: int = 14, rsd: float = 0.01) -> DataFrame:
    """Reports per tile, exact, and distinct bikes estimated with HyperLogLog++."""
    return _tiled(typed, zoom).groupBy("zoom", "x", "y").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.approx_count_distinct("bikeNum", rsd).alias("n_bikes_est"),
    )


def tile_counts_between(typed: DataFrame, t0, t1, zoom: int = 14) -> DataFrame:
    """Reports and distinct bikes per tile for t0 <= datePosition < t1."""
    dp = F.col("datePosition")
    window = typed.filter((dp >= F.lit(t0).cast("timestamp_ntz")) & (dp < F.lit(t1).cast("timestamp_ntz")))
    return tile_density(window, zoom)


def tile_pyramid(positions: DataFrame, max_zoom: int = geo.MAX_ZOOM) -> DataFrame:
    """Bikes per tile at every zoom from 0 to `max_zoom`.

    Tiles are counted once at the deepest zoom; each coarser tile is the
    deepest one shifted right, so the levels add up exactly.
    """
    deepest = _tiled(positions, max_zoom).groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))
    levels = deepest.select(
        F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("zoom"), "x", "y", "n"
    )
    return levels.groupBy(
        F.col("zoom").cast("int").alias("zoom"),
        F.expr(f"shiftright(x, {max_zoom} - zoom)").alias("x"),
        F.expr(f"shiftright(y, {max_zoom} - zoom)").alias("y"),
    ).agg(F.sum("n").alias("n"))


def index_tile_counts(documents: DataFrame, zoom: int = 14, first_index: str | None = None, last_index: str | None = None) -> DataFrame:
    """Index documents per tile of their geo point, over a range of daily indices."""
    docs = documents
    if first_index is not None:
        docs = docs.filter(F.col("index_name") >= first_index)
    if last_index is not None:
        docs = docs.filter(F.col("index_name") <= last_index)
    docs = docs.filter(F.col("location").isNotNull()).select(
        F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"), "bikeNum"
    )
    return _tiled(docs, zoom, "lon", "lat").groupBy("zoom", "x", "y").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("bikeNum").alias("n_bikes")
    )


def index_rollup(documents: DataFrame, zoom: int = 14) -> DataFrame:
    """Documents, distinct bikes and mean battery for each index, UTC hour of ingestion and tile.

    Every document counts: those without a place on the map are counted together, with null x and y.
    """
    tiled = with_tile(documents.withColumns({"lon": F.col("location.lon"), "lat": F.col("location.lat")}), zoom, "lon", "lat")
    return tiled.groupBy("index_name", times.utc_hour(F.col("ingest_ts")).alias("hour"), "zoom", "x", "y").agg(
        F.count("*").alias("n"), F.countDistinct("bikeNum").alias("n_bikes"), F.avg("battery").alias("mean_battery")
    )


def low_battery_bikes(positions: DataFrame, threshold: int = 20, zoom: int = 14) -> DataFrame:
    """Current bikes whose reported battery is below `threshold`, with their tile."""
    low = positions.filter(F.col("battery") < threshold)
    return with_tile(low, zoom).select(
        "bikeNum", "battery", "bikeInStation", "coordX", "coordY", "zoom", "x", "y", "datePosition"
    )


def tile_flows(typed: DataFrame, zoom: int = 14) -> DataFrame:
    """Moves between tiles: per report-clock day, consecutive reports of a bike in different tiles.

    Pairs are taken in (datePosition, lastUpdate, offset, partition) order
    within a bike and day, as for daily distances; a pair whose either
    point has no tile is left out. One row per (day, from tile, to tile)
    with the number of moves and of distinct bikes making them.
    """
    from fleetstream.operators.sequence import previous_in_order

    bikes = with_tile(
        typed.filter(F.col("bikeNum").isNotNull()).select(
            "bikeNum", "datePosition", "lastUpdate", "offset", "partition", "coordX", "coordY"
        ),
        zoom,
    ).withColumn("day", F.to_date(F.col("datePosition")))
    pairs = previous_in_order(
        bikes,
        ["bikeNum", "day"],
        ["datePosition", "lastUpdate", "offset", "partition"],
        ["x", "y"],
    )
    moves = pairs.filter(
        F.col("prev").isNotNull()
        & F.col("prev.x").isNotNull()
        & F.col("x").isNotNull()
        & ((F.col("prev.x") != F.col("x")) | (F.col("prev.y") != F.col("y")))
    )
    return moves.groupBy(
        "day",
        F.col("zoom"),
        F.col("prev.x").alias("from_x"),
        F.col("prev.y").alias("from_y"),
        F.col("x").alias("to_x"),
        F.col("y").alias("to_y"),
    ).agg(F.count(F.lit(1)).alias("n_moves"), F.countDistinct("bikeNum").alias("n_bikes"))
