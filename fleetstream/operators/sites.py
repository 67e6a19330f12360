"""Docking sites, found from where bikes report being docked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.operators.sequence import materialize
from fleetstream.operators.tiles import with_tile


def _own_roots(parents: DataFrame) -> DataFrame:
    """(region, parent) with every parent replaced by the last one of its chain.

    Each pass jumps over as many steps as the pass before had joined, so a chain of n regions takes
    about log2(n) passes.
    """
    while True:
        above = parents.select(F.col("region").alias("parent"), F.col("parent").alias("higher"))
        jumped = materialize(parents.join(above, "parent").select("region", F.col("higher").alias("parent"), (F.col("higher") != F.col("parent")).alias("moved")))
        parents = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            return parents


def linked_tiles(tiles: DataFrame) -> DataFrame:
    """x, y and region of every tile (x, y), where tiles that touch at an edge or corner share a region.

    A region is named by its first tile, the one with the least y and then x, as y * 2^32 + x. At
    first every tile is its own region. Then each region joins the lowest one that it touches, until
    none touches a lower one; so regions grow in leaps and not tile by tile. Neighbours are found by
    handing each tile's region to the tiles around it, which takes no join.
    """
    around = F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)))
    regions = materialize(tiles.select("x", "y", (F.shiftleft(F.col("y").cast("long"), 32) + F.col("x")).alias("region")).distinct())
    while True:
        handed = regions.select("x", "y", "region", F.explode(around).alias("to"))
        own = F.when((F.col("to.dx") == 0) & (F.col("to.dy") == 0), F.col("region"))
        met = handed.groupBy((F.col("x") + F.col("to.dx")).alias("x"), (F.col("y") + F.col("to.dy")).alias("y")).agg(F.max(own).alias("region"), F.min("region").alias("lowest"))
        parents = materialize(met.where("region is not null").groupBy("region").agg(F.min("lowest").alias("parent")))
        if parents.where("parent < region").isEmpty():
            return regions
        roots = _own_roots(parents)
        regions = materialize(regions.join(roots, "region").select("x", "y", F.col("parent").alias("region")))


def dock_sites(typed: DataFrame, zoom: int = 18, min_bikes: int = 2) -> DataFrame:
    """Places where bikes stand docked: groups of linked map tiles, each with `min_bikes` docked bikes at least.

    Columns: zoom; x and y of the site's first tile (least y, then least x); n_tiles; n_bikes and
    n_reports docked there; lon and lat, the mean position of those reports.

    Reports are summed up by tile and bike first and written once, so a device that reports from one
    spot all the time is one row from then on.
    """
    docked = with_tile(typed.where("bikeInStation = 1 and bikeNum is not null"), zoom).where("x is not null")
    seen = materialize(
        docked.groupBy("x", "y", "bikeNum").agg(F.count("*").alias("n"), F.sum("coordX").alias("lon"), F.sum("coordY").alias("lat"))
    )
    busy = seen.groupBy("x", "y").agg(F.count("*").alias("bikes")).where(F.col("bikes") >= min_bikes)
    placed = seen.join(linked_tiles(busy), ["x", "y"])
    bikes = placed.groupBy("region", "bikeNum").agg(F.sum("n").alias("n"), F.sum("lon").alias("lon"), F.sum("lat").alias("lat"))
    sites = bikes.groupBy("region").agg(F.count("*").alias("n_bikes"), F.sum("n").alias("n_reports"), F.sum("lon").alias("lon"), F.sum("lat").alias("lat"))
    tiles = placed.select("region", "x", "y").distinct().groupBy("region").agg(F.count("*").alias("n_tiles"))
    return sites.join(tiles, "region").select(
        F.lit(zoom).alias("zoom"),
        F.col("region").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("x"),
        F.shiftright("region", 32).cast("int").alias("y"),
        "n_tiles",
        "n_bikes",
        "n_reports",
        (F.col("lon") / F.col("n_reports")).alias("lon"),
        (F.col("lat") / F.col("n_reports")).alias("lat"),
    )
