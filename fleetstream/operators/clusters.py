"""Spatial clusters of the current fleet (k-means on Spark ML)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions import geo
from fleetstream.operators.sequence import materialize


def hotspot_clusters(positions: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Group current bike positions into k clusters where bikes gather.

    Points are projected to local metres (equirectangular around the fleet's
    mean latitude) so that distances are comparable in both directions.
    Bikes with a missing or out-of-range point are left out. One row per
    cluster: centre, bikes, docked bikes, mean battery and the mean and
    greatest distance of its bikes from the centre.

    The positions (one row per bike) are checkpointed first: k-means runs
    one job per iteration and the summaries read the points again, and
    none of that should recompute the positions from the raw topic.
    """
    x, y = F.col("coordX"), F.col("coordY")
    valid = materialize(
        positions.filter(
            x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y) & x.between(-180, 180) & y.between(-90, 90)
        ).select("bikeNum", "bikeInStation", "battery", "coordX", "coordY")
    )
    ref = valid.agg(F.avg("coordY").alias("lat0"))
    scale = F.radians(F.lit(1.0)) * geo.EARTH_RADIUS_M
    pts = valid.crossJoin(F.broadcast(ref)).select(
        "bikeNum",
        "bikeInStation",
        "battery",
        "coordX",
        "coordY",
        (x * scale * F.cos(F.radians("lat0"))).alias("mx"),
        (y * scale).alias("my"),
    )
    features = VectorAssembler(inputCols=["mx", "my"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(features)
    assigned = model.transform(features)
    centres = assigned.groupBy("cluster").agg(
        F.avg("coordX").alias("center_lon"),
        F.avg("coordY").alias("center_lat"),
        F.count(F.lit(1)).alias("n_bikes"),
        F.count_if(F.col("bikeInStation") == 1).alias("n_docked"),
        F.avg("battery").alias("mean_battery"),
    )
    with_centre = assigned.join(centres.select("cluster", "center_lon", "center_lat"), "cluster")
    dist = geo.haversine_m(F.col("coordY"), F.col("coordX"), F.col("center_lat"), F.col("center_lon"))
    spread = with_centre.groupBy("cluster").agg(
        F.avg(dist).alias("mean_distance_m"), F.max(dist).alias("max_distance_m")
    )
    return centres.join(spread, "cluster").select(
        F.col("cluster").cast("int").alias("cluster"),
        "center_lon",
        "center_lat",
        "n_bikes",
        "n_docked",
        "mean_battery",
        "mean_distance_m",
        "max_distance_m",
    )
