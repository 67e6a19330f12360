"""Geometry: coordinates, geo points, web map tiles and distances."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_ZOOM = 20
# Latitude limit of the square Web Mercator map.
MERCATOR_MAX_LAT = 85.0511
# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6_371_008.8


def coordinate(coordinates: Column, index: int) -> Column:
    """Element `index` of a coordinates array, null when absent (never throws)."""
    return F.get(coordinates, index)


def geo_point(lon: Column, lat: Column) -> Column:
    """The geo point {lat, lon}; null when either coordinate is null."""
    return F.when(
        lon.isNotNull() & lat.isNotNull(), F.struct(lat.alias("lat"), lon.alias("lon"))
    )


def _valid_point(lon: Column, lat: Column) -> Column:
    return (
        lon.isNotNull()
        & lat.isNotNull()
        & ~F.isnan(lon)
        & ~F.isnan(lat)
        & lon.between(-180.0, 180.0)
        & lat.between(-90.0, 90.0)
    )


def tile_xy(lon: Column, lat: Column, zoom: Column | int) -> tuple[Column, Column]:
    """Web Mercator tile (x, y) of a point at a zoom level from 0 to 20.

    x = floor((lon + 180) / 360 * n) and
    y = floor((1 - ln(tan(p) + 1 / cos(p)) / pi) / 2 * n), with n = 2^zoom,
    latitude clamped to the Mercator limit and p the latitude in radians.
    Both are clamped to 0..n-1. A null, NaN or out-of-range coordinate
    gives null for both.
    """
    z = F.lit(zoom) if isinstance(zoom, int) else zoom
    n = F.pow(F.lit(2.0), z.cast("double"))
    p = F.radians(F.least(F.greatest(lat, F.lit(-MERCATOR_MAX_LAT)), F.lit(MERCATOR_MAX_LAT)))
    fx = F.floor((lon + 180.0) / 360.0 * n)
    fy = F.floor((1.0 - F.ln(F.tan(p) + 1.0 / F.cos(p)) / math.pi) / 2.0 * n)
    top = n - 1.0
    ok = _valid_point(lon, lat)
    x = F.when(ok, F.least(F.greatest(fx, F.lit(0.0)), top).cast("int"))
    y = F.when(ok, F.least(F.greatest(fy, F.lit(0.0)), top).cast("int"))
    return x, y


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees; null if a coordinate is."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a)))
