"""Tracks of bikes without position errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.functions import geo, times
from fleetstream.operators.positions import RECENCY
from fleetstream.operators.sequence import TARGET_ROWS, neighbours, previous_in_order

COLUMNS = ["partition", "offset", "bikeNum", "datePosition", "lastUpdate", "bikeInStation", "battery", "coordX", "coordY"]


def _meters_to(other: str) -> Column:
    return geo.haversine_m(F.col(f"{other}.coordY"), F.col(f"{other}.coordX"), F.col("coordY"), F.col("coordX"))


def clean_tracks(typed: DataFrame, slack_meters: float = 1000, max_speed: float = 15, target_rows: int = TARGET_ROWS) -> DataFrame:
    """Typed records without those that lie too far off their bike's track, and the metres between the rest.

    A report is an error if the bike could have reached it from neither neighbour: the distance
    exceeds `slack_meters` plus what `max_speed` (metres per second) covers in the time between.
    Neighbours are the reports directly before and after it, errors included; a bike's first and last
    report have both on one side. Bikes with fewer than three reports lose none, nor do reports
    without coordinates count as far from others.

    `meters` is the distance from the bike's previous remaining report, null for its first. Give
    each report once (see `positions.deduplicate_reports`): a repeat would vouch for its own error.
    """
    bikes = typed.where("bikeNum is not null").select(*COLUMNS)
    rows = neighbours(bikes, ["bikeNum"], RECENCY, ["datePosition", "coordX", "coordY"], target_rows)

    def too_far(other: str) -> Column:
        seconds = F.abs(times.ntz_micros_between(F.col(f"{other}.datePosition"), F.col("datePosition"))) / times.MICROS_PER_SECOND
        return F.coalesce(_meters_to(other) > slack_meters + max_speed * seconds, F.lit(False))

    sides = {"one": F.coalesce("before", "after2"), "other": F.coalesce("after", "before2")}
    kept = rows.withColumns(sides).where(~(too_far("one") & too_far("other"))).select(*COLUMNS)
    ordered = previous_in_order(kept, ["bikeNum"], RECENCY, ["coordX", "coordY"], target_rows=target_rows)
    return ordered.select(*COLUMNS, _meters_to("prev").alias("meters"))
