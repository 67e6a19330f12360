"""One clean history of positions from the raw topic and from older index documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions import text, times

COLUMNS = ["bikeNum", "datePosition", "lastUpdate", "day", "source", "bikeInStation", "battery", "coordX", "coordY", "address"]
#: Precedence among rows of one bike and moment: raw reports first, then the earliest arrival.
ARRIVED = "arrived struct<rank: int, at: timestamp, partition: int, offset: bigint, doc_id: string>"
HISTORY = (
    "bikeNum string, datePosition timestamp_ntz, lastUpdate timestamp_ntz, day date, source string, bikeInStation int, "
    f"battery bigint, coordX double, coordY double, address string, {ARRIVED}"
)


def _rows(df: DataFrame, source: str, rank: int, **arrived) -> DataFrame:
    place = {"at": None, "partition": None, "offset": None, "doc_id": None} | arrived
    fields = [F.lit(rank).alias("rank"), *((F.lit(None) if c is None else F.col(c)).alias(name) for name, c in place.items())]
    made = df.where("bikeNum is not null").withColumns({"source": F.lit(source), "day": F.to_date("datePosition"), "battery": F.col("battery").cast("long")})
    return made.select(*COLUMNS, F.struct(*fields).cast(ARRIVED.removeprefix("arrived ")).alias("arrived"))


def from_raw(typed: DataFrame) -> DataFrame:
    """Typed records as history rows."""
    return _rows(typed.withColumn("address", text.clean_address(F.col("address"))), "raw", 0, at="timestamp", partition="partition", offset="offset")


def from_index(documents: DataFrame) -> DataFrame:
    """Index documents as history rows: decoded ones whose two times have the report's exact form."""
    parsed = documents.where("tags is null").withColumns(
        {
            "datePosition": times.parse_position_time(F.col("datePosition")),
            "lastUpdate": times.parse_update_time(F.col("lastUpdate")),
            "address": text.clean_address(F.col("address")),
            "bikeInStation": F.lit(None).cast("int"),
        }
    )
    return _rows(parsed.where("datePosition is not null and lastUpdate is not null"), "index", 1, at="ingest_ts", doc_id="doc_id")


def first_sources(rows: DataFrame) -> DataFrame:
    """One row for each bike, position time and update time: the first by precedence."""
    moment = ["bikeNum", "datePosition", "lastUpdate"]
    rest = [c for c in COLUMNS if c not in moment]
    best = rows.groupBy(*moment).agg(F.min(F.struct("arrived", *rest)).alias("best"))
    return best.select("*", "best.*").select(*COLUMNS, "arrived")
