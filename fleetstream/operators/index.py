"""Queries over the stored daily index documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream import schemas
from fleetstream.functions import times


def index_sizes(documents: DataFrame) -> DataFrame:
    return documents.groupBy("index_name").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_if(F.coalesce(F.array_contains("tags", schemas.PARSE_FAILURE_TAG), F.lit(False))).alias("failures"),
        F.countDistinct("bikeNum").alias("bikes"),
        F.min("ingest_ts").alias("first_ingest"),
        F.max("ingest_ts").alias("last_ingest"),
    )


def index_current_positions(documents: DataFrame) -> DataFrame:
    """Each bike's latest stored document by (datePosition, lastUpdate, ingest_ts, doc_id)."""
    dp = times.parse_position_time(F.col("datePosition"))
    lu = times.parse_stored_update_time(F.col("lastUpdate"))
    best = F.max(
        F.struct(
            dp.alias("dp"),
            lu.alias("lu"),
            F.col("ingest_ts"),
            F.col("doc_id"),
            F.col("index_name"),
            F.col("battery"),
            F.col("location"),
            F.col("address"),
            F.col("datePosition"),
            F.col("lastUpdate"),
        )
    ).alias("best")
    agg = documents.filter(F.col("bikeNum").isNotNull()).groupBy("bikeNum").agg(best)
    return agg.select(
        "bikeNum",
        *[F.col(f"best.{c}").alias(c) for c in ("doc_id", "index_name", "ingest_ts", "battery", "location", "address", "datePosition", "lastUpdate")],
    )
