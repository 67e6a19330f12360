"""Feed statistics per day, hour and bike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstream import schemas
from fleetstream.functions import times


def reports_per_bike(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("bikeNum").isNotNull()).groupBy("bikeNum").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_if(F.col("bikeInStation") == 1).alias("n_docked"),
        F.min("datePosition").alias("first_position"),
        F.max("datePosition").alias("last_position"),
        F.min("battery").alias("min_battery"),
        F.max("battery").alias("max_battery"),
    )


def busiest_bikes(typed: DataFrame, k: int = 10) -> DataFrame:
    """The k bikes with the most reports; ties go to the smaller bikeNum."""
    counts = typed.filter(F.col("bikeNum").isNotNull()).groupBy("bikeNum").agg(
        F.count(F.lit(1)).alias("n_reports")
    )
    top = counts.orderBy(F.col("n_reports").desc(), F.col("bikeNum").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_reports").desc(), F.col("bikeNum").asc()))
    return top.select(rank.cast("int").alias("rank"), "bikeNum", "n_reports")


def _by_day(typed: DataFrame) -> DataFrame:
    return typed.withColumn("day", times.utc_day(F.col("timestamp")))


def active_bikes_per_day(typed: DataFrame) -> DataFrame:
    return _by_day(typed).groupBy("day").agg(
        F.countDistinct("bikeNum").alias("n_bikes"), F.count(F.lit(1)).alias("n_reports")
    )


def active_bikes_per_day_approx(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    return _by_day(typed).groupBy("day").agg(
        F.approx_count_distinct("bikeNum", rsd).alias("n_bikes_est"), F.count(F.lit(1)).alias("n_reports")
    )


def position_age_quantiles(typed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day, estimated 50th, 90th and 99th percentiles of fix age in seconds."""
    age = times.ntz_micros_between(F.col("datePosition"), F.col("lastUpdate")) / times.MICROS_PER_SECOND
    q = F.percentile_approx(age, [0.5, 0.9, 0.99], accuracy)
    agg = _by_day(typed).groupBy("day").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def docked_share_by_day(typed: DataFrame) -> DataFrame:
    agg = _by_day(typed).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_reports"), F.count_if(F.col("bikeInStation") == 1).alias("n_docked")
    )
    return agg.withColumn("docked_share", F.col("n_docked") / F.col("n_reports"))


def hourly_volume(checked: DataFrame) -> DataFrame:
    """Messages per UTC hour of broker time, with what each path accepts."""
    return checked.groupBy(times.utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_bodies"),
        F.count_if(F.col("document_error").isNull()).alias("document_ok"),
        F.count_if(F.col("typed_error").isNull()).alias("typed_ok"),
    )


def stuck_reporters(checked: DataFrame, limit: int = 100) -> DataFrame:
    """(bikeNum, UTC hour) pairs with more than `limit` records, valid or not.

    Distinct bodies are counted on their SHA-256 digests, so the shuffle
    carries 32 bytes per distinct body instead of the body itself.
    """
    rows = checked.filter(~F.col("malformed") & F.col("bikeNum").isNotNull()).select(
        "bikeNum", times.utc_hour(F.col("timestamp")).alias("hour"), F.sha2(F.col("value"), 256).alias("digest")
    )
    per_body = rows.groupBy("bikeNum", "hour", "digest").agg(F.count(F.lit(1)).alias("c"))
    return (
        per_body.groupBy("bikeNum", "hour")
        .agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("distinct_bodies"))
        .filter(F.col("n") > limit)
    )


def reject_reasons(checked: DataFrame) -> DataFrame:
    """Rejected records per (UTC day, path, code), with their share of the day."""
    paths = F.array(
        F.struct(F.lit("document").alias("path"), F.col("document_error").alias("error")),
        F.struct(F.lit("typed").alias("path"), F.col("typed_error").alias("error")),
    )
    per_code = (
        checked.select(times.utc_day(F.col("timestamp")).alias("day"), F.inline(paths))
        .groupBy("day", "path", "error")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Every record appears once per path, so one path's counts sum to the day's records.
    day_total = F.sum(F.when(F.col("path") == "document", F.col("n"))).over(Window.partitionBy("day"))
    return (
        per_code.withColumn("share", F.col("n") / day_total)
        .filter(F.col("error").isNotNull())
        .select("day", "path", "error", "n", "share")
    )


def flow_counts(checked: DataFrame) -> DataFrame:
    """Received, accepted and rejected-by-code counts for both paths (batch form)."""
    aggs = [F.count(F.lit(1)).alias("received")]
    for path in ("document", "typed"):
        err = F.col(f"{path}_error")
        aggs.append(F.count_if(err.isNull()).alias(f"{path}_accepted"))
        for code in schemas.ERROR_CODES:
            aggs.append(F.count_if(err == code).alias(f"{path}_{code}"))
    totals = checked.agg(*aggs)
    rows = [
        F.struct(
            F.lit(path).alias("path"),
            F.col("received"),
            F.col(f"{path}_accepted").alias("accepted"),
            F.col(f"{path}_accepted").alias("sent"),
            *[F.col(f"{path}_{c}").alias(c) for c in schemas.ERROR_CODES],
        )
        for path in ("document", "typed")
    ]
    return totals.select(F.inline(F.array(*rows)))
