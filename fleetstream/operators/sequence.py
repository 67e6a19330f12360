"""Per-key ordered computations that stay balanced when one key is huge.

A window partitioned only by bike puts all of one bike's rows in one task,
and one device may send a large share of all reports. These helpers sort all
rows into ranges of (key, full order), so a busy key spans many ranges, even
if all its times are equal. They compute a small summary of each key's part of
a range, carry it across ranges with a window over the summaries, and finish
inside each (key, range).

The input is written to the session's shared checkpoint folder first, so its
upstream work, such as parsing the raw reports, runs once although Spark
samples the rows to find the ranges. The ranged rows are written too: every
later step then sees the same ranges, also after a lost executor. Callers pass
only the columns they need, which keeps both copies narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.session import checkpoint_root

TARGET_ROWS = 1_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and read it back (cuts lineage)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bucketed(df: DataFrame, keys: list[str], order_cols: list[str], target_rows: int = TARGET_ROWS) -> DataFrame:
    """`df` checkpointed, with column `_bucket`: consecutive rows of (keys, order_cols), at most `target_rows`.

    Tasks sort ranges of about TARGET_ROWS rows, or of a shuffle partition's share in a smaller
    table. Each cuts its range into buckets, whose numbers rise with the order.
    """
    rows = materialize(df)
    ranges = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // TARGET_ROWS))
    ranged = rows.repartitionByRange(ranges, *keys, *order_cols).sortWithinPartitions(*keys, *order_cols)
    return materialize(ranged.withColumn("_bucket", F.expr(f"monotonically_increasing_id() div {target_rows}")))


def neighbours(df: DataFrame, keys: list[str], order_cols: list[str], carry_cols: list[str], target_rows: int = TARGET_ROWS) -> DataFrame:
    """Add struct columns `before2`, `before`, `after` and `after2`: the rows around each one within `keys`.

    The structs hold `carry_cols`; null beyond a key's first and last row. Only the two rows at each
    end of a bucket look into other buckets, so they alone are ordered by key.
    """
    rows = bucketed(df, keys, order_cols, target_rows)
    row = F.struct(*carry_cols)
    steps = {"before2": -2, "before": -1, "after": 1, "after2": 2}
    around = lambda window: {name: F.lead(row, step).over(window.orderBy(*order_cols)) for name, step in steps.items()}
    inside = rows.withColumns(around(Window.partitionBy(*keys, "_bucket")))
    ends = F.col("before2").isNull() | F.col("after2").isNull()
    across = {name: F.coalesce(name, found) for name, found in around(Window.partitionBy(*keys)).items()}
    return inside.where(~ends).unionByName(inside.where(ends).withColumns(across)).drop("_bucket")


def previous_in_order(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    carry_cols: list[str],
    name: str = "prev",
    target_rows: int = TARGET_ROWS,
) -> DataFrame:
    """Add struct column `name`: the previous row within `keys` in `order_cols` order.

    The struct holds `order_cols` then `carry_cols`; null for a key's first row.
    """
    rec = F.struct(*[F.col(c) for c in order_cols + carry_cols])
    rows = bucketed(df, keys, order_cols, target_rows)
    last = rows.groupBy(*keys, "_bucket").agg(F.max(rec).alias("_last"))
    over_buckets = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.select(*keys, "_bucket", F.lag("_last").over(over_buckets).alias("_before"))
    joined = rows.join(carried, on=[*keys, "_bucket"], how="inner")
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols)
    return joined.withColumn(name, F.coalesce(F.lag(rec).over(in_bucket), F.col("_before"))).drop(
        "_bucket", "_before"
    )


def running_max(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    values: dict[str, Column],
    *,
    inclusive: bool = False,
    target_rows: int = TARGET_ROWS,
) -> DataFrame:
    """For each row, the max of each value over the rows before it (and itself if `inclusive`).

    `values` maps output names to expressions; rows are ordered by `order_cols` within `keys`.
    """
    staged = df
    for name, expr in values.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    rows = bucketed(staged, keys, order_cols, target_rows)
    summary = rows.groupBy(*keys, "_bucket").agg(*[F.max(f"_v_{n}").alias(f"_m_{n}") for n in values])
    before_buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *keys, "_bucket", *[F.max(f"_m_{n}").over(before_buckets).alias(f"_b_{n}") for n in values]
    )
    joined = rows.join(carried, on=[*keys, "_bucket"], how="inner")
    end = Window.currentRow if inclusive else -1
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    for n in values:
        joined = joined.withColumn(n, F.greatest(F.max(f"_v_{n}").over(in_bucket), F.col(f"_b_{n}")))
    return joined.drop("_bucket", *[f"_v_{n}" for n in values], *[f"_b_{n}" for n in values])
