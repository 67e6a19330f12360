"""Writers used inside `foreachBatch`, each idempotent by batch id.

A micro-batch can be replayed after a failure. Every writer here puts a
batch's rows under a `batch=<query>.<id>` partition and overwrites only the
partitions that batch writes (dynamic partition overwrite), so a replay
replaces its own earlier output and never doubles it. The query's identity
comes from its checkpoint, so a run with another checkpoint only appends.

Published files are different: another stream may have read them already, so
they are never replaced. A batch's folder appears whole, once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.sources import read_table

BATCH = "batch"


def batch_name(batch_id: int) -> str:
    """A batch's name, which no batch of another checkpoint has."""
    return f"{run_name(getattr(batch_id, 'run', ''))}{int(batch_id):012d}"


def run_name(query_id: str) -> str:
    """What the names of all batches of a query begin with."""
    return f"{query_id[:13]}."


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = (), leading: tuple[str, ...] = ()) -> None:
    """Write one micro-batch to a Parquet table, replacing only its own partitions.

    Partition folders are `leading`, then `batch`, then `partition_cols`.
    """
    (
        df.withColumn(BATCH, F.lit(batch_name(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*leading, BATCH, *partition_cols)
        .parquet(path)
    )


def publish_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Add one micro-batch's rows to a folder that other streams read; a replayed batch changes nothing.

    The files are written aside, where readers don't look, and appear together by one renaming.
    """
    spark = df.sparkSession
    at = lambda name: spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}")
    final, aside = at(f"{BATCH}={batch_name(batch_id)}"), f"_aside-{uuid.uuid4().hex}"
    files = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(final):
        return
    df.write.parquet(f"{path}/{aside}")
    if not files.rename(at(aside), final):
        raise OSError(f"cannot publish {final}")


def publish_records(
    records: DataFrame,
    batch_id: int,
    path: str | None = None,
    *,
    brokers: str | None = None,
    topic: str | None = None,
    partitions: int = 1,
    first_partition: int = 0,
    options: dict[str, str] | None = None,
) -> None:
    """Publish (key, value) records to a topic or to envelope files.

    `records` has source_partition, source_offset, timestamp, key and value.
    For a Kafka topic the producer assigns partitions by key (delivery is at
    least once).

    Files are a topic that the library can read again. One key always gets
    the same one of `partitions` partitions, which are numbered from
    `first_partition`; producers that share a folder each have their own. An
    offset is made of the source's offset and, in its last 16 bits, partition:
    it is unique, the same after a replay, and keeps the order of the source.
    So any task may write any partition, and no shuffle is needed. A batch that
    is published already stays as it is (`publish_once`).
    """
    if brokers:
        (
            records.select("key", "value")
            .write.format("kafka")
            .options(**(options or {}))
            .option("kafka.bootstrap.servers", brokers)
            .option("topic", topic)
            .save()
        )
        return
    spread = F.coalesce(F.col("key"), F.col("source_offset").cast("string").cast("binary"))
    envelopes = records.select(
        "key",
        "value",
        F.lit(topic or path.rstrip("/").rpartition("/")[2]).alias("topic"),
        (F.lit(first_partition) + F.pmod(F.xxhash64(spread), F.lit(partitions))).cast("int").alias("partition"),
        F.shiftleft("source_offset", 16).bitwiseOR(F.col("source_partition").cast("long")).alias("offset"),
        "timestamp",
        "source_partition",
        "source_offset",
    )
    publish_once(envelopes.sortWithinPartitions("source_partition", "source_offset"), path, batch_id)


def write_index(docs: DataFrame, table: str, batch_id: int) -> None:
    """Append a batch of documents to a table partitioned by index_name."""
    write_batch(docs, table, batch_id, leading=("index_name",))


def replace_partitions(rows: DataFrame, touched: DataFrame, table: str, by: list[str]) -> None:
    """Replace the partitions `touched` of a table by `rows`; a partition that gets none is left empty.

    `touched` has the columns `by`. Spark replaces only partitions that it writes rows to, so an
    emptied one is written on its own, as a file without rows. Neither may be read from `table`.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(table)
    none = rows.sparkSession.createDataFrame([], rows.drop(*by).schema)
    for part in touched.join(rows.select(*by).distinct(), by, "left_anti").distinct().collect():
        folder = "/".join(f"{name}={part[name]}" for name in by)
        none.write.mode("overwrite").parquet(f"{table}/{folder}")


class PartitionSwap:
    """Replaces partitions of a table so that a run cut off at any moment loses nothing.

    The new rows are first written to `journal`, a folder for this purpose alone. Whoever works on
    the table next calls `finish`, which completes a replacement that it finds there.
    """

    def __init__(self, spark: SparkSession, table: str, schema: str, by: list[str], journal: str):
        self._spark, self._table, self._schema, self._by = spark, table, schema, by
        self._rows, self._parts = f"{journal}/rows", f"{journal}/parts"

    def finish(self) -> None:
        """Carry out the replacement that the journal holds, if there is one."""
        touched = read_table(self._spark, self._parts, ", ".join(f"{c} {t}" for c, t in self._keys()))
        if not touched.isEmpty():
            replace_partitions(read_table(self._spark, self._rows, self._schema), touched, self._table, self._by)
            touched.limit(0).write.mode("overwrite").parquet(self._parts)

    def _keys(self) -> list[tuple[str, str]]:
        return [(c, t) for c, t in self._spark.createDataFrame([], self._schema).dtypes if c in self._by]

    def replace(self, rows: DataFrame, touched: DataFrame) -> None:
        """Replace the partitions `touched` by `rows`, which may be read from the table itself."""
        touched = touched.select(*(c for c, _ in self._keys())).distinct()
        rows.write.mode("overwrite").parquet(self._rows)
        touched.write.mode("overwrite").parquet(self._parts)
        self.finish()


def write_quarantine(rejected: DataFrame, table: str, batch_id: int) -> None:
    """Append a batch of rejected records (with their codes) to a quarantine table."""
    write_batch(rejected, table, batch_id)


def print_preview(df: DataFrame, n: int, label: str = "", order: tuple[str, ...] = ("partition", "offset")) -> list:
    """Print the first n rows of a batch in `order` as JSON; returns them.

    A row's document is its `json` or message `value`; rows with neither are printed whole.
    """
    document = next((F.col(c).cast("string") for c in ("json", "value") if c in df.columns), F.to_json(F.struct("*")))
    rows = df.select("*", document.alias("_printed")).orderBy(*order).limit(n).collect() if n else []
    if rows:
        print(f"-------- {label} ({len(rows)} rows) --------")
        for r in rows:
            print(r["_printed"])
    return rows


def _print_first_field(rows) -> None:
    for row in rows:
        print(row[0])


def echo_rows(df: DataFrame, column: str) -> None:
    """Print every row's `column` on the executors, as an indexing pipeline's stdout does."""
    df.select(column).foreachPartition(_print_first_field)
