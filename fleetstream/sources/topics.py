"""Reading topic records as envelope DataFrames.

A topic is either a Kafka topic (pass `brokers` and `topic`) or a path of
Parquet envelope files with the columns key, value, topic, partition,
offset and timestamp. A path may be a directory or one file; a file is
streamed by watching its directory with a name filter, since Spark's file
stream source needs a directory.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream import schemas


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table `name` inside `folder`."""
    return os.path.join(folder, f"{name}.parquet")


def _kafka_reader(reader, brokers: str, topic: str, start: str, max_per_batch: int | None, group_id: str | None = None, options: dict[str, str] | None = None):
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", start)
        .option("failOnDataLoss", "true")
        .options(**(options or {}))
    )
    if max_per_batch:
        reader = reader.option("maxOffsetsPerTrigger", str(max_per_batch))
    if group_id:
        # Offsets live in the query's checkpoint; the group id only names the consumer to the brokers.
        reader = reader.option("kafka.group.id", group_id)
    return reader


def _envelope(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.ENVELOPE.fields])


def read_topic(
    spark: SparkSession,
    path: str | None = None,
    *,
    brokers: str | None = None,
    topic: str | None = None,
    min_partitions: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """All retained records of a topic, from the earliest offset, as one batch.

    Nothing is filtered, decoded or deduplicated. Parsing costs far more
    than reading, so when the scan yields fewer tasks than `min_partitions`
    (default: the cluster's parallelism), as for one large row group or a
    one-partition topic, the records are spread round-robin first. A large
    table scans into many more tasks and is left as it is, with no shuffle.
    """
    want = min_partitions or spark.sparkContext.defaultParallelism
    if brokers:
        df = (
            _kafka_reader(spark.read, brokers, topic, "earliest", None, options=options)
            .option("endingOffsets", "latest")
            .option("minPartitions", str(want))
            .load()
        )
        return _envelope(df)
    df = spark.read.schema(schemas.ENVELOPE).parquet(path).select(*schemas.ENVELOPE_COLUMNS)
    if scan_tasks(df) < want:
        df = df.repartition(want)
    return df


def scan_tasks(df: DataFrame) -> int:
    """Tasks the scan of `df` runs in; a large number when it cannot be known here."""
    try:
        return df.rdd.getNumPartitions()
    except Exception:
        return 1 << 30


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    brokers: str | None = None,
    topic: str | None = None,
    start: str = "earliest",
    max_files_per_batch: int | None = None,
    max_records_per_batch: int | None = None,
    min_partitions: int | None = None,
    group_id: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A topic as a stream of envelope records.

    `start` (earliest or latest) applies to Kafka only when the query has no
    checkpoint yet; a restart always resumes from the checkpoint. For file
    topics, see `streaming.runner.skip_existing` for the latest behaviour.
    Batch size can be capped with `max_records_per_batch` (Kafka) or
    `max_files_per_batch` (files). `min_partitions` spreads each micro-batch
    over at least that many tasks (Kafka splits offset ranges; files are
    spread round-robin), for topics with fewer partitions than cores.
    `options` go to the Kafka source as they are, such as kafka.security.protocol.
    """
    if brokers:
        reader = _kafka_reader(spark.readStream, brokers, topic, start, max_records_per_batch, group_id, options)
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return _envelope(reader.load())
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path)
        df = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        df = reader.parquet(path)
    df = df.select(*schemas.ENVELOPE_COLUMNS)
    return df.repartition(min_partitions) if min_partitions else df


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a table that a job wrote; none if it had nothing to write."""
    try:
        return spark.read.schema(schema).parquet(path).select(*spark.createDataFrame([], schema).columns)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
