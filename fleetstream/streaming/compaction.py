"""Merging the many small files that streaming jobs leave in an index table."""

from __future__ import annotations

import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream import schemas
from fleetstream.sources import read_table
from fleetstream.streaming import sinks

MERGED = "merged."
_FILES = "index_name string, batch string, folder string, length long"
_PLAN = "run string, index_name string, folder string"


def compact_index(spark: SparkSession, table: str, checkpoints: list[str], journal: str, target_mb: float = 128, schema: str = schemas.INDEX_DOCUMENT) -> int:
    """Merge an index table's small files into files of about `target_mb`; returns the number of batch folders merged.

    A day that fits into one file ends as one. In larger days, folders whose files are large already
    stay, so each run rewrites only what came since. A run with nothing new to merge writes nothing.

    `checkpoints` are those of all streams that write to the table, and these can run on meanwhile:
    a batch that its checkpoint doesn't record as done may be written again, so it is left for the
    next run.

    The merged files are written to `journal`, a folder for this job alone on the table's file
    system, followed by a plan of what they replace. Then folders are exchanged by renaming. If a run
    is cut off there, the next one finishes it first; until then, documents of one day may be missing
    from the table, but none is lost. Replaced folders are kept in `journal`/retired, for queries that
    still read them or for going back; remove them when they are no longer wanted.
    """
    _finish(spark, table, journal)
    target = int(target_mb * 2**20)
    finished = F.col("batch").isNotNull() & ~_may_return(spark, checkpoints)
    folders = _files(spark, table).where(finished).groupBy("index_name", "batch", "folder")
    small = _small_folders(folders.agg(F.count("*").alias("files"), F.sum("length").alias("length")), target).persist()
    try:
        days = _files_needed(small, target)
        if not days:
            return 0
        run = uuid.uuid4().hex
        rows = read_table(spark, table, f"{schema}, {sinks.BATCH} string").join(small, ["index_name", sinks.BATCH], "left_semi")
        _write_files(rows.drop(sinks.BATCH), days, f"{journal}/rows/{run}/1")
        # Small files are mostly overhead, so the days often need fewer files than expected.
        written = _files(spark, f"{journal}/rows/{run}/1")
        fewer = {day: n for day, n in _files_needed(written, target).items() if n < days[day]}
        if fewer:
            again = read_table(spark, f"{journal}/rows/{run}/1", schema).where(F.col("index_name").isin(list(fewer)))
            _write_files(again, fewer, f"{journal}/rows/{run}/2")
        plan = small.select(F.lit(run).alias("run"), "index_name", "folder")
        plan.coalesce(1).write.mode("overwrite").parquet(f"{journal}/plan")
        count = plan.count()
    finally:
        small.unpersist()
    _finish(spark, table, journal)
    return count


def index_files(spark: SparkSession, table: str) -> DataFrame:
    """How many documents each index of a table holds, and in how many files."""
    rows = spark.read.schema("index_name string").parquet(table).select("index_name", F.col("_metadata.file_path").alias("file"))
    per_file = rows.groupBy("index_name", "file").agg(F.count("*").alias("docs"))
    return per_file.groupBy("index_name").agg(F.sum("docs").alias("docs"), F.count("*").alias("n_files"))


def _files(spark: SparkSession, path: str) -> DataFrame:
    """The data files below a folder, by listing alone: none is opened."""
    try:
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _FILES)
    if "index_name" not in files.columns:
        return spark.createDataFrame([], _FILES)
    batch = F.col(sinks.BATCH).cast("string") if sinks.BATCH in files.columns else F.lit(None).cast("string")
    folder = F.regexp_extract("path", r"(index_name=[^/]*(/batch=[^/]*)?)/[^/]*$", 1)
    return files.select(F.col("index_name").cast("string"), batch.alias("batch"), folder.alias("folder"), "length")


def _may_return(spark: SparkSession, checkpoints: list[str]) -> Column:
    """Whether a stream may write a batch again: its checkpoint doesn't record it as done."""
    found = F.lit(False)
    for checkpoint in checkpoints:
        run = spark.read.json(f"{checkpoint}/metadata").first()["id"]
        commits = spark.read.format("binaryFile").load(f"{checkpoint}/commits")
        last = commits.agg(F.max(F.regexp_extract("path", r"/(\d+)$", 1).try_cast("long"))).first()[0]
        own = F.col("batch").startswith(sinks.run_name(run))
        found = found | (own & (F.substring_index("batch", ".", -1).cast("long") > F.lit(-1 if last is None else last)))
    return found


def _small_folders(folders: DataFrame, target: int) -> DataFrame:
    """The batch folders to merge, of days that have any which weren't merged before."""
    total = folders.groupBy("index_name").agg(F.sum("length").alias("day_length"))
    large = (F.col("day_length") > target) & (F.col("length") >= F.col("files") * (target / 2))
    small = folders.join(total, "index_name").where(~large).drop("day_length")
    fresh = small.groupBy("index_name").agg(F.sum("files").alias("all_files"), F.count_if(~F.col("batch").startswith(MERGED)).alias("fresh"))
    return small.join(fresh.where("fresh > 0 and all_files > 1"), "index_name", "left_semi")


def _files_needed(files: DataFrame, target: int) -> dict[str, int]:
    """Number of files of the target size for each day. There is one row a day, so few."""
    return {r.index_name: max(1, math.ceil(r.length / target)) for r in files.groupBy("index_name").agg(F.sum("length").alias("length")).collect()}


def _write_files(rows: DataFrame, days: dict[str, int], path: str) -> None:
    """Write each day's rows to its number of files, one task a file."""
    first, numbered = 0, []
    for day, n in sorted(days.items()):
        numbered.append((day, first, n))
        first += n
    files = rows.sparkSession.createDataFrame(numbered, "index_name string, first int, n int")
    place = F.col("first") + F.pmod(F.xxhash64("partition", "offset"), "n").cast("int")
    placed = rows.join(F.broadcast(files), "index_name").repartitionById(first, place)
    placed.drop("first", "n").write.partitionBy("index_name").parquet(path)


def _finish(spark: SparkSession, table: str, journal: str) -> None:
    """Exchange the folders that the journal's plan names, so far as that isn't done, if it has one."""
    plan = read_table(spark, f"{journal}/plan", _PLAN)
    if plan.isEmpty():
        return
    run, day = plan.first()["run"], None
    place = lambda day: [_move(spark, f"{journal}/rows/{run}/{n}/{day}", f"{table}/{day}/{sinks.BATCH}={MERGED}{run}") for n in (2, 1)]
    for row in plan.orderBy("folder").toLocalIterator():
        before, day = day, row.folder.partition("/")[0]
        if before not in (None, day):
            place(before)
        _move(spark, f"{table}/{row.folder}", f"{journal}/retired/{run}/{row.folder}")
    place(day)
    spark.createDataFrame([], _PLAN).write.mode("overwrite").parquet(f"{journal}/plan")


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, unless that was done before or another one has taken its place."""
    source, target = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    files = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(source) and not files.exists(target):
        files.mkdirs(target.getParent())
        if not files.rename(source, target):
            raise OSError(f"cannot move {source} to {target}")
