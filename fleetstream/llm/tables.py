"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.session import work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once and read back.

    The table lies under `spark.checkpoint.dir`, which all executors share, so a lost executor
    costs no recomputation. It stays until the user clears that folder.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_table(spark: SparkSession, path: str) -> None:
    """Delete a table that this run has written and needs no more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


class WorkTables:
    """Tables that are needed only inside a `with` block; they are removed at its end."""

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, []

    def written(self, df: DataFrame, name: str) -> DataFrame:
        """As the function `written`."""
        self._made.append(work_dir(self._spark, name))
        df.write.parquet(self._made[-1])
        return self._spark.read.schema(df.schema).parquet(self._made[-1])

    def __enter__(self) -> WorkTables:
        return self

    def __exit__(self, *error) -> None:
        for path in self._made:
            remove_table(self._spark, path)


class LatestCopy:
    """A table that is written anew in every pass; the copy of the pass before is removed then."""

    def __init__(self, name: str):
        self._name, self._made = name, None

    def replaced(self, df: DataFrame) -> DataFrame:
        spark, before = df.sparkSession, self._made
        self._made = work_dir(spark, self._name)
        df.write.parquet(self._made)
        if before:
            remove_table(spark, before)
        return spark.read.schema(df.schema).parquet(self._made)
