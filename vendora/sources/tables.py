"""Writing and reading the tables a job produces.

Parquet tables cannot be updated in place, so a job that changes a table
writes the next snapshot to a new folder and leaves the previous one intact;
a failed job therefore never leaves a half-written table behind the name it
read from.  Appends add files to an existing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import struct_of

#: Takes about a third less room than Parquet's default for tables made of keys.
COMPRESSION = "zstd"


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write a DataFrame as Parquet and return its path."""
    writer = df.write.mode(mode).option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_table(df: DataFrame, path: str) -> str:
    """Append rows to a Parquet table (creating it if it does not exist)."""
    return write_table(df, path, mode="append")


def read_table(spark: SparkSession, path: str, ddl: str | None = None) -> DataFrame:
    """Read a written table; with ``ddl`` an absent table reads as empty."""
    if ddl is None:
        return spark.read.parquet(path)
    if not table_exists(spark, path):
        return spark.createDataFrame([], struct_of(ddl))
    return spark.read.schema(struct_of(ddl)).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows into its own ``batch_id`` partition.

    An earlier attempt's rows are replaced, also when this one has none.
    """
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def write_observed(df: DataFrame, path: str, metrics: dict, columns: list[str] | None = None,
                   mode: str = "overwrite", partition_by: list[str] | None = None) -> dict:
    """Write ``columns`` of a table; return metrics over ``df`` gathered by that same write."""
    from pyspark.sql import Observation

    observation = Observation()
    observed = df.observe(observation, *[c.alias(n) for n, c in metrics.items()])
    if columns:
        observed = observed.select(*columns)
    write_table(observed, path, mode, partition_by)
    return dict(observation.get)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


class SnapshotTable:
    """A table kept as numbered snapshots ``<root>/snap=00001``, ``snap=00002``, ...

    Writers add the next snapshot; readers take the newest complete one (the
    one with a ``_SUCCESS`` marker), so a failed write is simply ignored and the
    previous snapshot stays the table.
    """

    PREFIX = "snap="

    def __init__(self, spark: SparkSession, root: str, ddl: str):
        self.spark, self.root, self.ddl = spark, root.rstrip("/"), ddl

    def versions(self) -> list[int]:
        fs, root = _fs(self.spark, self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(self.PREFIX):
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    found.append(int(name[len(self.PREFIX):]))
        return sorted(found)

    def path_of(self, version: int) -> str:
        return f"{self.root}/{self.PREFIX}{version:05d}"

    def latest(self) -> DataFrame:
        """The newest complete snapshot; an empty table when there is none."""
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], struct_of(self.ddl))
        return self.spark.read.schema(struct_of(self.ddl)).parquet(self.path_of(versions[-1]))

    def write_next(self, df: DataFrame) -> str:
        versions = self.versions()
        path = self.path_of((versions[-1] if versions else 0) + 1)
        write_table(df, path)
        return path

    def write_version(self, df: DataFrame, version: int) -> str:
        """Write (or rewrite) one numbered snapshot, for writers that number by batch."""
        path = self.path_of(version)
        write_table(df, path)
        return path

    def read_version(self, version: int) -> DataFrame:
        return self.spark.read.schema(struct_of(self.ddl)).parquet(self.path_of(version))
