"""Reading corpus tables and staging intermediate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import new_run_folder


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table (``documents``, ``pages``, ``embeddings``...) of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, job: str, folders: str | None = None) -> DataFrame:
    """Write ``df`` once into the shared folder and read it back.

    Work done before this point is not repeated by later branches, and a lost
    executor re-reads the files instead of recomputing them.  Rows are laid out in
    a folder for each value of the column ``folders``, if given.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path, partitionBy=folders)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows (all, if there are fewer), chosen by the hash of a unique column.

    The choice doesn't depend on how the rows are stored, and each task filters
    its own, so nothing is sorted or gathered.
    """
    total = df.count()
    if total <= size:
        return df
    return df.where(F.shiftrightunsigned(F.xxhash64(key), 1) < int(size / total * (1 << 63)))
