"""Write layouts that serve lookups, the columnar stand-ins for indexes.

* ``write_clustered``: rows range-partitioned and sorted by a key, so the
  Parquet min/max statistics of each file and row group cover a narrow key
  range and a range filter skips most of them.
* ``write_partitioned``: one folder per value of a low-cardinality column,
  sorted by a second column inside; an equality on the first prunes folders
  and a range on the second skips row groups.
* ``write_covering``: a narrow copy of the columns a lookup needs, one folder
  per hash bucket of the lookup key and sorted by it inside, so a point lookup
  reads one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION_PREFIX = "_"
BUCKET = "bucket"


def write_clustered(df: DataFrame, path: str, keys: list[str], files: int | None = None) -> str:
    """Write ``df`` range-partitioned and sorted by ``keys``."""
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.mode("overwrite") \
        .parquet(path)
    return path


def partition_value_column(column: str) -> str:
    return f"{column}_part"


def write_partitioned(df: DataFrame, path: str, by: str, sort: list[str]) -> str:
    """Write one folder per value of ``by``, rows sorted by ``sort`` inside.

    Spark reads an empty-string folder value back as NULL, so the folders are
    named after a prefixed copy of the value (``<by>_part``) while the data
    files keep the column itself, exactly as stored.
    """
    part = partition_value_column(by)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    with_part = df.withColumn(part, F.concat(F.lit(PARTITION_PREFIX), F.col(by)))
    # Range-partitioning on (value, sort) spreads a frequent value over many
    # tasks, each writing a date-ordered file into that value's folder.
    with_part.repartitionByRange(n, part, *sort).sortWithinPartitions(part, *sort) \
        .write.mode("overwrite").partitionBy(part).parquet(path)
    return path


def partition_filter(by: str, value: str):
    """Filter on the folder column (prunes folders) and on the stored value."""
    return (F.col(partition_value_column(by)) == F.lit(PARTITION_PREFIX + value)) & \
        (F.col(by) == F.lit(value))


def bucket_of(key, buckets: int) -> Column:
    """The hash bucket, from 0 to ``buckets`` - 1, that a key belongs to."""
    return F.pmod(F.hash(key), F.lit(buckets))


def write_covering(df: DataFrame, path: str, key: str, include: list[str], buckets: int) -> str:
    """Write a narrow copy of (key, *include) in one folder per bucket, sorted by key inside.

    Range-partitioning on (bucket, key, *include) gives most buckets one file and
    spreads a bucket with a very frequent key over several.
    """
    order = [BUCKET, key, *include]
    df.select(key, *include).withColumn(BUCKET, bucket_of(F.col(key), buckets)) \
        .repartitionByRange(buckets, *order).sortWithinPartitions(*order) \
        .write.mode("overwrite").partitionBy(BUCKET).parquet(path)
    return path


def key_filter(key: str, value: Column, buckets: int) -> Column:
    """Filter on the bucket folder of a value (prunes folders) and on the value itself.

    ``value`` must have the key's type, which its hash depends on.
    """
    return (F.col(BUCKET) == bucket_of(value, buckets)) & (F.col(key) == value)
