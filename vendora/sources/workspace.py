"""Where jobs keep the tables they write.

Jobs that write (staging, dimensions, snapshots, streaming checkpoints) put
their output in the cluster's shared folder, the one Spark names in
``spark.checkpoint.dir``; when the session names none, the session's
warehouse folder (``spark.sql.warehouse.dir``) is used instead, unless that
folder is on the driver's own disk while the executors are elsewhere.  Each run
takes a fresh sub-folder, so a run never overwrites a table it reads and
earlier snapshots stay intact.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no shared folder for written tables."""


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, else the warehouse folder."""
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise NoSharedFolder(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        local = spark.sparkContext.master.split("[")[0] == "local"
        if not local and warehouse.split(":")[0] in ("file", warehouse):
            raise NoSharedFolder(
                f"set spark.checkpoint.dir: executors may not reach {warehouse}"
            )
        folder = f"{warehouse.rstrip('/')}/vendora-shared"
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write into the shared folder when nothing is set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_folder(spark)}/checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint of ``df`` into the shared folder; cuts its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared folder."""
    return f"{shared_folder(spark)}/vendora/{job}-{uuid.uuid4().hex[:12]}"
