"""Run reports of the jobs: counts, cut-off dates, run times.

Every job that changes data adds one row per run to the ``run_reports`` table in
the folder that holds its tables, and logs the same entry through the
``vendora.jobs`` logger.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import append_table, read_table

REPORTS = "run_reports"
REPORT_COLUMNS = "job string, reported_at timestamp_ntz, details string"
_log = logging.getLogger("vendora.jobs")


def report(spark: SparkSession, beside: str, job: str, /, **values) -> dict:
    """Append a run report next to the table at path ``beside``; return the values.

    ``details`` holds the values as JSON.
    """
    details = json.dumps(values, default=str)
    row = spark.range(0, 1, 1, 1).select(
        F.lit(job).alias("job"), F.lit(dt.datetime.now()).cast("timestamp_ntz").alias("reported_at"),
        F.lit(details).alias("details"))
    append_table(row, f"{posixpath.dirname(beside)}/{REPORTS}")
    _log.info("%s %s", job, details)
    return values


def run_reports(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """The reports kept in a folder, of one job or of all; empty if it has none."""
    found = read_table(spark, f"{folder.rstrip('/')}/{REPORTS}", REPORT_COLUMNS)
    return found if job is None else found.where(F.col("job") == job)
