"""Streaming type 2 customer dimension fed by the customer change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dimensions import CUSTOMER_DIM, initial_versions
from ..operators.keys import next_keys
from ..plans.dimension_changes import INITIAL_FROM, customer_members, replay_changes
from ..sources.journal import report
from ..sources.schemas import STORE_SCHEMAS
from ..sources.store import Store, conform
from ..sources.tables import BATCH, read_table, table_exists, write_batch
from ..sources.workspace import new_run_folder
from .common import run_until_caught_up, stream_table

#: Number of the batch that holds the dimension before any change.
START = -1


def newest_histories(written: DataFrame) -> DataFrame:
    """Each customer's versions as the last batch that touched the customer wrote them."""
    newest = written.groupBy("customer_id").agg(F.max(BATCH).alias(BATCH))
    return written.join(newest, ["customer_id", BATCH], "left_semi")


def stream_customer_scd2(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply customer changes to a type 2 dimension as they arrive, in any order.

    A micro-batch keeps its changes and writes anew the history of the customers it names,
    replayed from all their changes so far; a change that arrives late thus falls into
    place.  What a batch writes follows the customers it names, not the dimension.
    Versions that stay keep their surrogate key, and a batch that is
    repeated replaces its own rows.
    """
    store = Store(spark, store_dir)
    root = out_dir or new_run_folder(spark, "stream_customer_scd2")
    path, log = f"{root}/{CUSTOMER_DIM.table}", f"{root}/changes"
    if not table_exists(spark, f"{path}/{BATCH}={START}/_SUCCESS"):
        write_batch(initial_versions(customer_members(store), CUSTOMER_DIM, INITIAL_FROM), path, START)

    def until(folder: str, ddl: str, batch: int) -> DataFrame:
        return read_table(spark, folder, f"{ddl}, {BATCH} int").where(F.col(BATCH) <= batch)

    def apply_batch(changes: DataFrame, batch_id: int) -> None:
        write_batch(changes, log, batch_id)
        feed = until(log, STORE_SCHEMAS["customer_updates"], batch_id)
        named = feed.where(F.col(BATCH) == batch_id).select("customer_id").distinct()
        start = until(path, CUSTOMER_DIM.ddl, START).join(named, "customer_id", "left_semi")
        history = replay_changes(start.drop(BATCH),
                                 feed.drop(BATCH).join(named, "customer_id", "left_semi"))
        before = until(path, CUSTOMER_DIM.ddl, batch_id - 1)
        keys = newest_histories(before).select("customer_id", "valid_from", "customer_sk")
        keyed = history.drop("customer_sk").join(keys, ["customer_id", "valid_from"], "left")
        opened = next_keys(keyed.where("customer_sk IS NULL").drop("customer_sk"),
                           ["valid_from", "customer_id"], "customer_sk", existing=before)
        versions = keyed.where("customer_sk IS NOT NULL").unionByName(opened)
        write_batch(conform(versions, CUSTOMER_DIM.ddl), path, batch_id)

    run_until_caught_up(stream_table(spark, store_dir, "customer_updates", max_files_per_trigger),
                        apply_batch, f"{root}/_checkpoint", "customer_scd2")
    report(spark, path, "stream_customer_scd2", table=path)
    written = read_table(spark, path, f"{CUSTOMER_DIM.ddl}, {BATCH} int")
    return conform(newest_histories(written), CUSTOMER_DIM.ddl)
