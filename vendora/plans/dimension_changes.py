"""Dimension change jobs: merge/upsert, retirement, type 1, type 2, replay, history.

The change feeds are first reduced to the latest row per member (by
changed_at, then change_id; resent copies count once), then applied with the
operators of ``vendora.operators.dimensions``.  Every job writes the resulting
dimension as a new snapshot and reports its counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..operators.dimensions import (CUSTOMER_DIM, PRODUCT_DIM, DimensionSpec, differs,
                                    initial_versions, merge_upsert, retire_missing, scd1_overwrite,
                                    scd2_apply)
from ..operators.keys import next_keys
from ..operators.latest import distinct_by, latest_per_key
from ..operators.ordering import neighbours, sequence_numbers
from ..sources.journal import report
from ..sources.store import Store, conform
from ..sources.tables import SnapshotTable
from ..sources.workspace import materialize, new_run_folder

INITIAL_FROM = dt.date(2025, 6, 30)


def customer_members(store: Store) -> DataFrame:
    return store.customers.select("customer_id", "name", "city", "state")


def product_members(store: Store) -> DataFrame:
    """Products with their category name (NULL when the category is missing)."""
    return store.products.select("product_id", "name", "category_id", "price").join(
        store.categories.select("category_id", F.col("name").alias("category")),
        "category_id", "left",
    ).select("product_id", "name", "category", "price")


def latest_customer_changes(store: Store) -> DataFrame:
    latest = latest_per_key(store.customer_updates, "customer_id", ["changed_at", "change_id"])
    return latest.select("customer_id", "name", "city", "state")


def latest_product_changes_of(store: Store) -> DataFrame:
    latest = latest_per_key(store.product_updates, "product_id", ["changed_at", "change_id"])
    return latest.select("product_id", "name", "category", "price")


def _save(spark: SparkSession, spec: DimensionSpec, dim: DataFrame, out_dir: str | None,
          job: str, **counts) -> DataFrame:
    """Write the next snapshot of a dimension and report it; returns it as read back."""
    table = SnapshotTable(spark, f"{out_dir or new_run_folder(spark, job)}/{spec.table}", spec.ddl)
    path = table.write_next(conform(dim, spec.ddl))
    report(spark, table.root, job, snapshot=path, **counts)
    return table.latest()


def merge_customer_upsert(spark: SparkSession, store_dir: str, as_of="2026-01-01",
                          out_dir: str | None = None) -> DataFrame:
    """Merge the latest customer changes: update location of matched rows, insert new members."""
    s = Store(spark, store_dir)
    target = initial_versions(customer_members(s), CUSTOMER_DIM, INITIAL_FROM)
    merged = materialize(merge_upsert(target, latest_customer_changes(s), CUSTOMER_DIM, as_of,
                                      update=("city", "state")))
    counts = {r["action"]: r["count"] for r in merged.groupBy("action").count().collect()}
    _save(spark, CUSTOMER_DIM, merged, out_dir, "merge_customer_upsert", actions=counts)
    return conform(merged, "customer_sk bigint, customer_id bigint, name string, city string, "
                           "state string, valid_from date, is_current boolean, action string")


_LATEST_CUSTOMER_SQL = """
latest AS (
  SELECT customer_id, name, city, state FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                                 ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM customer_updates) WHERE rn = 1
)"""

MERGE_CUSTOMER_UPSERT_SQL = f"""
WITH {_LATEST_CUSTOMER_SQL},
target AS (SELECT ROW_NUMBER() OVER (ORDER BY customer_id) AS customer_sk, customer_id, name,
                  city, state FROM customers),
m AS (SELECT MAX(customer_sk) AS m FROM target)
SELECT t.customer_sk, t.customer_id, t.name,
       CASE WHEN l.customer_id IS NOT NULL THEN l.city ELSE t.city END AS city,
       CASE WHEN l.customer_id IS NOT NULL THEN l.state ELSE t.state END AS state,
       DATE '2025-06-30' AS valid_from, true AS is_current,
       CASE WHEN l.customer_id IS NULL THEN 'untouched'
            WHEN t.city IS DISTINCT FROM l.city OR t.state IS DISTINCT FROM l.state
                 THEN 'updated' ELSE 'unchanged' END AS action
FROM target t LEFT JOIN latest l ON l.customer_id = t.customer_id
UNION ALL
SELECT m.m + ROW_NUMBER() OVER (ORDER BY l.customer_id), l.customer_id, l.name, l.city, l.state,
       DATE '2026-01-01', true, 'inserted'
FROM latest l, m WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.customer_id = l.customer_id)
"""


def merge_retire_missing(spark: SparkSession, store_dir: str, as_of="2026-01-01",
                         mode: str = "deactivate", out_dir: str | None = None) -> DataFrame:
    """Deactivate feed members that the full customer snapshot no longer has."""
    s = Store(spark, store_dir)
    target = initial_versions(latest_customer_changes(s), CUSTOMER_DIM, dt.date(2025, 12, 1))
    retired = retire_missing(target, s.customers, CUSTOMER_DIM, as_of, mode)
    saved = _save(spark, CUSTOMER_DIM, retired, out_dir, "merge_retire_missing")
    return conform(saved, "customer_id bigint, name string, city string, state string, "
                          "valid_to date, is_current boolean")


MERGE_RETIRE_MISSING_SQL = f"""
WITH {_LATEST_CUSTOMER_SQL}
SELECT l.customer_id, l.name, l.city, l.state,
       CASE WHEN c.customer_id IS NULL THEN DATE '2025-12-31' END AS valid_to,
       c.customer_id IS NOT NULL AS is_current
FROM latest l LEFT JOIN (SELECT DISTINCT customer_id FROM customers) c
  ON c.customer_id = l.customer_id
"""


def scd1_customer_overwrite(spark: SparkSession, store_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Overwrite current customer attributes with the latest change per key; no history."""
    s = Store(spark, store_dir)
    dim = initial_versions(customer_members(s), CUSTOMER_DIM, INITIAL_FROM)
    changed = materialize(scd1_overwrite(dim, latest_customer_changes(s), CUSTOMER_DIM))
    _save(spark, CUSTOMER_DIM, changed, out_dir, "scd1_customer")
    return conform(changed, "customer_id bigint, name string, city string, state string, "
                           "overwritten boolean")


SCD1_CUSTOMER_OVERWRITE_SQL = f"""
WITH {_LATEST_CUSTOMER_SQL}
SELECT c.customer_id,
       CASE WHEN l.customer_id IS NOT NULL THEN l.name ELSE c.name END AS name,
       CASE WHEN l.customer_id IS NOT NULL THEN l.city ELSE c.city END AS city,
       CASE WHEN l.customer_id IS NOT NULL THEN l.state ELSE c.state END AS state,
       l.customer_id IS NOT NULL AS overwritten
FROM customers c LEFT JOIN latest l ON l.customer_id = c.customer_id
"""


def _scd2_job(spark: SparkSession, spec: DimensionSpec, members: DataFrame, changes: DataFrame,
              as_of, out_dir: str | None, job: str) -> DataFrame:
    dim = initial_versions(members, spec, INITIAL_FROM)
    after, classified = scd2_apply(dim, changes, spec, as_of)
    counts = {r["_action"]: r["count"] for r in classified.groupBy("_action").count().collect()}
    updated, new = counts.get("updated", 0), counts.get("inserted", 0)
    return _save(spark, spec, after, out_dir, job, closed=updated, inserted=new + updated,
                 new_members=new)


def scd2_product_apply(spark: SparkSession, store_dir: str, as_of="2026-01-01",
                       out_dir: str | None = None) -> DataFrame:
    """Type 2 price change on the product dimension from the latest change per product."""
    s = Store(spark, store_dir)
    saved = _scd2_job(spark, PRODUCT_DIM, product_members(s), latest_product_changes_of(s),
                      as_of, out_dir, "scd2_product_apply")
    return conform(saved, PRODUCT_DIM.ddl)


def _scd2_sql(key: str, sk: str, attrs: list[str], tracked: list[str], members: str,
              latest: str) -> str:
    a = ", ".join(attrs)
    d_attrs = ", ".join(f"d.{x}" for x in attrs)
    l_attrs = ", ".join(f"l.{x}" for x in attrs)
    diff = " OR ".join(f"d.{t} IS DISTINCT FROM l.{t}" for t in tracked)
    return f"""
WITH {latest},
dim AS (SELECT ROW_NUMBER() OVER (ORDER BY {key}) AS {sk}, {key}, {a} FROM ({members})),
m AS (SELECT MAX({sk}) AS m FROM dim),
changed AS (SELECT l.* FROM latest l JOIN dim d USING ({key}) WHERE {diff}),
opened AS (SELECT * FROM changed
           UNION ALL SELECT * FROM latest l WHERE NOT EXISTS
             (SELECT 1 FROM dim d WHERE d.{key} = l.{key}))
SELECT d.{sk}, d.{key}, {d_attrs}, DATE '2025-06-30' AS valid_from,
       CASE WHEN c.{key} IS NOT NULL THEN DATE '2025-12-31' END AS valid_to,
       c.{key} IS NULL AS is_current
FROM dim d LEFT JOIN changed c USING ({key})
UNION ALL
SELECT m.m + ROW_NUMBER() OVER (ORDER BY l.{key}), l.{key}, {l_attrs}, DATE '2026-01-01',
       CAST(NULL AS DATE), true
FROM opened l, m
"""


_LATEST_PRODUCT_SQL = """
latest AS (
  SELECT product_id, name, category, price FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id
                                 ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM product_updates) WHERE rn = 1
)"""

_PRODUCT_MEMBERS_SQL = ("SELECT p.product_id, p.name, c.name AS category, p.price FROM products p "
                        "LEFT JOIN categories c ON c.category_id = p.category_id")

SCD2_PRODUCT_APPLY_SQL = _scd2_sql("product_id", "product_sk", ["name", "category", "price"],
                                   ["price"], _PRODUCT_MEMBERS_SQL, _LATEST_PRODUCT_SQL)


def scd2_customer_apply(spark: SparkSession, store_dir: str, as_of="2026-01-01",
                        out_dir: str | None = None) -> DataFrame:
    """Type 2 location change on the customer dimension from the latest change per customer."""
    s = Store(spark, store_dir)
    saved = _scd2_job(spark, CUSTOMER_DIM, customer_members(s), latest_customer_changes(s),
                      as_of, out_dir, "scd2_customer_apply")
    return conform(saved, CUSTOMER_DIM.ddl)


SCD2_CUSTOMER_APPLY_SQL = _scd2_sql("customer_id", "customer_sk", ["name", "city", "state"],
                                    ["city", "state"],
                                    "SELECT customer_id, name, city, state FROM customers",
                                    _LATEST_CUSTOMER_SQL)


def dimension_history(spark: SparkSession, store_dir: str, as_of="2026-01-01",
                      out_dir: str | None = None) -> DataFrame:
    """Every product version after the type 2 change, numbered by start date, then key."""
    s = Store(spark, store_dir)
    dim = _scd2_job(spark, PRODUCT_DIM, product_members(s), latest_product_changes_of(s),
                    as_of, out_dir, "dimension_history")
    numbered = sequence_numbers(dim, ["valid_from", "product_sk"], "version", ["product_id"])
    labelled = numbered.withColumn(
        "label", F.when(F.col("valid_to").isNull(), "current").otherwise("historical"))
    return conform(labelled, "product_id bigint, version int, price decimal(10,2), "
                             "valid_from date, valid_to date, label string")


DIMENSION_HISTORY_SQL = f"""
WITH v AS ({SCD2_PRODUCT_APPLY_SQL})
SELECT product_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY valid_from, product_sk)
            AS INTEGER) AS version,
       price, valid_from, valid_to,
       CASE WHEN valid_to IS NULL THEN 'current' ELSE 'historical' END AS label
FROM v
"""


# ---------------------------------------------------------------------------
# Day-by-day replay of the customer feed
# ---------------------------------------------------------------------------

def replay_changes(dim: DataFrame, feed: DataFrame, spec: DimensionSpec = CUSTOMER_DIM,
                   after=None, blocks: int | None = None) -> DataFrame:
    """Apply a change feed one calendar day at a time to a type 2 dimension, set-based.

    Each day's batch is the latest row per member that day.  A day's row opens
    a version exactly when its tracked attributes differ from the member's
    current version at that moment, and that version always has the
    attributes of the member's previous element (its earlier day row, or its
    current version before the replay): either the previous row opened a
    version, or it matched the current one.  So one ordered pass per member,
    comparing each row with the row before it, gives the same versions as
    applying the days one after the other, and the closing dates follow from
    the next opening day.  ``after`` skips days already applied.
    """
    key, tracked = spec.key, list(spec.tracked)
    rows = distinct_by(feed, "change_id").withColumn("day", F.to_date("changed_at"))
    if after is not None:
        rows = rows.where(F.col("day") > F.lit(as_date(after)))
    daily = latest_per_key(rows, [key, "day"], ["changed_at", "change_id"]).select(
        key, "day", *spec.attributes, F.lit(1).alias("kind"))
    current = dim.where("is_current")
    start = current.select(key, F.col("valid_from").alias("day"), *spec.attributes,
                           F.lit(0).alias("kind"))
    elements = start.unionByName(daily).withColumn(
        "tracked_values", F.struct(F.col(key).alias("k"), *[F.col(t) for t in tracked]))
    with_prev = neighbours(elements, [key, "kind", "day"], "tracked_values", lags=[1],
                           blocks=blocks)
    prev = F.col("lag_1")
    new_member = prev.isNull() | (prev["k"] != F.col(key))
    opens = (F.col("kind") == 1) & (
        new_member | differs([prev[t] for t in tracked], [F.col(t) for t in tracked]))
    openings = with_prev.where(opens).select(key, "day", *spec.attributes)
    opened = next_keys(openings, ["day", key], spec.surrogate, existing=dim, blocks=blocks)
    versions = current.select(spec.surrogate, key, *spec.attributes, "valid_from",
                              F.lit(0).alias("kind")).unionByName(
        opened.select(spec.surrogate, key, *spec.attributes, F.col("day").alias("valid_from"),
                      F.lit(1).alias("kind")))
    versions = versions.withColumn("start", F.struct(F.col(key).alias("k"), "valid_from"))
    with_next = neighbours(versions, [key, "kind", "valid_from"], "start", lags=[], leads=[1],
                           blocks=blocks)
    nxt = F.col("lead_1")
    has_next = nxt.isNotNull() & (nxt["k"] == F.col(key))
    replayed = with_next.select(
        spec.surrogate, key, *spec.attributes, "valid_from",
        F.when(has_next, F.date_sub(nxt["valid_from"], 1)).alias("valid_to"),
        (~has_next).alias("is_current"),
    )
    history = dim.where(~F.col("is_current"))
    return conform(history, spec.ddl).unionByName(conform(replayed, spec.ddl))


def daily_changes(before: DataFrame, after: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The versions a replay opened and closed, each tagged with the day it was applied.

    Folding the events of the days up to ``d`` onto ``before`` gives the
    dimension as it stood after day ``d``, so the log records every day's
    state at a cost that follows the number of changes, not the dimension.
    """
    sk = spec.surrogate
    opened = after.join(before.select(sk), sk, "left_anti").withColumns({
        "change": F.lit("opened"), "applied_day": F.col("valid_from")})
    was_open = before.where(F.col("valid_to").isNull()).select(sk)
    closed_now = after.where(F.col("valid_to").isNotNull())
    closed = closed_now.join(before.select(sk), sk, "left_anti").unionByName(
        closed_now.join(was_open, sk, "left_semi")).withColumns({
            "change": F.lit("closed"), "applied_day": F.date_add("valid_to", 1)})
    return opened.unionByName(closed)


def scd2_replay_changes(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the whole customer feed day by day into the type 2 customer dimension.

    The replayed dimension is written as a snapshot numbered by the last applied
    day, so rows and progress land together; a later run continues with the days
    after it.  The versions opened and closed on each applied day go to
    ``daily_changes`` first, one folder per day, so the state after every day can
    be read back; a repeated attempt replaces those folders.
    """
    s = Store(spark, store_dir)
    root = out_dir or new_run_folder(spark, "scd2_replay")
    table = SnapshotTable(spark, f"{root}/{CUSTOMER_DIM.table}", CUSTOMER_DIM.ddl)
    done = table.versions()
    last = dt.datetime.strptime(str(done[-1]), "%Y%m%d").date() if done else None
    dim = table.latest() if last is not None else initial_versions(
        customer_members(s), CUSTOMER_DIM, INITIAL_FROM)
    replayed = materialize(replay_changes(dim, s.customer_updates, after=last))
    events = daily_changes(dim, replayed, CUSTOMER_DIM)
    (events.repartition("applied_day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("applied_day")
     .parquet(f"{root}/daily_changes"))
    through = s.customer_updates.agg(F.to_date(F.max("changed_at"))).first()[0] or as_date(INITIAL_FROM)
    if last is None or through > last:
        table.write_version(replayed, int(f"{through:%Y%m%d}"))
    report(spark, table.root, "scd2_replay_changes", snapshot=table.path_of(table.versions()[-1]))
    return conform(table.latest(), "customer_id bigint, name string, city string, state string, "
                                   "valid_from date, valid_to date, is_current boolean")


def dimension_as_of(spark: SparkSession, store_dir: str, day="2025-10-01",
                    out_dir: str | None = None) -> DataFrame:
    """The customer dimension as it stood on ``day``, from the day-by-day replayed history.

    One row per customer with a version valid that day (valid_from <= day and
    valid_to NULL or >= day): the location the warehouse would have shown.
    """
    on = as_date(day)
    history = scd2_replay_changes(spark, store_dir, out_dir)
    valid = history.where((F.col("valid_from") <= F.lit(on))
                          & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(on))))
    return conform(valid, "customer_id bigint, name string, city string, state string, "
                          "valid_from date")
