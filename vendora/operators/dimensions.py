"""Versioned dimensions: new members, type 1 and type 2 changes, merges, retirement.

A dimension row is a version of a member: surrogate key, natural key,
attributes, ``valid_from``, ``valid_to`` (NULL while open) and ``is_current``.
Every operation takes the dimension as a DataFrame and returns the next one;
existing surrogate keys never change and new ones continue after the largest
key given out.  Attribute comparisons are null-safe unless asked otherwise, so
a change to or from NULL counts as a change.

Each operation classifies members with one join of the current versions and
the change batch on the natural key (the batch is first reduced to one row
per key), then unions the untouched, closed and opened versions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..sources.schemas import WAREHOUSE_SCHEMAS, column_names
from ..sources.workspace import materialize
from .keys import next_keys


@dataclass(frozen=True)
class DimensionSpec:
    table: str
    key: str
    surrogate: str
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]

    @property
    def ddl(self) -> str:
        return WAREHOUSE_SCHEMAS[self.table]

    @property
    def columns(self) -> list[str]:
        return column_names(self.ddl)


CUSTOMER_DIM = DimensionSpec("dim_customer", "customer_id", "customer_sk",
                             ("name", "city", "state"), ("city", "state"))
PRODUCT_DIM = DimensionSpec("dim_product", "product_id", "product_sk",
                            ("name", "category", "price"), ("price",))


def differs(left: list[Column], right: list[Column], null_safe: bool = True) -> Column:
    """TRUE when any pair differs; null-safe by default (NULL vs value differs)."""
    tests = [~a.eqNullSafe(b) if null_safe else F.coalesce(a != b, F.lit(False))
             for a, b in zip(left, right)]
    return reduce(lambda x, y: x | y, tests)


def one_per_key(members: DataFrame, spec: DimensionSpec, latest_by: str | None = None) -> DataFrame:
    """One attribute row per natural key.

    Of rows that disagree, the one with the greatest ``latest_by`` is taken, or
    the smallest if no such column is given or it is equal.  Equal rows are
    dropped first, by a hash aggregate that runs before the shuffle, so that only
    distinct members are compared.
    """
    different = members.groupBy(spec.key, *spec.attributes).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col(latest_by) if latest_by else F.lit(0)).alias("_at"))
    if latest_by:
        top = different.groupBy(spec.key).agg(F.max("_at").alias("_top"))
        different = different.join(top, spec.key).where(F.col("_at").eqNullSafe(F.col("_top")))
    # The row count is always positive; asking for it keeps Spark from merging both steps.
    return (different.groupBy(spec.key)
            .agg(F.min(F.struct(*spec.attributes)).alias("_a"), F.sum("_rows").alias("_rows"))
            .where("_rows > 0").select(spec.key, *[F.col(f"_a.{a}").alias(a) for a in spec.attributes]))


def _versions(rows: DataFrame, spec: DimensionSpec, valid_from, existing: DataFrame | None,
              blocks: int | None) -> DataFrame:
    keyed = next_keys(rows.select(spec.key, *spec.attributes), [spec.key], spec.surrogate,
                      existing=existing, blocks=blocks)
    return keyed.select(
        spec.surrogate, spec.key, *spec.attributes,
        F.lit(as_date(valid_from)).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def conform_dim(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    from ..sources.store import conform

    return conform(df, spec.ddl)


def initial_versions(members: DataFrame, spec: DimensionSpec, valid_from,
                     blocks: int | None = None) -> DataFrame:
    """A dimension with one current version per member, keys 1..n in natural-key order."""
    return conform_dim(_versions(one_per_key(members, spec), spec, valid_from, None, blocks), spec)


def insert_new_members(dim: DataFrame, members: DataFrame, spec: DimensionSpec, as_of,
                       blocks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Add a current version for each member without one; existing rows never change.

    Returns (next dimension, inserted versions).
    """
    current = dim.where("is_current").select(spec.key)
    fresh = one_per_key(members, spec).join(current, spec.key, "left_anti")
    inserted = conform_dim(_versions(fresh, spec, as_of, dim, blocks), spec)
    return conform_dim(dim, spec).unionByName(inserted), inserted


def _classified(dim: DataFrame, changes: DataFrame, spec: DimensionSpec,
                compare: tuple[str, ...], null_safe: bool) -> DataFrame:
    """Current versions full-outer-joined to the batch, with an ``_action`` per key.

    Checkpointed, since every kind of action is read from it separately.
    """
    batch = changes.select(spec.key, *[F.col(a).alias(f"_new_{a}") for a in spec.attributes]) \
        .withColumn("_in_batch", F.lit(True))
    current = dim.where("is_current").withColumn("_in_dim", F.lit(True))
    joined = current.join(batch, spec.key, "full")
    changed = differs([F.col(c) for c in compare], [F.col(f"_new_{c}") for c in compare],
                      null_safe)
    action = (F.when(F.col("_in_dim").isNull(), "inserted")
              .when(F.col("_in_batch").isNull(), "untouched")
              .when(changed, "updated")
              .otherwise("unchanged"))
    return materialize(joined.withColumn("_action", action))


def scd2_apply(dim: DataFrame, changes: DataFrame, spec: DimensionSpec, as_of,
               null_safe: bool = True, blocks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Type 2 change: close changed current versions the day before ``as_of`` and open new ones.

    ``changes`` must hold at most one row per natural key (see
    ``operators.latest.latest_per_key``).  New keys open a version; keys whose
    tracked attributes are equal are left alone even if other attributes
    differ.  Returns (next dimension, classified batch with ``_action``).
    """
    day = as_date(as_of)
    classified = _classified(dim, changes, spec, spec.tracked, null_safe)
    history = dim.where(~F.col("is_current"))
    keep = classified.where(F.col("_in_dim") & (F.col("_action") != "updated")) \
        .select(*spec.columns)
    closed = classified.where(F.col("_action") == "updated").select(
        *[F.col(c) for c in spec.columns if c not in ("valid_to", "is_current")],
        F.lit(day - dt.timedelta(days=1)).alias("valid_to"), F.lit(False).alias("is_current"),
    )
    opened_rows = classified.where(F.col("_action").isin("updated", "inserted")).select(
        spec.key, *[F.col(f"_new_{a}").alias(a) for a in spec.attributes]
    )
    opened = _versions(opened_rows, spec, day, dim, blocks)
    parts = [conform_dim(p, spec) for p in (history, keep, closed, opened)]
    return reduce(DataFrame.unionByName, parts), classified


def scd1_overwrite(dim: DataFrame, changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Type 1 change: overwrite the attributes of current versions that have a change.

    Keys absent from the dimension are ignored; no row is added or closed.
    Adds ``overwritten`` (a change existed for the row's key).
    """
    batch = changes.select(spec.key, *[F.col(a).alias(f"_new_{a}") for a in spec.attributes]) \
        .withColumn("_hit", F.lit(True))
    joined = dim.join(batch, spec.key, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False)) & F.col("is_current")
    return joined.withColumns({
        **{a: F.when(hit, F.col(f"_new_{a}")).otherwise(F.col(a)) for a in spec.attributes},
        "overwritten": hit,
    }).select(*spec.columns, "overwritten")


def merge_upsert(dim: DataFrame, source: DataFrame, spec: DimensionSpec, as_of,
                 update: tuple[str, ...], null_safe: bool = True,
                 blocks: int | None = None) -> DataFrame:
    """MERGE: update ``update`` columns of matched current rows that differ, insert new keys.

    Target keys absent from the source are left as they are.  Adds ``action``
    (updated, unchanged, inserted, untouched).
    """
    classified = _classified(dim, source, spec, update, null_safe)
    matched = classified.where(F.col("_in_dim")).withColumns({
        c: F.when(F.col("_action") == "updated", F.col(f"_new_{c}")).otherwise(F.col(c))
        for c in update
    }).select(*spec.columns, F.col("_action").alias("action"))
    inserted_rows = classified.where(F.col("_action") == "inserted").select(
        spec.key, *[F.col(f"_new_{a}").alias(a) for a in spec.attributes]
    )
    inserted = conform_dim(_versions(inserted_rows, spec, as_of, dim, blocks), spec) \
        .withColumn("action", F.lit("inserted"))
    history = conform_dim(dim.where(~F.col("is_current")), spec) \
        .withColumn("action", F.lit("untouched"))
    return matched.unionByName(inserted).unionByName(history)


def retire_missing(dim: DataFrame, source_keys: DataFrame, spec: DimensionSpec, as_of,
                   mode: str = "deactivate") -> DataFrame:
    """Deactivate (or delete) current members whose key the full source snapshot lacks."""
    keys = source_keys.select(spec.key).distinct().withColumn("_present", F.lit(True))
    joined = dim.join(keys, spec.key, "left")
    missing = F.col("is_current") & F.col("_present").isNull()
    if mode == "delete":
        return joined.where(~missing).select(*spec.columns)
    if mode != "deactivate":
        raise ValueError(f"unknown mode {mode!r}")
    day = as_date(as_of) - dt.timedelta(days=1)
    return joined.withColumns({
        "valid_to": F.when(missing, F.lit(day)).otherwise(F.col("valid_to")),
        "is_current": F.when(missing, F.lit(False)).otherwise(F.col("is_current")),
    }).select(*spec.columns)
