"""Warehouse invariants: idempotent reloads, one current version, replay equivalences."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from vendora.operators.dimensions import CUSTOMER_DIM
from vendora.plans import dimension_changes
from vendora.sources.store import Store
from vendora.streaming import customers as stream_customers


def test_written_tables_are_compressed_well(spark, tmp_path):
    from vendora.sources.tables import write_table

    write_table(spark.range(9), str(tmp_path / "t"))
    assert list((tmp_path / "t").glob("*.zstd.parquet"))


def brute_force_replay(customers, changes):
    """Apply the feed one calendar day at a time, the way the job is specified."""
    versions = [dict(id=c[0], name=c[1], city=c[2], state=c[3], start=dt.date(2025, 6, 30),
                     end=None) for c in customers]
    current = {v["id"]: v for v in versions}
    latest_by_day = {}
    for ch in {c[0]: c for c in changes}.values():
        key = (ch[5].date(), ch[1])
        if key not in latest_by_day or (ch[5], ch[0]) > (latest_by_day[key][5],
                                                          latest_by_day[key][0]):
            latest_by_day[key] = ch
    for day, member in sorted(latest_by_day):
        ch = latest_by_day[(day, member)]
        old = current.get(member)
        if old is not None and (old["city"], old["state"]) == (ch[3], ch[4]):
            continue
        if old is not None:
            old["end"] = day - dt.timedelta(days=1)
        new = dict(id=member, name=ch[2], city=ch[3], state=ch[4], start=day, end=None)
        versions.append(new)
        current[member] = new
    return Counter((v["id"], v["name"], v["city"], v["state"], v["start"], v["end"],
                    v["end"] is None) for v in versions)


def test_replay_matches_day_by_day(spark, odd_dir):
    s = Store(spark, odd_dir)
    expected = brute_force_replay(
        [tuple(r) for r in s.customers.select("customer_id", "name", "city", "state").collect()],
        [tuple(r) for r in s.customer_updates.collect()])
    got = Counter(tuple(r) for r in dimension_changes.scd2_replay_changes(spark, odd_dir).collect())
    assert got == expected


def test_dimension_as_of_a_day(spark, odd_dir):
    s = Store(spark, odd_dir)
    versions = brute_force_replay(
        [tuple(r) for r in s.customers.select("customer_id", "name", "city", "state").collect()],
        [tuple(r) for r in s.customer_updates.collect()])
    day = dt.date(2025, 10, 1)
    expected = Counter((v[0], v[1], v[2], v[3], v[4]) for v in versions.elements()
                       if v[4] <= day and (v[5] is None or v[5] >= day))
    got = Counter(tuple(r) for r in dimension_changes.dimension_as_of(spark, odd_dir).collect())
    assert got == expected
    assert sum(got.values()) == len({k[0] for k in got})


def test_streamed_changes_match_the_replay(spark, tiny_dir):
    streamed = stream_customers.stream_customer_scd2(spark, tiny_dir).drop("customer_sk")
    replayed = dimension_changes.scd2_replay_changes(spark, tiny_dir)
    assert streamed.exceptAll(replayed).count() == 0 and replayed.exceptAll(streamed).count() == 0


def test_daily_change_log_rebuilds_each_day(spark, odd_dir, tmp_path):
    s = Store(spark, odd_dir)
    root = str(tmp_path / "replay")
    final = dimension_changes.scd2_replay_changes(spark, odd_dir, out_dir=root)
    log = spark.read.parquet(f"{root}/daily_changes")
    opened = log.where("change = 'opened'")
    closed = log.where("change = 'closed'")
    assert opened.count() == final.count() - s.customers.count()
    assert closed.count() == final.where("NOT is_current").count()
    from vendora.sources.tables import SnapshotTable

    versions = SnapshotTable(spark, f"{root}/dim_customer", CUSTOMER_DIM.ddl).latest()
    day = F.lit(dt.date(2025, 10, 1))
    initial = versions.join(opened.select("customer_sk"), "customer_sk", "left_anti")
    rebuilt = (initial.select("customer_sk").unionByName(
        opened.where(F.col("applied_day") <= day).select("customer_sk"))
        .join(closed.where(F.col("applied_day") <= day).select("customer_sk"), "customer_sk",
              "left_anti"))
    valid = versions.where((F.col("valid_from") <= day)
                        & (F.col("valid_to").isNull() | (F.col("valid_to") >= day)))
    assert rebuilt.exceptAll(valid.select("customer_sk")).count() == 0
    assert valid.select("customer_sk").exceptAll(rebuilt).count() == 0


def test_conflicting_members_take_the_latest_row(spark):
    from vendora.operators.dimensions import CUSTOMER_DIM, one_per_key

    rows = spark.createDataFrame(
        [(1, "Ana", "Recife", "PE", 1), (1, "Ana", "Natal", "RN", 3), (1, "Ana", "Belem", "PA", 2),
         (1, "Ana", "Recife", "PE", 1), (2, None, None, None, None)],
        "customer_id bigint, name string, city string, state string, changed int")
    latest = {r.customer_id: r.city for r in one_per_key(rows, CUSTOMER_DIM, "changed").collect()}
    assert latest == {1: "Natal", 2: None}
    smallest = {r.customer_id: r.city for r in one_per_key(rows, CUSTOMER_DIM).collect()}
    assert smallest == {1: "Belem", 2: None}
