"""The two-level ordering operators against pandas, for several block counts.

The input is skewed on purpose: one group owns about a third of the rows, so
it spans several blocks, and some values are NULL.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vendora.operators.keys import next_keys
from vendora.operators.ordering import last_known, neighbours, prefix_sums, sequence_numbers


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    n = 3000
    groups = np.where(rng.random(n) < 0.35, 0, rng.integers(1, 60, n))
    values = rng.integers(-50, 500, n).astype(float)
    values[rng.random(n) < 0.1] = np.nan
    pdf = pd.DataFrame({"g": groups, "id": rng.permutation(n) + 1000, "v": values})
    pdf["v"] = pdf["v"].astype(object).where(pdf["v"].notna(), None)
    df = spark.createDataFrame(pdf, "g long, id long, v double")
    return pdf, df


def _running(pdf: pd.DataFrame, by=None) -> pd.Series:
    ordered = pdf.sort_values(([by] if by else []) + ["id"])
    vals = ordered["v"].astype(float)
    if by:
        sums = vals.groupby(ordered[by]).cumsum()
        seen = vals.notna().astype(int).groupby(ordered[by]).cumsum()
    else:
        sums, seen = vals.cumsum(), vals.notna().astype(int).cumsum()
    sums = sums.ffill() if not by else sums.groupby(ordered[by]).ffill()
    return sums.where(seen > 0).reindex(pdf.index)


@pytest.mark.parametrize("blocks", [1, 3, 7])
def test_global_running_sum(rows, blocks):
    pdf, df = rows
    got = prefix_sums(df, ["id"], {"run": F.col("v")}, blocks=blocks).toPandas()
    want = pdf.assign(run=_running(pdf))
    merged = want.merge(got, on="id", suffixes=("_want", "_got"))
    assert len(merged) == len(pdf)
    both = merged[["run_want", "run_got"]].astype(float)
    assert ((both.run_want - both.run_got).abs().fillna(0) < 1e-6).all()
    assert (both.run_want.isna() == both.run_got.isna()).all()


@pytest.mark.parametrize("blocks", [1, 4, 9])
def test_grouped_sequence_numbers(rows, blocks):
    pdf, df = rows
    got = sequence_numbers(df, ["id"], "seq", ["g"], blocks=blocks).toPandas()
    want = pdf.assign(seq=pdf.sort_values("id").groupby("g").cumcount() + 1)
    merged = want.merge(got, on="id")
    assert (merged.seq_x == merged.seq_y).all()


@pytest.mark.parametrize("blocks", [1, 5, 8])
def test_grouped_running_sum(rows, blocks):
    pdf, df = rows
    got = prefix_sums(df, ["id"], {"run": F.col("v")}, ["g"], blocks=blocks).toPandas()
    want = pdf.assign(run=_running(pdf, by="g"))
    merged = want.merge(got, on="id", suffixes=("_want", "_got"))
    both = merged[["run_want", "run_got"]].astype(float)
    assert ((both.run_want - both.run_got).abs().fillna(0) < 1e-6).all()
    assert (both.run_want.isna() == both.run_got.isna()).all()


@pytest.mark.parametrize("blocks", [1, 6, 11])
def test_neighbours(rows, blocks):
    pdf, df = rows
    got = neighbours(df, ["id"], "v", lags=[1, 2], leads=[1], blocks=blocks).toPandas()
    ordered = pdf.sort_values("id").reset_index(drop=True)
    ordered["lag_1"] = ordered["v"].shift(1)
    ordered["lag_2"] = ordered["v"].shift(2)
    ordered["lead_1"] = ordered["v"].shift(-1)
    merged = ordered.merge(got, on="id", suffixes=("_want", "_got"))
    assert len(merged) == len(pdf)
    for c in ["lag_1", "lag_2", "lead_1"]:
        a = merged[f"{c}_want"].astype(float)
        b = merged[f"{c}_got"].astype(float)
        assert ((a.isna() & b.isna()) | ((a - b).abs() < 1e-9)).all(), c


def test_surrogate_keys_continue_and_ignore_partitioning(spark):
    existing = spark.createDataFrame([(5,), (9,)], "sk long")
    fresh = spark.range(100, 150).withColumnRenamed("id", "member").repartition(7)
    keyed = next_keys(fresh, ["member"], "sk", existing=existing, blocks=3).toPandas()
    keyed = keyed.sort_values("member")
    assert list(keyed.sk) == list(range(10, 60))
    again = next_keys(fresh.repartition(2), ["member"], "sk", existing=existing, blocks=5) \
        .toPandas().sort_values("member")
    assert list(again.sk) == list(keyed.sk)


def test_empty_dimension_starts_at_one(spark):
    empty = spark.createDataFrame([], "sk long")
    fresh = spark.createDataFrame([(3,), (1,), (2,)], "member long")
    keyed = next_keys(fresh, ["member"], "sk", existing=empty).toPandas().sort_values("member")
    assert list(keyed.sk) == [1, 2, 3]


@pytest.mark.parametrize("blocks", [4, 7])
def test_neighbours_across_tiny_and_empty_blocks(spark, blocks):
    pdf = pd.DataFrame({"id": [5, 1, 9, 3, 7], "v": [50.0, 10.0, None, 30.0, 70.0]})
    df = spark.createDataFrame(pdf, "id long, v double")
    got = neighbours(df, ["id"], "v", lags=[1, 2], leads=[1, 2], blocks=blocks).toPandas()
    got = got.sort_values("id").reset_index(drop=True)
    ordered = pdf.sort_values("id").reset_index(drop=True)
    for name, shift in [("lag_1", 1), ("lag_2", 2), ("lead_1", -1), ("lead_2", -2)]:
        want = ordered["v"].shift(shift).astype(float)
        have = got[name].astype(float)
        assert ((want.isna() & have.isna()) | ((want - have).abs() < 1e-9)).all(), name


def test_running_sum_across_tiny_blocks(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 6)], "id long, v double")
    got = prefix_sums(df, ["id"], {"run": F.col("v")}, blocks=8).orderBy("id").toPandas()
    assert list(got.run) == [1.0, 3.0, 6.0, 10.0, 15.0]


@pytest.mark.parametrize("blocks", [1, 4, 9])
def test_last_known_value_of_each_group(rows, blocks):
    pdf, df = rows
    sparse = F.when(F.col("id") % 40 == 0, F.col("v"))
    got = last_known(df, ["id"], sparse, "known", ["g"], blocks=blocks).toPandas()
    ordered = pdf.sort_values("id")
    seen = ordered["v"].astype(float).where(ordered["id"] % 40 == 0)
    want = ordered.assign(known=seen.groupby(ordered["g"]).ffill())
    merged = want.merge(got, on="id", suffixes=("_want", "_got"))
    assert len(merged) == len(pdf)
    np.testing.assert_array_equal(merged.known_want.astype(float), merged.known_got.astype(float))
