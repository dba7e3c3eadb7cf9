"""Exact percentiles found by narrowing, the anomaly cut, and the approximate per-camp
aggregates against exact answers."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pytest
from caseload.plans import monitoring


@pytest.fixture
def skewed_values(spark):
    # a third of the rows share one value, the rest are spread out with repeats
    rng = np.random.default_rng(11)
    spread = np.round(rng.normal(50, 20, size=14000), 2)
    values = np.concatenate([np.full(7000, 50.0), spread])
    df = spark.createDataFrame([(float(v),) for v in values], "Anomaly_Score double")
    return df, values


def _duck(data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW aid_cases AS SELECT * FROM '{data_dir}/aid_cases.parquet'")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_households_within_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = _duck(data_dir).execute(
        "SELECT Camp, count(DISTINCT Case_ID) AS n FROM aid_cases GROUP BY Camp"
    ).df()
    got = monitoring.approx_households_by_camp(spark, data_dir).toPandas()
    assert len(got) == len(exact)
    merged = exact.merge(got, on="Camp", how="outer")
    null_camp_exact = exact[exact.Camp.isna()]
    null_camp_got = got[got.Camp.isna()]
    assert len(null_camp_exact) == len(null_camp_got)
    for n, est in zip(merged.n, merged.Households_Approx):
        if isinstance(n, float) and math.isnan(n):
            continue
        assert abs(est - n) <= max(0.05 * n, 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_score_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    scores = _duck(data_dir).execute(
        """SELECT Camp, CAST(Vulnerability_Score AS DOUBLE) AS s FROM aid_cases
           QUALIFY row_number() OVER (PARTITION BY Case_ID ORDER BY Entered_At DESC) = 1"""
    ).df().dropna(subset=["s"])
    got = monitoring.approx_score_quantiles_by_camp(spark, data_dir).toPandas()
    assert len(got) == scores.groupby("Camp", dropna=False).ngroups
    for _, row in got.iterrows():
        camp = scores[scores.Camp.isna()] if row.Camp is None else scores[scores.Camp == row.Camp]
        s = np.sort(camp.s.to_numpy())
        n = len(s)
        allowed = math.ceil(0.01 * n)
        for q, value in ((0.5, row.Median_Score), (0.9, row.P90_Score)):
            target = math.ceil(q * n)
            ranks = np.flatnonzero(s == value) + 1
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - target)) <= allowed
