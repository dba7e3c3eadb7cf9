"""Properties of the three models: K-Means segments, isolation-forest scores and the delay
forest, on planted inputs built here and on the shared tables."""

from __future__ import annotations

import datetime
import itertools
import os
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caseload.operators import kmeans
from caseload.operators.features import code_tables
from caseload.operators.isolation_forest import (
    average_path_length,
    fit_isolation_forest,
    score_isolation_forest,
)
from caseload.plans import models as jobs
from caseload.plans.common import cases_from
from caseload.schema import CASE_REGISTER_SCHEMA


def _blobs(spark, centers, per_blob, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for b, c in enumerate(centers):
        pts = rng.normal(loc=c, scale=0.05, size=(per_blob, len(c)))
        rows += [(f"B{b}-{i}", *map(float, p)) for i, p in enumerate(pts)]
    cols = [f"x{j}" for j in range(len(centers[0]))]
    return spark.createDataFrame(rows, ["Case_ID", *cols]), cols


# ---------------------------------------------------------------- K-Means


def test_kmeans_moves_a_center_without_points(spark):
    points = spark.createDataFrame([(0.0, 1.0), (1.0, 1.0), (10.0, 1.0)], ["a", "weight"])
    (_, centers), = kmeans._step(points, ["a"], {0: [[0.5], [500.0]]}).values()
    assert centers == [[11 / 3], [10.0]]


def test_codes_do_not_depend_on_the_number_of_ranges(spark):
    values = [f"{v:x}" for v in range(0, 30000, 7)]
    df = spark.createDataFrame([(v, v[-1]) for v in values] + [(None, "A"), ("z", None)], "a string, b string").repartition(13)
    expected = {("a", v, i) for i, v in enumerate(sorted([*values, "z"]))}
    expected |= {("b", v, i) for i, v in enumerate(sorted({v[-1] for v in values} | {"A"}))}
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert {tuple(r) for r in code_tables(df, ["a", "b"]).collect()} == expected
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)


# ---------------------------------------------------------------- isolation forest


def test_average_path_length_values():
    got = average_path_length(np.array([0.0, 1.0, 2.0, 256.0]))
    assert got[0] == 0 and got[1] == 0 and got[2] == 1.0
    expected = 2 * (np.log(255) + 0.5772156649015329) - 2 * 255 / 256
    assert got[3] == pytest.approx(expected)


def test_isolation_forest_scores_planted_outlier_highest(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(600, 3))
    rows = [(f"N{i}", *map(float, p)) for i, p in enumerate(pts)] + [("OUT", 9.0, -9.0, 9.0)]
    df = spark.createDataFrame(rows, ["Case_ID", "a", "b", "c"])
    forest, psi = fit_isolation_forest(df, ["a", "b", "c"], trees=50, sample=128, seed=1)
    assert psi == 128
    assert forest.groupby("tree").size().max() <= 2 * psi - 1
    scores = score_isolation_forest(df, forest, psi, ["a", "b", "c"]).toPandas()
    assert len(scores) == len(rows)
    assert scores.Anomaly_Score.between(0, 1, inclusive="right").all()
    assert scores.sort_values("Anomaly_Score").Case_ID.iloc[-1] == "OUT"


def test_isolation_forest_on_fewer_rows_than_sample(spark):
    df = spark.createDataFrame([(f"C{i}", float(i)) for i in range(10)], ["Case_ID", "a"])
    forest, psi = fit_isolation_forest(df, ["a"], trees=5, sample=256, seed=1)
    assert psi == 10
    scores = score_isolation_forest(df, forest, psi, ["a"]).toPandas()
    assert len(scores) == 10


def test_anomaly_scores_repeatable_and_in_range(spark, small_dir):
    first = jobs.anomaly_scores(spark, small_dir).toPandas().sort_values("Case_ID").reset_index(drop=True)
    second = jobs.anomaly_scores(spark, small_dir).toPandas().sort_values("Case_ID").reset_index(drop=True)
    pd.testing.assert_frame_equal(first, second)
    assert first.Anomaly_Score.between(0, 1, inclusive="right").all()
    cases = cases_from(spark, small_dir).where(
        F.col("Vulnerability_Score").isNotNull()
        & F.col("Family_Size").isNotNull()
        & F.col("Camp").isNotNull()
        & F.col("Vulnerability_Category").isNotNull()
    )
    assert len(first) == cases.count()


def test_extreme_cases_score_high(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    scores = jobs.anomaly_scores(spark, data_dir)
    cases = cases_from(spark, data_dir, ["Vulnerability_Score", "Family_Size"])
    joined = scores.join(cases, "Case_ID").toPandas()
    extreme = joined[(joined.Family_Size > 12) | (joined.Vulnerability_Score.astype(float) > 100)]
    if extreme.empty:
        pytest.skip("no extreme cases in this table set")
    assert extreme.Anomaly_Score.median() > joined.Anomaly_Score.quantile(0.85)


# ---------------------------------------------------------------- delay forest


def test_evaluation_and_forecast_of_the_fitted_delay_model(spark, scratch):
    # Made up for the test: large households are late, others are served on time.
    rows = [
        (f"HH-{i:04}", "Camp Amber", size, "Standard", Decimal(f"{i % 60}.5"), "NFI Kit", "Eligible", status, None, "Cycle 1", datetime.datetime(2024, 5, 1))
        for i in range(900)
        for size in [1 + i % 9]
        for status in ["Pending Distribution" if i % 5 == 0 else "Delayed" if size > 6 else "Distributed"]
    ]
    spark.createDataFrame(rows + rows[:5], CASE_REGISTER_SCHEMA).write.parquet(f"{scratch}/aid_cases.parquet")
    forecast = jobs.pending_delay_forecast(spark, scratch).collect()
    assert {r.Case_ID for r in forecast} == {r[0] for r in rows if r[7] == "Pending Distribution"}
    assert all((r.Delay_Probability > 0.5) == (r.Family_Size > 6) for r in forecast)
    assert [(-r.Delay_Probability, r.Case_ID) for r in forecast] == sorted((-r.Delay_Probability, r.Case_ID) for r in forecast)

    report = {r.Class: r for r in jobs.evaluate_delay_model(spark, scratch).collect()}
    pairs = [(r.Delay_Risk, r.Prediction) for r in jobs.predict_delay(spark, scratch).collect()]
    hits, late, called = pairs.count((1, 1)), sum(y for y, _ in pairs), sum(p for _, p in pairs)
    assert report["Delayed"][1:3] == (hits / called, hits / late)
    assert report["Delayed"].F1_Score == pytest.approx(2 * hits / (called + late))
    assert [report[c].Support for c in ("No Delay", "Delayed", "accuracy")] == [len(pairs) - late, late, len(pairs)]
    assert report["accuracy"].Recall == pytest.approx(sum(y == p for y, p in pairs) / len(pairs))


def test_codes_are_given_to_the_cases_that_they_were_fitted_on(spark, scratch):
    """The register is reduced to current cases once, whatever is null or repeated in it."""
    names = [f.name for f in CASE_REGISTER_SCHEMA.fields]

    def row(case_id, camp, cycle, eligibility, day):
        values = {"Case_ID": case_id, "Camp": camp, "Cycle": cycle, "Eligibility_Status": eligibility}
        return tuple((values | {"Entered_At": datetime.datetime(2024, 1, day)}).get(name) for name in names)

    rows = [row("a", "West", "C2", "Eligible", 1), row("a", "East", "C2", "Eligible", 2), row("b", None, None, None, 1)]
    rows += [row("c", "North", "C1", "Not Eligible", 1), row("c", "North", "C1", "Not Eligible", 1)]
    spark.createDataFrame(rows, CASE_REGISTER_SCHEMA).write.parquet(f"{scratch}/aid_cases.parquet")
    found = jobs.label_encode(spark, scratch)
    assert {tuple(r) for r in found.collect()} == {("a", 0, None, None, 0), ("b", None, None, None, None), ("c", 1, None, None, None)}
    assert not [file for file in found.inputFiles() if "aid_cases.parquet" in file]
