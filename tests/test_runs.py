"""The multi-output runs: every table they index is written and holds what its operator
computes, and the enriched export carries one consistent row per usable case."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from caseload.functions.predicates import is_eligible
from caseload.operators import features, summaries
from caseload.plans import models as model_jobs
from caseload.plans import runs
from caseload.plans.common import cases_from
from tests.helpers import assert_same


@pytest.fixture(scope="module")
def cases(spark, small_dir):
    return runs.materialized_cases(spark, small_dir)


def test_monitoring_run_writes_every_report(spark, cases, scratch):
    index = runs.monitoring_reports_run_into(spark, cases, scratch).toPandas()
    assert list(index.Output) == [name for name, _ in runs.MONITORING_REPORTS]
    for (name, op), rows, path in zip(runs.MONITORING_REPORTS, index.Rows, index.Path):
        expected = op(cases)
        assert rows == expected.count(), name
        assert_same(spark.read.parquet(path).select(*expected.columns), expected.toPandas())


def test_workbook_sheets_round_trip_as_csv(spark, cases, scratch):
    index = runs.write_outputs(spark, runs.workbook_sheets(cases), scratch, fmt="csv").toPandas()
    assert list(index.Output) == ["raw_cases", "camp_summary", "vulnerability_breakdown"]
    assert index.Rows.iloc[0] == cases.count()


def test_report_pages_follow_the_slicers(spark, cases):
    pages = dict(runs.report_pages(cases, aid_types=["Food Basket"], cycles=["Cycle 1", "Cycle 2"]))
    sliced = cases.where(F.col("Aid_Type").isin("Food Basket") & F.col("Cycle").isin("Cycle 1", "Cycle 2"))
    assert_same(pages["followup_cycle_progress"], summaries.cycle_progress(sliced).toPandas(), ordered=True)
    assert pages["overview_summary"].first()["Total_HH_Registered"] == sliced.count()


def test_detect_patterns_gives_one_consistent_row_per_case(spark, small_dir):
    cases = cases_from(spark, small_dir)
    enriched, skipped = model_jobs.detect_patterns(cases)
    got = enriched.toPandas()
    assert list(got.columns) == [f.name for f in model_jobs.ENRICHED_SCHEMA.fields]
    assert got.Case_ID.is_unique
    assert len(got) + skipped.count() == cases.count()
    kept = cases.where(
        F.col("Vulnerability_Score").isNotNull()
        & F.col("Family_Size").isNotNull()
        & F.col("Camp").isNotNull()
        & F.col("Vulnerability_Category").isNotNull()
        & F.col("Aid_Type").isNotNull()
        & F.col("Cycle").isNotNull()
    )
    assert len(got) == kept.count()
    assert set(got.Anomaly_Flag) == {"Anomaly", "Normal"}
    # strictly above the value interpolated at position 0.93·(n−1) of the sorted scores
    n = len(got)
    assert 0 < (got.Anomaly_Flag == "Anomaly").sum() <= n - 1 - math.floor(0.93 * (n - 1))
    assert got.Cluster_Label.notna().all() and got.Cluster_Label.nunique() <= 4
    eligible = got.Eligibility_Status == "Eligible"
    assert got.Delay_Probability[eligible].between(0, 1).all()
    assert got.Delay_Probability[~eligible].isna().all()
    p = got.Delay_Probability[eligible]
    level = got.Delay_Risk_Level[eligible]
    expected = pd.Series(
        [None if v == 0 else "Low" if v <= 0.3 else "Medium" if v <= 0.6 else "High" for v in p],
        index=p.index,
    )
    assert (level.fillna("-") == expected.fillna("-")).all()


def test_delay_rows_are_the_eligible_usable_cases(spark, small_dir):
    cases = cases_from(spark, small_dir)
    training = features.delay_training_set(cases)
    assert training.where(~is_eligible()).count() == 0
    assert training.count() <= cases.where(is_eligible()).count()


def test_ml_pattern_detection_export_reads_back(spark, small_dir, scratch):
    # Made up for the test: one camp's name holds a line break.
    broken = F.when(F.col("Camp") == "Camp Amber", "Camp\nAmber").otherwise(F.col("Camp"))
    cases = cases_from(spark, small_dir).withColumn("Camp", broken)
    back = model_jobs.ml_pattern_detection_into(spark, cases, scratch)
    assert back.schema == model_jobs.ENRICHED_SCHEMA
    assert back.select("Case_ID").distinct().count() == back.count()
    assert back.where(F.col("Camp") == "Camp\nAmber").count() > 0
    assert os.path.isdir(os.path.join(scratch, "skipped_cases"))
    assert back.count() + spark.read.parquet(os.path.join(scratch, "skipped_cases")).count() == cases.count()
