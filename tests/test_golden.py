"""Published per-camp counts: the dashboards' headline figures, rate statuses and gap levels."""

from __future__ import annotations

import datetime
from decimal import Decimal

from caseload.operators import reports
from caseload.schema import CASE_SCHEMA
from caseload.sources.readers import load_cases

# Per-camp eligible, distributed, pending and delayed households as published.
CAMP_COUNTS = [
    ("Camp Alpha", 203, 149, 33, 21),
    ("Camp Beta", 137, 99, 22, 16),
    ("Camp Gamma", 138, 97, 24, 17),
    ("Camp Delta", 130, 92, 21, 17),
    ("Camp Epsilon", 101, 73, 16, 12),
    ("Camp Zeta", 76, 52, 13, 11),
]
NOT_ELIGIBLE = 215


def golden_cases(spark):
    rows = []
    day = datetime.date(2024, 1, 1)
    n = 0
    for camp, eligible, distributed, pending, delayed in CAMP_COUNTS:
        statuses = ["Distributed"] * distributed + ["Pending Distribution"] * pending + ["Delayed"] * delayed
        assert len(statuses) == eligible
        for s in statuses:
            n += 1
            rows.append((f"HH-{n}", camp, 4, "Standard", Decimal("50.0"), "Food Basket", "Eligible", s, day, "Cycle 1"))
    for _ in range(NOT_ELIGIBLE):
        n += 1
        rows.append((f"HH-{n}", "Camp Alpha", 2, "Standard", Decimal("10.0"), "NFI Kit", "Not Eligible", "Not Applicable", day, "Cycle 1"))
    return load_cases(spark, spark.createDataFrame(rows, CASE_SCHEMA))


def test_headline_figures(spark):
    row = reports.headline_kpis(golden_cases(spark)).first()
    assert (row["Households"], row["Eligible"], row["Eligible_Pct"]) == (1000, 785, 78.5)
    assert (row["Reached"], row["Reached_Pct"], row["Gap"]) == (562, 71.6, 223)


def test_rate_status_all_amber_in_published_order(spark):
    out = reports.camp_rate_status(golden_cases(spark)).collect()
    assert [r["Camp"].split()[1] for r in out] == ["Zeta", "Gamma", "Delta", "Beta", "Epsilon", "Alpha"]
    assert [r["Rate_Pct"] for r in out] == [68, 70, 71, 72, 72, 73]
    assert {r["Status"] for r in out} == {"Amber"}


def test_gap_severity_all_high_in_published_order(spark):
    out = reports.camp_gap_severity(golden_cases(spark)).collect()
    assert [r["Camp"].split()[1] for r in out] == ["Alpha", "Gamma", "Beta", "Delta", "Epsilon", "Zeta"]
    assert {r["Camp"].split()[1]: r["Gap_Pct"] for r in out} == {
        "Alpha": 27, "Beta": 28, "Gamma": 30, "Delta": 29, "Epsilon": 28, "Zeta": 32}
    assert {r["Severity"] for r in out} == {"High"}
