"""Threshold edges, inconsistent statuses, empty inputs and rounding ties, on small tables
built here. Every row, including the oddly spelled camp names, is made up for these tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caseload.operators import features, reports, rules, summaries, worklists
from caseload.schema import CASE_SCHEMA
from caseload.sources.readers import load_cases

DAY = datetime.date(2024, 3, 1)


def case(i, score=50.0, size=4, elig="Eligible", status="Distributed", camp="Camp Alpha",
         category="Standard", aid="Food Basket", cycle="Cycle 1"):
    return (
        f"HH-{i}", camp, size, category, None if score is None else Decimal(str(score)), aid, elig, status, DAY, cycle
    )


def table(spark, rows):
    return load_cases(spark, spark.createDataFrame(rows, CASE_SCHEMA))


def test_score_band_edges(spark):
    rows = [case(i, s) for i, s in enumerate([34.9, 35.0, 54.9, 55.0, 74.9, 75.0, 100.1, None])]
    banded = worklists.status_flags(table(spark, rows)).withColumn(
        "band", __import__("caseload.functions.predicates", fromlist=["score_band"]).score_band(F.col("Vulnerability_Score"))
    )
    got = [r["band"] for r in banded.orderBy("Case_ID").collect()]
    assert got == ["Low (0-34)", "Medium (35-54)", "Medium (35-54)", "High (55-74)", "High (55-74)",
                   "Critical (75-100)", "Critical (75-100)", "Low (0-34)"]


def test_high_priority_keeps_score_or_size(spark):
    rows = [case(1, 69.9, 6), case(2, 70.0, 1), case(3, 0.0, 7), case(4, None, 8), case(5, 90.0, None, elig="Pending Review")]
    got = {r["Case_ID"] for r in worklists.high_priority_cases(table(spark, rows)).collect()}
    assert got == {"HH-2", "HH-3", "HH-4"}


def test_eligibility_tiers(spark):
    pairs = [(60.0, 1), (0.0, 6), (59.9, 5), (40.0, 1), (0.0, 4), (39.9, 3)]
    rows = [case(i, s, n) for i, (s, n) in enumerate(pairs)]
    got = [r["Eligibility_Tier"] for r in rules.eligibility_tiers(table(spark, rows)).orderBy("Case_ID").collect()]
    assert got == ["Automatic", "Automatic", "Review", "Review", "Review", "Discretionary"]


def test_on_hold_eligible_is_unserved_but_not_a_gap(spark):
    t = table(spark, [case(1, status="On Hold")])
    assert summaries.unserved_by_camp_aid(t).first()["Unserved_Eligible_Cases"] == 1
    assert worklists.coverage_gap_cases(t).count() == 0
    assert rules.status_audit(t).first()["Status_OK"] is False


def test_pending_review_delayed_is_listed_but_not_in_rates(spark):
    t = table(spark, [case(1, elig="Pending Review", status="Delayed")])
    assert worklists.delayed_cases(t).count() == 1
    assert summaries.camp_distribution_rate(t).count() == 0


def test_overall_rate_can_pass_100(spark):
    t = table(spark, [case(1), case(2, elig="Not Eligible")])
    assert summaries.overall_summary(t).first()["Overall_Distribution_Rate_Pct"] == 200.0


def test_no_eligible_rows(spark):
    t = table(spark, [case(1, elig="Not Eligible", status="Not Applicable")])
    assert summaries.camp_distribution_rate(t).count() == 0
    assert summaries.cycle_progress(t).count() == 0
    row = summaries.overall_summary(t).first()
    assert row["Eligible_HH"] == 0 and row["Overall_Distribution_Rate_Pct"] is None


def test_no_rows(spark):
    t = table(spark, [])
    row = summaries.overall_summary(t).collect()
    assert len(row) == 1
    assert list(row[0]) == [0, None, None, None, None, None]


@pytest.mark.parametrize("served,total,pct,whole", [(1, 16, 6.3, 6), (29, 200, 14.5, 14), (1, 3, 33.3, 33), (2, 3, 66.7, 67)])
def test_rate_rounding(spark, served, total, pct, whole):
    rows = [case(i, status="Distributed" if i < served else "Pending Distribution") for i in range(total)]
    t = table(spark, rows)
    assert summaries.camp_distribution_rate(t).first()["Distribution_Rate_Pct"] == pct
    assert reports.camp_rate_status(t).first()["Rate_Pct"] == whole


def test_mean_rounding_is_exact_half_up(spark):
    # Means of 0.05 and 0.15 and 0.25 tenths-exact: half-up gives 0.1, 0.2 and 0.3.
    rows = [case(1, 0.0, camp="A"), case(2, 0.1, camp="A"),
            case(3, 0.1, camp="B"), case(4, 0.2, camp="B"),
            case(5, 0.2, camp="C"), case(6, 0.3, camp="C")]
    got = {r["Camp"]: r["Avg_Vulnerability_Score"] for r in summaries.camp_vulnerability(table(spark, rows)).collect()}
    assert got == {"A": 0.1, "B": 0.2, "C": 0.3}


@pytest.mark.parametrize("rate,status", [(64, "Red"), (65, "Amber"), (74, "Amber"), (75, "Green")])
def test_rate_status_cuts(spark, rate, status):
    rows = [case(i, status="Distributed" if i < rate else "Delayed") for i in range(100)]
    assert reports.camp_rate_status(table(spark, rows)).first()["Status"] == status


@pytest.mark.parametrize("gap,severity", [(18, "Low"), (19, "Medium"), (25, "Medium"), (26, "High")])
def test_gap_severity_cuts(spark, gap, severity):
    rows = [case(i, status="Delayed" if i < gap else "Distributed") for i in range(100)]
    assert reports.camp_gap_severity(table(spark, rows)).first()["Severity"] == severity


def test_constant_feature_standardizes_to_zero(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, None)], "id int, x double")
    got = [r["x_z"] for r in features.standardize(df, ["x"]).orderBy("id").collect()]
    assert got == [0.0, 0.0, None]


def test_balanced_weights_sum_per_class(spark):
    df = spark.createDataFrame([(i, 1 if i < 3 else 0) for i in range(12)], "Case_ID int, Delay_Risk int")
    w = features.balanced_weights(df)
    sums = {r["Delay_Risk"]: r["s"] for r in w.groupBy("Delay_Risk").agg(F.sum("Weight").alias("s")).collect()}
    assert sums[0] == pytest.approx(6.0) and sums[1] == pytest.approx(6.0)


def test_split_is_stable_under_additions(spark):
    a = spark.createDataFrame([(f"HH-{i}",) for i in range(2000)], "Case_ID string")
    b = a.union(spark.createDataFrame([(f"XX-{i}",) for i in range(500)], "Case_ID string")).repartition(7)
    sa = {r["Case_ID"]: r["Split"] for r in features.train_test_split(a).collect()}
    sb = {r["Case_ID"]: r["Split"] for r in features.train_test_split(b).collect()}
    assert all(sb[k] == v for k, v in sa.items())
    share = sum(v == "test" for v in sa.values()) / len(sa)
    assert 0.22 < share < 0.28


def test_delayed_ranking_ties_and_nulls(spark):
    rows = [case(1, 80.0, status="Delayed"), case(2, 80.0, status="Delayed"), case(3, 70.0, status="Delayed"),
            case(4, None, status="Delayed"), case(5, 90.0, status="Distributed")]
    got = {r["Case_ID"]: r["Rank"] for r in worklists.delayed_ranking(table(spark, rows)).collect()}
    assert got == {"HH-1": 1, "HH-2": 1, "HH-3": 3, "HH-4": 4}


def test_unserved_matrix_has_zero_cells(spark):
    rows = [case(1, status="Delayed", aid="NFI Kit"), case(2, status="Delayed", aid="Voucher", camp="Camp Beta")]
    got = {r["Camp"]: r.asDict() for r in reports.unserved_matrix(table(spark, rows)).collect()}
    assert got["Camp Alpha"]["NFI_Kit"] == 1 and got["Camp Alpha"]["Food_Basket"] == 0
    assert sum(v for k, v in got["Camp Beta"].items() if k != "Camp") == 0


def test_rollup_adds_up(spark):
    rows = [case(1, size=3), case(2, size=4, camp=None), case(3, size=None, camp="Camp Beta")]
    out = reports.beneficiary_rollup(table(spark, rows)).collect()
    total = [r for r in out if r["Is_Total"]][0]
    camps = [r for r in out if not r["Is_Total"]]
    assert total["Households"] == 3 and total["Individuals"] == 7
    assert sum(r["Households"] for r in camps) == 3
    assert any(r["Camp"] is None and not r["Is_Total"] for r in camps)


def test_camp_site_coverage_counts_spellings_and_empty_sites(spark):
    rows = [
        case(1, camp="Camp Alpha"),
        case(2, camp="  camp   ALPHA ", status="Delayed"),
        case(3, camp="Camp Alpha", elig="Not Eligible", status="Not Applicable"),
        case(4, camp="Camp Nowhere"),
        case(5, camp=None),
    ]
    sites = spark.createDataFrame(
        [(1, "Camp Alpha", "Zone A", 200), (2, "Camp Beta", "Zone B", 0)],
        "Site_ID bigint, Camp string, Zone string, Planned_Households int",
    )
    got = [r.asDict() for r in summaries.camp_site_coverage(table(spark, rows), sites).collect()]
    assert [(r["Camp"], r["Registered_HH"], r["Eligible_HH"], r["Served_HH"]) for r in got] == [
        ("Camp Alpha", 3, 2, 1),
        ("Camp Beta", 0, 0, 0),
    ]
    assert got[0]["Capacity_Used_Pct"] == 1.5 and got[0]["Distribution_Rate_Pct"] == 50.0
    assert got[1]["Capacity_Used_Pct"] is None and got[1]["Distribution_Rate_Pct"] is None


def test_cycle_over_cycle_skips_missing_cycles_and_nulls(spark):
    rows = [
        case(1, cycle="Cycle 1"),
        case(2, cycle="Cycle 1", status="Delayed"),
        case(3, cycle="Cycle 2"),
        case(4, cycle="Cycle 4", status="Delayed"),
        case(5, cycle=None),
        case(6, cycle="Cycle 1", elig="Not Eligible", status="Not Applicable"),
    ]
    got = [
        (r["Cycle"], r["Rate_Pct"], r["Previous_Rate_Pct"], r["Rate_Change"])
        for r in summaries.cycle_over_cycle(table(spark, rows)).collect()
    ]
    assert got == [
        ("Cycle 1", 50.0, None, None),
        ("Cycle 2", 100.0, 50.0, 50.0),
        ("Cycle 4", 0.0, 100.0, -100.0),
        (None, 100.0, None, None),
    ]


def test_case_history_counts_versions_and_changes(spark):
    from caseload.operators.versions import case_history
    from caseload.schema import CASE_REGISTER_SCHEMA

    t = [datetime.datetime(2024, 1, d) for d in (1, 2, 3, 4)]

    def version(i, when, elig, status):
        return case(i, elig=elig, status=status) + (when,)

    rows = [
        version(1, t[0], "Pending Review", "On Hold"),
        version(1, t[0], "Pending Review", "On Hold"),  # an exact repeat
        version(1, t[1], "Eligible", None),
        version(1, t[2], "Eligible", "Pending Distribution"),
        version(1, t[3], "Eligible", "Distributed"),
        version(1, None, "Not Eligible", "Not Applicable"),  # undated, not a version
        version(2, t[1], "Eligible", "Distributed"),
    ]
    got = {r.Case_ID: r.asDict() for r in case_history(spark.createDataFrame(rows, CASE_REGISTER_SCHEMA)).collect()}
    one, two = got["HH-1"], got["HH-2"]
    assert (one["Versions"], one["Eligibility_Changes"], one["Distribution_Changes"]) == (4, 1, 3)
    assert (one["First_Eligibility"], one["Last_Distribution"]) == ("Pending Review", "Distributed")
    assert one["First_Entered_At"] == t[0] and one["Last_Entered_At"] == t[3]
    assert (two["Versions"], two["Eligibility_Changes"], two["Distribution_Changes"]) == (1, 0, 0)


def test_registration_trend_running_total(spark):
    def registered(i, day, elig="Eligible"):
        row = list(case(i, elig=elig))
        row[8] = day
        return tuple(row)

    rows = [
        registered(1, datetime.date(2024, 1, 5)),
        registered(2, datetime.date(2024, 1, 31), elig="Not Eligible"),
        registered(3, datetime.date(2024, 3, 1)),
        registered(4, None),
    ]
    got = [
        (r["Month"], r["Registered_HH"], r["Eligible_HH"], r["Cumulative_HH"])
        for r in summaries.registration_trend(table(spark, rows)).collect()
    ]
    assert got == [
        (datetime.date(2024, 1, 1), 2, 1, 2),
        (datetime.date(2024, 3, 1), 1, 1, 3),
        (None, 1, 1, None),
    ]


def test_repeat_registration_groups_spelling_variants(spark):
    from caseload.operators.quality import repeat_registration_check

    rows = [
        case(1, size=5, camp="Camp Alpha"),
        case(2, size=5, camp=" camp  alpha"),
        case(3, size=5, camp="Camp Alpha"),
        case(4, size=6, camp="Camp Alpha"),
        case(5, size=None, camp="Camp Alpha"),
    ]
    got = [r.asDict() for r in repeat_registration_check(table(spark, rows)).collect()]
    assert [(r["Camp_Key"], r["Family_Size"], r["Households"], r["First_Case_ID"], r["Last_Case_ID"]) for r in got] == [
        ("camp alpha", 5, 3, "HH-1", "HH-3"),
    ]
