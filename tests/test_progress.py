"""Lead times, reconciliation, monthly coverage and the clean register on rows worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from caseload.operators.coverage import coverage_by_month
from caseload.operators.deliveries import delivery_lead_time, delivery_reconciliation
from caseload.operators.households import checked_households
from caseload.plans.audits import create_case_table, open_case_table
from caseload.schema import CAMP_SITES_SCHEMA, CASE_REGISTER_SCHEMA, DELIVERIES_SCHEMA, STATUS_UPDATES_SCHEMA


def _day(month, day=1, year=2024):
    return datetime.date(year, month, day)


def _time(month, day=1, hour=0, year=2024):
    return datetime.datetime(year, month, day, hour, tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module")
def register(spark):
    """Makes a register from changes to one sound row."""
    sound = {
        "Case_ID": "HH-1", "Camp": "Camp Amber", "Family_Size": 4, "Vulnerability_Category": "Standard",
        "Vulnerability_Score": Decimal("40.0"), "Aid_Type": "NFI Kit", "Eligibility_Status": "Eligible",
        "Distribution_Status": "Distributed", "Registration_Date": _day(1), "Cycle": "Cycle 1", "Entered_At": _time(1, 2),
    }

    def make(*changes):
        rows = [sound | change for change in changes]
        return spark.createDataFrame([tuple(r[f.name] for f in CASE_REGISTER_SCHEMA) for r in rows], CASE_REGISTER_SCHEMA)

    return make


@pytest.fixture(scope="module")
def deliveries(spark):
    """Makes deliveries from (Delivery_ID, Case_ID, Delivered_On) or with the day of recording."""

    def make(*rows):
        return spark.createDataFrame([(r[0], r[1], "NFI Kit", r[2], _time(6, r[3] if len(r) > 3 else 1)) for r in rows], DELIVERIES_SCHEMA)

    return make


def test_lead_times_of_even_odd_and_tied_groups(register, deliveries):
    days = {"Camp Amber": [0, 2, 2, 5], "Camp Cedar": [1, 1, 9], None: [3]}
    cases, made = [], []
    for camp, waits in days.items():
        for wait in waits:
            cases.append({"Case_ID": f"HH-{len(cases)}", "Camp": camp})
            made.append((len(made), cases[-1]["Case_ID"], _day(1) + datetime.timedelta(wait)))
    # Before registration, a later second delivery, an unknown day, a repeated row, a corrected day.
    made += [(90, "HH-0", _day(12, year=2023)), (91, "HH-1", _day(5)), (92, "HH-2", None), made[0]]
    made += [(3, "HH-3", _day(1, 31), 2), (3, "HH-3", _day(1, 6), 3)]
    cases += [{"Case_ID": "HH-x", "Registration_Date": None}, {"Case_ID": "HH-y"}]
    made += [(93, "HH-x", _day(2)), (94, "HH-unknown", _day(2))]
    found = delivery_lead_time(register(*cases), deliveries(*made)).drop("Aid_Type").collect()
    assert {tuple(r) for r in found} == {
        ("Camp Amber", 4, 2.3, 2.0, 5, 5),
        ("Camp Cedar", 3, 3.7, 1.0, 9, 9),
        (None, 1, 3.0, 3.0, 3, 3),
    }


def test_reconciliation_finds_each_kind_of_disagreement(register, deliveries):
    cases = [
        {"Case_ID": "agrees"}, {"Case_ID": "variant", "Distribution_Status": " distributed\t"},
        {"Case_ID": "none"}, {"Case_ID": "unmarked", "Distribution_Status": "Delayed"},
        {"Case_ID": "null", "Distribution_Status": None}, {"Case_ID": "waits", "Distribution_Status": "Delayed"},
    ]
    made = [(1, "agrees", _day(2)), (2, "variant", _day(2)), (3, "unmarked", _day(2)), (4, "unmarked", None), (5, "null", None), (6, "lost", _day(3))]
    found = delivery_reconciliation(register(*cases), deliveries(*made, made[2])).drop("Camp").collect()
    assert {tuple(r) for r in found} == {
        ("none", "no delivery", "Distributed", 0, None),
        ("unmarked", "not marked served", "Delayed", 2, _day(2)),
        ("null", "not marked served", None, 1, None),
        ("lost", "unknown household", None, 1, _day(3)),
    }


def test_coverage_follows_versions_and_reports_month_by_month(spark, register):
    waiting = {"Distribution_Status": "Pending Distribution"}
    cases = register(
        {"Case_ID": "a", "Entered_At": _time(1, 31, 23)} | waiting,
        {"Case_ID": "a", "Entered_At": _time(4), "Camp": "Camp Cedar"} | waiting,
        {"Case_ID": "b", "Entered_At": _time(1, 5)},
        {"Case_ID": "b", "Entered_At": _time(3, 5), "Eligibility_Status": "Not Eligible"},
    )
    reports = [
        (1, "a", " distributed", _time(2, 3), _time(5), None, None),
        (2, "a", "Delayed", _time(2, 2), _time(5), None, None),
        (3, "a", "unclear", _time(2, 9), _time(5), None, None),
        (4, "a", "Distributed", _time(5, 1), _time(5), None, None),
        (5, "nobody", "Distributed", _time(9), _time(9), None, None),
    ]
    reports = spark.createDataFrame(reports + reports[:1], STATUS_UPDATES_SCHEMA)
    found = {tuple(r) for r in coverage_by_month(cases.unionByName(cases), reports).collect()}
    assert found == {
        (_day(1), "Camp Amber", 2, 1, 50.0),
        (_day(2), "Camp Amber", 2, 2, 100.0),
        (_day(3), "Camp Amber", 1, 1, 100.0),
        (_day(4), "Camp Cedar", 1, 0, 0.0),
        (_day(5), "Camp Cedar", 1, 1, 100.0),
    }


def test_coverage_orders_households_without_what_only_chose_their_reports(spark, register):
    cases = register(
        {"Case_ID": "a", "Entered_At": _time(2), "Camp": None, "Distribution_Status": None},
        {"Case_ID": "b", "Entered_At": _time(2), "Camp": None, "Eligibility_Status": None},
    )
    # Made-up reports: one before the first version, and two with the same id and times.
    reports = [(i, "a", status, _time(month), _time(5), None, None) for i, status, month in ((1, "Distributed", 1), (2, "Delayed", 3), (2, "Distributed", 3))]
    found = coverage_by_month(cases, spark.createDataFrame(reports, STATUS_UPDATES_SCHEMA))
    assert {tuple(r) for r in found.collect()} == {(_day(2), None, 1, 0, 0.0), (_day(3), None, 1, 1, 100.0)}
    plans, ordered = [found._jdf.queryExecution().optimizedPlan()], []
    for plan in plans:
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        plans += children
        ordered += [child.schema().simpleString() for child in children if plan.nodeName() == "Window"]
    assert any("Case_ID" in columns for columns in ordered)
    assert not any("Update_ID" in columns for columns in ordered)


def test_clean_register_merges_spellings_and_names_every_broken_rule(spark, register):
    sites = spark.createDataFrame([(1, "Camp Amber", "Zone A", _day(1), 100)], CAMP_SITES_SCHEMA)
    rows = register(
        {"Case_ID": "hh-1 ", "Entered_At": _time(2), "Camp": " camp  AMBER"}, {"Case_ID": "HH-1"}, {"Case_ID": "HH-1-DUP", "Entered_At": _time(1)},
        {"Case_ID": "HH-2", "Entered_At": _time(2), "Family_Size": 5}, {"Case_ID": "hh-2", "Entered_At": _time(2), "Family_Size": 6},
        {"Case_ID": "HH-3", "Entered_At": _time(2), "Camp": "TBD", "Family_Size": 0, "Cycle": None, "Registration_Date": _day(3)}, {"Case_ID": "HH-3"},
        {"Case_ID": "HH-123456789", "Aid_Type": "Voucher"},
    )
    found = {r.Household_ID: (r.Camp, r.Family_Size, r.Merged_IDs, set(r.Broken_Rules)) for r in checked_households(rows, sites).collect()}
    assert found == {
        "HH-1": ("Camp Amber", 4, 3, set()),
        "HH-2": ("Camp Amber", 5, 2, set()),
        "HH-3": ("TBD", 0, 1, {"vocabulary: Camp", "range: Family_Size", "missing: Cycle", "range: Registration_Date"}),
        "HH-123456789": ("Camp Amber", 4, 1, {"length: Household_ID", "vocabulary: Aid_Type"}),
    }


def test_the_named_case_table_follows_the_register(spark, register, scratch):
    name = "register_cases"
    register({"Case_ID": "HH-1"}, {"Case_ID": "HH-2"}).write.parquet(f"{scratch}/old/aid_cases.parquet")
    register({"Case_ID": "HH-2"}, {"Case_ID": "HH-3", "Camp": None}).write.parquet(f"{scratch}/new/aid_cases.parquet")
    assert create_case_table(spark, f"{scratch}/old", name).count() == 2
    create_case_table(spark, f"{scratch}/new", name)
    other = spark.newSession()
    assert [r.Case_ID for r in other.sql(f"SELECT Case_ID FROM {name}").collect()] == ["HH-2"]
    # A session whose catalog has lost the name finds the stored cases again.
    spark.sql(f"DROP TABLE {name}")
    assert [r.Case_ID for r in open_case_table(spark, name).collect()] == ["HH-2"]
