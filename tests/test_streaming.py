"""The four streams over files that land in several drops: micro-batches of one file each, a
stop and restart between drops, a resent copy of a file, and a rerun with nothing new. After
each run the stream's table equals the batch statement over every file landed so far."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from caseload.plans import audits, monitoring, status
from caseload.plans.common import cases_from
from caseload.sources.readers import read_case_register
from caseload.streaming import camp_rates, case_load, status_merge, weekly_reports
from caseload.streaming.camp_rates import streaming_camp_distribution_rate_into
from caseload.streaming.case_load import incremental_case_load_into
from caseload.streaming.status_merge import status_stream_merge_into
from caseload.streaming.weekly_reports import weekly_status_reports_into
from tests.helpers import assert_same


def _chunks(path: str, parts: int, seed: int = 5):
    table = pq.read_table(path)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    return [table.take(idx) for idx in np.array_split(order, parts)]


def _land(folder: str, chunks, names):
    os.makedirs(folder, exist_ok=True)
    for chunk, name in zip(chunks, names):
        pq.write_table(chunk, os.path.join(folder, name))


def _expected(sql: str, views: dict[str, str]):
    con = duckdb.connect()
    for name, glob in views.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{glob}')")
    return con.execute(sql).df()


@pytest.fixture
def register_drops(small_dir):
    # four drops of the register; the last file is a resent copy of the first
    chunks = _chunks(os.path.join(small_dir, "aid_cases.parquet"), 4)
    return chunks + [chunks[0]]


@pytest.fixture
def report_drops(small_dir):
    chunks = _chunks(os.path.join(small_dir, "status_updates.parquet"), 4)
    return chunks + [chunks[1]]


NAMES = [f"part-{i}.parquet" for i in range(5)]


def _in_drops(scratch, drops, run, check):
    landing = os.path.join(scratch, "landing")
    base = os.path.join(scratch, "state")
    for first, last in ((0, 2), (2, 5), (5, 5)):
        _land(landing, drops[first:last], NAMES[first:last])
        check(run(landing, base), os.path.join(landing, "*.parquet"))


def test_incremental_case_load_across_restarts(spark, scratch, register_drops):
    def run(landing, base):
        return incremental_case_load_into(spark, landing, base, max_files_per_trigger=1)

    def check(got, glob):
        assert_same(got, _expected(audits.LOAD_CASE_TABLE_SQL, {"aid_cases": glob}))

    _in_drops(scratch, register_drops, run, check)


def test_camp_rates_across_restarts(spark, scratch, register_drops):
    def run(landing, base):
        return streaming_camp_distribution_rate_into(spark, landing, base, max_files_per_trigger=1)

    def check(got, glob):
        expected = _expected(monitoring.CAMP_DISTRIBUTION_RATE_SQL, {"aid_cases": glob})
        assert_same(got, expected)

    _in_drops(scratch, register_drops, run, check)


def test_status_stream_merge_across_restarts(spark, scratch, small_dir, report_drops):
    cases = cases_from(spark, small_dir, ["Distribution_Status"], keep_entered_at=True)
    register = read_case_register(spark, small_dir)

    def run(landing, base):
        return status_stream_merge_into(spark, cases, register, landing, base, max_files_per_trigger=1)

    def check(got, glob):
        views = {"aid_cases": os.path.join(small_dir, "aid_cases.parquet"), "status_updates": glob}
        assert_same(got, _expected(status.APPLY_STATUS_UPDATES_SQL, views))

    _in_drops(scratch, report_drops, run, check)


def test_weekly_reports_across_restarts(spark, scratch, report_drops):
    def run(landing, base):
        return weekly_status_reports_into(spark, landing, base, max_files_per_trigger=1)

    def check(got, glob):
        expected = _expected(status.WEEKLY_STATUS_REPORTS_SQL, {"status_updates": glob})
        assert_same(got, expected, ordered=True)

    _in_drops(scratch, report_drops, run, check)


@pytest.mark.parametrize(
    "job,sql",
    [
        (case_load.incremental_case_load, audits.LOAD_CASE_TABLE_SQL),
        (camp_rates.streaming_camp_distribution_rate, monitoring.CAMP_DISTRIBUTION_RATE_SQL),
        (status_merge.status_stream_merge, status.APPLY_STATUS_UPDATES_SQL),
        (weekly_reports.weekly_status_reports, status.WEEKLY_STATUS_REPORTS_SQL),
    ],
)
def test_tables_stored_as_folders_of_part_files(spark, scratch, register_drops, report_drops, job, sql):
    views = {}
    for name, drops in (("aid_cases", register_drops), ("status_updates", report_drops)):
        _land(os.path.join(scratch, f"{name}.parquet"), drops[:3], NAMES)
        views[name] = os.path.join(scratch, f"{name}.parquet", "*.parquet")
    assert_same(job(spark, scratch), _expected(sql, views))
    # Later part files of both tables are picked up, new households included.
    for name, drops in (("aid_cases", register_drops), ("status_updates", report_drops)):
        _land(os.path.join(scratch, f"{name}.parquet"), drops[3:], NAMES[3:])
    spark.catalog.clearCache()
    assert_same(job(spark, scratch), _expected(sql, views))


def test_status_updates_reach_households_added_since_the_last_run(spark, scratch, register_drops, report_drops):
    _land(os.path.join(scratch, "status_updates.parquet"), report_drops[:4], NAMES)
    views = {name: os.path.join(scratch, f"{name}.parquet", "*.parquet") for name in ("aid_cases", "status_updates")}
    for first, last in ((0, 2), (2, 4)):
        _land(os.path.join(scratch, "aid_cases.parquet"), register_drops[first:last], NAMES[first:last])
        assert_same(status.apply_status_updates(spark, scratch), _expected(status.APPLY_STATUS_UPDATES_SQL, views))


@pytest.mark.parametrize(
    "job,sql",
    [
        (case_load.incremental_case_load, audits.LOAD_CASE_TABLE_SQL),
        (camp_rates.streaming_camp_distribution_rate, monitoring.CAMP_DISTRIBUTION_RATE_SQL),
        (status_merge.status_stream_merge, status.APPLY_STATUS_UPDATES_SQL),
        (weekly_reports.weekly_status_reports, status.WEEKLY_STATUS_REPORTS_SQL),
        (status.apply_status_updates, status.APPLY_STATUS_UPDATES_SQL),
    ],
)
def test_a_file_replaced_under_its_name_is_loaded_afresh(spark, scratch, register_drops, report_drops, job, sql):
    views = {name: os.path.join(scratch, f"{name}.parquet") for name in ("aid_cases", "status_updates")}
    for drop in (0, 1):
        for name, drops in (("aid_cases", register_drops), ("status_updates", report_drops)):
            pq.write_table(drops[drop].slice(0, 1500 - 500 * drop), views[name])
        spark.catalog.clearCache()
        assert_same(job(spark, scratch), _expected(sql, views))


def test_replayed_batches_log_the_same_camp_changes(spark, scratch):
    def version(case, camp, day, status="Distributed", eligible="Eligible"):
        return case, camp, eligible, status, datetime.datetime(2024, 1, day)

    columns = "Case_ID string, Camp string, Eligibility_Status string, Distribution_Status string, Entered_At timestamp"
    batches = [
        [version("a", "Amber", 1), version("b", "Amber", 1, "Delayed"), version("c", None, 1), version("d", "Cedar", 1)],
        [version("d", "Amber", 2), version("a", "Amber", 1), version("c", None, 2, eligible="Not Eligible")],
    ]
    expected = [
        {("Amber", 2, 1, 0, 1, 50.0), (None, 1, 1, 0, 0, 100.0), ("Cedar", 1, 1, 0, 0, 100.0)},
        {("Amber", 3, 2, 0, 1, 66.7), (None, 0, 0, 0, 0, None), ("Cedar", 0, 0, 0, 0, None)},
    ]
    for number in (0, 1, 1):
        camp_rates.update_camp_rates(spark, spark.createDataFrame(batches[number], columns), scratch, number)
        changes = spark.read.parquet(f"{scratch}/changes/batch={number}").collect()
        assert {tuple(r) for r in changes} == expected[number]
