"""Every job with a reference SQL statement gives the rows the statement gives in DuckDB,
on the smallest table set and on a copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os
import re

import pytest

from caseload.plans import audits, dashboards, models, monitoring, progress, status, targeting
from caseload.streaming import camp_rates, case_load, status_merge, weekly_reports
from tests.helpers import assert_same, duck

# Jobs whose SQL also fixes the row order.
ORDERED = {
    "eligible_cases", "high_priority_cases", "pending_review_cases", "coverage_gap_cases",
    "delayed_cases", "high_priority_unserved", "delayed_ranking", "camp_case_counts",
    "camp_distribution_rate", "camp_vulnerability", "camp_aid_types", "category_summary",
    "score_bands", "unserved_by_camp_aid", "cycle_progress", "camp_rate_status",
    "camp_gap_severity", "category_mean_scores", "aid_type_totals", "camp_summary",
    "camp_name_audit", "status_report_latency", "weekly_status_reports", "camp_site_coverage",
    "cycle_over_cycle", "zone_summary", "registration_trend", "repeat_registration_check",
}


def _pairs():
    for module in (monitoring, dashboards, audits, status, models, progress, targeting):
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                job = getattr(module, name, None) or getattr(module, name + "_batch", None)
                if job is not None:
                    yield pytest.param(job, getattr(module, attr), name, id=name)
    yield pytest.param(case_load.incremental_case_load, audits.LOAD_CASE_TABLE_SQL, "incremental_case_load", id="incremental_case_load")
    yield pytest.param(status_merge.status_stream_merge, status.APPLY_STATUS_UPDATES_SQL, "status_stream_merge", id="status_stream_merge")
    yield pytest.param(camp_rates.streaming_camp_distribution_rate, monitoring.CAMP_DISTRIBUTION_RATE_SQL, "streaming_camp", id="streaming_camp_distribution_rate")
    yield pytest.param(weekly_reports.weekly_status_reports, status.WEEKLY_STATUS_REPORTS_SQL, "weekly_status_reports", id="weekly_status_reports_stream")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,name", list(_pairs()))
def test_job_matches_reference_sql(spark, data_root, folder, job, sql, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} is absent")
    expected = duck(data_dir).execute(sql).df()
    assert_same(job(spark, data_dir), expected, ordered=name in ORDERED)


def test_sql_statements_are_select_only():
    for _, sql, _ in (p.values for p in _pairs()):
        assert not re.search(r"\b(INSERT|UPDATE|DELETE|CREATE|DROP|COPY|ATTACH)\b", sql, re.I)
