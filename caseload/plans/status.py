"""Status-report jobs: merge field reports into the stored case-status table, quarantine the
unusable ones, and report timeliness per field team and volume per event-time week.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caseload.operators import status as ops
from caseload.plans.common import CURRENT_CASES_CTE, WS_RE2, cases_from, pct_sql
from caseload.session import workspace
from caseload.sources.readers import read_case_register, read_status_updates
from caseload.sources.tables import overwrite, write_version

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("Case_ID", T.StringType()),
        T.StructField("Distribution_Status", T.StringType()),
        T.StructField("Status_Source", T.StringType()),
        T.StructField("Status_Since", T.TimestampType()),
        T.StructField("Last_Update_ID", T.LongType()),
    ]
)


def apply_status_updates_into(
    spark: SparkSession,
    cases: DataFrame,
    reports: DataFrame,
    register: DataFrame,
    status_folder: str,
    quarantine_folder: str,
) -> DataFrame:
    """Merges ``reports`` into ``cases``, keyed by Case_ID, and stores the result and the unusable
    reports each as a new version of its table. Rerunning with the same reports changes nothing,
    and households that left the register are gone."""
    write_version(ops.quarantine_status_updates(reports, register), quarantine_folder)
    stored = write_version(ops.apply_status_updates(cases, reports), status_folder)
    return spark.read.schema(STATUS_SCHEMA).parquet(stored)


def apply_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each household with its latest reported delivery status, via the stored status table."""
    base = workspace(spark, "case_status", data_dir)
    return apply_status_updates_into(
        spark,
        cases_from(spark, data_dir, ["Distribution_Status"], keep_entered_at=True),
        read_status_updates(spark, data_dir),
        read_case_register(spark, data_dir),
        os.path.join(base, "status"),
        os.path.join(base, "quarantine"),
    )


_FOLDED = f"lower(regexp_replace(New_Status, '^{WS_RE2}+|{WS_RE2}+$', '', 'g'))"
_CANON_STATUS = (
    f"CASE {_FOLDED} WHEN 'distributed' THEN 'Distributed' "
    "WHEN 'pending distribution' THEN 'Pending Distribution' WHEN 'delayed' THEN 'Delayed' "
    "WHEN 'on hold' THEN 'On Hold' WHEN 'not applicable' THEN 'Not Applicable' END"
)
_REPORTS = "reports AS (SELECT DISTINCT * FROM status_updates)"

USABLE_REPORTS_CTE = f"""{_REPORTS}, usable AS (
  SELECT Case_ID, Updated_At, Received_At, Update_ID, {_CANON_STATUS} AS s FROM reports
  WHERE {_CANON_STATUS} IS NOT NULL
)"""

APPLY_STATUS_UPDATES_SQL = f"""WITH {CURRENT_CASES_CTE}, {USABLE_REPORTS_CTE},
winner AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY Case_ID ORDER BY Updated_At DESC, Received_At DESC, Update_ID DESC) = 1
)
SELECT c.Case_ID,
       CASE WHEN w.Updated_At > c.Entered_At THEN w.s ELSE c.Distribution_Status END AS Distribution_Status,
       CASE WHEN w.Updated_At > c.Entered_At THEN 'report' ELSE 'case' END AS Status_Source,
       CASE WHEN w.Updated_At > c.Entered_At THEN w.Updated_At ELSE c.Entered_At END AS Status_Since,
       CASE WHEN w.Updated_At > c.Entered_At THEN w.Update_ID END AS Last_Update_ID
FROM cases c LEFT JOIN winner w USING (Case_ID)"""


def quarantine_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the distinct status reports that cannot be applied, with the first failing reason,
    to a quarantine table and returns the stored table. A rerun replaces it with equal rows."""
    path = os.path.join(workspace(spark, "quarantined_reports", data_dir), "reports")
    overwrite(ops.quarantine_status_updates(read_status_updates(spark, data_dir), read_case_register(spark, data_dir)), path)
    return spark.read.parquet(path)


QUARANTINE_STATUS_UPDATES_SQL = f"""WITH {_REPORTS}
SELECT Update_ID, Case_ID, New_Status, Updated_At, Received_At,
       CASE WHEN Case_ID NOT IN (SELECT Case_ID FROM aid_cases) THEN 'unknown case'
            WHEN New_Status IS NULL THEN 'missing status'
            WHEN {_CANON_STATUS} IS NULL THEN 'unknown status' END AS Reason
FROM reports
WHERE Case_ID NOT IN (SELECT Case_ID FROM aid_cases) OR New_Status IS NULL OR {_CANON_STATUS} IS NULL"""


def status_report_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field team: reports, late reports, their share and the longest reporting lag."""
    return ops.status_report_latency(read_status_updates(spark, data_dir))


STATUS_REPORT_LATENCY_SQL = f"""WITH {_REPORTS}
SELECT Reported_By, Reports, Late_Reports, {pct_sql("Late_Reports", "Reports")} AS Late_Pct, Max_Lag_Hours
FROM (SELECT Reported_By, CAST(count(*) AS BIGINT) AS Reports,
             CAST(count(*) FILTER (WHERE epoch_us(Received_At) - epoch_us(Updated_At) > 86400000000) AS BIGINT)
               AS Late_Reports,
             max(CAST(epoch_us(Received_At) - epoch_us(Updated_At) AS DOUBLE) / 3600000000) AS Max_Lag_Hours
      FROM reports GROUP BY Reported_By)
ORDER BY Late_Pct DESC NULLS LAST, Reported_By NULLS LAST"""


def weekly_status_reports_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reports per event-time week and status, computed over the stored reports."""
    return ops.weekly_status_reports(read_status_updates(spark, data_dir))


WEEKLY_STATUS_REPORTS_SQL = f"""WITH {_REPORTS}
SELECT CAST(date_trunc('week', CAST(timezone('UTC', Updated_At) AS DATE)) AS DATE) AS Week_Start,
       CASE WHEN New_Status IS NULL THEN 'Missing' ELSE coalesce({_CANON_STATUS}, 'Other') END AS Status,
       CAST(count(*) AS BIGINT) AS Reports
FROM reports GROUP BY ALL ORDER BY Week_Start, Status"""
