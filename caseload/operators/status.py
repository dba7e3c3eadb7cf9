"""Delivery status reports from field teams: validation, merge into cases, timeliness.

A report is usable when its status, trimmed and case-folded, is one of the five delivery
statuses and its Case_ID names a case exactly. Reports are resent as identical copies (same
Update_ID), so every count here is over distinct Update_IDs; picking the latest report per case
needs no de-duplication at all, because copies cannot change a maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.rounding import pct
from caseload.functions.text import trim_fold
from caseload.functions.timeutil import MICROS_PER_DAY, hours_between, utc_week_start
from caseload.schema import DISTRIBUTION_STATUSES

STATUS_COLUMNS = ["Case_ID", "Distribution_Status", "Status_Source", "Status_Since", "Last_Update_ID"]


def canonical_status(col: F.Column) -> F.Column:
    """Canonical spelling of a reported status after trimming and case-folding, else NULL."""
    key = trim_fold(col)
    expr = None
    for value in DISTRIBUTION_STATUSES:
        expr = F.when(key == value.lower(), value) if expr is None else expr.when(key == value.lower(), value)
    return expr


def distinct_reports(reports: DataFrame) -> DataFrame:
    """One row per Update_ID (copies are identical), reduced map-side before the shuffle."""
    return reports.dropDuplicates(["Update_ID"])


REPORT_FIELDS = ["Report_Updated_At", "Report_Received_At", "Report_Update_ID", "Report_Status"]


def report_struct(prefix: str = "") -> F.Column:
    """The winning-report fields as one comparable struct: Updated_At, then Received_At,
    then Update_ID decide; a missing report (all NULL) loses to any report."""
    return F.struct(*[F.col(prefix + f).alias(f) for f in REPORT_FIELDS])


def latest_usable_reports(reports: DataFrame) -> DataFrame:
    """Per Case_ID, the report with a canonical status that wins: the greatest Updated_At,
    then Received_At, then Update_ID. One partial aggregate; copies need no removal."""
    usable = reports.select(
        "Case_ID",
        F.col("Updated_At").alias("Report_Updated_At"),
        F.col("Received_At").alias("Report_Received_At"),
        F.col("Update_ID").alias("Report_Update_ID"),
        canonical_status(F.col("New_Status")).alias("Report_Status"),
    ).where(F.col("Report_Status").isNotNull())
    return usable.groupBy("Case_ID").agg(F.max(report_struct()).alias("_w")).select("Case_ID", "_w.*")


def status_view(state: DataFrame) -> DataFrame:
    """The delivery status each case carries, from a table of cases with their winning report.

    ``state`` has Case_ID, Case_Status (the stored status), Entered_At and the report fields.
    A report applies when its Updated_At is later than the case's Entered_At.
    """
    newer = F.coalesce(F.col("Report_Updated_At") > F.col("Entered_At"), F.lit(False))
    return state.select(
        "Case_ID",
        F.when(newer, F.col("Report_Status")).otherwise(F.col("Case_Status")).alias("Distribution_Status"),
        F.when(newer, F.lit("report")).otherwise(F.lit("case")).alias("Status_Source"),
        F.when(newer, F.col("Report_Updated_At")).otherwise(F.col("Entered_At")).alias("Status_Since"),
        F.when(newer, F.col("Report_Update_ID")).alias("Last_Update_ID"),
    )


def case_status_state(cases: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Cases (Case_ID, Distribution_Status, Entered_At) joined with their winning reports."""
    base = cases.select("Case_ID", F.col("Distribution_Status").alias("Case_Status"), "Entered_At")
    if winners is None:
        return base.select("*", *[F.lit(None).cast(t).alias(f) for f, t in zip(
            REPORT_FIELDS, ["timestamp", "timestamp", "long", "string"])])
    return base.join(winners, "Case_ID", "left")


def apply_status_updates(cases: DataFrame, reports: DataFrame) -> DataFrame:
    """Each case with its latest reported delivery status (see ``status_view``)."""
    return status_view(case_status_state(cases, latest_usable_reports(reports)))


def quarantine_status_updates(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Distinct reports that cannot be applied, with the first failing reason.

    Reasons, in order: 'unknown case' (Case_ID equals no register Case_ID exactly),
    'missing status', 'unknown status' (not a delivery status after trim and case-fold).
    """
    known = register.select("Case_ID").distinct().withColumn("_known", F.lit(True))
    checked = distinct_reports(reports).join(known, "Case_ID", "left")
    reason = (
        F.when(F.col("_known").isNull(), "unknown case")
        .when(F.col("New_Status").isNull(), "missing status")
        .when(canonical_status(F.col("New_Status")).isNull(), "unknown status")
    )
    return (
        checked.withColumn("Reason", reason)
        .where(F.col("Reason").isNotNull())
        .select("Update_ID", "Case_ID", "New_Status", "Updated_At", "Received_At", "Reason")
    )


def status_report_latency(reports: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per field team: reports, late reports (lag over ``late_after_hours``), share, longest lag."""
    lag_micros = F.unix_micros(F.col("Received_At")) - F.unix_micros(F.col("Updated_At"))
    late = lag_micros > late_after_hours * (MICROS_PER_DAY // 24)
    return (
        distinct_reports(reports.select("Update_ID", "Reported_By", "Updated_At", "Received_At"))
        .groupBy("Reported_By")
        .agg(
            F.count(F.lit(1)).alias("Reports"),
            F.count_if(late).alias("Late_Reports"),
            F.max(hours_between(F.col("Received_At"), F.col("Updated_At"))).alias("Max_Lag_Hours"),
        )
        .select(
            "Reported_By",
            "Reports",
            "Late_Reports",
            pct(F.col("Late_Reports"), F.col("Reports")).alias("Late_Pct"),
            "Max_Lag_Hours",
        )
        .orderBy(F.col("Late_Pct").desc_nulls_last(), F.col("Reported_By").asc_nulls_last())
    )


def report_status_label(col: F.Column) -> F.Column:
    """Canonical status, 'Other' for any other text, 'Missing' for NULL."""
    return F.when(col.isNull(), "Missing").otherwise(F.coalesce(canonical_status(col), F.lit("Other")))


def with_report_week(reports: DataFrame) -> DataFrame:
    """Adds the event-time week (Monday, UTC) and the status label of each report."""
    return reports.select(
        "Update_ID",
        utc_week_start(F.col("Updated_At")).alias("Week_Start"),
        report_status_label(F.col("New_Status")).alias("Status"),
    )


def weekly_status_reports(reports: DataFrame) -> DataFrame:
    """Distinct reports per event-time week and status; late reports count in their own week."""
    return (
        with_report_week(distinct_reports(reports.select("Update_ID", "Updated_At", "New_Status")))
        .groupBy("Week_Start", "Status")
        .agg(F.count(F.lit(1)).alias("Reports"))
        .orderBy("Week_Start", "Status")
    )
