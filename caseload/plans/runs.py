"""Multi-output runs: the monitoring report set, the dashboard data, the workbook sheets and the
interactive-report pages.

Each run reduces the register to current cases once, checkpoints that table to the shared
checkpoint folder (so every report reads it instead of repeating the reduction, and a lost
executor does not send the run back to the raw register), computes its tables and writes each
one under the run's output folder. The result is an index with one row per written table.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators import anomaly, models, reports, risk, segments, summaries, worklists
from caseload.plans.common import cases_from
from caseload.session import checkpoint_root, workspace
from caseload.sources.tables import write_csv

INDEX_SCHEMA = "Output string, Rows bigint, Path string"
# Output tables of one run that are written at the same time.
WRITE_CONCURRENCY = 4

# The fifteen monitoring reports, in the order the monitoring SQL asks them.
MONITORING_REPORTS: list[tuple[str, Callable[[DataFrame], DataFrame]]] = [
    ("eligible_cases", worklists.eligible_cases),
    ("high_priority_cases", worklists.high_priority_cases),
    ("pending_review_cases", worklists.pending_review_cases),
    ("coverage_gap_cases", worklists.coverage_gap_cases),
    ("camp_case_counts", summaries.camp_case_counts),
    ("camp_distribution_rate", summaries.camp_distribution_rate),
    ("camp_vulnerability", summaries.camp_vulnerability),
    ("camp_aid_types", summaries.camp_aid_types),
    ("camp_beneficiaries", summaries.camp_beneficiaries),
    ("overall_summary", summaries.overall_summary),
    ("category_summary", summaries.category_summary),
    ("score_bands", summaries.score_bands),
    ("unserved_by_camp_aid", summaries.unserved_by_camp_aid),
    ("delayed_cases", worklists.delayed_cases),
    ("cycle_progress", summaries.cycle_progress),
]


def materialized_cases(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current cases, checkpointed once for a run that reads them many times."""
    checkpoint_root(spark)
    return cases_from(spark, data_dir, columns).checkpoint(eager=True)


def write_outputs(
    spark: SparkSession,
    outputs: Iterable[tuple[str, DataFrame]],
    out_dir: str,
    fmt: str = "parquet",
    concurrency: int = WRITE_CONCURRENCY,
) -> DataFrame:
    """Writes each (name, table) under ``out_dir`` (replacing earlier output) and returns the
    index of written tables with their row counts.

    The tables are independent jobs over inputs the run has already materialized, so up to
    ``concurrency`` of them are submitted at once; each one is still a distributed job.
    """

    def write(item: tuple[str, DataFrame]) -> tuple[str, int, str]:
        name, df = item
        path = os.path.join(out_dir, name)
        if fmt == "csv":
            write_csv(df, path)
            rows = spark.read.option("header", "true").csv(path).count()
        else:
            df.write.mode("overwrite").parquet(path)
            rows = spark.read.parquet(path).count()
        return name, rows, path

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        index = list(pool.map(write, list(outputs)))
    return spark.createDataFrame(index, INDEX_SCHEMA)


def monitoring_reports_run_into(spark: SparkSession, cases: DataFrame, out_dir: str) -> DataFrame:
    """Writes the fifteen monitoring reports of ``cases`` under ``out_dir``."""
    return write_outputs(spark, [(name, op(cases)) for name, op in MONITORING_REPORTS], out_dir)


def monitoring_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen monitoring reports over the register of ``data_dir``."""
    out = workspace(spark, "monitoring_reports", data_dir)
    return monitoring_reports_run_into(spark, materialized_cases(spark, data_dir), out)


# ---------------------------------------------------------------- workbook

def workbook_sheets(cases: DataFrame) -> list[tuple[str, DataFrame]]:
    """The three workbook sheets: raw cases, camp summary, vulnerability breakdown."""
    return [
        ("raw_cases", cases.orderBy("Case_ID")),
        ("camp_summary", reports.camp_summary(cases)),
        ("vulnerability_breakdown", reports.category_priority_tiers(cases)),
    ]


def workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the three workbook sheets as CSV files with headers."""
    out = workspace(spark, "workbook", data_dir)
    return write_outputs(spark, workbook_sheets(materialized_cases(spark, data_dir)), out, fmt="csv")


# ---------------------------------------------------------------- interactive report

def report_pages(
    cases: DataFrame,
    aid_types: Sequence[str] | None = None,
    cycles: Sequence[str] | None = None,
) -> list[tuple[str, DataFrame]]:
    """The data of the three report pages, after the aid-type and cycle slicers.

    Overview: headline figures, households and individuals per camp, category shares.
    Coverage: reach per camp, unserved matrix, high-need unserved households.
    Follow-up: delayed households ranked, cycle progress, score-size scatter.
    """
    sliced = worklists.slice_cases(cases, aid_types=aid_types, cycles=cycles)
    return [
        ("overview_summary", summaries.overall_summary(sliced)),
        ("overview_headline", reports.headline_kpis(sliced)),
        ("overview_beneficiaries", reports.beneficiary_rollup(sliced)),
        ("overview_category_shares", reports.category_shares(sliced)),
        ("coverage_camp_reach", reports.camp_reach(sliced)),
        ("coverage_unserved_matrix", reports.unserved_matrix(sliced)),
        ("coverage_high_priority_unserved", worklists.high_priority_unserved(sliced)),
        ("followup_delayed_ranking", worklists.delayed_ranking(sliced)),
        ("followup_cycle_progress", summaries.cycle_progress(sliced)),
        ("followup_score_size_points", worklists.score_size_points(sliced)),
    ]


def bi_report_refresh(
    spark: SparkSession,
    data_dir: str,
    aid_types: Sequence[str] | None = None,
    cycles: Sequence[str] | None = None,
) -> DataFrame:
    """Refreshes the interactive report's tables for the chosen slicers (default: all)."""
    out = workspace(spark, "bi_report", data_dir)
    return write_outputs(spark, report_pages(materialized_cases(spark, data_dir), aid_types, cycles), out)


# ---------------------------------------------------------------- dashboards

def dashboard_tables(cases: DataFrame, seed: int = 42) -> list[tuple[str, DataFrame]]:
    """Data behind the two dashboards: headline figures, camp coverage and gaps, categories,
    aid types, and the model page (anomaly split, segment profiles, risk levels, key figures,
    feature importances). Each model is fitted once."""
    spark = cases.sparkSession
    tables = [
        ("headline_kpis", reports.headline_kpis(cases)),
        ("camp_reach", reports.camp_reach(cases)),
        ("camp_rate_status", reports.camp_rate_status(cases)),
        ("camp_gap_severity", reports.camp_gap_severity(cases)),
        ("category_shares", reports.category_shares(cases)),
        ("category_mean_scores", reports.category_mean_scores(cases)),
        ("aid_type_totals", reports.aid_type_totals(cases)),
    ]
    scores, clusters, split, model = models.fit_case_models(cases, seed=seed)
    flagged = anomaly.flag_anomalies(cases.join(scores, "Case_ID", "left"))
    clustered = flagged.join(clusters, "Case_ID", "left")
    profiles = segments.cluster_profiles(clustered.where(F.col("Cluster").isNotNull()))
    probs = models.delay_probabilities(model, split).select("Case_ID", "Delay_Probability")
    results = clustered.join(probs, "Case_ID", "left")
    importances = spark.createDataFrame(models.feature_importances(model), "Feature string, Importance double")
    tables += [
        ("model_kpis", risk.model_kpis(results)),
        ("anomaly_split_by_camp", anomaly.anomaly_split_by_camp(flagged)),
        ("anomaly_patterns", anomaly.anomaly_patterns(flagged)),
        ("cluster_profiles", profiles),
        ("cluster_labels", segments.label_clusters(profiles)),
        ("risk_level_counts", risk.risk_level_counts(probs)),
        ("top_risk_cases", risk.top_risk_cases(cases.join(probs, "Case_ID", "inner"))),
        ("feature_importances", importances),
        ("delay_model_report", risk.classification_report(models.predict_delay(split, model))),
    ]
    return tables


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes every dashboard table for the register of ``data_dir``."""
    out = workspace(spark, "dashboards", data_dir)
    return write_outputs(spark, dashboard_tables(materialized_cases(spark, data_dir)), out)
