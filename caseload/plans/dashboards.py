"""Jobs for the dashboard, workbook and interactive-report tables.

Each reads current cases from a data folder and computes one presentation table; ``*_SQL``
constants state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.operators import reports
from caseload.plans.common import CURRENT_CASES_CTE, cases_from, mean1_sql, pct_sql
from caseload.plans.monitoring import CATEGORY_COUNTS_SELECT, SCORE_BAND_SQL

_W = f"WITH {CURRENT_CASES_CTE}"
_ELIG = "Eligibility_Status = 'Eligible'"
_DIST = "Distribution_Status = 'Distributed'"
_STATUS = ["Eligibility_Status", "Distribution_Status"]


def _count_if(cond: str) -> str:
    return f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT)"


def _js_whole_pct(num: str, den: str) -> str:
    return f"CAST(floor(100 * (CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE)) + 0.5) AS INT)"


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households registered, eligible and reached, with shares and the coverage gap."""
    return reports.headline_kpis(cases_from(spark, data_dir, _STATUS))


HEADLINE_KPIS_SQL = f"""{_W}
SELECT Households, Eligible, {pct_sql("Eligible", "Households")} AS Eligible_Pct,
       Reached, {pct_sql("Reached", "Eligible")} AS Reached_Pct, Eligible - Reached AS Gap
FROM (SELECT CAST(count(*) AS BIGINT) AS Households, {_count_if(_ELIG)} AS Eligible,
             {_count_if(f"{_ELIG} AND {_DIST}")} AS Reached FROM cases)"""


def camp_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households registered, eligible and reached per camp."""
    return reports.camp_reach(cases_from(spark, data_dir, ["Camp"] + _STATUS))


CAMP_REACH_SQL = f"""{_W}
SELECT Camp, CAST(count(*) AS BIGINT) AS Total, {_count_if(_ELIG)} AS Eligible,
       {_count_if(f"{_ELIG} AND {_DIST}")} AS Reached
FROM cases GROUP BY Camp"""


def camp_rate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-percent distribution rate per camp with a red, amber or green status."""
    return reports.camp_rate_status(cases_from(spark, data_dir, ["Camp"] + _STATUS))


CAMP_RATE_STATUS_SQL = f"""{_W}
SELECT *, CASE WHEN Rate_Pct < 65 THEN 'Red' WHEN Rate_Pct < 75 THEN 'Amber' ELSE 'Green' END AS Status
FROM (SELECT Camp, CAST(count(*) AS BIGINT) AS Eligible, {_count_if(_DIST)} AS Distributed,
             {_js_whole_pct(f"count(*) FILTER (WHERE {_DIST})", "count(*)")} AS Rate_Pct
      FROM cases WHERE {_ELIG} GROUP BY Camp)
ORDER BY Rate_Pct, Camp NULLS LAST"""


def camp_gap_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-percent share of eligible households still pending or delayed, per camp."""
    return reports.camp_gap_severity(cases_from(spark, data_dir, ["Camp"] + _STATUS))


CAMP_GAP_SEVERITY_SQL = f"""{_W}
SELECT *, CASE WHEN Gap_Pct > 25 THEN 'High' WHEN Gap_Pct > 18 THEN 'Medium' ELSE 'Low' END AS Severity
FROM (SELECT *, {_js_whole_pct("Pending + Delayed", "Total_Eligible")} AS Gap_Pct FROM (
        SELECT Camp, CAST(count(*) AS BIGINT) AS Total_Eligible,
               {_count_if(_DIST)} AS Distributed,
               {_count_if("Distribution_Status = 'Pending Distribution'")} AS Pending,
               {_count_if("Distribution_Status = 'Delayed'")} AS Delayed
        FROM cases WHERE {_ELIG} GROUP BY Camp))
ORDER BY Pending + Delayed DESC, Camp NULLS LAST"""


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per vulnerability category and their share of all cases."""
    return reports.category_shares(cases_from(spark, data_dir, ["Vulnerability_Category"]))


CATEGORY_SHARES_SQL = f"""{_W}
SELECT Vulnerability_Category, Cases, {pct_sql("Cases", "sum(Cases) OVER ()")} AS Share_Pct
FROM (SELECT Vulnerability_Category, CAST(count(*) AS BIGINT) AS Cases
      FROM cases GROUP BY Vulnerability_Category)"""


def category_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per category as a whole number, highest first."""
    return reports.category_mean_scores(
        cases_from(spark, data_dir, ["Vulnerability_Category", "Vulnerability_Score"])
    )


CATEGORY_MEAN_SCORES_SQL = f"""{_W}
SELECT Vulnerability_Category,
       CASE WHEN count(Vulnerability_Score) > 0 THEN CAST(
         sign(sum(Vulnerability_Score)) * ((2 * abs(CAST(sum(Vulnerability_Score) * 10 AS BIGINT))
           + 10 * count(Vulnerability_Score)) // (20 * count(Vulnerability_Score))) AS INT) END AS Mean_Score
FROM cases GROUP BY Vulnerability_Category
ORDER BY Mean_Score DESC NULLS LAST, Vulnerability_Category NULLS LAST"""


def aid_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible households per aid type, largest first."""
    return reports.aid_type_totals(cases_from(spark, data_dir, ["Aid_Type", "Eligibility_Status"]))


AID_TYPE_TOTALS_SQL = f"""{_W}
SELECT Aid_Type, CAST(count(*) AS BIGINT) AS Cases FROM cases WHERE {_ELIG}
GROUP BY Aid_Type ORDER BY Cases DESC, Aid_Type NULLS LAST"""


def camp_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook camp sheet: cases, eligibility and distribution rates and mean score per camp."""
    return reports.camp_summary(
        cases_from(spark, data_dir, ["Camp", "Vulnerability_Score"] + _STATUS)
    )


CAMP_SUMMARY_SQL = f"""{_W}
SELECT Camp, Total_Cases, {pct_sql("e", "Total_Cases")} AS Eligibility_Rate_Pct,
       {pct_sql("r", "e")} AS Distribution_Rate_Pct, Avg_Vulnerability_Score
FROM (SELECT Camp, CAST(count(*) AS BIGINT) AS Total_Cases, {_count_if(_ELIG)} AS e,
             {_count_if(f"{_ELIG} AND {_DIST}")} AS r,
             {mean1_sql("CAST(sum(Vulnerability_Score) * 10 AS BIGINT)", "count(Vulnerability_Score)")}
               AS Avg_Vulnerability_Score
      FROM cases GROUP BY Camp)
ORDER BY Camp NULLS LAST"""


def category_priority_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook vulnerability sheet: category summary with a priority tier."""
    return reports.category_priority_tiers(
        cases_from(spark, data_dir, ["Vulnerability_Category", "Vulnerability_Score"] + _STATUS)
    )


CATEGORY_PRIORITY_TIERS_SQL = f"""{_W}
SELECT *, {pct_sql("Eligible", "Total_Cases")} AS Eligibility_Rate_Pct,
       {SCORE_BAND_SQL.replace("Vulnerability_Score", "Avg_Score")} AS Priority_Tier
FROM ({CATEGORY_COUNTS_SELECT})"""


def unserved_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unserved eligible households, camps by the five aid types."""
    return reports.unserved_matrix(cases_from(spark, data_dir, ["Camp", "Aid_Type"] + _STATUS))


UNSERVED_MATRIX_SQL = f"""{_W}
SELECT Camp,
       {_count_if("Aid_Type = 'Food Basket'")} AS Food_Basket,
       {_count_if("Aid_Type = 'NFI Kit'")} AS NFI_Kit,
       {_count_if("Aid_Type = 'Cash Transfer'")} AS Cash_Transfer,
       {_count_if("Aid_Type = 'Medical Kit'")} AS Medical_Kit,
       {_count_if("Aid_Type = 'Shelter Kit'")} AS Shelter_Kit
FROM cases WHERE {_ELIG} AND Distribution_Status <> 'Distributed' GROUP BY Camp"""


def beneficiary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households and individuals per camp plus a grand-total row."""
    return reports.beneficiary_rollup(cases_from(spark, data_dir, ["Camp", "Family_Size"]))


BENEFICIARY_ROLLUP_SQL = f"""{_W}
SELECT Camp, false AS Is_Total, CAST(count(*) AS BIGINT) AS Households,
       CAST(sum(Family_Size) AS BIGINT) AS Individuals
FROM cases GROUP BY Camp
UNION ALL
SELECT NULL, true, CAST(count(*) AS BIGINT), CAST(sum(Family_Size) AS BIGINT) FROM cases"""
