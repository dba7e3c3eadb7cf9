"""Monitoring jobs: eligibility worklists and camp, category, band and cycle summaries.

Each job reads the case register from a data folder, reduces it to current cases (carrying
only the columns the report uses) and applies one operator. The ``*_SQL`` constants state the
same results in DuckDB SQL over the tables ``aid_cases`` and ``camp_sites``; the tests compare
the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.operators import sketches, summaries, worklists
from caseload.plans.common import CURRENT_CASES_CTE, cases_from, mean1_sql, name_key_sql, pct_sql
from caseload.schema import CASE_COLUMNS
from caseload.sources.readers import read_camp_sites, read_case_register

_ALL = ", ".join(CASE_COLUMNS)
_W = f"WITH {CURRENT_CASES_CTE}"
_ELIG = "Eligibility_Status = 'Eligible'"


def _count_if(cond: str) -> str:
    return f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT)"


# ---------------------------------------------------------------- worklists

def eligible_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible household, most vulnerable first."""
    return worklists.eligible_cases(cases_from(spark, data_dir))


ELIGIBLE_CASES_SQL = f"""{_W}
SELECT {_ALL} FROM cases WHERE {_ELIG}
ORDER BY Vulnerability_Score DESC NULLS LAST, Case_ID"""


def high_priority_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible households with a score of at least 70 or at least seven members."""
    return worklists.high_priority_cases(cases_from(spark, data_dir))


HIGH_PRIORITY_CASES_SQL = f"""{_W}
SELECT Case_ID, Camp, Family_Size, Vulnerability_Category, Vulnerability_Score, Aid_Type,
       Distribution_Status
FROM cases
WHERE {_ELIG} AND (Vulnerability_Score >= 70 OR Family_Size >= 7)
ORDER BY Vulnerability_Score DESC NULLS LAST, Family_Size DESC NULLS LAST, Case_ID"""


def pending_review_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households awaiting an eligibility review, most vulnerable first."""
    return worklists.pending_review_cases(cases_from(spark, data_dir))


PENDING_REVIEW_CASES_SQL = f"""{_W}
SELECT Case_ID, Camp, Vulnerability_Score, Family_Size, Vulnerability_Category, Registration_Date
FROM cases WHERE Eligibility_Status = 'Pending Review'
ORDER BY Vulnerability_Score DESC NULLS LAST, Case_ID"""


def coverage_gap_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible households whose assistance is pending or delayed, by camp."""
    return worklists.coverage_gap_cases(cases_from(spark, data_dir))


COVERAGE_GAP_CASES_SQL = f"""{_W}
SELECT Case_ID, Camp, Aid_Type, Vulnerability_Score, Distribution_Status
FROM cases
WHERE {_ELIG} AND Distribution_Status IN ('Pending Distribution', 'Delayed')
ORDER BY Camp NULLS LAST, Vulnerability_Score DESC NULLS LAST, Case_ID"""


def delayed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households whose delivery is delayed, whatever their eligibility."""
    return worklists.delayed_cases(cases_from(spark, data_dir))


DELAYED_CASES_SQL = f"""{_W}
SELECT Camp, Case_ID, Vulnerability_Score, Family_Size, Aid_Type, Registration_Date
FROM cases WHERE Distribution_Status = 'Delayed'
ORDER BY Vulnerability_Score DESC NULLS LAST, Family_Size DESC NULLS LAST, Case_ID"""


def high_priority_unserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households scoring at least 70 that have not been served."""
    return worklists.high_priority_unserved(cases_from(spark, data_dir))


HIGH_PRIORITY_UNSERVED_SQL = f"""{_W}
SELECT {_ALL} FROM cases
WHERE Vulnerability_Score >= 70 AND Distribution_Status <> 'Distributed'
ORDER BY Vulnerability_Score DESC NULLS LAST, Case_ID"""


def slice_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases of the Food Basket and Cash Transfer slicers in cycles 3 and 4."""
    return worklists.slice_cases(
        cases_from(spark, data_dir),
        aid_types=["Food Basket", "Cash Transfer"],
        cycles=["Cycle 3", "Cycle 4"],
    )


SLICE_CASES_SQL = f"""{_W}
SELECT {_ALL} FROM cases
WHERE Aid_Type IN ('Food Basket', 'Cash Transfer') AND Cycle IN ('Cycle 3', 'Cycle 4')"""


def score_size_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case counts per score, family size and eligibility status."""
    return worklists.score_size_points(
        cases_from(spark, data_dir, ["Vulnerability_Score", "Family_Size", "Eligibility_Status"])
    )


SCORE_SIZE_POINTS_SQL = f"""{_W}
SELECT Vulnerability_Score, Family_Size, Eligibility_Status, CAST(count(*) AS BIGINT) AS Cases
FROM cases GROUP BY ALL"""


def status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every case with 0/1 eligible and distributed flags."""
    return worklists.status_flags(cases_from(spark, data_dir))


STATUS_FLAGS_SQL = f"""{_W}
SELECT {_ALL},
       CAST(coalesce(Eligibility_Status = 'Eligible', false) AS INT) AS Eligible_flag,
       CAST(coalesce(Distribution_Status = 'Distributed', false) AS INT) AS Distributed_flag
FROM cases"""


def delayed_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed households ranked by score for follow-up."""
    return worklists.delayed_ranking(cases_from(spark, data_dir))


DELAYED_RANKING_SQL = f"""{_W}
SELECT Camp, Case_ID, Vulnerability_Score, Family_Size, Aid_Type, Registration_Date,
       CAST(rank() OVER (ORDER BY Vulnerability_Score DESC NULLS LAST) AS INT) AS Rank
FROM cases WHERE Distribution_Status = 'Delayed'
ORDER BY Rank, Family_Size DESC NULLS LAST, Case_ID"""


# ---------------------------------------------------------------- summaries

_STATUS_COUNTS = f"""CAST(count(*) AS BIGINT) AS Total_Eligible,
       {_count_if("Distribution_Status = 'Distributed'")} AS Distributed,
       {_count_if("Distribution_Status = 'Pending Distribution'")} AS Pending,
       {_count_if("Distribution_Status = 'Delayed'")} AS Delayed"""
_SCORE_TENTHS = "CAST(sum(Vulnerability_Score) * 10 AS BIGINT)"


def camp_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per camp by eligibility outcome."""
    return summaries.camp_case_counts(cases_from(spark, data_dir, ["Camp", "Eligibility_Status"]))


CAMP_CASE_COUNTS_SQL = f"""{_W}
SELECT Camp, CAST(count(*) AS BIGINT) AS Total_Cases,
       {_count_if(_ELIG)} AS Eligible_Cases,
       {_count_if("Eligibility_Status = 'Not Eligible'")} AS Not_Eligible,
       {_count_if("Eligibility_Status = 'Pending Review'")} AS Pending_Review
FROM cases GROUP BY Camp ORDER BY Total_Cases DESC, Camp NULLS LAST"""


def camp_distribution_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of eligible households served per camp, lowest coverage first."""
    return summaries.camp_distribution_rate(
        cases_from(spark, data_dir, ["Camp", "Eligibility_Status", "Distribution_Status"])
    )


CAMP_DISTRIBUTION_RATE_SQL = f"""{_W}
SELECT *, {pct_sql("Distributed", "Total_Eligible")} AS Distribution_Rate_Pct
FROM (SELECT Camp, {_STATUS_COUNTS} FROM cases WHERE {_ELIG} GROUP BY Camp)
ORDER BY Distribution_Rate_Pct NULLS LAST, Camp NULLS LAST"""


def camp_vulnerability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and family size per camp, with the score range."""
    return summaries.camp_vulnerability(
        cases_from(spark, data_dir, ["Camp", "Vulnerability_Score", "Family_Size"])
    )


CAMP_VULNERABILITY_SQL = f"""{_W}
SELECT Camp,
       {mean1_sql(_SCORE_TENTHS, "count(Vulnerability_Score)")} AS Avg_Vulnerability_Score,
       {mean1_sql("10 * sum(Family_Size)", "count(Family_Size)")} AS Avg_Family_Size,
       min(Vulnerability_Score) AS Min_Score, max(Vulnerability_Score) AS Max_Score
FROM cases GROUP BY Camp
ORDER BY Avg_Vulnerability_Score DESC NULLS LAST, Camp NULLS LAST"""


def camp_aid_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible cases per camp and aid type."""
    return summaries.camp_aid_types(cases_from(spark, data_dir, ["Camp", "Aid_Type", "Eligibility_Status"]))


CAMP_AID_TYPES_SQL = f"""{_W}
SELECT Camp, Aid_Type, CAST(count(*) AS BIGINT) AS Cases
FROM cases WHERE {_ELIG} GROUP BY Camp, Aid_Type
ORDER BY Camp NULLS LAST, Cases DESC, Aid_Type NULLS LAST"""


def camp_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Individuals registered, eligible and served per camp."""
    return summaries.camp_beneficiaries(
        cases_from(spark, data_dir, ["Camp", "Family_Size", "Eligibility_Status", "Distribution_Status"])
    )


CAMP_BENEFICIARIES_SQL = f"""{_W}
SELECT Camp, CAST(sum(Family_Size) AS BIGINT) AS Total_Individuals,
       CAST(coalesce(sum(Family_Size) FILTER (WHERE {_ELIG}), 0) AS BIGINT) AS Eligible_Individuals,
       CAST(coalesce(sum(Family_Size) FILTER (WHERE Distribution_Status = 'Distributed'), 0) AS BIGINT)
         AS Served_Individuals
FROM cases GROUP BY Camp ORDER BY Total_Individuals DESC NULLS LAST, Camp NULLS LAST"""


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of households and individuals registered, eligible and served."""
    return summaries.overall_summary(
        cases_from(spark, data_dir, ["Family_Size", "Eligibility_Status", "Distribution_Status"])
    )


OVERALL_SUMMARY_SQL = f"""{_W}
SELECT *, {pct_sql("Served_HH", "Eligible_HH")} AS Overall_Distribution_Rate_Pct
FROM (
  SELECT CAST(count(DISTINCT Case_ID) AS BIGINT) AS Total_HH_Registered,
         CASE WHEN count(*) > 0 THEN CAST(coalesce(sum(Family_Size), 0) AS BIGINT) END AS Total_Individuals,
         CASE WHEN count(*) > 0 THEN {_count_if(_ELIG)} END AS Eligible_HH,
         CASE WHEN count(*) > 0 THEN {_count_if("Distribution_Status = 'Distributed'")} END AS Served_HH,
         CASE WHEN count(*) > 0 THEN CAST(coalesce(sum(Family_Size) FILTER
              (WHERE Distribution_Status = 'Distributed'), 0) AS BIGINT) END AS Served_Individuals
  FROM cases)"""


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases, mean score, eligible and distributed counts per vulnerability category."""
    return summaries.category_summary(
        cases_from(
            spark,
            data_dir,
            ["Vulnerability_Category", "Vulnerability_Score", "Eligibility_Status", "Distribution_Status"],
        )
    )


CATEGORY_COUNTS_SELECT = f"""SELECT Vulnerability_Category, CAST(count(*) AS BIGINT) AS Total_Cases,
       {mean1_sql(_SCORE_TENTHS, "count(Vulnerability_Score)")} AS Avg_Score,
       {_count_if(_ELIG)} AS Eligible,
       {_count_if("Distribution_Status = 'Distributed'")} AS Distributed
FROM cases GROUP BY Vulnerability_Category"""

CATEGORY_SUMMARY_SQL = f"""{_W}
SELECT *, {pct_sql("Eligible", "Total_Cases")} AS Eligibility_Rate_Pct
FROM ({CATEGORY_COUNTS_SELECT})
ORDER BY Avg_Score DESC NULLS LAST, Vulnerability_Category NULLS LAST"""


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases, eligible and distributed per vulnerability score band."""
    return summaries.score_bands(
        cases_from(spark, data_dir, ["Vulnerability_Score", "Eligibility_Status", "Distribution_Status"])
    )


SCORE_BAND_SQL = """CASE WHEN Vulnerability_Score >= 75 THEN 'Critical (75-100)'
            WHEN Vulnerability_Score >= 55 THEN 'High (55-74)'
            WHEN Vulnerability_Score >= 35 THEN 'Medium (35-54)'
            ELSE 'Low (0-34)' END"""

SCORE_BANDS_SQL = f"""{_W}
SELECT {SCORE_BAND_SQL} AS Score_Band, CAST(count(*) AS BIGINT) AS Total_Cases,
       {_count_if(_ELIG)} AS Eligible,
       {_count_if("Distribution_Status = 'Distributed'")} AS Distributed
FROM cases GROUP BY 1
ORDER BY CASE Score_Band WHEN 'Critical (75-100)' THEN 0 WHEN 'High (55-74)' THEN 1
                         WHEN 'Medium (35-54)' THEN 2 ELSE 3 END"""


def unserved_by_camp_aid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible households and individuals not yet served, per camp and aid type."""
    return summaries.unserved_by_camp_aid(
        cases_from(
            spark, data_dir, ["Camp", "Aid_Type", "Family_Size", "Eligibility_Status", "Distribution_Status"]
        )
    )


UNSERVED_BY_CAMP_AID_SQL = f"""{_W}
SELECT Camp, Aid_Type, CAST(count(*) AS BIGINT) AS Unserved_Eligible_Cases,
       CAST(sum(Family_Size) AS BIGINT) AS Unserved_Individuals
FROM cases WHERE {_ELIG} AND Distribution_Status <> 'Distributed'
GROUP BY Camp, Aid_Type
ORDER BY Unserved_Eligible_Cases DESC, Camp NULLS LAST, Aid_Type NULLS LAST"""


def cycle_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution progress of eligible households per cycle."""
    return summaries.cycle_progress(
        cases_from(spark, data_dir, ["Cycle", "Eligibility_Status", "Distribution_Status"])
    )


CYCLE_PROGRESS_SQL = f"""{_W}
SELECT *, {pct_sql("Distributed", "Total")} AS Rate_Pct FROM (
  SELECT Cycle, CAST(count(*) AS BIGINT) AS Total,
         {_count_if("Distribution_Status = 'Distributed'")} AS Distributed
  FROM cases WHERE {_ELIG} GROUP BY Cycle)
ORDER BY Cycle NULLS LAST"""


def cycle_over_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per camp and cycle, the distribution rate and its change from the previous cycle."""
    return summaries.cycle_over_cycle(
        cases_from(spark, data_dir, ["Camp", "Cycle", "Eligibility_Status", "Distribution_Status"])
    )


CYCLE_OVER_CYCLE_SQL = f"""{_W},
rates AS (
  SELECT *, {pct_sql("Distributed", "Total_Eligible")} AS Rate_Pct FROM (
    SELECT Camp, Cycle, CAST(count(*) AS BIGINT) AS Total_Eligible,
           {_count_if("Distribution_Status = 'Distributed'")} AS Distributed
    FROM cases WHERE {_ELIG} GROUP BY Camp, Cycle)
),
lagged AS (
  SELECT *, lag(Rate_Pct) OVER (PARTITION BY Camp, Cycle IS NULL ORDER BY Cycle NULLS LAST) AS Previous_Rate_Pct
  FROM rates
)
SELECT *, round(Rate_Pct - Previous_Rate_Pct, 1) AS Rate_Change
FROM lagged ORDER BY Camp NULLS LAST, Cycle NULLS LAST"""


# ---------------------------------------------------------------- approximate summaries

def approx_households_by_camp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct households per stored camp name over the raw register."""
    register = read_case_register(spark, data_dir).select("Camp", "Case_ID")
    return sketches.approx_households_by_camp(register)


def approx_score_quantiles_by_camp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile score per camp over current cases."""
    return sketches.approx_score_quantiles_by_camp(
        cases_from(spark, data_dir, ["Camp", "Vulnerability_Score"])
    )


# ---------------------------------------------------------------- camp sites

def camp_site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every camp site's planned capacity against households registered, eligible and served."""
    cases = cases_from(spark, data_dir, ["Camp", "Eligibility_Status", "Distribution_Status"])
    return summaries.camp_site_coverage(cases, read_camp_sites(spark, data_dir))


CAMP_SITE_COVERAGE_SQL = f"""{_W},
counts AS (
  SELECT {name_key_sql("Camp")} AS name_key, count(*) AS Registered_HH,
         count(*) FILTER (WHERE {_ELIG}) AS Eligible_HH,
         count(*) FILTER (WHERE {_ELIG} AND Distribution_Status = 'Distributed') AS Served_HH
  FROM cases GROUP BY 1
),
joined AS (
  SELECT s.Site_ID, s.Camp, s.Zone, s.Planned_Households,
         CAST(coalesce(c.Registered_HH, 0) AS BIGINT) AS Registered_HH,
         CAST(coalesce(c.Eligible_HH, 0) AS BIGINT) AS Eligible_HH,
         CAST(coalesce(c.Served_HH, 0) AS BIGINT) AS Served_HH
  FROM camp_sites s LEFT JOIN counts c ON {name_key_sql("s.Camp")} = c.name_key
)
SELECT *, {pct_sql("Registered_HH", "Planned_Households")} AS Capacity_Used_Pct,
       {pct_sql("Served_HH", "Eligible_HH")} AS Distribution_Rate_Pct
FROM joined ORDER BY Site_ID NULLS LAST, Camp NULLS LAST"""


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households registered, eligible and served per operational zone, against planned capacity."""
    cases = cases_from(spark, data_dir, ["Camp", "Eligibility_Status", "Distribution_Status"])
    return summaries.zone_summary(cases, read_camp_sites(spark, data_dir))


ZONE_SUMMARY_SQL = f"""WITH per_site AS ({CAMP_SITE_COVERAGE_SQL})
SELECT *, {pct_sql("Registered_HH", "Planned_Households")} AS Capacity_Used_Pct,
       {pct_sql("Served_HH", "Eligible_HH")} AS Distribution_Rate_Pct
FROM (SELECT Zone, CAST(count(*) AS BIGINT) AS Sites,
             CAST(sum(Planned_Households) AS BIGINT) AS Planned_Households,
             CAST(sum(Registered_HH) AS BIGINT) AS Registered_HH,
             CAST(sum(Eligible_HH) AS BIGINT) AS Eligible_HH,
             CAST(sum(Served_HH) AS BIGINT) AS Served_HH
      FROM per_site GROUP BY Zone)
ORDER BY Zone NULLS LAST"""


def registration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households newly registered per camp and month, with each camp's running total."""
    return summaries.registration_trend(
        cases_from(spark, data_dir, ["Camp", "Registration_Date", "Eligibility_Status"])
    )


REGISTRATION_TREND_SQL = f"""{_W},
grouped AS (
  SELECT Camp, CAST(date_trunc('month', Registration_Date) AS DATE) AS Month,
         CAST(count(*) AS BIGINT) AS Registered_HH, {_count_if(_ELIG)} AS Eligible_HH
  FROM cases GROUP BY 1, 2
)
SELECT *, CASE WHEN Month IS NOT NULL THEN CAST(sum(Registered_HH) OVER (
         PARTITION BY Camp, Month IS NULL ORDER BY Month
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END AS Cumulative_HH
FROM grouped ORDER BY Camp NULLS LAST, Month NULLS LAST"""
