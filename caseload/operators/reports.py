"""Tables behind the dashboards, the workbook sheets and the interactive report.

Drawing them is left to the presentation tool; these operators compute the figures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.predicates import (
    eligible_unserved,
    is_distributed,
    is_eligible,
    score_band,
)
from caseload.functions.rounding import decimal_tenths, mean_half_up, pct, whole_percent_js
from caseload.operators.summaries import avg_score_1dp, category_counts, eligible_status_counts
from caseload.schema import AID_TYPES

SIZE = "Family_Size"


def _count():
    return F.count(F.lit(1))


def headline_kpis(cases: DataFrame) -> DataFrame:
    """Households registered, eligible and reached, with shares and the coverage gap."""
    reached = is_eligible() & is_distributed()
    return (
        cases.agg(
            _count().alias("Households"),
            F.count_if(is_eligible()).alias("Eligible"),
            F.count_if(reached).alias("Reached"),
        )
        .select(
            "Households",
            "Eligible",
            pct(F.col("Eligible"), F.col("Households")).alias("Eligible_Pct"),
            "Reached",
            pct(F.col("Reached"), F.col("Eligible")).alias("Reached_Pct"),
            (F.col("Eligible") - F.col("Reached")).alias("Gap"),
        )
    )


def camp_reach(cases: DataFrame) -> DataFrame:
    """Households registered, eligible and reached per camp."""
    return cases.groupBy("Camp").agg(
        _count().alias("Total"),
        F.count_if(is_eligible()).alias("Eligible"),
        F.count_if(is_eligible() & is_distributed()).alias("Reached"),
    )


def camp_rate_status(cases: DataFrame, cuts: Sequence[int] = (65, 75)) -> DataFrame:
    """Whole-percent distribution rate of eligible households per camp, as red, amber or green.

    The status is taken from the rounded rate: Red below ``cuts[0]``, Amber below ``cuts[1]``.
    """
    red, amber = cuts
    counts = eligible_status_counts(cases, "Camp")
    rate = whole_percent_js(F.col("Distributed"), F.col("Total_Eligible"))
    return (
        counts.select(
            "Camp",
            F.col("Total_Eligible").alias("Eligible"),
            "Distributed",
            rate.alias("Rate_Pct"),
        )
        .withColumn(
            "Status",
            F.when(F.col("Rate_Pct") < red, "Red").when(F.col("Rate_Pct") < amber, "Amber").otherwise("Green"),
        )
        .orderBy("Rate_Pct", F.col("Camp").asc_nulls_last())
    )


def camp_gap_severity(cases: DataFrame, cuts: Sequence[int] = (18, 25)) -> DataFrame:
    """Share of eligible households still pending or delayed per camp, with a severity level.

    The severity is taken from the rounded gap: High above ``cuts[1]``, Medium above ``cuts[0]``.
    """
    low, high = cuts
    waiting = F.col("Pending") + F.col("Delayed")
    return (
        eligible_status_counts(cases, "Camp")
        .withColumn("Gap_Pct", whole_percent_js(waiting, F.col("Total_Eligible")))
        .withColumn(
            "Severity",
            F.when(F.col("Gap_Pct") > high, "High").when(F.col("Gap_Pct") > low, "Medium").otherwise("Low"),
        )
        .orderBy(waiting.desc(), F.col("Camp").asc_nulls_last())
    )


def category_shares(cases: DataFrame) -> DataFrame:
    """Cases per vulnerability category and each category's share of all cases.

    The total is a window over the grouped rows (one per category), not over the cases.
    """
    grouped = cases.groupBy("Vulnerability_Category").agg(_count().alias("Cases"))
    total = F.sum("Cases").over(Window.partitionBy())
    return grouped.withColumn("Share_Pct", pct(F.col("Cases"), total))


def category_mean_scores(cases: DataFrame) -> DataFrame:
    """Mean score per category as a whole number (rounded once, half-up), highest first."""
    score = "Vulnerability_Score"
    return (
        cases.groupBy("Vulnerability_Category")
        .agg(
            mean_half_up(F.sum(decimal_tenths(F.col(score))), F.count(score), scale=1, decimals=0)
            .cast("int")
            .alias("Mean_Score")
        )
        .orderBy(F.col("Mean_Score").desc_nulls_last(), F.col("Vulnerability_Category").asc_nulls_last())
    )


def aid_type_totals(cases: DataFrame) -> DataFrame:
    """Eligible households per aid type, largest first."""
    return (
        cases.where(is_eligible())
        .groupBy("Aid_Type")
        .agg(_count().alias("Cases"))
        .orderBy(F.col("Cases").desc(), F.col("Aid_Type").asc_nulls_last())
    )


def camp_summary(cases: DataFrame) -> DataFrame:
    """Workbook camp sheet: cases, eligibility rate, distribution rate and mean score per camp."""
    return (
        cases.groupBy("Camp")
        .agg(
            _count().alias("Total_Cases"),
            F.count_if(is_eligible()).alias("_eligible"),
            F.count_if(is_eligible() & is_distributed()).alias("_reached"),
            avg_score_1dp().alias("Avg_Vulnerability_Score"),
        )
        .select(
            "Camp",
            "Total_Cases",
            pct(F.col("_eligible"), F.col("Total_Cases")).alias("Eligibility_Rate_Pct"),
            pct(F.col("_reached"), F.col("_eligible")).alias("Distribution_Rate_Pct"),
            "Avg_Vulnerability_Score",
        )
        .orderBy(F.col("Camp").asc_nulls_last())
    )


def category_priority_tiers(cases: DataFrame) -> DataFrame:
    """Workbook vulnerability sheet: category summary with a tier from the rounded mean score."""
    return category_counts(cases).withColumn("Priority_Tier", score_band(F.col("Avg_Score")))


def _column_name(value: str) -> str:
    return value.replace(" ", "_")


def unserved_matrix(cases: DataFrame, aid_types: Sequence[str] = tuple(AID_TYPES)) -> DataFrame:
    """Unserved eligible households with camps as rows and aid types as columns.

    One conditional count per aid type in a single aggregate, so empty cells are 0 and camps
    whose unserved cases have other aid types still appear (with zeros).
    """
    return cases.where(eligible_unserved()).groupBy("Camp").agg(
        *[
            F.count_if(F.coalesce(F.col("Aid_Type") == t, F.lit(False))).alias(_column_name(t))
            for t in aid_types
        ]
    )


def beneficiary_rollup(cases: DataFrame) -> DataFrame:
    """Households and individuals per camp plus a grand-total row (Camp NULL, Is_Total true)."""
    return (
        cases.rollup("Camp")
        .agg(
            _count().alias("Households"),
            F.sum(F.col(SIZE).cast("long")).alias("Individuals"),
            F.grouping("Camp").alias("_g"),
        )
        .select("Camp", (F.col("_g") == 1).alias("Is_Total"), "Households", "Individuals")
        .orderBy("Is_Total", F.col("Households").desc(), F.col("Camp").asc_nulls_last())
    )


__all__ = [
    "aid_type_totals",
    "beneficiary_rollup",
    "camp_gap_severity",
    "camp_rate_status",
    "camp_reach",
    "camp_summary",
    "category_mean_scores",
    "category_priority_tiers",
    "category_shares",
    "headline_kpis",
    "unserved_matrix",
]
