"""Case worklists: filters, projections and rankings over the current case table.

Each list carries a full sort order ending in Case_ID, so ties never make the output depend on
partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.predicates import (
    awaiting_delivery,
    eligibility_is,
    is_distributed,
    is_eligible,
    status_is,
)
from caseload.schema import CASE_COLUMNS

SCORE = "Vulnerability_Score"
SIZE = "Family_Size"


def _desc(c: str):
    return F.col(c).desc_nulls_last()


def eligible_cases(cases: DataFrame) -> DataFrame:
    """Every eligible household, most vulnerable first."""
    return cases.where(is_eligible()).select(*CASE_COLUMNS).orderBy(_desc(SCORE), "Case_ID")


def high_priority_cases(cases: DataFrame, min_score: float = 70, min_size: int = 7) -> DataFrame:
    """Eligible households with a high score or a large family, for priority follow-up."""
    cond = F.coalesce(F.col(SCORE) >= min_score, F.lit(False)) | F.coalesce(
        F.col(SIZE) >= min_size, F.lit(False)
    )
    return (
        cases.where(is_eligible() & cond)
        .select(
            "Case_ID", "Camp", SIZE, "Vulnerability_Category", SCORE, "Aid_Type",
            "Distribution_Status",
        )
        .orderBy(_desc(SCORE), _desc(SIZE), "Case_ID")
    )


def pending_review_cases(cases: DataFrame) -> DataFrame:
    """Households whose eligibility awaits review, most vulnerable first."""
    return (
        cases.where(eligibility_is("Pending Review"))
        .select("Case_ID", "Camp", SCORE, SIZE, "Vulnerability_Category", "Registration_Date")
        .orderBy(_desc(SCORE), "Case_ID")
    )


def coverage_gap_cases(cases: DataFrame) -> DataFrame:
    """Eligible households whose assistance is pending or delayed, by camp."""
    return (
        cases.where(awaiting_delivery())
        .select("Case_ID", "Camp", "Aid_Type", SCORE, "Distribution_Status")
        .orderBy(F.col("Camp").asc_nulls_last(), _desc(SCORE), "Case_ID")
    )


def delayed_cases(cases: DataFrame) -> DataFrame:
    """Households whose delivery is delayed, whatever their eligibility."""
    return (
        cases.where(status_is("Delayed"))
        .select("Camp", "Case_ID", SCORE, SIZE, "Aid_Type", "Registration_Date")
        .orderBy(_desc(SCORE), _desc(SIZE), "Case_ID")
    )


def high_priority_unserved(cases: DataFrame, min_score: float = 70) -> DataFrame:
    """Households scoring at least ``min_score`` that have not been served (any eligibility)."""
    cond = (F.col(SCORE) >= min_score) & (F.col("Distribution_Status") != "Distributed")
    return (
        cases.where(F.coalesce(cond, F.lit(False)))
        .select(*CASE_COLUMNS)
        .orderBy(_desc(SCORE), "Case_ID")
    )


def slice_cases(
    cases: DataFrame,
    aid_types: Iterable[str] | None = None,
    cycles: Iterable[str] | None = None,
    **others: Iterable[str] | None,
) -> DataFrame:
    """Restrict a case table by aid type, cycle or any other column, as report slicers do.

    ``None`` keeps every value of that column; NULL is in no list.
    """
    filters = {"Aid_Type": aid_types, "Cycle": cycles, **others}
    out = cases
    for column, values in filters.items():
        if values is not None:
            out = out.where(F.coalesce(F.col(column).isin(list(values)), F.lit(False)))
    return out


def score_size_points(cases: DataFrame) -> DataFrame:
    """Case counts per (score, family size, eligibility status), for a scatter view."""
    return cases.groupBy(SCORE, SIZE, "Eligibility_Status").agg(F.count(F.lit(1)).alias("Cases"))


def status_flags(cases: DataFrame) -> DataFrame:
    """Adds 0/1 Eligible_flag and Distributed_flag; NULL or variant spellings give 0."""
    return cases.withColumns(
        {
            "Eligible_flag": is_eligible().cast("int"),
            "Distributed_flag": is_distributed().cast("int"),
        }
    )


def delayed_ranking(cases: DataFrame) -> DataFrame:
    """Delayed households ranked by score; ties share a rank and the next rank skips.

    The rank is computed without a window over the cases: the delayed cases are counted per
    distinct score (at most one row per decimal(5,1) value, so the table is bounded by the type),
    a running total over that small table gives the number of strictly higher scores, and the
    result is broadcast back to the cases. NULL scores rank after every scored case.
    """
    delayed = delayed_cases(cases)
    per_score = delayed.groupBy(SCORE).agg(F.count(F.lit(1)).alias("_n"))
    higher = F.coalesce(
        F.sum("_n").over(
            Window.orderBy(F.col(SCORE).desc_nulls_last()).rowsBetween(
                Window.unboundedPreceding, -1
            )
        ),
        F.lit(0),
    )
    ranks = per_score.select(F.col(SCORE).alias("_score"), (higher + 1).cast("int").alias("Rank"))
    return (
        delayed.join(F.broadcast(ranks), F.col(SCORE).eqNullSafe(F.col("_score")), "inner")
        .select("Camp", "Case_ID", SCORE, SIZE, "Aid_Type", "Registration_Date", "Rank")
        .orderBy("Rank", _desc(SIZE), "Case_ID")
    )
