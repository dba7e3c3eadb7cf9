"""Targeting rules: classify and audit an existing case table.

Each audit adds the classification and an ``*_OK`` flag; text compares exactly as stored and a
NULL comparison is false.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _cols():
    return (
        F.col("Vulnerability_Score"),
        F.col("Family_Size"),
        F.col("Eligibility_Status"),
        F.col("Distribution_Status"),
    )


def _true(cond: F.Column) -> F.Column:
    return F.coalesce(cond, F.lit(False))


def _in(col: F.Column, *values: str) -> F.Column:
    return _true(col.isin(*values))


def eligibility_tiers(
    cases: DataFrame,
    automatic: Sequence[float] = (60, 6),
    review: Sequence[float] = (40, 4),
) -> DataFrame:
    """Targeting tier per case and whether its eligibility status is one the tier allows.

    Automatic (score or size at the first thresholds) must be Eligible; Review may be Eligible
    or Pending Review; Discretionary allows any of the three statuses.
    """
    SCORE, SIZE, ELIG, _ = _cols()
    auto = _true(SCORE >= automatic[0]) | _true(SIZE >= automatic[1])
    rev = _true(SCORE >= review[0]) | _true(SIZE >= review[1])
    tier = F.when(auto, "Automatic").when(rev, "Review").otherwise("Discretionary")
    ok = (
        F.when(tier == "Automatic", _in(ELIG, "Eligible"))
        .when(tier == "Review", _in(ELIG, "Eligible", "Pending Review"))
        .otherwise(_in(ELIG, "Eligible", "Pending Review", "Not Eligible"))
    )
    return cases.select(
        "Case_ID",
        "Vulnerability_Score",
        "Family_Size",
        "Eligibility_Status",
        tier.alias("Eligibility_Tier"),
        ok.alias("Eligibility_OK"),
    )


def category_audit(cases: DataFrame, cuts: Sequence[float] = (55, 75)) -> DataFrame:
    """Whether each case's vulnerability category fits its score band."""
    mid, top = cuts
    SCORE = _cols()[0]
    cat = F.col("Vulnerability_Category")
    ok = (
        (_true(SCORE >= top) & _in(cat, "Child-headed HH", "PWD Member"))
        | (_true((SCORE >= mid) & (SCORE < top)) & _in(cat, "Female-headed HH", "Elderly Head"))
        | (_true(SCORE < mid) & _in(cat, "Standard"))
    )
    return cases.select("Case_ID", "Vulnerability_Score", "Vulnerability_Category", ok.alias("Category_OK"))


def status_audit(cases: DataFrame) -> DataFrame:
    """Whether each case's delivery status is consistent with its eligibility status."""
    _, _, ELIG, STATUS = _cols()
    ok = (
        (_in(ELIG, "Eligible") & _in(STATUS, "Distributed", "Pending Distribution", "Delayed"))
        | (_in(ELIG, "Pending Review") & _in(STATUS, "On Hold"))
        | (
            ELIG.isNotNull()
            & ~_in(ELIG, "Eligible", "Pending Review")
            & _in(STATUS, "Not Applicable")
        )
    )
    return cases.select("Case_ID", "Eligibility_Status", "Distribution_Status", ok.alias("Status_OK"))
