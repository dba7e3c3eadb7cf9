"""Approximate aggregates with bounded memory per group.

Both use mergeable sketches (HyperLogLog++ and the Greenwald-Khanna summary behind
``percentile_approx``), so a camp holding a large share of the rows costs the same sketch size
as any other and partial sketches are merged after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_households_by_camp(register: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct Case_IDs per stored camp name over every register row."""
    return register.groupBy("Camp").agg(
        F.approx_count_distinct("Case_ID", rsd=rsd).cast("long").alias("Households_Approx")
    )


def approx_score_quantiles_by_camp(cases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile score per camp (rank error at most n/accuracy)."""
    q = F.percentile_approx(
        F.col("Vulnerability_Score").cast("double"), [0.5, 0.9], accuracy
    )
    return (
        cases.where(F.col("Vulnerability_Score").isNotNull())
        .groupBy("Camp")
        .agg(q.alias("_q"))
        .select("Camp", F.col("_q")[0].alias("Median_Score"), F.col("_q")[1].alias("P90_Score"))
    )
