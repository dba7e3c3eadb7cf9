"""Reduce the case register to one current row per household.

The register holds every entered version of a case; exact repeats (a batch entered twice)
share Case_ID and Entered_At and are identical. The current version of a case is the one with
the greatest Entered_At.

This is the one large shuffle in most reports, so it is written as a single aggregate keyed by
Case_ID: ``max_by`` is computed partially on the map side, which also absorbs a hot key (one
row per key per map partition crosses the network), and only the columns a report needs are
carried through it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.schema import CASE_COLUMNS


def current_cases(
    register: DataFrame,
    columns: Sequence[str] | None = None,
    keep_entered_at: bool = True,
    count_versions: bool = False,
) -> DataFrame:
    """One row per exact Case_ID: the columns of its latest version.

    ``columns`` restricts the carried columns (default: the ten case columns) so that the scan
    reads only what the caller uses. ``count_versions`` adds ``Versions``, the number of
    distinct Entered_At values seen for the case (exact repeats count once).
    """
    cols = [c for c in (columns or CASE_COLUMNS) if c not in ("Case_ID", "Entered_At")]
    payload = cols + (["Entered_At"] if keep_entered_at else [])
    aggs = []
    if payload:
        aggs.append(F.max_by(F.struct(*payload), "Entered_At").alias("_v"))
    else:
        aggs.append(F.max("Entered_At").alias("_latest"))
    if count_versions:
        aggs.append(F.count_distinct("Entered_At").alias("Versions"))
    out = register.groupBy("Case_ID").agg(*aggs)
    select = ["Case_ID"] + [F.col("_v." + c).alias(c) for c in payload]
    if count_versions:
        select.append("Versions")
    return out.select(*select)


def case_history(register: DataFrame) -> DataFrame:
    """Per household: how many dated versions it has, when the first and latest were entered,
    its eligibility and delivery status in each, and how often each status changed from one
    version to the next.

    Exact repeats (same Case_ID and Entered_At) count once and are removed first, by a partial
    aggregate, so a heavily repeated case is combined on the map side. The window then runs over
    each household's distinct versions in Entered_At order, and the grouping reuses its
    partitioning. A change is a version whose status differs (NULL counting as a value) from
    the previous version's. Rows without Entered_At are not dated versions and are left out.
    """
    versions = (
        register.where(F.col("Entered_At").isNotNull())
        .select("Case_ID", "Entered_At", "Eligibility_Status", "Distribution_Status")
        .dropDuplicates(["Case_ID", "Entered_At"])
    )
    w = Window.partitionBy("Case_ID").orderBy("Entered_At")
    has_previous = F.lag("Entered_At").over(w).isNotNull()

    def changed(column: str) -> F.Column:
        differs = ~F.col(column).eqNullSafe(F.lag(column).over(w))
        return F.when(has_previous & differs, 1).otherwise(0)

    steps = versions.select(
        "*",
        changed("Eligibility_Status").alias("_eligibility_change"),
        changed("Distribution_Status").alias("_distribution_change"),
    )
    return steps.groupBy("Case_ID").agg(
        F.count(F.lit(1)).alias("Versions"),
        F.min("Entered_At").alias("First_Entered_At"),
        F.max("Entered_At").alias("Last_Entered_At"),
        F.min_by("Eligibility_Status", "Entered_At").alias("First_Eligibility"),
        F.max_by("Eligibility_Status", "Entered_At").alias("Last_Eligibility"),
        F.min_by("Distribution_Status", "Entered_At").alias("First_Distribution"),
        F.max_by("Distribution_Status", "Entered_At").alias("Last_Distribution"),
        F.sum("_eligibility_change").cast("int").alias("Eligibility_Changes"),
        F.sum("_distribution_change").cast("int").alias("Distribution_Changes"),
    )
