"""Monitoring summaries: counts, rates and means per camp, category, band and cycle.

All of them are single aggregates with partial (map-side) aggregation, so uneven camp sizes are
absorbed before the shuffle. Rates and means are rounded from exact integer sums (see
``caseload.functions.rounding``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.predicates import (
    band_rank,
    eligibility_is,
    eligible_unserved,
    is_distributed,
    is_eligible,
    score_band,
    status_is,
)
from caseload.functions.rounding import decimal_tenths, mean_half_up, pct
from caseload.functions.text import match_key
from caseload.operators.lookup import broadcast_if_small

SCORE = "Vulnerability_Score"
SIZE = "Family_Size"


def _count() -> F.Column:
    return F.count(F.lit(1))


def _count_if(cond) -> F.Column:
    return F.count_if(cond)


def avg_score_1dp(score: str = SCORE) -> F.Column:
    """Exact mean of non-NULL decimal(·,1) scores, half-up to one decimal."""
    return mean_half_up(F.sum(decimal_tenths(F.col(score))), F.count(score), scale=1, decimals=1)


def camp_case_counts(cases: DataFrame) -> DataFrame:
    """Cases per camp by eligibility outcome."""
    return (
        cases.groupBy("Camp")
        .agg(
            _count().alias("Total_Cases"),
            _count_if(eligibility_is("Eligible")).alias("Eligible_Cases"),
            _count_if(eligibility_is("Not Eligible")).alias("Not_Eligible"),
            _count_if(eligibility_is("Pending Review")).alias("Pending_Review"),
        )
        .orderBy(F.col("Total_Cases").desc(), F.col("Camp").asc_nulls_last())
    )


def eligible_status_counts(cases: DataFrame, *keys: str) -> DataFrame:
    """Eligible cases per key with Distributed, Pending and Delayed counts."""
    return (
        cases.where(is_eligible())
        .groupBy(*keys)
        .agg(
            _count().alias("Total_Eligible"),
            _count_if(status_is("Distributed")).alias("Distributed"),
            _count_if(status_is("Pending Distribution")).alias("Pending"),
            _count_if(status_is("Delayed")).alias("Delayed"),
        )
    )


def camp_distribution_rate(cases: DataFrame) -> DataFrame:
    """Share of eligible households already served per camp, lowest coverage first."""
    return (
        eligible_status_counts(cases, "Camp")
        .withColumn("Distribution_Rate_Pct", pct(F.col("Distributed"), F.col("Total_Eligible")))
        .orderBy(F.col("Distribution_Rate_Pct").asc_nulls_last(), F.col("Camp").asc_nulls_last())
    )


def camp_vulnerability(cases: DataFrame) -> DataFrame:
    """Mean score and family size per camp, with the score range."""
    return (
        cases.groupBy("Camp")
        .agg(
            avg_score_1dp().alias("Avg_Vulnerability_Score"),
            mean_half_up(F.sum(F.col(SIZE).cast("long")), F.count(SIZE), scale=0, decimals=1).alias(
                "Avg_Family_Size"
            ),
            F.min(SCORE).alias("Min_Score"),
            F.max(SCORE).alias("Max_Score"),
        )
        .orderBy(F.col("Avg_Vulnerability_Score").desc_nulls_last(), F.col("Camp").asc_nulls_last())
    )


def camp_aid_types(cases: DataFrame) -> DataFrame:
    """Eligible cases per camp and aid type."""
    return (
        cases.where(is_eligible())
        .groupBy("Camp", "Aid_Type")
        .agg(_count().alias("Cases"))
        .orderBy(
            F.col("Camp").asc_nulls_last(), F.col("Cases").desc(), F.col("Aid_Type").asc_nulls_last()
        )
    )


def camp_beneficiaries(cases: DataFrame) -> DataFrame:
    """Individuals registered, eligible and served per camp (served ignores eligibility)."""
    size = F.col(SIZE).cast("long")
    return (
        cases.groupBy("Camp")
        .agg(
            F.sum(size).alias("Total_Individuals"),
            F.coalesce(F.sum(F.when(is_eligible(), size)), F.lit(0).cast("long")).alias(
                "Eligible_Individuals"
            ),
            F.coalesce(F.sum(F.when(is_distributed(), size)), F.lit(0).cast("long")).alias(
                "Served_Individuals"
            ),
        )
        .orderBy(F.col("Total_Individuals").desc_nulls_last(), F.col("Camp").asc_nulls_last())
    )


def overall_summary(cases: DataFrame) -> DataFrame:
    """One row of households and individuals registered, eligible and served.

    With no cases the row is 0 followed by NULLs; otherwise sums over no matching rows are 0.
    Served ignores eligibility, so the rate may pass 100 on inconsistent data.
    """
    size = F.col(SIZE).cast("long")
    n = _count()
    has_rows = n > 0

    def when_rows(x):
        return F.when(has_rows, F.coalesce(x, F.lit(0).cast("long")))

    agg = cases.agg(
        F.count_distinct("Case_ID").alias("Total_HH_Registered"),
        when_rows(F.sum(size)).alias("Total_Individuals"),
        when_rows(F.sum(is_eligible().cast("long"))).alias("Eligible_HH"),
        when_rows(F.sum(is_distributed().cast("long"))).alias("Served_HH"),
        when_rows(F.sum(F.when(is_distributed(), size))).alias("Served_Individuals"),
    )
    return agg.withColumn(
        "Overall_Distribution_Rate_Pct", pct(F.col("Served_HH"), F.col("Eligible_HH"))
    )


def category_counts(cases: DataFrame) -> DataFrame:
    """Per category: cases, mean score, eligible and distributed counts, eligibility rate."""
    return (
        cases.groupBy("Vulnerability_Category")
        .agg(
            _count().alias("Total_Cases"),
            avg_score_1dp().alias("Avg_Score"),
            _count_if(is_eligible()).alias("Eligible"),
            _count_if(is_distributed()).alias("Distributed"),
        )
        .withColumn("Eligibility_Rate_Pct", pct(F.col("Eligible"), F.col("Total_Cases")))
    )


def category_summary(cases: DataFrame) -> DataFrame:
    """Category summary, highest mean score first."""
    return category_counts(cases).orderBy(
        F.col("Avg_Score").desc_nulls_last(), F.col("Vulnerability_Category").asc_nulls_last()
    )


def score_bands(cases: DataFrame) -> DataFrame:
    """Cases, eligible and distributed per score band, Critical down to Low."""
    return (
        cases.withColumn("Score_Band", score_band(F.col(SCORE)))
        .groupBy("Score_Band")
        .agg(
            _count().alias("Total_Cases"),
            _count_if(is_eligible()).alias("Eligible"),
            _count_if(is_distributed()).alias("Distributed"),
        )
        .orderBy(band_rank(F.col("Score_Band")))
    )


def unserved_by_camp_aid(cases: DataFrame) -> DataFrame:
    """Eligible households and individuals not yet served per camp and aid type."""
    return (
        cases.where(eligible_unserved())
        .groupBy("Camp", "Aid_Type")
        .agg(
            _count().alias("Unserved_Eligible_Cases"),
            F.sum(F.col(SIZE).cast("long")).alias("Unserved_Individuals"),
        )
        .orderBy(
            F.col("Unserved_Eligible_Cases").desc(),
            F.col("Camp").asc_nulls_last(),
            F.col("Aid_Type").asc_nulls_last(),
        )
    )


def cycle_progress(cases: DataFrame) -> DataFrame:
    """Distribution progress of eligible households per cycle (not cumulative)."""
    return (
        cases.where(is_eligible())
        .groupBy("Cycle")
        .agg(_count().alias("Total"), _count_if(status_is("Distributed")).alias("Distributed"))
        .withColumn("Rate_Pct", pct(F.col("Distributed"), F.col("Total")))
        .orderBy(F.col("Cycle").asc_nulls_last())
    )


def cycle_over_cycle(cases: DataFrame) -> DataFrame:
    """Per camp and cycle, the distribution rate of eligible households and its change from
    the camp's previous cycle, by camp then cycle.

    The window runs over the grouped (camp, cycle) rows, never over cases. Cycles order as
    text; a NULL cycle has no previous cycle and no change.
    """
    grouped = (
        cases.where(is_eligible())
        .groupBy("Camp", "Cycle")
        .agg(_count().alias("Total_Eligible"), _count_if(is_distributed()).alias("Distributed"))
        .withColumn("Rate_Pct", pct(F.col("Distributed"), F.col("Total_Eligible")))
    )
    w = Window.partitionBy(F.col("Camp"), F.col("Cycle").isNull()).orderBy(F.col("Cycle").asc_nulls_last())
    previous = F.lag("Rate_Pct").over(w)
    return (
        grouped.withColumn("Previous_Rate_Pct", previous)
        .withColumn("Rate_Change", F.round(F.col("Rate_Pct") - F.col("Previous_Rate_Pct"), 1))
        .orderBy(F.col("Camp").asc_nulls_last(), F.col("Cycle").asc_nulls_last())
    )


def camp_site_coverage(cases: DataFrame, sites: DataFrame) -> DataFrame:
    """Every camp site with its planned capacity and the households registered, eligible and
    served there, by Site_ID.

    Camp names are matched without regard to case or spacing, so a site also counts the
    variant spellings of its name; a site without cases shows zeros. Cases are counted per
    name key first, so one row per distinct spelling reaches the join, and that side is
    broadcast only when its row count is small. Capacity_Used_Pct compares registered
    households with the plan; Distribution_Rate_Pct is served over eligible households.
    """
    counts = cases.groupBy(match_key(F.col("Camp")).alias("_key")).agg(
        _count().alias("Registered_HH"),
        _count_if(is_eligible()).alias("Eligible_HH"),
        _count_if(is_eligible() & is_distributed()).alias("Served_HH"),
    )
    site_keys = sites.select(
        "Site_ID", "Camp", "Zone", "Planned_Households", match_key(F.col("Camp")).alias("_key")
    )
    joined = site_keys.join(broadcast_if_small(counts), "_key", "left")
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("Registered_HH", "Eligible_HH", "Served_HH")]
    return (
        joined.select("Site_ID", "Camp", "Zone", "Planned_Households", *filled)
        .withColumn("Capacity_Used_Pct", pct(F.col("Registered_HH"), F.col("Planned_Households")))
        .withColumn("Distribution_Rate_Pct", pct(F.col("Served_HH"), F.col("Eligible_HH")))
        .orderBy(F.col("Site_ID").asc_nulls_last(), F.col("Camp").asc_nulls_last())
    )


def zone_summary(cases: DataFrame, sites: DataFrame) -> DataFrame:
    """Per operational zone of the camp sites: sites, planned households, and households
    registered, eligible and served there, with capacity used and distribution rate, by zone.

    Built on ``camp_site_coverage``, so it groups one row per site, never cases.
    """
    per_site = camp_site_coverage(cases, sites)
    return (
        per_site.groupBy("Zone")
        .agg(
            F.count(F.lit(1)).alias("Sites"),
            F.sum(F.col("Planned_Households").cast("long")).alias("Planned_Households"),
            F.sum("Registered_HH").alias("Registered_HH"),
            F.sum("Eligible_HH").alias("Eligible_HH"),
            F.sum("Served_HH").alias("Served_HH"),
        )
        .withColumn("Capacity_Used_Pct", pct(F.col("Registered_HH"), F.col("Planned_Households")))
        .withColumn("Distribution_Rate_Pct", pct(F.col("Served_HH"), F.col("Eligible_HH")))
        .orderBy(F.col("Zone").asc_nulls_last())
    )


def registration_trend(cases: DataFrame) -> DataFrame:
    """Per camp and registration month: households registered and those of them eligible, with
    the camp's running total of registered households, by camp then month.

    The running total is a window over the grouped (camp, month) rows, never over cases. Cases
    without a registration date form their own NULL month, which has no running total.
    """
    month = F.trunc(F.col("Registration_Date"), "month").alias("Month")
    grouped = cases.groupBy("Camp", month).agg(
        _count().alias("Registered_HH"), _count_if(is_eligible()).alias("Eligible_HH")
    )
    w = (
        Window.partitionBy(F.col("Camp"), F.col("Month").isNull())
        .orderBy(F.col("Month"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = F.when(F.col("Month").isNotNull(), F.sum("Registered_HH").over(w)).cast("long")
    return grouped.withColumn("Cumulative_HH", running).orderBy(
        F.col("Camp").asc_nulls_last(), F.col("Month").asc_nulls_last()
    )
