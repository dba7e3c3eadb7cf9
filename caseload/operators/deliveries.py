"""Delivery records against the case register: who was served, and after how long.

Deliveries are entered in versions, like cases; the one recorded last counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.rounding import mean_half_up
from caseload.functions.text import trim_fold


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """``Delivery_ID``, ``Case_ID`` and ``Delivered_On`` of each delivery's latest version."""
    latest = F.max_by(F.struct("Case_ID", "Delivered_On"), "Recorded_At").alias("_v")
    return deliveries.groupBy("Delivery_ID").agg(latest).select("Delivery_ID", "_v.*")


def delivery_lead_time(cases: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Days from registration to the first delivery, per camp and aid type of the case.

    ``cases`` has one row per Case_ID with Camp, Aid_Type and Registration_Date; ``deliveries`` has
    all versions. Deliveries before the registration don't count, and cases without a later one are
    left out. Cases are counted per number of days first. The exact median and 90th percentile then
    follow from running sums over those few rows, so no group of cases is ever sorted.
    """
    lead_days = (
        cases.where("Registration_Date is not null")
        .join(current_deliveries(deliveries), "Case_ID")
        .where("Delivered_On >= Registration_Date")
        .groupBy("Case_ID", "Camp", "Aid_Type")
        .agg(F.min(F.datediff("Delivered_On", "Registration_Date")).alias("days"))
    )
    group = Window.partitionBy("Camp", "Aid_Type")
    counted = (
        lead_days.groupBy("Camp", "Aid_Type", "days")
        .agg(F.count("*").alias("cases"))
        .withColumn("all", F.sum("cases").over(group))
        .withColumn("within", F.sum("cases").over(group.orderBy("days")))
    )

    def days_at(place: str) -> F.Column:
        """The days of the case at a place of the group's sorted cases."""
        return F.min(F.when(F.expr(f"within >= {place}"), F.col("days")))

    return (
        counted.groupBy("Camp", "Aid_Type")
        .agg(
            F.sum("cases").alias("Delivered_Cases"),
            F.sum(F.col("cases") * F.col("days")).alias("total"),
            ((days_at("(all + 1) div 2") + days_at("all div 2 + 1")) / 2).alias("Median_Lead_Days"),
            F.min(F.when(F.col("within") * 10 >= F.col("all") * 9, F.col("days"))).alias("P90_Lead_Days"),
            F.max("days").alias("Max_Lead_Days"),
        )
        .select(
            "Camp",
            "Aid_Type",
            "Delivered_Cases",
            mean_half_up(F.col("total"), F.col("Delivered_Cases"), scale=0).alias("Avg_Lead_Days"),
            "Median_Lead_Days",
            "P90_Lead_Days",
            "Max_Lead_Days",
        )
    )


def delivery_reconciliation(cases: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Households on which register and delivery records disagree, with what is wrong.

    ``cases`` has one row per Case_ID with Camp and Distribution_Status. A household marked as served
    may have no delivery, one with deliveries may not be marked (no status included), and deliveries
    may name a household that the register doesn't have.
    """
    received = (
        current_deliveries(deliveries)
        .groupBy("Case_ID")
        .agg(F.count("*").alias("Deliveries"), F.max("Delivered_On").alias("Last_Delivered_On"))
    )
    marked = F.coalesce(trim_fold(F.col("Distribution_Status")) == "distributed", F.lit(False))
    finding = (
        F.when(F.col("_known").isNull(), "unknown household")
        .when(marked & F.col("Deliveries").isNull(), "no delivery")
        .when(~marked & F.col("Deliveries").isNotNull(), "not marked served")
    )
    return (
        cases.withColumn("_known", F.lit(True))
        .join(received, "Case_ID", "full")
        .withColumn("Finding", finding)
        .where("Finding is not null")
        .select(
            "Case_ID",
            "Finding",
            "Camp",
            "Distribution_Status",
            F.coalesce("Deliveries", F.lit(0)).alias("Deliveries"),
            "Last_Delivered_On",
        )
    )
