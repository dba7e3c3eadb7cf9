"""Coverage of eligible households as it stood at the end of past months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.rounding import pct
from caseload.functions.timeutil import month_start, utc_month
from caseload.operators.status import canonical_status


def coverage_by_month(register: DataFrame, reports: DataFrame) -> DataFrame:
    """Eligible and served households per month and camp, from register versions and field reports.

    At a month's end a household has the camp and eligibility of the last version entered by then. It
    has that version's delivery status, or that of the last usable report if it is later. A household
    is compared only with its own state of the month before in which something changed. The changes
    are summed up per camp, and running sums over those few rows give every month, so a household has
    as many rows as months in which it changed, not one for every month.
    """
    versions = register.select(
        "Case_ID",
        utc_month(F.col("Entered_At")).alias("month"),
        F.struct("Entered_At", "Camp", "Eligibility_Status", "Distribution_Status").alias("version"),
    )
    usable = reports.select(
        "Case_ID",
        utc_month(F.col("Updated_At")).alias("month"),
        F.struct("Updated_At", "Received_At", "Update_ID", canonical_status(F.col("New_Status")).alias("Status")).alias("report"),
    ).where("report.Status is not null")
    # What decides which row of a month is the latest isn't needed for the household's state.
    eligible = F.coalesce(F.col("version.Eligibility_Status") == "Eligible", F.lit(False)).alias("eligible")
    served = F.coalesce(F.col("version.Distribution_Status") == "Distributed", F.lit(False)).alias("served")
    entered = F.struct("version.Entered_At", "version.Camp", eligible, served)
    reported = F.struct("report.Updated_At", (F.col("report.Status") == "Distributed").alias("served"))
    case = Window.partitionBy("Case_ID")
    by_month = case.orderBy("month")
    states = (
        versions.unionByName(usable, allowMissingColumns=True)
        .groupBy("Case_ID", "month")
        .agg(F.max("version").alias("version"), F.max("report").alias("report"))
        .select(
            "Case_ID",
            "month",
            F.when(F.col("version").isNotNull(), entered).alias("version"),
            F.when(F.col("report").isNotNull(), reported).alias("report"),
        )
        # Reports on households that the register doesn't have are not usable.
        .withColumn("known", F.max(F.col("version").isNotNull()).over(case))
        .withColumn("version", F.last("version", ignorenulls=True).over(by_month))
        .withColumn("report", F.last("report", ignorenulls=True).over(by_month))
        .where("known")
    )
    # A report may come before the household's first version.
    eligible = F.coalesce("version.eligible", F.lit(False))
    served = F.expr("if(report.Updated_At > version.Entered_At, report.served, version.served)")
    state = F.struct(
        F.col("version.Camp").alias("Camp"),
        eligible.cast("long").alias("eligible"),
        (eligible & served).cast("long").alias("served"),
    )
    changes = (
        states.select("Case_ID", "month", state.alias("now"))
        .withColumn("before", F.lag("now").over(by_month))
        .select(
            "month",
            F.expr(
                "inline(array(now, struct(before.Camp as Camp, -coalesce(before.eligible, 0) as eligible,"
                " -coalesce(before.served, 0) as served)))"
            ),
        )
        .groupBy("Camp", "month")
        .agg(F.sum("eligible").alias("eligible"), F.sum("served").alias("served"))
    )
    # From here on there is at most one row per camp and month.
    camp = Window.partitionBy("Camp").orderBy("month")
    until = F.coalesce(F.lead("month").over(camp) - 1, F.max("month").over(Window.partitionBy()))
    return (
        changes.withColumn("until", until)
        .withColumn("Eligible_Cases", F.sum("eligible").over(camp))
        .withColumn("Served_Cases", F.sum("served").over(camp))
        .where("Eligible_Cases > 0")
        .select(F.explode(F.sequence("month", "until")).alias("month"), "Camp", "Eligible_Cases", "Served_Cases")
        .select(
            month_start(F.col("month")).alias("Month"),
            "Camp",
            "Eligible_Cases",
            "Served_Cases",
            pct(F.col("Served_Cases"), F.col("Eligible_Cases")).alias("Coverage_Pct"),
        )
    )
