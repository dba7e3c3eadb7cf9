"""Whom targeting rules reach: what other cutoffs would change, and whether need decided who was served.

Both count cases per value first. Everything after that works on a few rows, whatever the caseload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.predicates import awaiting_delivery, is_distributed, is_eligible

MAX_SCORE = 100
MAX_SIZE = 12


def targeting_scenarios(cases: DataFrame) -> DataFrame:
    """Households and individuals reached by every pair of cutoffs, and how that differs from today.

    A case qualifies with a score of at least ``Min_Score`` or a size of at least ``Min_Size``; an unknown
    value never qualifies. The cases that a pair of cutoffs misses are those below both, which running
    sums over a grid of scores and sizes give for all pairs at once.
    """
    # The first whole cutoff that a case misses, for each of the two values.
    missed = {"Vulnerability_Score": (0, MAX_SCORE + 1), "Family_Size": (1, MAX_SIZE + 1)}
    score, size = [
        F.when(F.col(c).isNull(), low).otherwise(F.greatest(F.lit(low), F.least(F.lit(high), F.floor(c) + 1)))
        for c, (low, high) in missed.items()
    ]
    counted = cases.groupBy(score.cast("int").alias("Min_Score"), size.cast("int").alias("Min_Size")).agg(
        F.count("*").alias("all"),
        F.coalesce(F.sum("Family_Size"), F.lit(0)).alias("people"),
        F.count_if(F.coalesce(is_eligible(), F.lit(False))).alias("eligible"),
    )
    grid = cases.sparkSession.range(MAX_SCORE + 2).select(
        F.col("id").cast("int").alias("Min_Score"), F.explode(F.sequence(F.lit(1), F.lit(MAX_SIZE + 1))).alias("Min_Size")
    )
    cells = grid.join(counted, ["Min_Score", "Min_Size"], "left").fillna(0)
    by_score = Window.partitionBy("Min_Size").orderBy("Min_Score")
    by_size = Window.partitionBy("Min_Score").orderBy("Min_Size")
    whole_grid = Window.partitionBy()
    values = ["all", "people", "eligible"]
    sums = cells.withColumns({f"{v}_total": F.sum(v).over(whole_grid) for v in values})
    sums = sums.withColumns({v: F.sum(v).over(by_score) for v in values}).withColumns({v: F.sum(v).over(by_size) for v in values})
    return sums.where((F.col("Min_Score") <= MAX_SCORE) & (F.col("Min_Size") <= MAX_SIZE)).select(
        "Min_Score",
        "Min_Size",
        F.expr("all_total - all").alias("Households"),
        F.expr("people_total - people").alias("Individuals"),
        F.expr("(all_total - eligible_total) - (all - eligible)").alias("Newly_Included"),
        F.col("eligible").alias("Left_Out"),
    )


def served_by_need(cases: DataFrame) -> DataFrame:
    """Per camp, in how many of 100 pairs of a served and a waiting household the served one had the
    higher score; equal scores count half. Only eligible households with a score take part, and
    camps need one of each kind. 100 means strictly by need, 50 that need played no part.
    """
    scored = cases.where(is_eligible() & F.col("Vulnerability_Score").isNotNull())
    counted = scored.groupBy("Camp", "Vulnerability_Score").agg(
        F.count_if(is_distributed()).alias("served"), F.count_if(awaiting_delivery()).alias("waiting")
    )
    up_to = Window.partitionBy("Camp").orderBy("Vulnerability_Score")
    # Twice the pairs won: waiting households below count two, those at the same score one.
    won = F.col("served").cast("decimal(19,0)") * (2 * F.sum("waiting").over(up_to) - F.col("waiting"))
    return (
        counted.withColumn("won", won)
        .groupBy("Camp")
        .agg(F.sum("served").alias("Served"), F.sum("waiting").alias("Waiting"), F.sum("won").cast("double").alias("won"))
        .where("Served > 0 AND Waiting > 0")
        .select("Camp", "Served", "Waiting", (50 * F.col("won") / F.col("Served") / F.col("Waiting")).alias("Need_Order_Pct"))
    )
