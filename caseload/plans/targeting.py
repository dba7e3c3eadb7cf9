"""Targeting jobs: what other cutoffs would change, and whether aid went to those most in need.

``*_SQL`` constants state the results in DuckDB SQL over ``aid_cases``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.operators import targeting
from caseload.plans.common import CURRENT_CASES_CTE, cases_from


def targeting_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households reached, added and left out by every pair of score and size cutoffs."""
    return targeting.targeting_scenarios(cases_from(spark, data_dir, ["Vulnerability_Score", "Family_Size", "Eligibility_Status"]))


TARGETING_SCENARIOS_SQL = f"""WITH {CURRENT_CASES_CTE},
cutoffs AS (SELECT CAST(s AS INT) AS Min_Score, CAST(z AS INT) AS Min_Size FROM range(0, 101) a(s), range(1, 13) b(z)),
judged AS (
  SELECT Min_Score, Min_Size, Family_Size, Case_ID, coalesce(Eligibility_Status = 'Eligible', false) AS eligible,
         coalesce(Vulnerability_Score >= Min_Score, false) OR coalesce(Family_Size >= Min_Size, false) AS qualifies
  FROM cutoffs LEFT JOIN cases ON true
)
SELECT Min_Score, Min_Size, count(Case_ID) FILTER (WHERE qualifies) AS Households,
       CAST(coalesce(sum(Family_Size) FILTER (WHERE qualifies), 0) AS BIGINT) AS Individuals,
       count(Case_ID) FILTER (WHERE qualifies AND NOT eligible) AS Newly_Included,
       count(Case_ID) FILTER (WHERE eligible AND NOT qualifies) AS Left_Out
FROM judged GROUP BY Min_Score, Min_Size"""


def served_by_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per camp, how far the most vulnerable households were served first."""
    columns = ["Camp", "Vulnerability_Score", "Eligibility_Status", "Distribution_Status"]
    return targeting.served_by_need(cases_from(spark, data_dir, columns))


SERVED_BY_NEED_SQL = f"""WITH {CURRENT_CASES_CTE},
scored AS (SELECT * FROM cases WHERE Eligibility_Status = 'Eligible' AND Vulnerability_Score IS NOT NULL),
served AS (SELECT Camp, Vulnerability_Score AS score FROM scored WHERE Distribution_Status = 'Distributed'),
waiting AS (SELECT Camp, Vulnerability_Score AS score FROM scored WHERE Distribution_Status IN ('Pending Distribution', 'Delayed'))
SELECT s.Camp, (SELECT count(*) FROM served x WHERE x.Camp IS NOT DISTINCT FROM s.Camp) AS Served,
       (SELECT count(*) FROM waiting x WHERE x.Camp IS NOT DISTINCT FROM s.Camp) AS Waiting,
       100 * avg(CASE WHEN s.score > w.score THEN 1.0 WHEN s.score = w.score THEN 0.5 ELSE 0.0 END) AS Need_Order_Pct
FROM served s JOIN waiting w ON s.Camp IS NOT DISTINCT FROM w.Camp GROUP BY s.Camp"""
