"""Delivery and coverage jobs: how long households wait, where register and deliveries disagree, and
how coverage stood at the end of each month.

``*_SQL`` constants state the results in DuckDB SQL over ``aid_cases``, ``deliveries`` and
``status_updates``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.operators import coverage, deliveries
from caseload.plans.common import CURRENT_CASES_CTE, WS_RE2, cases_from, pct_sql
from caseload.plans.status import USABLE_REPORTS_CTE
from caseload.sources.readers import read_case_register, read_deliveries, read_status_updates

_CURRENT_DELIVERIES_CTE = """delivered AS (
  SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY Delivery_ID ORDER BY Recorded_At DESC) = 1
)"""


def delivery_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from registration to the first delivery, per camp and aid type."""
    cases = cases_from(spark, data_dir, ["Camp", "Aid_Type", "Registration_Date"])
    return deliveries.delivery_lead_time(cases, read_deliveries(spark, data_dir))


DELIVERY_LEAD_TIME_SQL = f"""WITH {CURRENT_CASES_CTE}, {_CURRENT_DELIVERIES_CTE},
lead_days AS (
  SELECT c.Case_ID, c.Camp, c.Aid_Type, min(d.Delivered_On - c.Registration_Date) AS days
  FROM cases c JOIN delivered d ON d.Case_ID = c.Case_ID AND d.Delivered_On >= c.Registration_Date GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY Camp, Aid_Type ORDER BY days) AS place,
         count(*) OVER (PARTITION BY Camp, Aid_Type) AS n FROM lead_days
)
SELECT Camp, Aid_Type, CAST(count(*) AS BIGINT) AS Delivered_Cases,
       CAST((20 * sum(days) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS Avg_Lead_Days,
       CAST(median(days) AS DOUBLE) AS Median_Lead_Days,
       CAST(min(days) FILTER (WHERE 10 * place >= 9 * n) AS INT) AS P90_Lead_Days, CAST(max(days) AS INT) AS Max_Lead_Days
FROM placed GROUP BY Camp, Aid_Type"""


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households on which the register and the delivery records disagree."""
    cases = cases_from(spark, data_dir, ["Camp", "Distribution_Status"])
    return deliveries.delivery_reconciliation(cases, read_deliveries(spark, data_dir))


DELIVERY_RECONCILIATION_SQL = f"""WITH {CURRENT_CASES_CTE}, {_CURRENT_DELIVERIES_CTE},
received AS (SELECT Case_ID, count(*) AS n, max(Delivered_On) AS latest FROM delivered GROUP BY Case_ID),
marked AS (
  SELECT *, coalesce(lower(regexp_replace(Distribution_Status, '^{WS_RE2}+|{WS_RE2}+$', '', 'g')) = 'distributed', false) AS served
  FROM cases
)
SELECT coalesce(c.Case_ID, r.Case_ID) AS Case_ID,
       CASE WHEN c.Case_ID IS NULL THEN 'unknown household' WHEN c.served THEN 'no delivery' ELSE 'not marked served' END AS Finding,
       c.Camp, c.Distribution_Status, CAST(coalesce(r.n, 0) AS BIGINT) AS Deliveries, r.latest AS Last_Delivered_On
FROM marked c FULL JOIN received r ON c.Case_ID = r.Case_ID
WHERE c.Case_ID IS NULL OR c.served <> (r.Case_ID IS NOT NULL)"""


def coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible and served households per camp at the end of every month."""
    return coverage.coverage_by_month(read_case_register(spark, data_dir), read_status_updates(spark, data_dir))


COVERAGE_BY_MONTH_SQL = f"""WITH {USABLE_REPORTS_CTE},
known AS (SELECT * FROM usable WHERE Case_ID IN (SELECT Case_ID FROM aid_cases)),
times AS (SELECT Entered_At AS t FROM aid_cases UNION ALL SELECT Updated_At FROM known),
months AS (
  SELECT CAST(unnest(generate_series(
    (SELECT date_trunc('month', timezone('UTC', min(Entered_At))) FROM aid_cases),
    (SELECT date_trunc('month', timezone('UTC', max(t))) FROM times), INTERVAL 1 MONTH)) AS DATE) AS Month
), versions AS (
  SELECT m.Month, c.* FROM months m JOIN aid_cases c ON timezone('UTC', c.Entered_At) < m.Month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.Month, c.Case_ID ORDER BY c.Entered_At DESC) = 1
), winners AS (
  SELECT m.Month, r.* FROM months m JOIN known r ON timezone('UTC', r.Updated_At) < m.Month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.Month, r.Case_ID ORDER BY r.Updated_At DESC, r.Received_At DESC, r.Update_ID DESC) = 1
), states AS (
  SELECT v.Month, v.Camp, CASE WHEN w.Updated_At > v.Entered_At THEN w.s ELSE v.Distribution_Status END AS status
  FROM versions v LEFT JOIN winners w ON v.Month = w.Month AND v.Case_ID = w.Case_ID WHERE v.Eligibility_Status = 'Eligible'
), counted AS (
  SELECT Month, Camp, CAST(count(*) AS BIGINT) AS Eligible_Cases,
         CAST(count(*) FILTER (WHERE status = 'Distributed') AS BIGINT) AS Served_Cases
  FROM states GROUP BY Month, Camp
)
SELECT *, {pct_sql("Served_Cases", "Eligible_Cases")} AS Coverage_Pct FROM counted"""
