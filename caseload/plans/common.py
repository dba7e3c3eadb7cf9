"""Shared pieces of the jobs: reading current cases and the reference SQL building blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caseload.operators.versions import current_cases
from caseload.sources.readers import read_case_register


def cases_from(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = None,
    keep_entered_at: bool = False,
) -> DataFrame:
    """Current cases of the register in ``data_dir``, carrying only ``columns``."""
    return current_cases(
        read_case_register(spark, data_dir), columns=columns, keep_entered_at=keep_entered_at
    )


# DuckDB: the current version of every case (copies share Case_ID and Entered_At and are equal).
CURRENT_CASES_CTE = """cases AS (
  SELECT * FROM aid_cases
  QUALIFY row_number() OVER (PARTITION BY Case_ID ORDER BY Entered_At DESC) = 1
)"""


def pct_sql(num: str, den: str) -> str:
    """DuckDB form of pct(num, den): 100·num/den half-up to one decimal, NULL when den = 0."""
    return (
        f"CASE WHEN ({den}) <> 0 THEN CAST(((2000 * CAST({num} AS BIGINT) + ({den})) "
        f"// (2 * CAST({den} AS BIGINT))) AS DOUBLE) / 10 END"
    )


def mean1_sql(tenths_sum: str, count: str) -> str:
    """DuckDB half-up one-decimal mean from a sum of tenths (non-negative sums)."""
    return (
        f"CASE WHEN ({count}) <> 0 THEN CAST(sign({tenths_sum}) * ((2 * abs(CAST({tenths_sum} AS BIGINT)) + ({count})) "
        f"// (2 * CAST({count} AS BIGINT))) AS DOUBLE) / 10 END"
    )


# DuckDB white space class matching the one the text helpers use in Spark.
WS_RE2 = r"[\t\n\x{0B}\f\r\x{85}\pZ]"


def name_key_sql(col: str) -> str:
    """DuckDB form of match_key: trimmed, inner white space squashed, lower-cased."""
    return (
        f"lower(regexp_replace(regexp_replace({col}, '^{WS_RE2}+|{WS_RE2}+$', '', 'g'), "
        f"'{WS_RE2}+', ' ', 'g'))"
    )
