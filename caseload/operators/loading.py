"""Checks a case version against the case table's declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.schema import CASE_COLUMNS, MAX_LENGTHS


def failed_rule(prefix: str = "") -> F.Column:
    """The first declared constraint a row breaks, as 'not null: <column>' or
    'max length: <column>'; NULL when the row meets them all (lengths in characters)."""
    expr = None
    checks = [(F.col(prefix + c).isNull(), f"not null: {c}") for c in CASE_COLUMNS]
    checks += [
        (F.char_length(F.col(prefix + c)) > n, f"max length: {c}") for c, n in MAX_LENGTHS.items()
    ]
    for cond, label in checks:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def split_by_constraints(cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows meeting every constraint, failing rows with a ``Failed_Rule`` column)."""
    checked = cases.withColumn("Failed_Rule", failed_rule())
    return (
        checked.where(F.col("Failed_Rule").isNull()).drop("Failed_Rule"),
        checked.where(F.col("Failed_Rule").isNotNull()),
    )
