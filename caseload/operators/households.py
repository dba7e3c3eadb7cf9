"""One clean row per household from a register with misspelt identifiers and values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.text import without_spaces
from caseload.functions.timeutil import utc_date
from caseload.operators.quality import normalize_case_values
from caseload.schema import CASE_COLUMNS, FAMILY_SIZE_RANGE, MAX_LENGTHS, SCORE_RANGE, VOCABULARIES


def household_id(case_id: F.Column) -> F.Column:
    """The identifier that spellings of one Case_ID share: in upper case, without white space and
    without one final ``-DUP``."""
    return F.regexp_replace(without_spaces(F.upper(case_id)), r"-DUP\z", "")


def merge_households(register: DataFrame) -> DataFrame:
    """The latest row of each household over all spellings of its Case_ID, and ``Merged_IDs``, their
    number. Of rows entered at the same time the one spelt correctly counts, then the one with the
    least Case_ID."""
    rows = register.withColumn("Household_ID", household_id(F.col("Case_ID")))
    order = F.struct(-F.unix_micros("Entered_At"), F.col("Case_ID") != F.col("Household_ID"), F.col("Case_ID"))
    row = F.struct(*CASE_COLUMNS[1:], "Entered_At")
    return (
        rows.groupBy("Household_ID")
        .agg(F.min_by(row, order).alias("_row"), F.count_distinct("Case_ID").alias("Merged_IDs"))
        .select("Household_ID", "_row.*", "Merged_IDs")
    )


def broken_rules(households: DataFrame) -> F.Column:
    """Every rule that a household's normalized row breaks, as ``<rule>: <column>``."""
    # What is unmatched beyond the columns with a vocabulary of their own is the camp.
    unlisted = {c: F.col(c).isNotNull() & ~F.col(c).isin(values) for c, values in VOCABULARIES.items()}
    others = sum(F.coalesce(x, F.lit(False)).cast("int") for x in unlisted.values())
    rules = {f"missing: {c}": F.col(c).isNull() for c in CASE_COLUMNS[1:]}
    rules |= {"vocabulary: Camp": F.col("Unmatched") > others}
    rules |= {f"vocabulary: {c}": x for c, x in unlisted.items()}
    rules |= {
        "length: Household_ID": ~F.char_length("Household_ID").between(1, MAX_LENGTHS["Case_ID"]),
        "range: Family_Size": ~F.col("Family_Size").between(*FAMILY_SIZE_RANGE),
        "range: Vulnerability_Score": ~F.col("Vulnerability_Score").between(*SCORE_RANGE),
        "range: Registration_Date": F.col("Registration_Date") > utc_date(F.col("Entered_At")),
    }
    return F.array_compact(F.array(*[F.when(broken, rule) for rule, broken in rules.items()]))


def checked_households(register: DataFrame, camp_sites: DataFrame) -> DataFrame:
    """All households with normalized values and ``Broken_Rules``, which is empty for sound ones. An
    older row never stands in for a faulty latest one."""
    households = normalize_case_values(merge_households(register), camp_sites)
    return households.withColumn("Broken_Rules", broken_rules(households)).drop("Unmatched")
