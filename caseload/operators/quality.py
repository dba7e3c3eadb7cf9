"""Data-quality audits of the case table: constraints, domains, camp names and spellings.

Audits report; they never drop or change rows, except ``normalize_case_values``, which maps case
and space variants to the canonical spelling and leaves every other value as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.text import match_key
from caseload.functions.timeutil import utc_date
from caseload.operators.lookup import broadcast_if_small
from caseload.schema import (
    CASE_COLUMNS,
    FAMILY_SIZE_RANGE,
    MAX_LENGTHS,
    SCORE_RANGE,
    VOCABULARIES,
)

AUDIT_SCHEMA = "Column_Name string, Rule string, Violations bigint"


def _unpivot(agg: DataFrame, labels: list[tuple[str, str, str]]) -> DataFrame:
    """Turn a one-row aggregate into (Column_Name, Rule, Violations) rows."""
    args = []
    for alias, column, rule in labels:
        args += [F.lit(column), F.lit(rule), F.col(alias).cast("long")]
    return agg.select(F.stack(F.lit(len(labels)), *args)).toDF("Column_Name", "Rule", "Violations")


def check_constraints(cases: DataFrame) -> DataFrame:
    """Counts violations of the declared key, NOT NULL and maximum-length constraints.

    The key counts cases minus distinct Case_IDs after trimming and upper-casing, so that
    'hh-1 ' repeats 'HH-1'. Always 18 rows; zero counts included.
    """
    # Counts per normalized key first (partially combined on the map side), then one global
    # sum over those rows: no Expand of every case for the distinct count.
    per_key = [F.count(F.lit(1)).alias("_n")]
    totals = [(F.sum("_n") - F.count("_key")).alias("pk")]
    labels = [("pk", "Case_ID", "primary key")]
    for i, c in enumerate(CASE_COLUMNS):
        per_key.append(F.count_if(F.col(c).isNull()).alias(f"nn{i}"))
        totals.append(F.sum(f"nn{i}").alias(f"nn{i}"))
        labels.append((f"nn{i}", c, "not null"))
    for i, (c, limit) in enumerate(MAX_LENGTHS.items()):
        per_key.append(F.count_if(F.char_length(F.col(c)) > limit).alias(f"len{i}"))
        totals.append(F.sum(f"len{i}").alias(f"len{i}"))
        labels.append((f"len{i}", c, "max length"))
    keyed = cases.groupBy(F.upper(F.trim(F.col("Case_ID"))).alias("_key")).agg(*per_key)
    agg = keyed.agg(*totals).select(
        *[F.coalesce(F.col(a), F.lit(0)).alias(a) for a, _, _ in labels]
    )
    return _unpivot(agg, labels)


def check_domains(cases: DataFrame, camp_sites: DataFrame) -> DataFrame:
    """Counts non-NULL values outside each column's range or vocabulary (exact matches).

    Registration_Date violates its range when it falls after the UTC date of Entered_At.
    Nine rows, zero counts included.
    """
    sites = broadcast_if_small(
        camp_sites.select(F.col("Camp").alias("_site_camp")).distinct()
    )
    lo_size, hi_size = FAMILY_SIZE_RANGE
    lo_score, hi_score = SCORE_RANGE
    # Counts per stored camp name first (a hot camp is combined on the map side); only one row
    # per distinct spelling meets the site list, and the totals are sums over those rows.
    per_camp = [
        F.count(F.lit(1)).alias("_n"),
        F.count_if(~F.col("Family_Size").between(lo_size, hi_size)).alias("size"),
        F.count_if(~F.col("Vulnerability_Score").between(lo_score, hi_score)).alias("score"),
    ]
    labels = [
        ("size", "Family_Size", "range"),
        ("score", "Vulnerability_Score", "range"),
        ("camp", "Camp", "vocabulary"),
    ]
    for i, (c, values) in enumerate(VOCABULARIES.items()):
        per_camp.append(F.count_if(~F.col(c).isin(values)).alias(f"voc{i}"))
        labels.append((f"voc{i}", c, "vocabulary"))
    per_camp.append(F.count_if(F.col("Registration_Date") > utc_date(F.col("Entered_At"))).alias("reg"))
    labels.append(("reg", "Registration_Date", "range"))
    camps = cases.groupBy("Camp").agg(*per_camp)
    flagged = camps.join(sites, camps["Camp"] == sites["_site_camp"], "left")
    unknown = F.when(F.col("Camp").isNotNull() & F.col("_site_camp").isNull(), F.col("_n")).otherwise(0)
    totals = [
        F.coalesce(F.sum(unknown if alias == "camp" else F.col(alias)), F.lit(0)).alias(alias)
        for alias, _, _ in labels
    ]
    return _unpivot(flagged.agg(*totals), labels)


def camp_name_audit(cases: DataFrame, camp_sites: DataFrame) -> DataFrame:
    """Camp names matching no known camp, with the known camp they most likely mean.

    A suggestion is the known camp equal to the value after trimming, collapsing inner white
    space and ignoring case; NULL when none matches.
    """
    known = broadcast_if_small(camp_sites.select("Camp", "Site_ID"))
    # Count per stored name first (a hot camp is combined on the map side), so only one row
    # per distinct spelling reaches the joins.
    unknown = (
        cases.where(F.col("Camp").isNotNull())
        .groupBy("Camp")
        .agg(F.count(F.lit(1)).alias("Cases"))
        .join(known.select("Camp"), "Camp", "left_anti")
    )
    keyed = known.select(
        match_key(F.col("Camp")).alias("_key"),
        F.col("Camp").alias("Suggested_Camp"),
        "Site_ID",
    )
    return (
        unknown.join(broadcast_if_small(keyed), match_key(unknown["Camp"]) == keyed["_key"], "left")
        .select("Camp", "Cases", "Suggested_Camp", "Site_ID")
        .orderBy(F.col("Cases").desc(), "Camp")
    )


def _canonical(col: F.Column, vocabulary: list[str]) -> F.Column:
    """The canonical spelling a value matches, or NULL."""
    key = match_key(col)
    expr = None
    for value in vocabulary:
        cond = key == value.lower()
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


NORMALIZED_COLUMNS = ["Camp"] + list(VOCABULARIES)


def normalize_case_values(cases: DataFrame, camp_sites: DataFrame) -> DataFrame:
    """Maps case and white-space variants of vocabulary values to their canonical spelling.

    Unknown values (and NULL) are kept as stored; ``Unmatched`` counts the non-NULL values of the
    six vocabulary columns left unmatched. Applying it twice changes nothing.
    """
    sites = broadcast_if_small(
        camp_sites.select(match_key(F.col("Camp")).alias("_camp_key"), F.col("Camp").alias("_camp_canon"))
        .groupBy("_camp_key")
        .agg(F.min("_camp_canon").alias("_camp_canon"))
    )
    joined = cases.join(sites, match_key(cases["Camp"]) == sites["_camp_key"], "left")
    canon = {"Camp": F.col("_camp_canon")}
    for c, values in VOCABULARIES.items():
        canon[c] = _canonical(F.col(c), values)
    unmatched = sum(
        (F.col(c).isNotNull() & canon[c].isNull()).cast("int") for c in NORMALIZED_COLUMNS
    )
    out_cols = []
    for name in cases.columns:
        if name in canon:
            out_cols.append(F.coalesce(canon[name], F.col(name)).alias(name))
        else:
            out_cols.append(F.col(name))
    return joined.select(*out_cols, unmatched.cast("int").alias("Unmatched"))


def repeat_registration_check(cases: DataFrame) -> DataFrame:
    """Groups of households that may be one family registered more than once: the same camp
    (ignoring case and spacing), family size, vulnerability category and registration date
    under different Case_IDs.

    Each group with more than one household is reported once, with its size and the smallest
    and largest Case_ID as examples for review; no pairs are formed and no group's IDs are
    gathered. Cases missing any of the four attributes are not compared. Largest groups first.
    """
    keys = [
        match_key(F.col("Camp")).alias("Camp_Key"),
        F.col("Family_Size"),
        F.col("Vulnerability_Category"),
        F.col("Registration_Date"),
    ]
    complete = cases.where(
        F.col("Camp").isNotNull()
        & F.col("Family_Size").isNotNull()
        & F.col("Vulnerability_Category").isNotNull()
        & F.col("Registration_Date").isNotNull()
    )
    return (
        complete.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("Households"),
            F.min("Case_ID").alias("First_Case_ID"),
            F.max("Case_ID").alias("Last_Case_ID"),
        )
        .where(F.col("Households") > 1)
        .orderBy(
            F.col("Households").desc(), "Camp_Key", "Family_Size", "Vulnerability_Category", "Registration_Date"
        )
    )
