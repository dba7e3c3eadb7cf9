"""Data-quality jobs: current versions, the case-table load, constraint and domain audits,
targeting-rule audits, camp-name audit and spelling normalization.

``*_SQL`` constants state the results in DuckDB SQL over ``aid_cases`` and ``camp_sites``.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators import households, quality, rules, versions
from caseload.operators.loading import split_by_constraints
from caseload.operators.versions import current_cases as reduce_to_current
from caseload.plans.common import CURRENT_CASES_CTE, WS_RE2, cases_from, name_key_sql
from caseload.schema import CASE_COLUMNS, CASE_REGISTER_SCHEMA, CASE_SCHEMA
from caseload.session import workspace
from caseload.sources.readers import read_camp_sites, read_case_register
from caseload.sources.tables import create_table_if_absent, last_version, name_table, overwrite, write_version

_W = f"WITH {CURRENT_CASES_CTE}"
_ALL = ", ".join(CASE_COLUMNS)


def current_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per household with the number of distinct versions seen."""
    return reduce_to_current(read_case_register(spark, data_dir), count_versions=True)


CURRENT_CASES_SQL = f"""WITH v AS (
  SELECT Case_ID, CAST(count(DISTINCT Entered_At) AS BIGINT) AS Versions FROM aid_cases GROUP BY Case_ID
), {CURRENT_CASES_CTE}
SELECT cases.*, v.Versions FROM cases JOIN v USING (Case_ID)"""


# ---------------------------------------------------------------- the case table

def load_case_table_into(
    spark: SparkSession, register: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Loads the current versions that meet the table constraints into the case table.

    Creates the table only if absent, then rewrites it with the loaded rows; failing current
    versions go to the quarantine table with the rule each breaks. A case whose current version
    fails is absent: an earlier version never replaces it. Loading the same register again
    leaves both tables unchanged.
    """
    checked = reduce_to_current(register, keep_entered_at=True)
    loaded, failed = split_by_constraints(checked.persist(StorageLevel.MEMORY_AND_DISK))
    try:
        create_table_if_absent(spark, table_path, CASE_REGISTER_SCHEMA)
        overwrite(loaded, table_path)
        overwrite(failed, quarantine_path)
    finally:
        checked.unpersist()
    return spark.read.schema(CASE_REGISTER_SCHEMA).parquet(table_path)


def load_case_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the register of ``data_dir`` into a case table under the checkpoint folder."""
    base = workspace(spark, "case_table", data_dir)
    return load_case_table_into(
        spark,
        read_case_register(spark, data_dir),
        os.path.join(base, "cases"),
        os.path.join(base, "quarantine"),
    )


def create_case_table(spark: SparkSession, data_dir: str, name: str = "aid_data") -> DataFrame:
    """The case table under a lasting name, for SQL in this and later sessions.

    The loaded cases of the register are stored as a new version beside earlier ones, and the named
    table is then switched to it, so a query never meets a half-written table and cases that left
    the register are gone. The name lasts as long as the session's catalog: with a shared metastore
    for all later sessions. Without one, ``open_case_table`` names the stored cases again.
    """
    folder = _named_table_folder(spark, name)
    loaded, _ = split_by_constraints(reduce_to_current(read_case_register(spark, data_dir), keep_entered_at=False))
    return name_table(spark, name, write_version(loaded, folder), CASE_SCHEMA)


def open_case_table(spark: SparkSession, name: str = "aid_data") -> DataFrame:
    """Names the cases that the last ``create_case_table`` stored, for sessions whose catalog doesn't
    outlast the application."""
    folder = _named_table_folder(spark, name)
    number = last_version(spark, folder)
    if number is None:
        raise ValueError(f"no case table named {name} has been stored")
    return name_table(spark, name, f"{folder}/version={number}", CASE_SCHEMA)


def _named_table_folder(spark: SparkSession, name: str) -> str:
    return workspace(spark, "named_tables") + f"/{name}"


_LOADABLE = " AND ".join(
    [f"{c} IS NOT NULL" for c in CASE_COLUMNS]
    + [
        "length(Case_ID) <= 10", "length(Camp) <= 50", "length(Vulnerability_Category) <= 30",
        "length(Aid_Type) <= 30", "length(Eligibility_Status) <= 20",
        "length(Distribution_Status) <= 25", "length(Cycle) <= 10",
    ]
)

LOAD_CASE_TABLE_SQL = f"""{_W}
SELECT {_ALL}, Entered_At FROM cases WHERE {_LOADABLE}"""

CREATE_CASE_TABLE_SQL = f"""{_W}
SELECT {_ALL} FROM cases WHERE {_LOADABLE}"""


# ---------------------------------------------------------------- audits

def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the declared key, NOT NULL and maximum-length constraints."""
    return quality.check_constraints(cases_from(spark, data_dir))


_LENGTHS = [
    ("Case_ID", 10), ("Camp", 50), ("Vulnerability_Category", 30), ("Aid_Type", 30),
    ("Eligibility_Status", 20), ("Distribution_Status", 25), ("Cycle", 10),
]

CHECK_CONSTRAINTS_SQL = f"""{_W}
SELECT 'Case_ID' AS Column_Name, 'primary key' AS Rule,
       CAST(count(*) - count(DISTINCT upper(trim(Case_ID))) AS BIGINT) AS Violations FROM cases
""" + "".join(
    f"UNION ALL SELECT '{c}', 'not null', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM cases\n"
    for c in CASE_COLUMNS
) + "".join(
    f"UNION ALL SELECT '{c}', 'max length', CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) FROM cases\n"
    for c, n in _LENGTHS
)


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL values outside each column's range or vocabulary."""
    return quality.check_domains(
        cases_from(spark, data_dir, keep_entered_at=True), read_camp_sites(spark, data_dir)
    )


def _vocab_sql(column: str, values: list[str]) -> str:
    listed = ", ".join("'" + v + "'" for v in values)
    return (
        f"UNION ALL SELECT '{column}', 'vocabulary', CAST(count(*) FILTER "
        f"(WHERE {column} NOT IN ({listed})) AS BIGINT) FROM cases\n"
    )


CHECK_DOMAINS_SQL = (
    f"""{_W}
SELECT 'Family_Size' AS Column_Name, 'range' AS Rule,
       CAST(count(*) FILTER (WHERE Family_Size NOT BETWEEN 1 AND 12) AS BIGINT) AS Violations FROM cases
UNION ALL SELECT 'Vulnerability_Score', 'range',
       CAST(count(*) FILTER (WHERE Vulnerability_Score NOT BETWEEN 0 AND 100) AS BIGINT) FROM cases
UNION ALL SELECT 'Camp', 'vocabulary', CAST(count(*) FILTER (WHERE Camp IS NOT NULL
       AND Camp NOT IN (SELECT Camp FROM camp_sites)) AS BIGINT) FROM cases
"""
    + _vocab_sql(
        "Vulnerability_Category",
        ["Child-headed HH", "Female-headed HH", "PWD Member", "Elderly Head", "Standard"],
    )
    + _vocab_sql("Aid_Type", ["Food Basket", "NFI Kit", "Cash Transfer", "Medical Kit", "Shelter Kit"])
    + _vocab_sql("Eligibility_Status", ["Eligible", "Pending Review", "Not Eligible"])
    + _vocab_sql(
        "Distribution_Status",
        ["Distributed", "Pending Distribution", "Delayed", "On Hold", "Not Applicable"],
    )
    + _vocab_sql("Cycle", ["Cycle 1", "Cycle 2", "Cycle 3", "Cycle 4"])
    + """UNION ALL SELECT 'Registration_Date', 'range', CAST(count(*) FILTER
       (WHERE Registration_Date > CAST(timezone('UTC', Entered_At) AS DATE)) AS BIGINT) FROM cases"""
)


def eligibility_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targeting tier per case and whether its eligibility status fits the tier."""
    return rules.eligibility_tiers(
        cases_from(spark, data_dir, ["Vulnerability_Score", "Family_Size", "Eligibility_Status"])
    )


ELIGIBILITY_TIERS_SQL = f"""{_W}
SELECT Case_ID, Vulnerability_Score, Family_Size, Eligibility_Status, Eligibility_Tier,
       CASE Eligibility_Tier
         WHEN 'Automatic' THEN coalesce(Eligibility_Status = 'Eligible', false)
         WHEN 'Review' THEN coalesce(Eligibility_Status IN ('Eligible', 'Pending Review'), false)
         ELSE coalesce(Eligibility_Status IN ('Eligible', 'Pending Review', 'Not Eligible'), false)
       END AS Eligibility_OK
FROM (SELECT *, CASE WHEN coalesce(Vulnerability_Score >= 60, false) OR coalesce(Family_Size >= 6, false)
                       THEN 'Automatic'
                     WHEN coalesce(Vulnerability_Score >= 40, false) OR coalesce(Family_Size >= 4, false)
                       THEN 'Review'
                     ELSE 'Discretionary' END AS Eligibility_Tier FROM cases)"""


def category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each case's vulnerability category fits its score band."""
    return rules.category_audit(cases_from(spark, data_dir, ["Vulnerability_Score", "Vulnerability_Category"]))


CATEGORY_AUDIT_SQL = f"""{_W}
SELECT Case_ID, Vulnerability_Score, Vulnerability_Category, coalesce(
  (Vulnerability_Score >= 75 AND Vulnerability_Category IN ('Child-headed HH', 'PWD Member'))
  OR (Vulnerability_Score >= 55 AND Vulnerability_Score < 75
      AND Vulnerability_Category IN ('Female-headed HH', 'Elderly Head'))
  OR (Vulnerability_Score < 55 AND Vulnerability_Category = 'Standard'), false) AS Category_OK
FROM cases"""


def status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each case's delivery status fits its eligibility status."""
    return rules.status_audit(cases_from(spark, data_dir, ["Eligibility_Status", "Distribution_Status"]))


STATUS_AUDIT_SQL = f"""{_W}
SELECT Case_ID, Eligibility_Status, Distribution_Status, coalesce(
  (Eligibility_Status = 'Eligible' AND Distribution_Status IN ('Distributed', 'Pending Distribution', 'Delayed'))
  OR (Eligibility_Status = 'Pending Review' AND Distribution_Status = 'On Hold')
  OR (Eligibility_Status NOT IN ('Eligible', 'Pending Review') AND Distribution_Status = 'Not Applicable'),
  false) AS Status_OK
FROM cases"""


def camp_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Camp names matching no known camp, with the known camp they most likely mean."""
    return quality.camp_name_audit(cases_from(spark, data_dir, ["Camp"]), read_camp_sites(spark, data_dir))


CAMP_NAME_AUDIT_SQL = f"""{_W}
SELECT u.Camp, u.Cases, s.Camp AS Suggested_Camp, s.Site_ID
FROM (SELECT Camp, CAST(count(*) AS BIGINT) AS Cases FROM cases
      WHERE Camp IS NOT NULL AND Camp NOT IN (SELECT Camp FROM camp_sites) GROUP BY Camp) u
LEFT JOIN camp_sites s ON {name_key_sql("u.Camp")} = {name_key_sql("s.Camp")}
ORDER BY u.Cases DESC, u.Camp"""


def normalize_case_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cases with case and space variants mapped to canonical spellings."""
    return quality.normalize_case_values(
        cases_from(spark, data_dir, keep_entered_at=True), read_camp_sites(spark, data_dir)
    )


def _canon_sql(col: str, values: list[str]) -> str:
    whens = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in values)
    return f"(CASE {name_key_sql(col)} {whens} END)"


_CANON = {
    "Vulnerability_Category": ["Child-headed HH", "Female-headed HH", "PWD Member", "Elderly Head", "Standard"],
    "Aid_Type": ["Food Basket", "NFI Kit", "Cash Transfer", "Medical Kit", "Shelter Kit"],
    "Eligibility_Status": ["Eligible", "Pending Review", "Not Eligible"],
    "Distribution_Status": ["Distributed", "Pending Distribution", "Delayed", "On Hold", "Not Applicable"],
    "Cycle": ["Cycle 1", "Cycle 2", "Cycle 3", "Cycle 4"],
}
_CAMP_CANON = f"(SELECT min(s.Camp) FROM camp_sites s WHERE {name_key_sql('s.Camp')} = {name_key_sql('c.Camp')})"

NORMALIZE_CASE_VALUES_SQL = f"""{_W}
SELECT Case_ID, coalesce(camp_c, Camp) AS Camp, Family_Size,
       coalesce(cat_c, Vulnerability_Category) AS Vulnerability_Category, Vulnerability_Score,
       coalesce(aid_c, Aid_Type) AS Aid_Type, coalesce(elig_c, Eligibility_Status) AS Eligibility_Status,
       coalesce(dist_c, Distribution_Status) AS Distribution_Status, Registration_Date,
       coalesce(cyc_c, Cycle) AS Cycle, Entered_At,
       CAST((Camp IS NOT NULL AND camp_c IS NULL)::INT
          + (Vulnerability_Category IS NOT NULL AND cat_c IS NULL)::INT
          + (Aid_Type IS NOT NULL AND aid_c IS NULL)::INT
          + (Eligibility_Status IS NOT NULL AND elig_c IS NULL)::INT
          + (Distribution_Status IS NOT NULL AND dist_c IS NULL)::INT
          + (Cycle IS NOT NULL AND cyc_c IS NULL)::INT AS INT) AS Unmatched
FROM (SELECT c.*, {_CAMP_CANON} AS camp_c,
             {_canon_sql("Vulnerability_Category", _CANON["Vulnerability_Category"])} AS cat_c,
             {_canon_sql("Aid_Type", _CANON["Aid_Type"])} AS aid_c,
             {_canon_sql("Eligibility_Status", _CANON["Eligibility_Status"])} AS elig_c,
             {_canon_sql("Distribution_Status", _CANON["Distribution_Status"])} AS dist_c,
             {_canon_sql("Cycle", _CANON["Cycle"])} AS cyc_c
      FROM cases c)"""


# ---------------------------------------------------------------- clean register

def clean_case_register_into(
    spark: SparkSession, register: DataFrame, camp_sites: DataFrame, clean_folder: str, quarantine_folder: str
) -> DataFrame:
    """Stores one sound row per household, and faulty households with every rule they break, each as
    a new version of its table; returns the clean one."""
    checked = households.checked_households(register, camp_sites).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sound = F.size("Broken_Rules") == 0
        clean = write_version(checked.where(sound).select("Household_ID", *CASE_COLUMNS[1:], "Entered_At", "Merged_IDs"), clean_folder)
        write_version(checked.where(~sound), quarantine_folder)
    finally:
        checked.unpersist()
    return spark.read.parquet(clean)


def clean_case_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per household, with misspelt identifiers merged and faulty households set aside."""
    base = workspace(spark, "clean_register", data_dir)
    return clean_case_register_into(
        spark, read_case_register(spark, data_dir), read_camp_sites(spark, data_dir), f"{base}/households", f"{base}/quarantine"
    )


_HOUSEHOLD = f"regexp_replace(regexp_replace(upper(Case_ID), '{WS_RE2}+', '', 'g'), '-DUP$', '')"

CLEAN_CASE_REGISTER_SQL = f"""WITH r AS (SELECT *, {_HOUSEHOLD} AS Household_ID FROM aid_cases),
c AS (
  SELECT *, (SELECT count(DISTINCT o.Case_ID) FROM r o WHERE o.Household_ID = r.Household_ID) AS n FROM r
  QUALIFY row_number() OVER (PARTITION BY Household_ID ORDER BY Entered_At DESC, Case_ID <> Household_ID, Case_ID) = 1
)
SELECT Household_ID, Camp, Family_Size, Vulnerability_Category, Vulnerability_Score, Aid_Type, Eligibility_Status,
       Distribution_Status, Registration_Date, Cycle, Entered_At, CAST(n AS BIGINT) AS Merged_IDs
FROM (SELECT Household_ID, {_CAMP_CANON} AS Camp, Family_Size,
             {_canon_sql("Vulnerability_Category", _CANON["Vulnerability_Category"])} AS Vulnerability_Category,
             Vulnerability_Score, {_canon_sql("Aid_Type", _CANON["Aid_Type"])} AS Aid_Type,
             {_canon_sql("Eligibility_Status", _CANON["Eligibility_Status"])} AS Eligibility_Status,
             {_canon_sql("Distribution_Status", _CANON["Distribution_Status"])} AS Distribution_Status,
             Registration_Date, {_canon_sql("Cycle", _CANON["Cycle"])} AS Cycle, Entered_At, n
      FROM c)
WHERE Camp IS NOT NULL AND Vulnerability_Category IS NOT NULL AND Aid_Type IS NOT NULL AND Eligibility_Status IS NOT NULL
  AND Distribution_Status IS NOT NULL AND Cycle IS NOT NULL AND length(Household_ID) BETWEEN 1 AND 10
  AND Family_Size BETWEEN 1 AND 12 AND Vulnerability_Score BETWEEN 0 AND 100
  AND Registration_Date <= CAST(timezone('UTC', Entered_At) AS DATE)"""


# ---------------------------------------------------------------- version history

def case_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household: versions, first and latest entry, and status changes between versions."""
    return versions.case_history(read_case_register(spark, data_dir))


CASE_HISTORY_SQL = """WITH v AS (
  SELECT DISTINCT Case_ID, Entered_At, Eligibility_Status, Distribution_Status
  FROM aid_cases WHERE Entered_At IS NOT NULL
),
s AS (
  SELECT *,
    CASE WHEN lag(Entered_At) OVER w IS NOT NULL
          AND Eligibility_Status IS DISTINCT FROM lag(Eligibility_Status) OVER w THEN 1 ELSE 0 END AS ec,
    CASE WHEN lag(Entered_At) OVER w IS NOT NULL
          AND Distribution_Status IS DISTINCT FROM lag(Distribution_Status) OVER w THEN 1 ELSE 0 END AS dc,
    first_value(Eligibility_Status) OVER w_all AS fe, last_value(Eligibility_Status) OVER w_all AS le,
    first_value(Distribution_Status) OVER w_all AS fd, last_value(Distribution_Status) OVER w_all AS ld
  FROM v
  WINDOW w AS (PARTITION BY Case_ID ORDER BY Entered_At),
         w_all AS (PARTITION BY Case_ID ORDER BY Entered_At
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT Case_ID, CAST(count(*) AS BIGINT) AS Versions,
       min(Entered_At) AS First_Entered_At, max(Entered_At) AS Last_Entered_At,
       any_value(fe) AS First_Eligibility, any_value(le) AS Last_Eligibility,
       any_value(fd) AS First_Distribution, any_value(ld) AS Last_Distribution,
       CAST(sum(ec) AS INT) AS Eligibility_Changes, CAST(sum(dc) AS INT) AS Distribution_Changes
FROM s GROUP BY Case_ID"""


# ---------------------------------------------------------------- repeat registrations

def repeat_registration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households sharing camp, size, category and registration date under different IDs."""
    cases = cases_from(
        spark, data_dir, ["Camp", "Family_Size", "Vulnerability_Category", "Registration_Date"]
    )
    return quality.repeat_registration_check(cases)


REPEAT_REGISTRATION_CHECK_SQL = f"""{_W}
SELECT * FROM (
  SELECT {name_key_sql("Camp")} AS Camp_Key, Family_Size, Vulnerability_Category, Registration_Date,
         CAST(count(*) AS BIGINT) AS Households, min(Case_ID) AS First_Case_ID, max(Case_ID) AS Last_Case_ID
  FROM cases
  WHERE Camp IS NOT NULL AND Family_Size IS NOT NULL AND Vulnerability_Category IS NOT NULL
    AND Registration_Date IS NOT NULL
  GROUP BY 1, 2, 3, 4
) WHERE Households > 1
ORDER BY Households DESC, Camp_Key, Family_Size, Vulnerability_Category, Registration_Date"""
