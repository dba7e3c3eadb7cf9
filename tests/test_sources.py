"""Readers and stored tables: exact round trips through CSV and pandas, named tables with
versions, and batches of which the greatest row per key counts."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseload.schema import CASE_SCHEMA
from caseload.sources.batches import KeyedBatches
from caseload.sources.readers import load_cases, read_case_register, table_path
from caseload.sources.tables import name_table, read_version, write_csv, write_version
from tests.helpers import assert_same


def test_csv_round_trip_is_exact(spark, small_dir, scratch):
    cases = load_cases(spark, table_path(small_dir, "aid_cases"))
    path = os.path.join(scratch, "cases_csv")
    write_csv(cases, path)
    back = load_cases(spark, path, fmt="csv")
    assert back.schema == CASE_SCHEMA
    assert_same(back, cases.toPandas())


def test_pandas_frame_gets_declared_types(spark, small_dir):
    cases = load_cases(spark, table_path(small_dir, "aid_cases"))
    back = load_cases(spark, cases.toPandas())
    assert back.schema == CASE_SCHEMA
    assert_same(back, cases.toPandas())


def test_a_named_table_switches_between_versions(spark, small_dir, scratch):
    cases = load_cases(spark, table_path(small_dir, "aid_cases"))
    name = "switched_cases"
    old = name_table(spark, name, write_version(cases, scratch), CASE_SCHEMA)
    assert spark.newSession().sql(f"SELECT count(*) FROM {name}").first()[0] == cases.count()
    new = name_table(spark, name, write_version(cases.limit(3), scratch), CASE_SCHEMA)
    assert (spark.newSession().table(name).count(), new.count(), old.count()) == (3, 3, cases.count())
    with pytest.raises(ValueError, match="other columns"):
        name_table(spark, name, scratch, T.StructType(CASE_SCHEMA.fields[:2]))


def test_an_incomplete_version_is_not_read(spark, scratch):
    numbers = spark.range(3)
    write_version(numbers, scratch)
    os.makedirs(os.path.join(scratch, "version=2"))
    assert read_version(spark, scratch, numbers.schema).count() == 3
    assert write_version(numbers.limit(1), scratch).endswith("version=3")
    assert read_version(spark, scratch, numbers.schema).count() == 1
    assert read_version(spark, os.path.join(scratch, "none"), numbers.schema).count() == 0


def test_csv_values_may_hold_line_breaks_and_quotes(spark, scratch):
    odd = 'Camp "Amber"\nEast, 2\\'
    cases = spark.createDataFrame([("HH-1", odd), ("HH-2", "Camp Cedar")], "Case_ID string, Camp string")
    cases = cases.select(*[F.col(f.name) if f.name in cases.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in CASE_SCHEMA])
    write_csv(cases, f"{scratch}/cases")
    assert {r.Case_ID: r.Camp for r in load_cases(spark, f"{scratch}/cases", fmt="csv").collect()} == {"HH-1": odd, "HH-2": "Camp Cedar"}


def _versions(spark, rows):
    return spark.createDataFrame(rows, "Case_ID string, Status string, Entered_At timestamp")


def test_batches_keep_newer_rows_and_replay_cleanly(spark, scratch):
    t0 = datetime.datetime(2024, 1, 1)
    later = t0 + datetime.timedelta(days=1)
    first = _versions(spark, [(f"HH-{i}", "Pending", t0) for i in range(200)])
    table = KeyedBatches(spark, os.path.join(scratch, "keyed"), first.schema, "Case_ID", ["Entered_At"])
    assert table.read().count() == 0
    table.append(first, 0)
    updates = _versions(
        spark,
        [("HH-1", "Distributed", later), ("HH-2", "Old", t0 - datetime.timedelta(days=1)),
         ("HH-3", "Delayed", later), ("HH-3", "Delayed", later), ("HH-new", "Pending", t0)],
    )

    def check():
        stored = table.read()
        assert stored.count() == 201
        got = {r.Case_ID: r.Status for r in stored.where(F.col("Case_ID").isin("HH-1", "HH-2", "HH-3", "HH-new")).collect()}
        assert got == {"HH-1": "Distributed", "HH-2": "Pending", "HH-3": "Delayed", "HH-new": "Pending"}

    for _ in range(2):  # the second pass replays the same batch
        table.append(updates, 1)
        check()
    table.compact(after=2)
    check()
    # A batch that follows, and one that is replayed against the batches before it.
    table.append(_versions(spark, [("HH-1", "On Hold", later + datetime.timedelta(days=1))]), 2)
    assert {r.Status for r in table.read().where("Case_ID = 'HH-1'").collect()} == {"On Hold"}
    assert table.greatest(table.rows(before=1)).where("Status = 'Pending'").count() == 200


def test_register_reader_keeps_entered_at(spark, small_dir):
    register = read_case_register(spark, small_dir)
    assert "Entered_At" in register.columns
    assert register.count() >= load_cases(spark, table_path(small_dir, "aid_cases")).select("Case_ID").distinct().count()
