"""Readers for the caseload tables.

All readers apply the declared schema; nothing is inferred. Paths are given by the caller: a
folder holding ``aid_cases.parquet``, ``camp_sites.parquet`` and ``status_updates.parquet``, or
explicit file paths.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caseload.schema import (
    CAMP_SITES_SCHEMA,
    CASE_REGISTER_SCHEMA,
    CASE_SCHEMA,
    DELIVERIES_SCHEMA,
    STATUS_UPDATES_SCHEMA,
)

CASE_REGISTER = "aid_cases"
CAMP_SITES = "camp_sites"
STATUS_UPDATES = "status_updates"
DELIVERIES = "deliveries"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        # Quoted values may hold line breaks.
        reader = reader.option("header", "true").option("multiLine", "true").option("escape", '"')
    return reader.load(path)


def read_case_register(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The raw case register: every entered version of every case, with Entered_At."""
    return _read(spark, table_path(data_dir, CASE_REGISTER), CASE_REGISTER_SCHEMA, fmt)


def read_camp_sites(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The camp list (one row per camp; small and fixed in size)."""
    return _read(spark, table_path(data_dir, CAMP_SITES), CAMP_SITES_SCHEMA, fmt)


def read_status_updates(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Delivery status reports from field teams."""
    return _read(spark, table_path(data_dir, STATUS_UPDATES), STATUS_UPDATES_SCHEMA, fmt)


def read_deliveries(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Every entered version of every delivery record."""
    return _read(spark, table_path(data_dir, DELIVERIES), DELIVERIES_SCHEMA, fmt)


def load_cases(spark: SparkSession, source, fmt: str = "parquet") -> DataFrame:
    """The typed case table from a file path, a pandas frame or an existing DataFrame.

    Files are read with the declared schema. Frames are cast column by column to the declared
    types, so that a frame built by hand gives the same table as a stored one.
    """
    if isinstance(source, DataFrame):
        df = source
    elif isinstance(source, pd.DataFrame):
        df = spark.createDataFrame(source)
    else:
        return _read(spark, source, CASE_SCHEMA, fmt)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in CASE_SCHEMA.fields])
