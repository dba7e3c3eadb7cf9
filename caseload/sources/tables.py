"""Stored tables: create-if-absent, versions with a lasting name, and replaced outputs.

Tables are Parquet folders at caller-given paths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system (any Hadoop-compatible scheme)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf).exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on the cluster file system."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.exists(jpath) and system.getFileStatus(jpath).isDirectory()


def create_table_if_absent(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> bool:
    """Creates an empty Parquet table at ``path`` unless one exists; returns True if created."""
    if path_exists(spark, path):
        return False
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def last_version(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """The number of the newest complete version in ``folder``, of all or of those before one."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(path):
        return None
    names = [status.getPath().getName() for status in system.listStatus(path) if status.isDirectory()]
    numbers = sorted((int(n.removeprefix("version=")) for n in names if n.startswith("version=")), reverse=True)
    return next((n for n in numbers if (before is None or n < before) and path_exists(spark, f"{folder}/version={n}/_SUCCESS")), None)


def write_version(df: DataFrame, folder: str) -> str:
    """Stores ``df`` as a new version beside the earlier ones, which stay readable, and returns its
    path. A run that stops half-way leaves an incomplete version, which nothing reads."""
    spark = df.sparkSession
    number = (last_version(spark, folder) or 0) + 1
    while path_exists(spark, f"{folder}/version={number}"):
        number += 1
    df.write.parquet(f"{folder}/version={number}")
    return f"{folder}/version={number}"


def read_version(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The newest complete version in ``folder``; an empty table if there is none."""
    number = last_version(spark, folder)
    return spark.createDataFrame([], schema) if number is None else spark.read.schema(schema).parquet(f"{folder}/version={number}")


def name_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> DataFrame:
    """Gives the stored table at ``path`` a name in the session's catalog.

    The named table is created only if it is absent; an existing one is switched to ``path`` in one
    step, so queries see either all of its old rows or all of the new ones. An existing table with
    other columns is left alone and raises an error.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    location = path.replace("'", "\\'")
    if spark.catalog.tableExists(name):
        found = [(f.name, f.dataType) for f in spark.table(name).schema.fields]
        if found != [(f.name, f.dataType) for f in schema.fields]:
            raise ValueError(f"table {name} exists with other columns")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING PARQUET LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replaces the table at ``path`` with ``df`` (idempotent for a deterministic ``df``)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replaces the CSV table at ``path`` with ``df``: a header row, NULL as an empty field,
    and values exactly as stored (Spark's CSV writer trims white space unless told not to)."""
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
