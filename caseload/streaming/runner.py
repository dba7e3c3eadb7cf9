"""Starting file streams and running them until they have consumed what has landed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from caseload.sources.tables import is_folder, path_exists


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream over a landing folder, with the declared schema.

    ``pattern`` restricts the files read (a glob on file names); ``max_files_per_trigger``
    bounds the files per micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def source_of(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str | None]:
    """(folder, file pattern) of one table in a data folder, for ``file_stream``: the table's own
    folder of part files, or the data folder and the name of the table's single file."""
    path = f"{data_dir}/{table}.parquet"
    return (path, None) if is_folder(spark, path) else (data_dir, f"{table}.parquet")


def current_load(spark: SparkSession, base: str, source_dir: str, pattern: str | None = None) -> str:
    """The folder under ``base`` for a stream's state and progress.

    Spark remembers consumed files by path, so it would take a replaced file for an old one. The files
    that a load has seen are therefore listed with size and time. While all of them are still there and
    unchanged, the load goes on; otherwise a new folder is returned, and everything is loaded afresh.
    Consumed files must stay in place.
    """
    files = spark.read.format("binaryFile")
    if pattern:
        files = files.option("pathGlobFilter", pattern)
    files = files.load(source_dir).select("path", "modificationTime", "length")
    number = 1
    while path_exists(spark, f"{base}/load={number + 1}"):
        number += 1
    if path_exists(spark, f"{base}/load={number}/files"):
        seen = spark.read.schema(files.schema).parquet(f"{base}/load={number}/files")
        if not seen.join(files, files.columns, "left_anti").isEmpty():
            number, seen = number + 1, seen.limit(0)
        files = files.join(seen, files.columns, "left_anti")
    files.write.mode("append").parquet(f"{base}/load={number}/files")
    return f"{base}/load={number}"


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Runs a stream until everything available has been processed, then stops.

    Progress is kept in ``checkpoint``: a later run resumes after the last committed batch, and
    a batch that was cut short is replayed with the same batch id.
    """
    query = writer.option("checkpointLocation", os.path.join(checkpoint, "offsets")).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
