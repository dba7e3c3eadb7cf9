"""Status reports per event-time week, counted while reports stream in.

Resent copies are removed by Spark's streaming de-duplication on Update_ID (its state is
checkpointed), and the counts per (week, status) are a streaming aggregation in complete
mode. There is no watermark: a report arriving weeks late still counts in the week it
describes. Each batch rewrites the small weekly table, so a replay is harmless.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseload.operators.status import with_report_week
from caseload.schema import STATUS_UPDATES_SCHEMA
from caseload.session import workspace
from caseload.sources.readers import STATUS_UPDATES
from caseload.sources.tables import overwrite, path_exists
from caseload.streaming.runner import current_load, file_stream, run_available, source_of

WEEKLY_SCHEMA = T.StructType(
    [
        T.StructField("Week_Start", T.DateType()),
        T.StructField("Status", T.StringType()),
        T.StructField("Reports", T.LongType()),
    ]
)


def weekly_counts(reports: DataFrame) -> DataFrame:
    """Streaming plan: distinct reports per (Week_Start, Status)."""
    return (
        with_report_week(reports.select("Update_ID", "Updated_At", "New_Status").dropDuplicates(["Update_ID"]))
        .groupBy("Week_Start", "Status")
        .agg(F.count(F.lit(1)).alias("Reports"))
    )


def weekly_status_reports_into(
    spark: SparkSession,
    source_dir: str,
    base: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consumes every landed report file under ``source_dir``; returns the weekly counts."""
    base = current_load(spark, base, source_dir, pattern)
    table = os.path.join(base, "weekly")
    stream = file_stream(spark, source_dir, STATUS_UPDATES_SCHEMA, pattern, max_files_per_trigger)
    writer = (
        weekly_counts(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: overwrite(batch, table))
    )
    run_available(writer, base)
    if not path_exists(spark, table):
        return spark.createDataFrame([], WEEKLY_SCHEMA)
    return spark.read.schema(WEEKLY_SCHEMA).parquet(table).orderBy("Week_Start", "Status")


def weekly_status_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly report counts from the streamed status reports of ``data_dir``."""
    folder, pattern = source_of(spark, data_dir, STATUS_UPDATES)
    base = workspace(spark, "weekly_status_reports", data_dir)
    return weekly_status_reports_into(spark, folder, base, pattern)
