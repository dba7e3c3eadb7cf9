"""Continuous merge of field status reports into the case-status table.

Reports are read as a stream in arrival order and each micro-batch appends its winning reports to a
table keyed by Case_ID. By event time, the report of a case with the greatest
Updated_At (then Received_At, then Update_ID) wins, however late it arrives. Keeping the
greater report is idempotent, so a replayed batch, a resent report or a restart never
double-applies anything, and no report is dropped for lateness. Unusable reports of each
batch go to a quarantine folder keyed by batch id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caseload.operators.status import (
    REPORT_FIELDS,
    case_status_state,
    latest_usable_reports,
    quarantine_status_updates,
    status_view,
)
from caseload.plans.common import cases_from
from caseload.schema import STATUS_UPDATES_SCHEMA
from caseload.session import workspace
from caseload.sources.batches import KeyedBatches
from caseload.sources.readers import STATUS_UPDATES, read_case_register
from caseload.sources.tables import overwrite
from caseload.streaming.runner import current_load, file_stream, run_available, source_of


WINNERS_SCHEMA = T.StructType(
    [
        T.StructField("Case_ID", T.StringType()),
        T.StructField("Report_Updated_At", T.TimestampType()),
        T.StructField("Report_Received_At", T.TimestampType()),
        T.StructField("Report_Update_ID", T.LongType()),
        T.StructField("Report_Status", T.StringType()),
    ]
)


def status_stream_merge_into(
    spark: SparkSession,
    cases: DataFrame,
    register: DataFrame,
    source_dir: str,
    base: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Applies every landed report file under ``source_dir`` to ``cases`` and returns the status that
    each case carries. Winning reports are stored under ``base``, those on households that the
    register doesn't have yet included."""
    base = current_load(spark, base, source_dir, pattern)
    winners = KeyedBatches(spark, f"{base}/winning_reports", WINNERS_SCHEMA, "Case_ID", REPORT_FIELDS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            winners.append(latest_usable_reports(batch), batch_id)
            overwrite(quarantine_status_updates(batch, register), f"{base}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    stream = file_stream(spark, source_dir, STATUS_UPDATES_SCHEMA, pattern, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(apply), base)
    winners.compact()
    return status_view(case_status_state(cases, winners.read()))


def status_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the status reports of ``data_dir`` into the case-status table of its cases."""
    folder, pattern = source_of(spark, data_dir, STATUS_UPDATES)
    base = workspace(spark, "status_stream_merge", data_dir)
    return status_stream_merge_into(
        spark,
        cases_from(spark, data_dir, ["Distribution_Status"], keep_entered_at=True),
        read_case_register(spark, data_dir),
        folder,
        base,
        pattern,
    )
