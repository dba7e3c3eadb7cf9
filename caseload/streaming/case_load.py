"""Incremental loading of arriving case register rows into the case table.

Each micro-batch appends its latest versions to a table keyed by Case_ID, in which the latest
Entered_At counts, so late or repeated rows never hide newer data, and replaying a batch changes
nothing. The case table is the latest
versions that meet the declared constraints; failing latest versions of each batch are
written to a quarantine folder keyed by batch id (idempotent on replay).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators.loading import failed_rule, split_by_constraints
from caseload.operators.versions import current_cases
from caseload.schema import CASE_REGISTER_SCHEMA
from caseload.session import workspace
from caseload.sources.batches import KeyedBatches
from caseload.sources.readers import CASE_REGISTER
from caseload.sources.tables import overwrite
from caseload.streaming.runner import current_load, file_stream, run_available, source_of


def _latest_versions(spark: SparkSession, base: str) -> KeyedBatches:
    return KeyedBatches(spark, f"{base}/latest_versions", CASE_REGISTER_SCHEMA, "Case_ID", ["Entered_At"])


def load_batch(spark: SparkSession, batch: DataFrame, base: str, batch_id: int) -> None:
    """Stores the latest version of each case in a batch, and those that break a constraint also in
    the quarantine."""
    stored = _latest_versions(spark, base).append(current_cases(batch, keep_entered_at=True), batch_id)
    failing = stored.withColumn("Failed_Rule", failed_rule()).where(F.col("Failed_Rule").isNotNull())
    overwrite(failing, f"{base}/quarantine/batch={batch_id}")


def incremental_case_load_into(
    spark: SparkSession,
    source_dir: str,
    base: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consumes every landed register file under ``source_dir`` into the case table at ``base``.

    Progress is checkpointed under ``base``; a rerun resumes after the last committed batch.
    """
    base = current_load(spark, base, source_dir, pattern)
    stream = file_stream(spark, source_dir, CASE_REGISTER_SCHEMA, pattern, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: load_batch(spark, batch, base, batch_id)
    )
    run_available(writer, base)
    versions = _latest_versions(spark, base)
    versions.compact()
    return split_by_constraints(versions.read())[0]


def incremental_case_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the register of ``data_dir`` into a case table under the checkpoint folder."""
    folder, pattern = source_of(spark, data_dir, CASE_REGISTER)
    base = workspace(spark, "incremental_case_load", data_dir)
    return incremental_case_load_into(spark, folder, base, pattern)
