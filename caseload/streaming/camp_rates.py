"""Camp distribution rates kept current while case versions stream in.

Each micro-batch appends its latest case versions to a table keyed by Case_ID and compares them with
the versions of earlier batches. Where a version is newer, its case leaves its old camp and status
and enters the new ones. These moves are summed up per camp and stored with the batch; the rates are
the sums over all batches. A batch's moves depend on earlier batches alone, so a replayed batch gives
the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseload.functions.rounding import pct
from caseload.operators.versions import current_cases
from caseload.schema import CASE_REGISTER_SCHEMA
from caseload.session import workspace
from caseload.sources.batches import KeyedBatches
from caseload.sources.readers import CASE_REGISTER
from caseload.sources.tables import overwrite, path_exists
from caseload.streaming.runner import current_load, file_stream, run_available, source_of

_KEEP = ["Camp", "Eligibility_Status", "Distribution_Status"]
_LATEST_SCHEMA = T.StructType([f for f in CASE_REGISTER_SCHEMA.fields if f.name in ["Case_ID", *_KEEP, "Entered_At"]])
# Counts of eligible cases, and the status that each one counts.
_COUNTS = {"Total_Eligible": None, "Distributed": "Distributed", "Pending": "Pending Distribution", "Delayed": "Delayed"}
_MOVES_SCHEMA = T.StructType([T.StructField("Camp", T.StringType()), *[T.StructField(c, T.LongType()) for c in _COUNTS]])


def _counted(version: str, sign: int) -> F.Column:
    """What a case's version adds to the counts of its camp, or takes away."""
    eligible = F.coalesce(F.col(f"{version}.Eligibility_Status") == "Eligible", F.lit(False))
    status = F.col(f"{version}.Distribution_Status")
    return F.struct(
        F.col(f"{version}.Camp").alias("Camp"),
        *[
            (F.when(eligible if value is None else eligible & (status == value), sign).otherwise(0)).cast("long").alias(name)
            for name, value in _COUNTS.items()
        ],
    )


def camp_rates_from_moves(moves: DataFrame) -> DataFrame:
    """Camp rates from all moves so far, lowest coverage first. Camps left without eligible cases have
    a total of 0 and no rate."""
    return (
        moves.groupBy("Camp")
        .agg(*[F.sum(c).alias(c) for c in _COUNTS])
        .withColumn("Distribution_Rate_Pct", pct(F.col("Distributed"), F.col("Total_Eligible")))
        .orderBy(F.col("Distribution_Rate_Pct").asc_nulls_last(), F.col("Camp").asc_nulls_last())
    )


def read_moves(spark: SparkSession, base: str, through: int | None = None) -> DataFrame:
    """The stored moves of all batches, or of those up to one."""
    if not path_exists(spark, f"{base}/moves"):
        return spark.createDataFrame([], _MOVES_SCHEMA)
    moves = spark.read.schema(T.StructType([*_MOVES_SCHEMA.fields, T.StructField("batch", T.LongType())])).parquet(f"{base}/moves")
    return moves if through is None else moves.where(F.col("batch") <= through)


def update_camp_rates(spark: SparkSession, batch: DataFrame, base: str, batch_id: int) -> None:
    """Stores one batch of case versions with its moves.

    The camps whose figures changed are written under ``changes/batch=<id>`` with their new rates. A
    camp that lost its last eligible case is among them, with a total of 0.
    """
    versions = KeyedBatches(spark, f"{base}/latest_versions", _LATEST_SCHEMA, "Case_ID", ["Entered_At"])
    stored = versions.append(current_cases(batch, _KEEP, keep_entered_at=True), batch_id)
    row = F.struct("Entered_At", *_KEEP)
    earlier = versions.greatest(versions.rows(before=batch_id).join(stored.select("Case_ID"), "Case_ID", "left_semi"))
    compared = stored.select("Case_ID", row.alias("new")).join(earlier.select("Case_ID", row.alias("old")), "Case_ID", "left")
    moves = (
        compared.where("old is null or new.Entered_At > old.Entered_At")
        .select(F.inline(F.array(_counted("new", 1), _counted("old", -1))))
        .groupBy("Camp")
        .agg(*[F.sum(c).alias(c) for c in _COUNTS])
        .where(" or ".join(f"{c} <> 0" for c in _COUNTS))
    )
    overwrite(moves, f"{base}/moves/batch={batch_id}")
    moved = spark.read.schema(_MOVES_SCHEMA).parquet(f"{base}/moves/batch={batch_id}").select(F.col("Camp").alias("_camp"))
    rates = camp_rates_from_moves(read_moves(spark, base, batch_id))
    changed = rates.join(F.broadcast(moved), F.col("Camp").eqNullSafe(F.col("_camp")), "left_semi")
    overwrite(changed, f"{base}/changes/batch={batch_id}")
    versions.compact()


def streaming_camp_distribution_rate_into(
    spark: SparkSession,
    source_dir: str,
    base: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consumes every landed register file under ``source_dir`` and returns the camp rates."""
    base = current_load(spark, base, source_dir, pattern)
    stream = file_stream(spark, source_dir, CASE_REGISTER_SCHEMA, pattern, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: update_camp_rates(spark, batch, base, batch_id)
    )
    run_available(writer, base)
    return camp_rates_from_moves(read_moves(spark, base)).where("Total_Eligible > 0")


def streaming_camp_distribution_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Camp distribution rates from the streamed register of ``data_dir``."""
    folder, pattern = source_of(spark, data_dir, CASE_REGISTER)
    base = workspace(spark, "streaming_camp_distribution_rate", data_dir)
    return streaming_camp_distribution_rate_into(spark, folder, base, pattern)
