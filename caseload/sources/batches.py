"""Keyed tables stored as a series of appended batches.

Every batch writes its own rows to its own folder and nothing else, so a batch that stopped half-way
is simply written again, and no earlier row can be lost. Readers take the greatest row of each key.
That rule depends neither on the order of batches nor on repeated rows, so at-least-once delivery
gives an exactly-once table. From time to time the batches so far are merged into one compacted
batch, which readers then start from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseload.sources.tables import last_version, path_exists

COMPACT_AFTER = 50


class KeyedBatches:
    """A table with one current row per ``key``: the one with the greatest ``order`` columns."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, key: str, order: Sequence[str]):
        self.spark, self.folder, self.schema, self.key = spark, folder, schema, key
        rest = [f.name for f in schema.fields if f.name != key and f.name not in order]
        self.row = F.struct(*order, *rest)

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Stores a batch, replacing what an earlier attempt at it left; returns its stored rows."""
        path = f"{self.folder}/batches/version={batch_id}"
        rows.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def rows(self, before: int | None = None) -> DataFrame:
        """The stored rows, possibly several of a key, of all batches or of those before one."""
        found, start = self.spark.createDataFrame([], self.schema), -1
        compacted = last_version(self.spark, f"{self.folder}/compacted", before)
        if compacted is not None:
            found, start = self.spark.read.schema(self.schema).parquet(f"{self.folder}/compacted/version={compacted}"), compacted
        if path_exists(self.spark, f"{self.folder}/batches"):
            numbered = T.StructType([*self.schema.fields, T.StructField("version", T.LongType())])
            later = self.spark.read.schema(numbered).parquet(f"{self.folder}/batches").where(F.col("version") > start)
            if before is not None:
                later = later.where(F.col("version") < before)
            found = found.unionByName(later.drop("version"))
        return found

    def greatest(self, rows: DataFrame) -> DataFrame:
        """One row per key."""
        return rows.groupBy(self.key).agg(F.max(self.row).alias("_row")).select(self.key, "_row.*").select(*[f.name for f in self.schema.fields])

    def read(self) -> DataFrame:
        """The current row of every key."""
        return self.greatest(self.rows())

    def compact(self, after: int = COMPACT_AFTER) -> None:
        """Merges all batches into a compacted one if ``after`` have come since the last. Call it
        between batches."""
        last = last_version(self.spark, f"{self.folder}/batches")
        done = last_version(self.spark, f"{self.folder}/compacted")
        if last is not None and last - (-1 if done is None else done) >= after:
            # Only an attempt that stopped can have left something there.
            self.read().write.mode("overwrite").parquet(f"{self.folder}/compacted/version={last}")
