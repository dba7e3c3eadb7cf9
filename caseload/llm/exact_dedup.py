"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, so a sort-merge join with it shuffles only
the new digests. A batch is reduced to its distinct texts, those that the index already has are
dropped by an anti-join, and the rest is appended.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


def text_digest(text: str = "text") -> Column:
    """SHA-256 in hexadecimal of a text with A-Z in lower case; null counts as empty."""
    value = F.coalesce(text, F.lit(""))
    # Texts of ASCII characters alone take the faster function; elsewhere it would change
    # letters other than A-Z.
    is_ascii = F.octet_length(value) == F.char_length(value)
    folded = F.when(is_ascii, F.lower(value)).otherwise(
        F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.sha2(folded, 256)


class DigestIndex:
    """The digests seen so far, each with the document that stands for its text.

    ``path`` is a folder on shared storage. A later session that opens the same path with the
    same number of buckets goes on with the index stored there.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, doc_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Appends the texts that the index doesn't have, each under its largest ``doc_id``.

        ``digests`` has ``doc_id`` and ``digest``. Adding a batch again changes nothing.
        """
        distinct = digests.groupBy("digest").agg(F.max("doc_id").alias("doc_id"))
        new = distinct.join(self.read().hint("merge"), "digest", "left_anti")
        # Dealt by the number of the bucket, so that each bucket is written by one task.
        new.repartition(self.buckets, F.pmod(F.hash("digest"), F.lit(self.buckets))).select("digest", "doc_id").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)
