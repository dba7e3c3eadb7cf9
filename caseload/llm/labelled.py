"""A bounded sample of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LABELLED = 40_000


def labelled_texts(documents: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (int) of at most ``limit`` labelled documents, drawn by a
    hash of the id. Null labels are left out. Spark sends the sampled labels, which ``limit``
    bounds, to the documents, so no text is shuffled."""
    sample = (
        labels.where("label is not null and doc_id is not null")
        .select("doc_id", F.col("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(limit)
    )
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
