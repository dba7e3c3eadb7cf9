"""Token ids of a corpus as ORC files, in the order of the document ids.

ORC stores the ids with run-length encoding in stripes that tasks read in parallel. Row indexes
and a Bloom filter on ``doc_id`` let a look-up of documents skip the stripes and row groups
without them. Each row holds its place in its file, so the places in the whole corpus follow
from one total per file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseload.llm.tokens import text_encoder

STRIPE_BYTES = 64 << 20


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encodes every whole text, adds ``end_id`` and writes the ids to a new folder ``path``.

    Rows are ordered by ``doc_id`` within and across files; a null ``doc_id`` comes first. A null
    or empty text has the end id alone. Repeated rows are written as often as they occur. Other
    columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place = text_encoder(tokenizer_file), 0
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                ids = [x + end for x in encoder.encode(rows.column("text").to_pylist())]
                counts = np.array([len(x) // encoder.dtype.itemsize for x in ids], np.int64)
                ends = np.cumsum(counts)
                values = np.frombuffer(b"".join(ids), encoder.dtype).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": rows.column("doc_id"),
                        "part": np.full(len(rows), TaskContext.get().partitionId(), np.int32),
                        "place": place + ends - counts,
                        "n_tokens": counts,
                        "ids": pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), values),
                    }
                )
                place += int(ends[-1])

    (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, "doc_id long, part int, place long, n_tokens long, ids array<int>")
        .write.option("compression", "zstd")
        .option("orc.stripe.size", str(STRIPE_BYTES))
        .option("orc.create.index", "true")
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids``. Filters on ``doc_id`` reach the files' indexes."""
    stored = spark.read.schema("doc_id long, part int, place long, n_tokens long, ids array<int>").orc(path)
    # One row per file: the window orders the files' totals, not the documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        stored.groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
        .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    )
    return stored.join(F.broadcast(files), "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids"
    )
