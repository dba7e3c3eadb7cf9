"""Packing of whole documents into as few training sequences as possible.

Documents longer than a sequence are cut into full pieces; everything else stays in one piece.
Pieces are placed longest first. Each goes to the open sequence that it fits best under three
capacities: tokens, documents, and the cost of attention within documents, which grows with the
square of their length. What a sequence has left of each is its residual; the best sequence is the one
whose residual is smallest afterwards, or points most in the direction of what the piece needs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.tokens import text_encoder
from caseload.session import fresh_folder

SHARD_PIECES = 20_000
# Residual tokens decide first; the other two part sequences with equally many tokens left.
WEIGHTS = (1.0, 0.001, 0.001)


def best_fit(lengths: np.ndarray, capacities: Sequence[float], weights: Sequence[float] = WEIGHTS, rule: str = "norm") -> np.ndarray:
    """The bin of each piece, numbered from 0; ``lengths`` must be in descending order.

    ``capacities`` are the tokens, pieces and attention cost (sum of squared lengths) that a bin may
    hold. A piece that alone exceeds the last one has a bin to itself. With ``rule`` ``norm`` a piece
    goes where the weighted squares of the residuals, as shares of the capacities, have the least sum
    afterwards; with ``dot``, where the weighted product of its needs and the residuals is greatest.
    """
    if rule not in ("norm", "dot"):
        raise ValueError(f"unknown rule: {rule}")
    tokens, pieces, cost = (float(c) for c in capacities)
    weights = np.asarray(weights, float)
    needs = np.stack([lengths / tokens, np.full(len(lengths), 1 / pieces), np.square(lengths, dtype=float) / cost])
    least = needs[:, -1] if len(lengths) else None
    bins, opened = np.empty(len(lengths), np.int64), 0
    # Residuals and numbers of the open bins, in the first ``size`` columns.
    left, number, size = np.empty((3, 64)), np.empty(64, np.int64), 0
    slack = 1e-9
    for i, need in enumerate(needs.T):
        after = left[:, :size] - need[:, None]
        fits = (after >= -slack).all(axis=0)
        score = weights @ np.square(after) if rule == "norm" else -((weights * need) @ left[:, :size])
        at = int(np.where(fits, score, np.inf).argmin()) if size else -1
        if at >= 0 and fits[at]:
            left[:, at] = after[:, at]
        else:
            if size == left.shape[1]:
                left, number = np.concatenate([left, np.empty_like(left)], axis=1), np.concatenate([number, np.empty_like(number)])
            at, size, opened = size, size + 1, opened + 1
            left[:, at], number[at] = 1 - need, opened - 1
        bins[i] = number[at]
        if (left[:, at] < least - slack).any():
            # Not even the smallest piece fits any more.
            size -= 1
            left[:, at], number[at] = left[:, size], number[size]
    return bins


def pack_whole(
    documents: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    end_id: int = 2,
    max_documents: int | None = None,
    max_attention: int | None = None,
    rule: str = "norm",
) -> DataFrame:
    """Packs every document's ids, ``end_id`` added, into sequences of at most ``window`` ids.

    Only documents longer than ``window`` are cut: their first piece takes what full pieces leave over.
    Sequences hold at most ``max_documents`` pieces, whose squared lengths add up to at most
    ``max_attention``; by default neither limits more than ``window`` does.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``ids_crc32``, ``sequence_id`` and
    ``offset`` (place in the sequence, without gaps). A null or empty text is a document of the end id
    alone. Repeated rows are packed as often as they occur, other columns are ignored, and an empty
    table gives an empty one.

    The pieces are stored first. Only their lengths are shuffled, in shards of about ``SHARD_PIECES``,
    each with at most a few sequences that more pieces would have filled.
    """
    spark = documents.sparkSession
    path = fresh_folder(spark, "best_fit")
    capacities = (window, max_documents or window, max_attention or window * window)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row, part = text_encoder(tokenizer_file), 0, TaskContext.get().partitionId() << 40
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                owner, piece, start, ids = [], [], [], []
                for number, text in enumerate(encoder.encode(rows.column("text").to_pylist())):
                    data = np.frombuffer(text + end, encoder.dtype).astype("<u4")
                    cuts = range((len(data) - 1) % window + 1, len(data) + 1, window)
                    for n, cut in enumerate(cuts):
                        begin = cuts[n - 1] if n else 0
                        owner.append(number)
                        piece.append(n)
                        start.append(begin)
                        ids.append(data[begin:cut].tobytes())
                yield pa.record_batch(
                    {
                        "row": part + row + np.arange(len(ids)),
                        "doc_id": rows.column("doc_id").take(pa.array(owner, pa.int64())),
                        "piece": pa.array(piece, pa.int32()),
                        "start": pa.array(start, pa.int64()),
                        "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                        "ids_crc32": pa.array(map(zlib.crc32, ids), pa.int64()),
                        "ids": pa.array(ids, pa.binary()),
                    }
                )
                row += len(ids)

    def place(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "row"], ascending=[False, True])
        bins = best_fit(shard.length.to_numpy(), capacities, rule=rule)
        # The first row of a sequence gives it its number.
        first = np.unique(bins, return_index=True)[1]
        before = shard.length.groupby(bins).cumsum() - shard.length
        return pd.DataFrame({"row": shard.row, "sequence_id": shard.row.to_numpy()[first[bins]], "offset": before})

    columns = "row long, doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, columns).write.parquet(f"{path}/pieces")
    pieces = spark.read.parquet(f"{path}/pieces")
    # Full pieces fill a sequence by themselves.
    rest = pieces.where(F.col("length") < window).select("row", "length")
    shards = max(1, round(rest.count() / SHARD_PIECES))
    placed = (
        rest.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
        .groupBy("shard")
        .applyInPandas(lambda shard: place(shard), "row long, sequence_id long, offset long")
    )
    return pieces.join(placed, "row", "left").select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "ids_crc32",
        F.coalesce("sequence_id", "row").alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).alias("offset"),
    )
