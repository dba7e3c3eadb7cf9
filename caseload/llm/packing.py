"""Packing of documents into training sequences, related documents together.

Documents are cut into parts of one window. Full parts are sequences of their own and go straight
to the result. The rest of each document is dealt to shards of about ``SHARD_PARTS`` parts by content: a tree of cuts through
the space of weighted terms, learned from a sample of the whole corpus, brings related parts
together wherever they stood. Every shard builds an inverted BM25 index over its parts, with token
ids as terms and the document frequencies and mean length of the whole corpus. A seed part asks the
index for the unused parts most like it; they fill its window greedily. The last one is cut where
the window ends, and what is left of it seeds the next window, so only a shard's last window has
padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.tokens import text_encoder
from caseload.session import fresh_folder

SHARD_PARTS = 1024
K1, B = 1.2, 0.75
# Numbers in a part's vector, and parts of the sample for each shard.
DIMENSIONS, SAMPLED = 64, 16
_BLOCKS = 64
# Sequences of full parts are numbered from here, beyond those of all shards.
_FULL_SEQUENCES = 1 << 62


@lru_cache(maxsize=1)
def _random_vectors(count: int) -> np.ndarray:
    return np.random.default_rng(5).standard_normal((count, DIMENSIONS), np.float32)


@dataclass(frozen=True)
class Terms:
    """What BM25 needs to know of the whole corpus: its parts, their mean length, and the inverse
    document frequency of each token id, 0 for ids in more than half of the parts."""

    parts: int
    mean_length: float
    idf: np.ndarray

    def weights(self, idf: np.ndarray, counts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """BM25 weights of terms that occur ``counts`` times in parts of these lengths."""
        return idf * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths / self.mean_length))

    def vectors(self, parts: list[np.ndarray]) -> np.ndarray:
        """The parts' weighted terms, projected at random to ``DIMENSIONS`` numbers of length 1."""
        random = _random_vectors(len(self.idf))
        out = np.zeros((len(parts), DIMENSIONS), np.float32)
        for row, ids in zip(out, parts, strict=True):
            term, counts = np.unique(ids, return_counts=True)
            row[:] = self.weights(self.idf[term], counts, len(ids)).astype(np.float32) @ random.take(term, axis=0)
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def corpus_terms(parts: DataFrame, tokenizer_file: str, end_id: int) -> Terms:
    """Counts the parts that have each token id, over the whole table."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_file)
        # The last two numbers count the parts and their ids.
        counts = np.zeros(max(encoder.tokenizer.get_vocab_size(), end_id + 1) + 2, np.int64)
        for batch in batches:
            for data in batch.ids:
                ids = np.frombuffer(data, encoder.dtype)
                counts[ids] += 1  # once for each id, however often the part has it
                counts[-2:] += 1, len(ids)
        yield pd.DataFrame({"block": range(_BLOCKS), "counts": [b.tobytes() for b in np.array_split(counts, _BLOCKS)]})

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.iloc[:1].assign(counts=[sum(np.frombuffer(x, np.int64) for x in rows["counts"]).tobytes()])

    schema = "block int, counts binary"
    # One number for each token id reaches the driver.
    blocks = parts.select("ids").mapInPandas(count, schema).groupBy("block").applyInPandas(add_up, schema).collect()
    counts = np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(b["counts"], np.int64) for b in sorted(blocks)]])
    if not counts.any():
        return Terms(0, 1.0, np.zeros(0))
    *_, n, ids = counts.tolist()
    df = counts[:-2]
    return Terms(n, ids / n, np.maximum(np.log((n - df + 0.5) / (df + 0.5)), 0))


class ShardTree:
    """Deals vectors to shards of about ``per_shard`` of the sample's rows, near ones together.

    Each cut goes across the direction in which its rows differ most, at a wide gap near their
    middle. Rows that no cut tells apart, such as copies, are dealt to several shards by a key.
    """

    def __init__(self, sample: np.ndarray, per_shard: float):
        self.per_shard, self.shards = per_shard, 0
        self.cuts: list[tuple[np.ndarray, float]] = []
        self.below: list[list[int]] = []  # what is on either side of a cut: a cut, or ~leaf
        self.leaves: list[tuple[int, int]] = []  # first shard, number of shards
        self.root = self._grow(sample)

    def _grow(self, rows: np.ndarray) -> int:
        cut = self._cut(rows) if len(rows) >= 1.5 * self.per_shard else None
        if cut is None:
            self.leaves.append((self.shards, max(1, round(len(rows) / self.per_shard))))
            self.shards += self.leaves[-1][1]
            return ~(len(self.leaves) - 1)
        at, side = len(self.cuts), rows @ cut[0] > cut[1]
        self.cuts.append(cut)
        self.below.append([])
        self.below[at] = [self._grow(rows[~side]), self._grow(rows[side])]
        return at

    def _cut(self, rows: np.ndarray) -> tuple[np.ndarray, float] | None:
        centred = rows - rows.mean(axis=0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        places = np.sort(rows @ direction)
        gaps, left = np.diff(places), np.arange(1, len(places))
        best = int((gaps * np.minimum(left, len(places) - left) ** 2.0).argmax())
        return (direction, float(places[best] + places[best + 1]) / 2) if gaps[best] > 1e-5 else None

    def deal(self, vectors: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The shard of each vector."""
        at = np.full(len(vectors), self.root)
        if self.cuts:
            directions, limits = np.stack([d for d, _ in self.cuts]), np.array([x for _, x in self.cuts])
            below = np.array(self.below)
            while len(rows := np.flatnonzero(at >= 0)):
                cut = at[rows]
                side = np.einsum("ij,ij->i", vectors[rows], directions[cut]) > limits[cut]
                at[rows] = below[cut, side.astype(int)]
        first, several = np.array(self.leaves)[~at].T
        return first + keys % several


class Bm25Index:
    """Inverted index over the token ids of one shard's parts, weighted by the whole corpus.

    Terms in more than half of the corpus have no weight and no postings.
    """

    def __init__(self, parts: list[np.ndarray], terms: Terms):
        self.size = n = len(parts)
        lengths = np.array([len(p) for p in parts], np.int64)
        part_of = np.repeat(np.arange(n), lengths)
        ids = np.concatenate([*parts, np.empty(0, "<u4")]).astype(np.int64)
        keys, counts = np.unique(ids * n + part_of, return_counts=True)
        term, part = np.divmod(keys, max(n, 1))
        first = np.flatnonzero(np.diff(term, prepend=-1))
        df = np.diff(first, append=len(term))
        idf = terms.idf[term]
        self.part = part
        self.weight = terms.weights(idf, counts, lengths[part])
        # The postings of a part's own terms: (first posting, length) of each.
        useful = idf > 0
        order = np.argsort(part[useful].astype(np.min_scalar_type(n)), kind="stable")
        self.own_first = np.repeat(first, df)[useful][order]
        self.own_df = np.repeat(df, df)[useful][order]
        self.own_bounds = np.searchsorted(part[useful][order], np.arange(n + 1))

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every part for the distinct terms of part ``seed``."""
        own = slice(self.own_bounds[seed], self.own_bounds[seed + 1])
        first, df = self.own_first[own], self.own_df[own]
        at = np.arange(df.sum()) + np.repeat(first - np.cumsum(df) + df, df)
        return np.bincount(self.part[at], self.weight[at], self.size)


def fill_windows(parts: list[np.ndarray], window: int, terms: Terms) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (part, start in the part, length); every id is in exactly one."""
    index, used = Bm25Index(parts, terms), np.zeros(len(parts), bool)
    at, start = 0, 0  # the seed, and how much of it earlier windows hold
    while at < len(parts):
        used[at] = True
        taken = [(at, start, len(parts[at]) - start)]
        room = window - taken[0][2]
        scores = np.where(used, -np.inf, index.scores(at)) if room and not used.all() else None
        cut = None
        while room and scores is not None and scores[best := int(scores.argmax())] > -np.inf:
            length = min(room, len(parts[best]))
            taken.append((best, 0, length))
            used[best], scores[best] = True, -np.inf
            room -= length
            if length < len(parts[best]):
                cut = (best, length)
        yield taken
        at, start = cut or (int(used.argmin()) if not used.all() else len(parts), 0)


def pack(documents: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Packs every document's ids, ``end_id`` added, into sequences of at most ``window`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before the piece),
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``
    (place in the sequence). A null or empty text is a document of the end id alone. Repeated
    rows are packed as often as they occur. Other columns are ignored; an empty table gives an
    empty one.
    """
    spark = documents.sparkSession
    path = fresh_folder(spark, "packing")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_file)
        width = encoder.dtype.itemsize
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at : at + 500]
                found = [
                    (doc_id, start // width, len(ids) // width, ids[start : start + window * width])
                    for doc_id, text in zip(rows.doc_id, encoder.encode(rows.text), strict=True)
                    for ids in [text + end]
                    for start in range(0, len(ids), window * width)
                ]
                yield pd.DataFrame(found, columns=["doc_id", "start", "doc_tokens", "ids"])

    def pack_shard(shard: pd.DataFrame) -> pd.DataFrame:
        dtype = text_encoder(tokenizer_file).dtype
        shard = shard.sort_values(["doc_id", "start", "ids"], ignore_index=True)
        ids = [np.frombuffer(x, dtype).astype("<u4") for x in shard.ids]
        found, base = [], int(shard["shard"].iloc[0]) << 32
        for number, taken in enumerate(fill_windows(ids, window, shared.value[0])):
            offset = 0
            for i, start, length in taken:
                found.append((i, start, ids[i][start : start + length].tobytes(), base + number, offset))
                offset += length
        out = pd.DataFrame(found, columns=["row", "start", "ids", "sequence_id", "offset"])
        rows = shard.iloc[out.row]
        out["doc_id"], out["doc_tokens"] = rows.doc_id.values, rows.doc_tokens.values
        out["start"] += rows.start.values
        return out[["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]]

    # Ids pass through pandas as text, since it rounds large numbers where one of them is null.
    documents.select(F.col("doc_id").cast("long").cast("string"), "text").mapInPandas(
        encode, "doc_id string, start long, doc_tokens long, ids binary"
    ).write.parquet(f"{path}/parts")
    parts = spark.read.parquet(f"{path}/parts")
    terms = corpus_terms(parts, tokenizer_file, end_id)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dtype = text_encoder(tokenizer_file).dtype
        for batch in batches:
            found = terms.vectors([np.frombuffer(x, dtype) for x in batch.ids])
            yield pd.DataFrame({"vector": [v.tobytes() for v in found]})

    def widen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dtype = text_encoder(tokenizer_file).dtype
        for batch in batches:
            yield batch.assign(ids=[np.frombuffer(x, dtype).astype("<u4").tobytes() for x in batch.ids])

    is_full = F.length("ids") == window * text_encoder(tokenizer_file).dtype.itemsize
    schema = "doc_id string, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    full = (
        parts.where(is_full)
        .select(
            "doc_id",
            "start",
            "ids",
            "doc_tokens",
            (F.monotonically_increasing_id() + _FULL_SEQUENCES).alias("sequence_id"),
            F.lit(0).cast("long").alias("offset"),
        )
        .mapInPandas(widen, schema)
    )
    keyed = parts.where(~is_full).withColumn("key", F.xxhash64("doc_id", "start", "ids"))
    sample = np.zeros((0, DIMENSIONS), np.float32)
    if terms.parts >= 1.5 * SHARD_PARTS:
        # A few short vectors for each shard reach the driver.
        some = keyed.where(F.pmod(F.xxhash64("key"), F.lit(SHARD_PARTS)) < SAMPLED).select("ids")
        found = some.mapInPandas(vectors, "vector binary").toPandas().vector
        sample = np.frombuffer(b"".join(sorted(found)), np.float32).reshape(-1, DIMENSIONS)
    shared = spark.sparkContext.broadcast((terms, ShardTree(sample, SAMPLED)))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dtype = text_encoder(tokenizer_file).dtype
        terms, tree = shared.value
        for batch in batches:
            found = terms.vectors([np.frombuffer(x, dtype) for x in batch.ids]) if tree.cuts else np.zeros((len(batch), 0))
            yield batch.drop(columns="key").assign(shard=tree.deal(found, batch.key.values))

    return (
        keyed.mapInPandas(deal, "doc_id string, start long, doc_tokens long, ids binary, shard long")
        .groupBy("shard")
        .applyInPandas(pack_shard, schema)
        .unionByName(full)
        .withColumn("doc_id", F.col("doc_id").cast("long"))
    )
