"""Audit of how far the sources of a language differ from one another in their words.

Each source gives every term a share of its words, in parts per billion and never zero. The
divergence of one source from another adds up how far each share lies from the other's, squared and
relative to it, over all terms of the language. Most terms are missing from most sources, so the sum
starts from what it would be if no term were shared; every term that two sources do share then corrects
it. For that, each source goes through its own terms in an index by term and adds the corrections to
one number per other source.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.operators.lookup import broadcast_if_small
from caseload.session import fresh_folder

# Terms consist of ASCII letters, taken as lower case, and of all characters beyond ASCII.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
_COUNTED_TERMS = 300_000
BLOCK_POSTINGS = 1_000_000
_SHARE = "1 + (cast(1000000000 as decimal(10, 0)) * cast({0} + 1 as decimal(19, 0))) div cast({1} as decimal(19, 0))"
_COUNTS = "lang string, source string, term string, occurrences long, documents long"


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each group of a part of the table. A term comes up
    again when the counts grew too many to hold."""
    occurrences: dict[tuple[str, str], Counter] = {}
    documents: dict[tuple[str, str], Counter] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in occurrences.items():
            within = documents[lang, source]
            yield pa.record_batch(
                {
                    "lang": pa.array([lang] * len(counts), pa.string()),
                    "source": pa.array([source] * len(counts), pa.string()),
                    "term": pa.array(counts, pa.binary()).cast(pa.string()),
                    "occurrences": pa.array(counts.values(), pa.int64()),
                    "documents": pa.array([within[term] for term in counts], pa.int64()),
                }
            )
        occurrences.clear()
        documents.clear()

    for batch in batches:
        for at in range(0, len(batch), 500):
            for row in batch.slice(at, 500).to_pylist():
                group = row["lang"], row["source"]
                terms = row["text"].encode().translate(_TERM_BYTES).split()
                occurrences.setdefault(group, Counter()).update(terms)
                documents.setdefault(group, Counter()).update(set(terms))
            if sum(map(len, occurrences.values())) > _COUNTED_TERMS:
                yield from counted()
    yield from counted()


def _apart(p: np.ndarray | int, q: np.ndarray | int) -> np.ndarray:
    return (p - q) * (p - q) // q


def _block_divergence(postings: pd.DataFrame, peers: pd.DataFrame) -> pd.DataFrame:
    """The divergence of each source from every other one over the terms of one block.

    ``postings`` has ``term``, ``peer`` (number of a source) and ``share``; ``peers`` has each source
    of the language with its number ``peer`` and the share ``absent`` that it gives missing terms.
    """
    peers = peers.sort_values("peer")
    absent, size = peers.absent.to_numpy(np.int64), len(peers)
    term = pd.factorize(postings.term)[0]
    order = np.argsort(term, kind="stable")
    # The index by term: the postings of term t are those from bounds[t] to bounds[t + 1].
    term, peer, share = term[order], postings.peer.to_numpy()[order], postings.share.to_numpy(np.int64)[order]
    terms = int(term[-1]) + 1 if len(term) else 0
    bounds = np.searchsorted(term, np.arange(terms + 1))
    own = np.bincount(peer, minlength=size)
    by_peer = np.split(np.argsort(peer, kind="stable"), np.cumsum(own)[:-1])
    # Equal shares of a source count together.
    alike = pd.DataFrame({"peer": peer, "share": share}).value_counts().reset_index()
    their_peer, their_share, times = alike.peer.to_numpy(), alike["share"].to_numpy(np.int64), alike["count"].to_numpy(np.int64)
    found = []
    for group, rows in enumerate(by_peer):
        nothing = absent[group]
        sums = (terms - own[group] - own) * _apart(nothing, absent)
        np.add.at(sums, their_peer, times * _apart(nothing, their_share))
        for value, count in zip(*np.unique(share[rows], return_counts=True), strict=True):
            sums += count * _apart(value, absent)
        first, length = bounds[term[rows]], bounds[term[rows] + 1] - bounds[term[rows]]
        at = np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)
        mine, other, theirs = np.repeat(share[rows], length), peer[at], share[at]
        shared = _apart(mine, theirs) - _apart(mine, absent[other]) - _apart(nothing, theirs) + _apart(nothing, absent[other])
        np.add.at(sums, other, shared)
        others = np.arange(size) != group
        found.append(pd.DataFrame({"source": peers.source.iloc[group], "item": peers.source[others], "value": sums[others]}))
    return pd.concat(found).assign(lang=peers.lang.iloc[0])


def audit_sources(documents: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """How far each source of a language differs from every other one, and in which terms it stands out.

    ``documents`` has ``text``, ``lang`` and ``source``; nulls count as empty, other columns are ignored.
    A group is a language and a source. Terms are kept where at least ``min_documents`` rows of their
    language have them. With V kept terms that occur N times in a group, a term's share there is
    1 + floor(10^9 (count + 1) / (N + V)); a share p lies floor((p - q)^2 / q) from a share q.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has every other
    source of the language, with the sum over all kept terms of how far the group's share lies from that
    source's. Part ``term`` has the ``top_terms`` terms that the group uses more than its language does,
    by how far its share lies from the language's. Ranks go by value, then by item. A group without
    kept terms has pairs, with the value 0 if its language has no kept terms, and no terms. Repeated
    rows count as often as they occur; an empty table gives an empty one. Values must fit a long.
    """
    spark = documents.sparkSession
    path = fresh_folder(spark, "divergence")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(
        rows.mapInArrow(_term_counts, _COUNTS)
        .groupBy("lang", "source", "term")
        .agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")),
        "counts",
    )
    kept = (
        counts.groupBy("lang", "term")
        .agg(F.sum("occurrences").alias("in_language"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= min_documents)
        .drop("documents")
    )
    postings = stored(counts.drop("documents").join(kept, ["lang", "term"]), "postings")
    languages = postings.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("occurrences").alias("language_total"))
    totals = postings.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    groups = stored(
        rows.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .na.fill(0)
        .withColumn("peer", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
        .withColumn("absent", F.expr(f"if(terms = 0, 1, {_SHARE.format('0', 'total + terms')})")),
        "groups",
    )
    shares = postings.join(broadcast_if_small(groups), ["lang", "source"]).withColumn(
        "share", F.expr(_SHARE.format("occurrences", "total + terms"))
    )

    blocks = postings.count() // BLOCK_POSTINGS + 1
    by_block = shares.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("long").alias("block"), "term", "peer", "share")
    peers = spark.read.parquet(f"{path}/groups").select("lang", F.expr(f"explode(sequence(0L, {blocks - 1}L)) as block"), "source", "peer", "absent")
    pairs = (
        by_block.groupBy("lang", "block")
        .cogroup(peers.groupBy("lang", "block"))
        .applyInPandas(_block_divergence, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("part", F.lit("pair"))
    )
    terms = (
        shares.withColumn("usual", F.expr(_SHARE.format("in_language", "language_total + terms")))
        .where("share > usual")
        .selectExpr("lang", "source", "term as item", "(share - usual) * (share - usual) div usual as value", "'term' as part")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, terms)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms)).select("lang", "source", "part", "item", "value", "rank")
