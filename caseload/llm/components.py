"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A task holds at most about so many nodes while it joins its own links.
TASK_NODES = 1_000_000


def join_within_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links every node directly to the smallest one that a task's own links lead to."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    def stars() -> pd.DataFrame:
        found = [(node, top(node)) for node in above]
        return pd.DataFrame([(a, b) for a, b in found if a != b], columns=["a", "b"], dtype="int64")

    for batch in batches:
        for a, b in zip(batch.a.tolist(), batch.b.tolist(), strict=True):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
        if len(above) > TASK_NODES:
            yield stars()
            above.clear()
    yield stars()


def connected_components(links: DataFrame, path: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node that ``links`` (``a``,
    ``b``) names.

    Each task first joins the links that it holds, which leaves few rounds to do, and none but the last
    where the links are few. Every round first links a node's larger neighbours to its smallest one,
    then its smaller neighbours, until each component is a star. Rounds are stored under the new folder ``path``,
    so a lost executor costs one round at most, and their number grows with the logarithm of the
    largest component.
    """
    spark = links.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def star(edges: DataFrame, large: bool) -> DataFrame:
        """Edges (larger, smaller) with each node's neighbours linked to the smallest of them."""
        if large:
            near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
            return near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = stored(edges.mapInPandas(join_within_task, "a long, b long").distinct(), "0")
    number, before = 0, None
    state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    while (now := edges.agg(state.alias("s")).first().s) != before:
        number, before = number + 1, now
        edges = stored(star(star(edges, large=True), large=False), str(number))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
