"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

MLlib has no isolation forest, so it is built from DataFrame steps:

1. Sampling. Every tree needs ψ = min(sample, n) distinct rows drawn uniformly. A seeded hash
   of the key gives each row a uniform number; a first filter keeps a pool of about
   ``3 · trees · ψ`` rows (one hash per row, no shuffle), then each pool row draws a number per
   tree and each tree keeps its ψ smallest. The pool and the per-tree candidates are bounded by
   the parameters, not by the table.
2. Growing. ``groupBy(tree).applyInPandas`` grows one tree per group of ψ rows: a random
   non-constant feature and a uniform split point per node, down to depth ⌈log₂ ψ⌉.
3. Scoring. The forest has at most ``trees · (2ψ − 1)`` nodes; it is broadcast and every case
   is scored in Arrow batches by ``mapInPandas``, with no shuffle. The score is
   2^(−E[h(x)] / c(ψ)), where a path ending in a leaf of m rows adds c(m).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EULER = 0.5772156649015329
_U53 = 2.0**53

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.LongType()),
        T.StructField("depth", T.IntegerType()),
    ]
)


def average_path_length(m: np.ndarray | float) -> np.ndarray:
    """c(m): the mean path length of an unsuccessful search in a binary search tree of m keys."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    two = m == 2
    big = m > 2
    out[two] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + _EULER) - 2.0 * (mb - 1.0) / mb
    return out


def _uniform(seed: int, *parts) -> F.Column:
    """A uniform number in [0, 1) from a seeded 64-bit hash of the given columns."""
    h = F.xxhash64(F.lit(seed), *parts)
    return F.pmod(h, F.lit(2**53)).cast("double") / _U53


def grow_tree(x: np.ndarray, rng: np.random.Generator, height_limit: int) -> list[tuple]:
    """One isolation tree over the rows of ``x``; returns (node, feature, threshold, left,
    right, size, depth) tuples, leaves having feature −1."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, -1, False)]
    while stack:
        idx, depth, parent, is_right = stack.pop()
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, len(idx), depth])
        if parent >= 0:
            nodes[parent][4 if is_right else 3] = node_id
        if depth >= height_limit or len(idx) <= 1:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            continue
        f = int(rng.choice(candidates))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        nodes[node_id][1] = f
        nodes[node_id][2] = t
        stack.append((idx[~go_left], depth + 1, node_id, True))
        stack.append((idx[go_left], depth + 1, node_id, False))
    return [tuple(n) for n in nodes]


def _grower(features: Sequence[str], seed: int, height_limit: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values("_key", kind="mergesort")
        x = pdf[list(features)].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree])
        rows = grow_tree(x, rng, height_limit)
        out = pd.DataFrame(rows, columns=["node", "feature", "threshold", "left", "right", "size", "depth"])
        out.insert(0, "tree", tree)
        return out

    return grow


def fit_isolation_forest(
    df: DataFrame,
    features: Sequence[str],
    key: str = "Case_ID",
    trees: int = 100,
    sample: int = 256,
    seed: int = 42,
    n: int | None = None,
) -> tuple[pd.DataFrame, int]:
    """Grows the forest on executors and returns its nodes (bounded size) and ψ."""
    n = df.count() if n is None else n
    if n == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    psi = min(sample, n)
    height_limit = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    pool_fraction = min(1.0, 3.0 * trees * psi / n)
    pool_size = pool_fraction * n
    tree_fraction = min(1.0, 3.0 * psi / pool_size)
    keyed = df.select(F.col(key).cast("string").alias("_key"), *[F.col(c).cast("double") for c in features])
    pool = keyed.where(_uniform(seed, F.lit("pool"), F.col("_key")) < pool_fraction)
    draws = (
        pool.select("*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
        .withColumn("_u", _uniform(seed, F.col("tree"), F.col("_key")))
        .where(F.col("_u") < tree_fraction)
    )
    ranked = draws.withColumn(
        "_r", F.row_number().over(Window.partitionBy("tree").orderBy("_u", "_key"))
    ).where(F.col("_r") <= psi)
    forest = (
        ranked.select("tree", "_key", *features)
        .groupBy("tree")
        .applyInPandas(_grower(features, seed, height_limit), schema=NODE_SCHEMA)
        .toPandas()
    )
    return forest, psi


def _forest_arrays(forest: pd.DataFrame) -> list[dict]:
    trees = []
    for _, t in forest.sort_values(["tree", "node"]).groupby("tree"):
        trees.append(
            {
                "feature": t["feature"].to_numpy(np.int64),
                "threshold": t["threshold"].to_numpy(float),
                "left": t["left"].to_numpy(np.int64),
                "right": t["right"].to_numpy(np.int64),
                "leaf_len": (t["depth"].to_numpy(float) + average_path_length(t["size"].to_numpy(float))),
            }
        )
    return trees


def path_lengths(x: np.ndarray, trees: list[dict]) -> np.ndarray:
    """Mean path length of each row of ``x`` over the trees (vectorized descent)."""
    total = np.zeros(len(x))
    rows = np.arange(len(x))
    for t in trees:
        node = np.zeros(len(x), dtype=np.int64)
        while True:
            f = t["feature"][node]
            internal = f >= 0
            if not internal.any():
                break
            fi = np.where(internal, f, 0)
            go_left = x[rows, fi] < t["threshold"][node]
            nxt = np.where(go_left, t["left"][node], t["right"][node])
            node = np.where(internal, nxt, node)
        total += t["leaf_len"][node]
    return total / max(len(trees), 1)


def score_isolation_forest(
    df: DataFrame,
    forest: pd.DataFrame,
    psi: int,
    features: Sequence[str],
    key: str = "Case_ID",
    output: str = "Anomaly_Score",
) -> DataFrame:
    """Adds the isolation score (in (0, 1], higher is more isolated) to every row of ``df``."""
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(_forest_arrays(forest))
    norm = float(average_path_length(np.array([psi], dtype=float))[0]) or 1.0
    cols = [key] + list(features)
    schema = T.StructType([df.schema[key], T.StructField(output, T.DoubleType())])

    def score(batches):
        trees = shared.value
        for pdf in batches:
            x = pdf[list(features)].to_numpy(dtype=float)
            h = path_lengths(x, trees)
            yield pd.DataFrame({key: pdf[key], output: np.power(2.0, -h / norm)})

    return df.select(*cols).mapInPandas(score, schema=schema)
