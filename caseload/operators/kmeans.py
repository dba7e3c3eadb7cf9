"""K-Means over weighted points, with all starts advanced together.

One aggregate per round moves the centers of every start, so ten starts take as many Spark jobs as
the slowest of them. Only centers reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Center = list[float]


def _with_distances(points: DataFrame, columns: Sequence[str], centers: Sequence[Sequence[str]]) -> DataFrame:
    """Adds ``_least``, the squared distance to the nearest center, and ``_nearest``, its index (of
    equally near ones the first). Coordinates are SQL expressions, which Spark parses far faster than
    it takes in hundreds of single column operations."""
    distances = {
        f"_d{i}": F.expr(" + ".join(f"(`{c}` - {v}) * (`{c}` - {v})" for c, v in zip(columns, center, strict=True)))
        for i, center in enumerate(centers)
    }
    least = f"least({', '.join(distances)})" if len(distances) > 1 else "_d0"
    first = "CASE " + " ".join(f"WHEN {name} = _least THEN {i}" for i, name in enumerate(distances)) + " END"
    return points.withColumns(distances).withColumn("_least", F.expr(least)).withColumn("_nearest", F.expr(first)).drop(*distances)


def nearest_center(points: DataFrame, columns: Sequence[str], centers: Sequence[Center], name: str) -> DataFrame:
    """Adds the index of each point's nearest center as ``name``."""
    found = _with_distances(points, columns, [[f"({v!r}D)" for v in center] for center in centers])
    return found.withColumnRenamed("_nearest", name).drop("_least")


def _per_start(points: DataFrame, columns: Sequence[str], starts: dict[int, list[Center]]) -> DataFrame:
    """Every point once for each start, with the distances to the start's centers."""
    # An array keeps the generated code the same from round to round, so that it is compiled once.
    rows = ", ".join(f"array({', '.join(f'{v!r}D' for v in (float(number), *chain(*centers)))})" for number, centers in starts.items())
    frame = points.select("weight", *columns, F.expr(f"explode(array({rows})) AS _start")).withColumn("start", F.expr("int(_start[0])"))
    width, count = len(columns), len(next(iter(starts.values())))
    if not count:
        return frame.withColumn("_least", F.lit(1.0))
    return _with_distances(frame, columns, [[f"_start[{1 + i * width + j}]" for j in range(width)] for i in range(count)])


def _first_centers(points: DataFrame, columns: Sequence[str], k: int, restarts: int, seed: int) -> dict[int, list[Center]]:
    """``k`` points for each start, drawn one by one with chances that grow with the squared
    distance to those drawn before. Where points run out, the first center is repeated."""
    starts: dict[int, list[Center]] = {number: [] for number in range(restarts)}
    for place in range(k):
        bits = F.xxhash64(F.lit(seed), F.lit(place), "start", *columns).bitwiseAND((1 << 52) - 1)
        # The least of exponential waiting times falls on each point in proportion to its rate.
        waiting = F.when(F.col("_least") > 0, -F.log((bits + 1) / float(1 << 52)) / (F.col("_least") * F.col("weight")))
        drawn = _per_start(points, columns, starts).groupBy("start").agg(F.min_by(F.array(*columns), waiting))
        for start, point in drawn.collect():
            starts[start].append(list(point) if point else starts[start][0])
    return starts


def _step(points: DataFrame, columns: Sequence[str], starts: dict[int, list[Center]]) -> dict[int, tuple[float, list[Center]]]:
    """For each start the cost of its centers, and the means of the points nearest to each. A center
    without points moves to one of the points farthest from all centers."""
    means_of = ", ".join(f"sum(`{c}` * weight) / sum(weight)" for c in columns)
    moved = _per_start(points, columns, starts).groupBy("start", F.col("_nearest").alias("cluster"))
    moved = moved.agg(F.expr("sum(_least * weight) AS cost"), F.expr(f"array({means_of}) AS mean"))
    costs: dict[int, list[float]] = {number: [] for number in starts}
    means: dict[int, dict[int, Center]] = {number: {} for number in starts}
    for row in moved.collect():
        costs[row.start].append(row.cost)
        means[row.start][row.cluster] = list(row["mean"])
    out = {}
    for number, old in starts.items():
        empty = [i for i in range(len(old)) if i not in means[number]]
        if empty:
            far = _per_start(points, columns, {number: old}).where("_least > 0")
            far = far.orderBy(F.desc("_least"), *columns).limit(len(empty)).select(*columns).collect()
            means[number] |= {i: list(row) for i, row in zip(empty, far, strict=False)}
        out[number] = math.fsum(costs[number]), [means[number].get(i, old[i]) for i in range(len(old))]
    return out


def fit_kmeans(points: DataFrame, columns: Sequence[str], k: int = 4, restarts: int = 10, seed: int = 42) -> list[Center]:
    """The ``k`` centers of the start with the least sum of squared distances.

    ``points`` has distinct points in ``columns`` and a ``weight``; it is read once a round, so keep it
    stored. Every start goes on until its centers rest. The sum falls in each round before that, which
    ends the search without a limit on rounds.
    """
    starts = _first_centers(points, columns, k, restarts, seed)
    costs, settled = dict.fromkeys(starts, math.inf), []
    while starts:
        for number, (cost, centers) in _step(points, columns, starts).items():
            shift = max(abs(a - b) for new, old in zip(centers, starts[number], strict=True) for a, b in zip(new, old, strict=True))
            if shift < 1e-9 or cost >= costs[number]:
                settled.append((cost, number, centers))
                del starts[number]
            else:
                starts[number], costs[number] = centers, cost
    return min(settled)[2]
