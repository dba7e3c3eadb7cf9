"""Quality classifier on statistics of a text.

Random Fourier features approximate a Gaussian kernel over the statistics. Each partition of the
labelled texts sums its part of the normal equations, per fold, and Spark adds the parts up; the
solution for a fold leaves that fold's texts out. Isotonic regression turns the out-of-fold
scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.labelled import MAX_LABELLED, labelled_texts

FOLDS = 4
FEATURES = 256
RIDGE = 1e-3
# Calibration works on scores rounded to this step, so its input has a fixed size.
SCORE_STEP = 0.002
BLOCK = 64

_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "sentence": b".,;:?'\"",
    "exclaim": b"!",
    "symbol": b"#*$%&|<>@^~_=+/\\{}[]()",
}


def _kind_of_byte() -> np.ndarray:
    """The place in ``_KINDS`` of each byte value; one more for all others."""
    kinds = np.full(256, len(_KINDS))
    for n, members in enumerate(_KINDS.values()):
        kinds[list(members)] = n
    return kinds


_KIND_OF_BYTE = _kind_of_byte()
N_STATISTICS = len(_KINDS) + 1 + 9


def text_statistics(text: str | None) -> np.ndarray:
    """Statistics of a whole text, each about 0 to 1 or a logarithm; all 0 without words."""
    words = (text or "").split()
    out = np.zeros(N_STATISTICS)
    if not words:
        return out
    count = len(words)
    data = np.frombuffer("".join(words).encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(_KIND_OF_BYTE[data], minlength=len(_KINDS) + 1) / len(data)
    lines = [line for line in text.split("\n") if line]
    # Junk may fill only a part of a text: the worst block of words shows it.
    # A short rest belongs to the last one.
    starts = range(0, max(1, count - BLOCK // 2), BLOCK)
    blocks = [words[a:b] for a, b in pairwise([*starts, count])]
    distinct = [len(set(b)) / len(b) for b in blocks]
    shouted = [sum(map(str.isupper, b)) / len(b) for b in blocks]
    plain = [sum(map(str.isalnum, b)) / len(b) for b in blocks]
    out[: len(kinds)] = np.sqrt(kinds)
    out[len(kinds) :] = (
        np.log1p(count) / 10,
        np.log1p(len(data) / count) / 3,
        len(set(words)) / count,
        min(distinct),
        max(shouted),
        min(plain),
        len(set(lines)) / len(lines),
        np.log1p(count / len(lines)) / 10,
        sum(map(str.__eq__, words, words[1:])) / count,
    )
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights of the Fourier features and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: str = "text") -> Column:
        """Probability that a text has label 1; a null text counts as empty."""
        model = self

        @F.pandas_udf("double")
        def probability(texts: pd.Series) -> pd.Series:
            if texts.empty:
                return pd.Series([], dtype=float)
            features = fourier_features(np.stack(texts.map(text_statistics).values), model.centre, model.scale)
            return pd.Series(np.interp(features @ model.weights, model.scores, model.probabilities))

        return probability(F.col(text))


def fourier_features(statistics: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """A constant and cosines whose inner products approximate a Gaussian kernel."""
    random = np.random.default_rng(7)
    width = np.sqrt(statistics.shape[1])
    frequencies = random.standard_normal((statistics.shape[1], FEATURES)) / width
    phases = random.uniform(0, 2 * np.pi, FEATURES)
    standard = np.clip((statistics - centre) / scale, -8, 8)
    waves = np.cos(standard @ frequencies + phases) * np.sqrt(2 / FEATURES)
    return np.column_stack([np.ones(len(waves)), waves])


def fit_quality(documents: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> QualityModel:
    """Fits the classifier on the documents that ``labels`` (``doc_id``, ``label`` 0 or 1) names,
    at most ``limit`` of them.

    Null labels are left out. With no labelled document, every text scores 0.5.
    """

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    rows = (
        labelled_texts(documents, labels, limit)
        .select(
            statistics("text").alias("statistics"),
            F.col("label").cast("double").alias("label"),
            F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold"),
        )
        .persist()
    )
    value = [F.get("statistics", n) for n in range(N_STATISTICS)]
    moments = rows.agg(F.count("*"), *[F.avg(v) for v in value], *[F.stddev_pop(v) for v in value]).first()
    if not moments[0]:
        rows.unpersist()
        flat = np.array([0.0, 1.0])
        zeros = np.zeros(N_STATISTICS)
        return QualityModel(zeros, zeros + 1, np.zeros(FEATURES + 1), flat, np.array([0.5, 0.5]))
    centre = np.array(moments[1 : N_STATISTICS + 1])
    scale = np.maximum(np.array(moments[N_STATISTICS + 1 :]), 1e-3)

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            features = fourier_features(np.stack(batch.statistics.values), centre, scale)
            both = np.column_stack([features, batch.label])
            for fold in range(FOLDS):
                own = (batch.fold == fold).values
                sums[fold] += features[own].T @ both[own]
        for fold in range(FOLDS):
            yield pd.DataFrame({"fold": fold, "row": range(FEATURES + 1), "sums": list(sums[fold])})

    def add_up(parts: pd.DataFrame) -> pd.DataFrame:
        return parts.iloc[:1].assign(sums=[np.sum(np.stack(parts.sums.values), axis=0)])

    schema = "fold int, row int, sums array<double>"
    # One row for each fold and feature, whatever the number of texts.
    parts = rows.mapInPandas(partial_sums, schema).groupBy("fold", "row").applyInPandas(add_up, schema).collect()
    equations = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
    for part in parts:
        equations[part.fold, part.row] = part.sums
    total = equations.sum(axis=0)
    weights = _solve(total)
    fold_weights = np.stack([_solve(total - own) for own in equations])

    def out_of_fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = fourier_features(np.stack(batch.statistics.values), centre, scale)
            score = np.einsum("ij,ij->i", features, fold_weights[batch.fold])
            yield pd.DataFrame({"score": np.round(score.clip(-1, 2) / SCORE_STEP) * SCORE_STEP, "label": batch.label})

    bins = rows.mapInPandas(out_of_fold, "score double, label double").groupBy("score")
    bins = bins.agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    vectors = VectorAssembler(inputCols=["score"], outputCol="features").transform(bins)
    curve = IsotonicRegression(weightCol="weight").fit(vectors)
    rows.unpersist()
    return QualityModel(centre, scale, weights, curve.boundaries.toArray(), curve.predictions.toArray())


def _solve(equations: np.ndarray) -> np.ndarray:
    """Ridge weights; the constant isn't penalised."""
    count = equations[0, 0]
    penalty = np.full(len(equations), RIDGE * max(count, 1))
    penalty[0] = 1e-9
    return np.linalg.solve(equations[:, :-1] + np.diag(penalty), equations[:, -1])
