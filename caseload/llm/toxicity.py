"""Toxic passages by maximum-scoring segments.

Each word has a log-odds score between toxic and other labelled texts, with a Dirichlet prior
from the whole of them. A linear scan finds all maximal segments of a text whose scores sum to
more than any part of them could spare. Clean texts that the word scores haven't seen show how
often chance reaches a sum; by the extreme-value law that rate falls exponentially, and with it the
best passage of a text gives the probability that the text is toxic.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.labelled import MAX_LABELLED, labelled_texts

# A word also speaks through its beginnings of these lengths, so that unseen forms of it count.
BEGINNINGS = (4, 5, 6)
# Dirichlet prior: documents of either label that each form is taken to have before any is read.
PRIOR = 0.5
# Standard errors taken off a log-odds before it counts as evidence, and the least score of it.
CAUTION, LEAST = 2.0, 1.0
NEUTRAL = -0.5
GROUPS = ["clean0", "clean1", "toxic0", "toxic1"]
_WORD = re.compile(r"\w+")


def word_forms(word: str) -> list[str]:
    """The word and its beginnings, which end in a hyphen."""
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n)]


def maximal_segments(places: np.ndarray, scores: np.ndarray, gap: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first place, last place, sum), in linear time.

    ``places`` and ``scores`` give the words that score above 0, in order; every word between
    them scores ``gap``, below 0.
    """
    # First place, last place, sum before it, sum with it, and the last earlier segment that begins
    # lower. What lies between the two is never looked at again.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist(), strict=True):
        total += gap * (place - last - 1)
        first, before = place, total
        total, last = total + score, place
        # Join with earlier segments while one begins lower and ends lower than the new one.
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= before:
                at = found[at][4]
            if at < 0 or found[at][3] >= total:
                break
            first, _, before, _, lower = found[at]
            del found[at:]
            at = lower
        found.append((first, place, before, total, at))
    return [(a, b, after - before) for a, b, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Scores of the word forms that speak for toxicity, and how often chance reaches a sum: ``rate``
    segments a word of clean text reach ``LEAST``, and e-fold fewer for each 1 / ``decay`` more.
    ``share`` is that of toxic documents among the labelled ones, and ``toxic_sums`` are quantiles,
    in even steps, of the best sums that toxic texts reach."""

    forms: dict[str, float]
    rate: float = 0.0
    decay: float = 1.0
    share: float = 0.0
    toxic_sums: tuple[float, ...] = ()
    words: dict[str, float] = field(default_factory=dict, repr=False, compare=False)

    def word_score(self, word: str) -> float:
        score = self.words.get(word)
        if score is None:
            if len(self.words) > 300_000:
                self.words.clear()
            score = self.words[word] = max(self.forms.get(form, 0.0) for form in word_forms(word))
        return score

    def segments(self, words: list[str]) -> list[tuple[int, int, float]]:
        scores = np.fromiter(map(self.word_score, words), float, len(words))
        places = np.flatnonzero(scores)
        return maximal_segments(places, scores[places], NEUTRAL)

    def probability(self, total: float, n_words: int) -> float:
        """That a text is toxic whose best passage has this sum: toxic texts that do no better,
        against clean texts of this length that do as well by chance."""
        chance = (1 - self.share) * -np.expm1(-n_words * self.rate * np.exp(-self.decay * (total - LEAST)))
        toxic = self.share * (np.searchsorted(self.toxic_sums, total, "right") + 1) / (len(self.toxic_sums) + 1)
        return float(toxic / (toxic + chance))

    def passages(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """A text's probability of being toxic, and its significant passages as (first
        character, end, sum of scores)."""
        text = (text or "").lower()
        words = _WORD.findall(text)
        segments = self.segments(words)
        if not segments:
            return 0.0, []
        sure = [self.probability(total, len(words)) for _, _, total in segments]
        ends = [m.span() for m in _WORD.finditer(text)]
        found = [(ends[a][0], ends[b][1], s) for (a, b, s), p in zip(segments, sure, strict=True) if p >= 0.5]
        return float(max(sure)), found

    def passages_of(self, text: str = "text") -> Column:
        """Struct of ``score`` and ``passages``; a null or empty text scores 0 and has none.
        Places are those of the lower-cased text."""
        model = replace(self, words={})

        @F.pandas_udf("score double, passages array<struct<start: int, end: int, sum: double>>")
        def found(texts: pd.Series) -> pd.DataFrame:
            rows = [model.passages(text) for text in texts]
            return pd.DataFrame(
                {
                    "score": [score for score, _ in rows],
                    "passages": [[{"start": a, "end": b, "sum": s} for a, b, s in spans] for _, spans in rows],
                }
            )

        return found(F.col(text))


def _form_scores(counts: pd.DataFrame, clean: list[str], toxic: list[str], totals: dict[str, int]) -> dict[str, float]:
    """Cautious log-odds of the forms that are evidence, by the counts in the named columns."""
    n_clean, n_toxic = (sum(totals[c] for c in names) + 2 * PRIOR for names in (clean, toxic))
    in_clean, in_toxic = (counts[names].sum(axis=1) + PRIOR for names in (clean, toxic))
    odds = np.log(in_toxic / (n_toxic - in_toxic)) - np.log(in_clean / (n_clean - in_clean))
    score = odds - CAUTION * np.sqrt(1 / in_toxic + 1 / in_clean)
    return score[score >= LEAST].to_dict()


def fit_toxicity(documents: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> ToxicityModel:
    """Learns the word scores from the documents that ``labels`` (``doc_id``, ``label`` 0 or 1)
    names, at most ``limit`` of them.

    Counts are of documents, and of near copies, which share their first two sentences by hash
    order, only one is read. Null labels are left out; without toxic or without clean texts nothing is
    evidence.
    """

    def count_forms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(np.arange(len(batch)) // 500):
                counts = defaultdict(Counter)
                for group, text in zip(rows.group, rows.text, strict=True):
                    words = set(_WORD.findall((text or "").lower()))
                    counts[group].update({form for word in words for form in word_forms(word)})
                yield pd.DataFrame(counts).fillna(0).reindex(columns=GROUPS, fill_value=0).reset_index(names="form")

    parts = F.filter(F.split("text", r"[.\n]"), lambda part: part.rlike(r"\S"))
    sentences = F.slice(F.array_sort(F.array_distinct(F.transform(parts, lambda part: F.xxhash64(part)))), 1, 2)
    rows = (
        labelled_texts(documents, labels, limit)
        .dropDuplicates(["doc_id"])
        .where("text is not null")
        .withColumn("sentences", sentences)
        .dropDuplicates(["label", "sentences"])
        .withColumn("half", F.pmod(F.coalesce(F.get("sentences", F.lit(0)), F.lit(0)), F.lit(2)))
        .select("text", F.concat(F.when(F.col("label") == 1, "toxic").otherwise("clean"), "half").alias("group"))
        .persist()
    )
    totals = dict.fromkeys(GROUPS, 0) | {r["group"]: r["count"] for r in rows.groupBy("group").count().collect()}
    if not totals["clean0"] + totals["clean1"] or not totals["toxic0"] + totals["toxic1"]:
        rows.unpersist()
        return ToxicityModel({})
    # Forms in more than one toxic document of the sample: its bound is theirs.
    counts = (
        rows.mapInPandas(count_forms, "form string, " + ", ".join(f"{g} long" for g in GROUPS))
        .groupBy("form")
        .agg(*[F.sum(g).alias(g) for g in GROUPS])
        .where("toxic0 + toxic1 > 1")
        .toPandas()
        .set_index("form")
    )
    # Each half's clean texts are scored by what the other half has taught.
    other = {f"clean{h}": ToxicityModel(_form_scores(counts, [f"clean{1 - h}"], [f"toxic{1 - h}"], totals)) for h in (0, 1)}

    def segment_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for group, text in zip(batch.group, batch.text, strict=True):
                words = _WORD.findall((text or "").lower())
                sums = [s for _, _, s in other[f"clean{group[-1]}"].segments(words)]
                found.append((group[:-1], len(words), len(sums), sum(sums) - LEAST * len(sums), max(sums, default=None)))
            yield pd.DataFrame(found, columns=["label", "words", "segments", "excess", "best"])

    sums = rows.mapInPandas(segment_sums, "label string, words long, segments long, excess double, best double")
    steps = F.array(*[F.lit(n / 50) for n in range(51)])
    of = {
        r.label: r
        for r in sums.groupBy("label")
        .agg(
            F.sum("words").alias("words"),
            F.sum("segments").alias("segments"),
            F.sum("excess").alias("excess"),
            F.percentile_approx("best", steps).alias("best"),
        )
        .collect()
    }
    chance = of["clean"]
    rows.unpersist()
    return ToxicityModel(
        _form_scores(counts, ["clean0", "clean1"], ["toxic0", "toxic1"], totals),
        rate=(chance.segments + 1) / (chance.words + 1),
        decay=(chance.segments + 1) / (chance.excess + 1),
        share=(totals["toxic0"] + totals["toxic1"]) / sum(totals.values()),
        toxic_sums=tuple(of["toxic"].best or ()),
    )
