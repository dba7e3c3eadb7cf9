"""Finding and collapsing passages that repeat themselves, such as a sentence said over and over.

A text is read once, word by word. Each word looks up where the words up to it occurred before. Every
such lag is followed as long as words keep matching those one lag earlier; when the match ends, it is
a run if it was long enough. Matches must be as long as their lag, so distant occurrences are looked
up by longer phrases: few lags are followed even where a phrase is frequent.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_FACTOR = 0x9E3779B97F4A7C15


def _phrases(words: list[bytes], size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Phrase lengths, doubled from ``size`` on: each with a hash of the phrase that ends at every
    word, and whether it occurs more than once. Ends where no phrase does."""
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64) | np.uint64(1)
    factor, length, found = _FACTOR, 1, codes
    for _ in range(size - 1):
        found = found[:-1] * np.uint64(factor) + codes[length:]
        length += 1
    while length < len(words):
        order = np.argsort(found, kind="stable")
        same = found[order[1:]] == found[order[:-1]]
        if not same.any():
            return
        repeated = np.zeros(len(words), bool)
        repeated[order[1:][same] + length - 1] = repeated[order[:-1][same] + length - 1] = True
        yield length, np.concatenate([np.zeros(length - 1, np.uint64), found]), repeated
        factor_of_half = np.uint64(pow(factor, length, 1 << 64))
        found = found[:-length] * factor_of_half + found[length:]
        length *= 2


def periodic_runs(words: list[bytes], min_words: int = 12) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start and then by period.

    A run is a stretch of at least ``min_words`` words, and of at least two periods, in which every
    word equals the one a period before it. The period is the smallest that holds, and no
    neighbouring word continues it.
    """
    n, size = len(words), max(1, (min_words + 1) // 2)
    levels = [(length, keys.tolist(), repeated.tolist(), defaultdict(list)) for length, keys, repeated in _phrases(words, size)]
    if not levels:
        return []
    active: dict[int, int] = {}  # lag: the first word of the match
    found: dict[tuple[int, int], int] = {}

    def end(lag: int, at: int) -> None:
        start = active.pop(lag) - lag
        if at - start >= max(min_words, 2 * lag):
            found[start, at - start] = min(lag, found.get((start, at - start), lag))

    # Inside one run, lags longer than its period say nothing new: they are not looked up until it
    # has ended. Afterwards every lag is looked up for as long as a phrase that began inside lasts.
    period, run_start, free_until = 0, 0, 0
    for i, word in enumerate(words):
        for lag in [lag for lag in active if words[i - lag] != word]:
            end(lag, i)
            if lag == period:
                period, free_until = 0, i + size
        if not period and i >= free_until:
            runs = [(first - lag, lag) for lag, first in active.items() if i - first >= lag]
            if runs:
                run_start, period = min(runs)
        for length, keys, repeated, seen in levels:
            if not repeated[i]:
                # A longer phrase that ends here does not recur either.
                break
            earlier = seen[keys[i]]
            low = bisect_left(earlier, i - 2 * length + 1)
            high = len(earlier) if length == size else bisect_left(earlier, i - length + 1)
            outside = near = high
            if period:
                outside = max(low, bisect_left(earlier, run_start + length - 1, 0, high))
                near = max(outside, bisect_left(earlier, i - period + 1, 0, high))
            for j in earlier[low:outside] + earlier[near:high]:
                lag = i - j
                if lag in active:
                    continue
                first = i + 1
                while first > lag and words[first - 1] == words[first - 1 - lag]:
                    first -= 1
                if i + 1 - first >= length:
                    active[lag] = first
            earlier.append(i)
    for lag in list(active):
        end(lag, n)
    return sorted((start, length, lag) for (start, length), lag in found.items())


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: of every run its first period stays."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def find_periodic_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """``doc_id``, ``runs`` (``start``, ``length``, ``period``, in words from 0) and ``collapsed``, the
    text's words joined by one space, without repetitions, of every row of ``documents``.

    Words are separated by ASCII white space and compared exactly. A null, empty or blank text has no
    runs and an empty ``collapsed``. Repeated rows are returned as often as they occur, other
    columns are ignored. Each text is read by itself, so nothing is shuffled.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                runs, texts = [], []
                for text in rows.column("text"):
                    words = (text.as_py() or "").encode().split()
                    runs.append(periodic_runs(words, min_words))
                    texts.append(b" ".join(collapse(words, runs[-1])))
                fields = [{"start": s, "length": n, "period": q} for found in runs for s, n, q in found]
                ends = np.cumsum([0, *map(len, runs)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(fields, _RUNS.value_type))
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "runs": lists, "collapsed": pa.array(texts, pa.binary()).cast(pa.string())})

    columns = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(find, columns)
