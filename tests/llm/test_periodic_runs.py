"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random

import pytest

from caseload.llm.periodic_runs import collapse, find_periodic_runs, periodic_runs


def _all_runs(words, min_words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(min_words, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_an_exhaustive_search(seed):
    draw = random.Random(seed)
    for _ in range(150):
        letters = [b"a", b"b", b"c", b"d"][: draw.randint(1, 4)]
        phrases = [draw.choices(letters, k=draw.randint(1, 15)) for _ in range(3)]
        words = []
        while len(words) < draw.randint(1, 150):
            words += draw.choice(phrases) * draw.randint(1, 6)
            words = words[: len(words) - draw.randint(0, 3)]
        min_words = draw.choice([2, 5, 12])
        assert periodic_runs(words, min_words) == _all_runs(words, min_words)


def test_a_frequent_phrase_in_a_very_long_text_stays_cheap():
    assert periodic_runs([b"x"] * 60_000) == [(0, 60_000, 1)]
    assert periodic_runs([b"x", b"y", b"z"] * 20_000 + [b"x"]) == [(0, 60_001, 3)]


def test_the_first_period_of_a_run_stays():
    words = b"so it goes on and on and on and on and on and on and on at last".split()
    assert periodic_runs(words) == [(3, 13, 2)]
    assert b" ".join(collapse(words, [(3, 13, 2)])) == b"so it goes on and at last"


def test_every_row_is_returned(table, odd_rows):
    rows = [*odd_rows, (7, "ab cd\t\nef " * 5)]
    found = find_periodic_runs(table(rows)).collect()
    expected = [(i, " ".join((text or "").split())) for i, text in odd_rows if i != 7] + [(7, "ab cd ef")]
    assert sorted(((r.doc_id, r.collapsed) for r in found), key=str) == sorted(expected, key=str)
    assert [tuple(r.runs[0]) for r in found if r.doc_id == 7] == [(0, 15, 3)]
    assert find_periodic_runs(table([])).count() == 0
