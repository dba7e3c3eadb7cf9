"""The audit of sources against a sum over all terms of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from caseload.llm import divergence
from caseload.llm.divergence import audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, term string, value int"


def _expected(rows, min_documents, top_terms):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p, whole = shares(own), Counter()
        parts = {"pair": [], "term": []}
        for (other_lang, other), count in counts.items():
            if other_lang == lang:
                whole.update(count)
                if other != source:
                    q = shares(count)
                    parts["pair"].append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other))
        q = shares(whole)
        parts["term"] = [(-((p[t] - q[t]) ** 2 // q[t]), t) for t in kept if own[t] and p[t] > q[t]]
        for part, items in parts.items():
            ranked = sorted(items, key=lambda x: (x[0], x[1].encode()))[: None if part == "pair" else top_terms]
            out |= {(lang, source, part, item, -value, n) for n, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("block", [7, 1_000_000])
def test_equals_sums_over_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(divergence, "_COUNTED_TERMS", 20)
    draw = random.Random(5)
    words = ["Tide", "tide", "harbour", "mast", "größe", "GRÖSSE", "naïve", "a1b", "don't", "東京", "🙂", "x_y", "\x00"]
    rows = [
        (" ".join(draw.choices(words, [9, 8, 7, 6, 5, 4, 3, 2, 2, 1, 1, 1, 1], k=draw.randint(0, 12))), draw.choice(["en", "de"]), draw.choice("abcd"))
        for _ in range(60)
    ]
    rows += [rows[0], (None, "en", None), ("tide", None, "a"), ("lonely words", "fr", "a"), ("", "fr", "b"), ("", "es", "only")]
    table = spark.createDataFrame([(n, *row, "x", 1) for n, row in enumerate(rows)], SCHEMA)
    found = [tuple(r) for r in audit_sources(table, 3, 4).collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(rows, 3, 4)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
