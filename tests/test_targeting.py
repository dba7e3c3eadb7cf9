"""Targeting cutoffs and the order of need on rows worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from caseload.operators.targeting import served_by_need, targeting_scenarios

SCHEMA = "Camp string, Vulnerability_Score decimal(5,1), Family_Size int, Eligibility_Status string, Distribution_Status string"


def _cases(spark, *rows):
    return spark.createDataFrame([(c, None if s is None else Decimal(s), *rest) for c, s, *rest in rows], SCHEMA)


def test_cutoffs_count_cases_on_and_beside_them(spark):
    cases = _cases(
        spark,
        ("A", "60.0", 2, "Eligible", None),
        ("A", "59.9", 6, "Not Eligible", None),
        ("A", "59.9", 5, "Eligible", None),
        ("A", None, None, None, None),
        ("A", "100.0", None, None, None),
        ("A", None, 15, "Eligible", None),
    )
    found = {(r.Min_Score, r.Min_Size): tuple(r)[2:] for r in targeting_scenarios(cases).collect()}
    assert len(found) == 101 * 12
    assert found[60, 6] == (4, 23, 2, 1)
    assert found[59, 6] == (5, 28, 2, 0)
    assert found[100, 12] == (2, 15, 1, 2)
    assert found[0, 1] == (5, 28, 2, 0)
    assert {tuple(r)[2:] for r in targeting_scenarios(cases.limit(0)).collect()} == {(0, 0, 0, 0)}


def test_need_order_with_ties_and_one_sided_camps(spark):
    served, pending, delayed = "Distributed", "Pending Distribution", "Delayed"
    cases = _cases(
        spark,
        *[("A", s, 1, "Eligible", served) for s in ("90", "50")],
        *[("A", s, 1, "Eligible", w) for s, w in (("50", pending), ("70", delayed), ("20", pending))],
        ("A", "99", 1, "Not Eligible", pending),
        ("A", None, 1, "Eligible", pending),
        ("A", "99", 1, "Eligible", None),
        ("B", "10", 1, "Eligible", served),
        (None, "10", 1, "Eligible", served),
        (None, "20", 1, "Eligible", delayed),
    )
    found = {r.Camp: tuple(r)[1:] for r in served_by_need(cases).collect()}
    # Camp A: 90 is above all three; 50 ties with one and is above one.
    assert found == {"A": (2, 3, pytest.approx(75.0)), None: (1, 1, 0.0)}
