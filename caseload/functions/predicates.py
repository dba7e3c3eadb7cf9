"""Named case predicates and derived labels.

Text compares exactly as stored: case and spaces matter, and NULL matches nothing. The three
meanings of "unserved" are kept apart on purpose:

* ``awaiting_delivery``: eligible and Pending Distribution or Delayed (coverage gap lists);
* ``eligible_unserved``: eligible and any known status other than Distributed (includes On Hold);
* ``not_distributed``: any case whose status is not Distributed, eligibility not tested.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ELIGIBLE = "Eligible"
DISTRIBUTED = "Distributed"

# Score band labels and their lower bounds, highest first.
SCORE_BANDS = [
    ("Critical (75-100)", 75),
    ("High (55-74)", 55),
    ("Medium (35-54)", 35),
]
LOWEST_BAND = "Low (0-34)"
SCORE_BAND_ORDER = [b for b, _ in SCORE_BANDS] + [LOWEST_BAND]


def is_eligible(prefix: str = "") -> Column:
    """Eligibility_Status equals 'Eligible' exactly; NULL is false."""
    return F.coalesce(F.col(prefix + "Eligibility_Status") == ELIGIBLE, F.lit(False))


def is_distributed(prefix: str = "") -> Column:
    """Distribution_Status equals 'Distributed' exactly; NULL is false."""
    return F.coalesce(F.col(prefix + "Distribution_Status") == DISTRIBUTED, F.lit(False))


def status_is(value: str) -> Column:
    return F.coalesce(F.col("Distribution_Status") == value, F.lit(False))


def eligibility_is(value: str) -> Column:
    return F.coalesce(F.col("Eligibility_Status") == value, F.lit(False))


def awaiting_delivery() -> Column:
    """Eligible and Pending Distribution or Delayed: the coverage gap."""
    return is_eligible() & F.coalesce(
        F.col("Distribution_Status").isin("Pending Distribution", "Delayed"), F.lit(False)
    )


def eligible_unserved() -> Column:
    """Eligible with a known status that is not Distributed (On Hold and variants count)."""
    return is_eligible() & F.coalesce(F.col("Distribution_Status") != DISTRIBUTED, F.lit(False))


def score_band(score: Column) -> Column:
    """Band of a score: Critical from 75, High from 55, Medium from 35, else (and NULL) Low."""
    expr = None
    for label, lower in SCORE_BANDS:
        expr = (F.when(score >= lower, label) if expr is None else expr.when(score >= lower, label))
    return expr.otherwise(LOWEST_BAND)


def band_rank(band: Column) -> Column:
    """Position of a band label in Critical, High, Medium, Low order."""
    expr = None
    for i, label in enumerate(SCORE_BAND_ORDER):
        expr = F.when(band == label, i) if expr is None else expr.when(band == label, i)
    return expr
