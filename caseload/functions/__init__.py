"""Column expressions shared by the operators: rounding, predicates, text and time."""

from caseload.functions.predicates import (
    awaiting_delivery,
    eligible_unserved,
    is_distributed,
    is_eligible,
    score_band,
)
from caseload.functions.rounding import (
    decimal_tenths,
    mean_half_up,
    pct,
    rint_tenth,
    whole_percent_even,
    whole_percent_js,
)
from caseload.functions.text import match_key, squash_spaces, trim_fold
from caseload.functions.timeutil import hours_between, utc_date, utc_week_start

__all__ = [
    "awaiting_delivery",
    "decimal_tenths",
    "eligible_unserved",
    "hours_between",
    "is_distributed",
    "is_eligible",
    "match_key",
    "mean_half_up",
    "pct",
    "rint_tenth",
    "score_band",
    "squash_spaces",
    "trim_fold",
    "utc_date",
    "utc_week_start",
    "whole_percent_even",
    "whole_percent_js",
]
