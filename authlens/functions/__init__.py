"""Column functions: each takes and returns a Spark ``Column``.

They are plain built-in expressions, so they stay inside whole-stage code
generation; no Python runs per row.
"""

from authlens.functions.cleaning import (
    blank,
    card_scheme,
    decimal_text,
    has_exponent_marker,
    is_one_of,
    null_sentinels,
    partial_clock_seconds,
    positive_integer_text,
    standard_name,
    upper_blank,
)
from authlens.functions.rates import money, pct, ratio, round_half_up, whole

__all__ = [
    "blank",
    "card_scheme",
    "decimal_text",
    "has_exponent_marker",
    "is_one_of",
    "money",
    "null_sentinels",
    "partial_clock_seconds",
    "pct",
    "positive_integer_text",
    "ratio",
    "round_half_up",
    "standard_name",
    "upper_blank",
    "whole",
]
