"""Cleaning rules for raw text columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A clean clock fragment: one or two minute digits, a colon, two second
# digits and an optional fraction.  ``\z`` anchors at the very end, so a
# trailing newline does not match (Java's ``$`` would accept one).
CLOCK_FRAGMENT = r"^[0-9]{1,2}:[0-9]{2}(\.[0-9]+)?\z"

# An integer written in plain digits, optionally signed with '+', and not zero.
POSITIVE_INTEGER = r"^\+?0*[1-9][0-9]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c: Column | str) -> Column:
    """Remove leading and trailing spaces; empty text becomes null."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def upper_blank(c: Column | str) -> Column:
    """Upper-cased ``blank``."""
    return F.nullif(F.upper(F.trim(_col(c))), F.lit(""))


def is_one_of(c: Column | str, values: Iterable[str]) -> Column:
    """True when ``c`` equals one of ``values``; false (never null) otherwise."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def null_sentinels(c: Column | str, values: Iterable[str]) -> tuple[Column, Column]:
    """Blank ``c`` and drop placeholder values.

    Returns ``(cleaned, was_placeholder)``: the cleaned value is null where
    the trimmed text is one of ``values``; the flag is never null.
    """
    trimmed = blank(c)
    hit = is_one_of(trimmed, values)
    return F.when(hit, F.lit(None).cast("string")).otherwise(trimmed), hit


def card_scheme(method: Column | str, variant: Column | str) -> Column:
    """Card scheme from payment method and card variant.

    Visa wins over Mastercard when both words appear; PIX is recognised by
    the method alone; everything else is Unknown.
    """
    m = F.upper(F.coalesce(_col(method), F.lit("")))
    v = F.upper(F.coalesce(_col(variant), F.lit("")))
    return (
        F.when(m.contains("VISA") | v.contains("VISA"), "Visa")
        .when(m.contains("MASTER") | v.contains("MASTER"), "Mastercard")
        .when(m == "PIX", "PIX")
        .otherwise("Unknown")
    )


def partial_clock_seconds(c: Column | str) -> Column:
    """Seconds into the hour of an ``M:SS(.s)`` fragment, else null.

    The seconds part is rounded half to even (12:59.6 -> 780, 0:30.5 -> 30).
    """
    raw = _col(c)
    minutes = F.split_part(raw, F.lit(":"), F.lit(1)).cast("int")
    seconds = F.bround(F.split_part(raw, F.lit(":"), F.lit(2)).cast("double"), 0).cast("int")
    return F.when(raw.rlike(CLOCK_FRAGMENT), minutes * 60 + seconds).cast("int")


def positive_integer_text(c: Column | str) -> Column:
    """True when the trimmed text is an integer above zero; never null.

    Decimal and exponent forms ('12.5', '4.1E5') do not count.
    """
    return F.coalesce(blank(c).rlike(POSITIVE_INTEGER), F.lit(False))


def has_exponent_marker(c: Column | str) -> Column:
    """True when the text holds 'E+' (a number mangled into scientific notation)."""
    return F.coalesce(_col(c).contains("E+"), F.lit(False))


def standard_name(c: Column | str) -> Column:
    """Upper-case, collapse every run of characters outside A-Z/0-9 to one
    space, trim; empty becomes null.  Non-ASCII letters act as separators."""
    return F.nullif(F.trim(F.regexp_replace(F.upper(_col(c)), r"[^A-Z0-9]+", " ")), F.lit(""))


def decimal_text(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Parse plain decimal text; anything else (separators, words, exponents) is null."""
    raw = F.trim(_col(c))
    plain = raw.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")
    return F.when(plain, raw.try_cast(f"decimal({precision},{scale})"))
