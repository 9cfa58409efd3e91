"""Conform each gateway's raw rows onto one shared contract.

A gateway is described by a mapping ``contract column -> Column`` over its
raw rows, so a further gateway is one more mapping.  ``conform`` evaluates
all gateways in one projection: each contract column is a ``CASE`` on the
vendor over the gateways' rules (a rule shared by every gateway is used as
is).  The keyed rows are therefore read once, with no union of filtered
copies that would make Spark evaluate the keying twice.  Every rule is a
built-in expression (no UDF).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.cleaning import (
    blank,
    card_scheme,
    has_exponent_marker,
    is_one_of,
    null_sentinels,
    partial_clock_seconds,
    positive_integer_text,
    decimal_text,
)
from authlens.sources.feed import DELIVERY_COLUMNS

KEY_COLUMNS = ("transaction_key", "record_hash", "record_occurrence")

# The shared contract, in output order.
CONTRACT_COLUMNS: tuple[str, ...] = (
    "transaction_key", "record_hash", "record_occurrence", "gateway",
    "merchant_account", "psp_reference", "scheme_reference", "has_precision_lost_scheme_ref",
    "creation_clock_raw", "creation_seconds_into_hour", "created_at", "has_resolvable_timestamp",
    "source_timezone",
    "currency", "amount",
    "payment_method_raw", "card_product", "card_scheme", "card_bin", "has_invalid_card_bin",
    "has_usable_card_last_4",
    "transaction_type_raw", "transaction_initiator", "fan_reference", "has_placeholder_fan_reference",
    "fan_email_token", "fan_ip", "fan_country", "billing_country", "issuer_country",
    "issuer_name", "issuer_bin",
    "gateway_status", "is_approved", "authorisation_code", "has_sentinel_auth_code",
    "decline_reason_raw", "has_auth_code_contamination",
    "avs_response_raw", "cvc2_response_raw", "three_ds_enrolment_raw", "three_ds_outcome_raw",
)

# Placeholder values standing in for a real value.
PLACEHOLDER_FAN_REFERENCE = ("5",)
PLACEHOLDER_AUTH_CODES = ("00000", "000000")
PLACEHOLDER_COUNTRY = ("N/A",)


def _null_text() -> Column:
    return F.lit(None).cast("string")


def _shared() -> dict[str, Column]:
    """Rules that are the same on every gateway."""
    bin_ok = positive_integer_text("card_bin")
    return {
        "gateway": F.col("vendor"),
        "merchant_account": blank("merchant_account"),
        "psp_reference": blank("psp_reference"),
        "creation_clock_raw": blank("creation_date_ts"),
        "creation_seconds_into_hour": partial_clock_seconds("creation_date_ts"),
        "created_at": F.lit(None).cast("timestamp"),
        "has_resolvable_timestamp": F.lit(False),
        "source_timezone": F.coalesce(blank("creation_date_time_zone"), F.lit("UNSPECIFIED")),
        "currency": blank("currency"),
        "amount": decimal_text("amount"),
        "payment_method_raw": blank("payment_method"),
        "card_product": blank("payment_method_variant"),
        "card_scheme": card_scheme("payment_method", "payment_method_variant"),
        "card_bin": F.when(bin_ok, blank("card_bin")),
        "has_invalid_card_bin": ~bin_ok,
        "has_usable_card_last_4": F.lit(False),
        "transaction_type_raw": blank("transaction_type"),
        "fan_email_token": blank("shopper_email"),
        "fan_ip": blank("shopper_ip"),
        "billing_country": blank("billing_country"),
        "issuer_country": blank("issuer_country"),
        "issuer_name": blank("issuer_name"),
        "gateway_status": blank("acquirer_response"),
        "is_approved": F.coalesce(F.col("acquirer_response") == "Approved", F.lit(False)),
        "avs_response_raw": blank("avs_response"),
        "cvc2_response_raw": blank("cvc2_response"),
    }


def _type_tag() -> Column:
    return F.trim(F.coalesce(F.col("transaction_type"), F.lit("")))


def vendor1_rules() -> dict[str, Column]:
    """vendor1: MIT tag or blank, placeholder fan reference, decline text in
    the authorisation-code column, 3-D Secure enrolment in the directory column."""
    fan_ref, fan_placeholder = null_sentinels("shopper_reference", PLACEHOLDER_FAN_REFERENCE)
    country = F.when(F.upper(F.trim(F.col("shopper_country"))).isin(*PLACEHOLDER_COUNTRY), _null_text()).otherwise(
        blank("shopper_country")
    )
    rules = _shared()
    rules.update({
        "scheme_reference": blank("scheme_reference"),
        "has_precision_lost_scheme_ref": has_exponent_marker(F.col("scheme_reference")),
        "transaction_initiator": F.when(_type_tag() == "MIT", "MIT").otherwise("UNKNOWN"),
        "fan_reference": fan_ref,
        "has_placeholder_fan_reference": fan_placeholder,
        "fan_country": country,
        "issuer_bin": _null_text(),
        "authorisation_code": _null_text(),
        "has_sentinel_auth_code": F.lit(False),
        "decline_reason_raw": F.coalesce(blank("raw_acquirer_response"), blank("authorisation_code")),
        "has_auth_code_contamination": (
            ~F.coalesce(F.col("acquirer_response") == "Approved", F.lit(False))
            & blank("authorisation_code").isNotNull()
        ),
        "three_ds_enrolment_raw": blank("three_d_directory_response"),
        "three_ds_outcome_raw": blank("three_d_authentication_response"),
    })
    return rules


def vendor2_rules() -> dict[str, Column]:
    """vendor2: C/M tags, placeholder authorisation codes, 3-D Secure outcome
    in the directory column, issuer BIN of its own, no fan reference."""
    auth_code, auth_placeholder = null_sentinels("authorisation_code", PLACEHOLDER_AUTH_CODES)
    tag = _type_tag()
    rules = _shared()
    rules.update({
        "scheme_reference": _null_text(),
        "has_precision_lost_scheme_ref": F.lit(False),
        "transaction_initiator": F.when(tag == "C", "CIT_ASSUMED").when(tag == "M", "MIT_ASSUMED").otherwise("UNKNOWN"),
        "fan_reference": _null_text(),
        "has_placeholder_fan_reference": F.lit(False),
        "fan_country": blank("shopper_country"),
        "issuer_bin": blank("issuer_bin"),
        "authorisation_code": auth_code,
        "has_sentinel_auth_code": auth_placeholder,
        "decline_reason_raw": blank("raw_acquirer_response"),
        "has_auth_code_contamination": F.lit(False),
        "three_ds_enrolment_raw": _null_text(),
        "three_ds_outcome_raw": blank("three_d_directory_response"),
    })
    return rules


GATEWAYS: dict[str, Callable[[], dict[str, Column]]] = {
    "vendor1": vendor1_rules,
    "vendor2": vendor2_rules,
}


def _by_gateway(column: str, rules: dict[str, dict[str, Column]]) -> Column:
    """One contract column over all gateways: a CASE on the vendor, or the
    shared rule itself when every gateway uses the same expression."""
    exprs = [(g, r[column]) for g, r in rules.items()]
    if len({str(e) for _, e in exprs}) == 1:
        return exprs[0][1]
    gateway, expr = exprs[0]
    out = F.when(F.col("vendor") == gateway, expr)
    for gateway, expr in exprs[1:]:
        out = out.when(F.col("vendor") == gateway, expr)
    return out


def conform(keyed: DataFrame, gateways: dict[str, Callable[[], dict[str, Column]]] = GATEWAYS) -> DataFrame:
    """All known gateways conformed in one pass; other vendor values drop out.

    A dated export's delivery columns stay, and its times are the creation times.
    """
    rules = {g: make() for g, make in gateways.items()}
    exprs = [F.col(k) for k in KEY_COLUMNS] + [
        _by_gateway(c, rules).alias(c) for c in CONTRACT_COLUMNS if c not in KEY_COLUMNS
    ]
    rows = keyed.filter(F.col("vendor").isin(*rules)).select(*exprs, *[c for c in DELIVERY_COLUMNS if c in keyed.columns])
    if "attempted_at" not in keyed.columns:
        return rows
    at = F.col("attempted_at")
    return rows.withColumns({"created_at": at, "has_resolvable_timestamp": at.isNotNull()})
