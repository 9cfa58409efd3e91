"""Per-row enrichment: currency conversion, purpose, lookups, initiator,
3-D Secure status, geography, revenue grouping and the creator's share.

Lookups are joined left and exact; each is broadcast only when its checked
row count is below ``Config.broadcast_max_rows``, otherwise it is joined by
shuffle.  Every lookup has been checked for repeated keys beforehand, so no
attempt row is dropped or repeated.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.config import Config
from authlens.functions.cleaning import standard_name, upper_blank
from authlens.sources.maps import LookupMaps

# Fan country (ISO-2, upper case) -> reporting region.  Countries not listed
# fall into 'Rest of world'; a missing country is 'Unknown'.
REGIONS: dict[str, tuple[str, ...]] = {
    "North America (US)": ("US",),
    "North America (other)": ("CA", "MX"),
    "UK & Ireland": ("GB", "IE"),
    "Europe (ex-UK)": (
        "DE", "FR", "IT", "ES", "NL", "BE", "AT", "PT", "SE", "NO", "DK", "FI", "PL",
        "CH", "CZ", "GR", "RO", "HU",
    ),
    "LATAM": ("BR", "AR", "CL", "CO", "PE", "UY", "VE", "EC", "BO", "PY"),
    "ANZ": ("AU", "NZ"),
}

# Amount bands over the reporting-currency amount: (upper bound, label).
AMOUNT_BANDS: tuple[tuple[int, str], ...] = (
    (10, "01 under 10"),
    (25, "02 10-25"),
    (50, "03 25-50"),
    (100, "04 50-100"),
)

# 3-D Secure outcomes that are reported by name (lower-cased).
NAMED_3DS_OUTCOMES = ("Full Authentication", "Frictionless Authentication")

INITIAL_MIT_MARKER = "Initial Merchant Initiated Transaction"


def amount_usd(cfg: Config) -> Column:
    """Amount in the reporting currency, rounded to cents; null when the
    currency has no rate (lower-case codes included)."""
    amount = F.col("amount")
    expr = None
    for code, rate in cfg.fx_per_reporting_unit.items():
        if code == cfg.reporting_currency or Decimal(rate) == 1:
            converted = amount
        else:
            converted = F.round(amount / F.lit(Decimal(rate)), 2)
        cond = F.col("currency") == code
        expr = F.when(cond, converted) if expr is None else expr.when(cond, converted)
    return expr.cast("decimal(18,2)")


def fx_basis(cfg: Config) -> Column:
    others = [c for c in cfg.fx_per_reporting_unit if c != cfg.reporting_currency]
    return (
        F.when(F.col("currency") == cfg.reporting_currency, "native")
        .when(F.col("currency").isin(*others), "proxy_rate")
    )


def transaction_purpose() -> Column:
    return F.when(F.col("amount") == 0, "card_verification").otherwise("payment")


def amount_band() -> Column:
    usd = F.col("amount_usd")
    expr = F.when(usd.isNull(), "unknown").when(usd == 0, "00 zero (verification)")
    for bound, label in AMOUNT_BANDS:
        expr = expr.when(usd < bound, label)
    return expr.otherwise("05 100+")


def initiator_inferred() -> Column:
    gw, tag = F.col("gateway"), F.col("transaction_type_raw")
    return (
        F.when((gw == "vendor1") & (tag == "MIT"), "MIT")
        .when(gw == "vendor1", "CIT")
        .when(tag == "C", "CIT")
        .when(tag == "M", "MIT")
        .otherwise("unknown")
    )


def mit_stage() -> Column:
    gw, tag = F.col("gateway"), F.col("transaction_type_raw")
    v1 = gw == "vendor1"
    return (
        F.when(v1 & F.col("has_placeholder_fan_reference"), "subsequent (rebill)")
        .when(v1 & (F.col("three_ds_outcome_raw") == INITIAL_MIT_MARKER), "initial")
        .when(v1 & (tag == "MIT"), "other MIT")
        .when((gw == "vendor2") & (tag == "M"), "stage unknown")
    )


def three_ds_status() -> Column:
    v1 = F.col("gateway") == "vendor1"
    outcome = F.col("three_ds_outcome_raw")
    return (
        F.when(v1 & (F.col("three_ds_enrolment_raw") == "Yes"), "3DS attempted")
        .when(v1, "no 3DS")
        .when(outcome.isNull(), "no 3DS")
        .when(outcome.isin(*NAMED_3DS_OUTCOMES), F.lower(outcome))
        .otherwise("3DS error")
    )


def geo_corridor() -> Column:
    issuer, fan = F.col("issuer_country"), F.col("fan_country")
    return (
        F.when(issuer.isNull() | fan.isNull(), "unknown")
        .when(issuer == fan, "domestic")
        .otherwise("cross_border")
    )


def region() -> Column:
    country = F.col("fan_country")
    expr = F.when(country.isNull(), "Unknown")
    for name, codes in REGIONS.items():
        expr = expr.when(country.isin(*codes), name)
    return expr.otherwise("Rest of world")


def revenue_stream() -> Column:
    who, stage = F.col("initiator_inferred"), F.col("mit_stage")
    return (
        F.when(F.col("transaction_purpose") == "card_verification", "card verification")
        .when(who == "CIT", "fan-present purchase")
        .when(stage == "initial", "subscription start")
        .when(stage.isin("subsequent (rebill)", "stage unknown"), "subscription renewal")
        .when(who == "MIT", "other merchant-initiated")
        .otherwise("unknown")
    )


def payment_group() -> Column:
    who, stage = F.col("initiator_inferred"), F.col("mit_stage")
    return (
        F.when(F.col("transaction_purpose") == "card_verification", "card verification")
        .when((who == "CIT") | (stage == "initial"), "fan-initiated")
        .when(stage.isin("subsequent (rebill)", "stage unknown"), "subscription rebill")
        .when(who == "MIT", "other merchant-initiated")
        .otherwise("unknown")
    )


def _lookup(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str, rows: int | None, cfg: Config) -> DataFrame:
    """Exact left join to a lookup whose keys were checked to be unique."""
    right = lookup.withColumnRenamed(right_key, "_lookup_key")
    if rows is not None and rows <= cfg.broadcast_max_rows:
        right = F.broadcast(right)
    return df.join(right, df[left_key] == right["_lookup_key"], "left").drop("_lookup_key")


def enrich(conformed: DataFrame, maps: LookupMaps, cfg: Config, map_rows: dict[str, int] | None = None) -> DataFrame:
    """Add every derived column to conformed attempts (row count unchanged)."""
    map_rows = map_rows or {}
    df = conformed.withColumn("amount_usd", amount_usd(cfg))
    df = df.withColumn("fx_basis", fx_basis(cfg))
    df = df.withColumn("is_reporting_currency", F.coalesce(F.col("currency") == cfg.reporting_currency, F.lit(False)))
    df = df.withColumn("transaction_purpose", transaction_purpose())
    df = df.withColumn("amount_band", amount_band())
    df = df.withColumn("issuer_name_std", standard_name(F.col("issuer_name")))
    df = df.withColumn("card_product_std", upper_blank("card_product"))

    decline = maps.decline.select(
        "raw_acquirer_response", "decline_reason_std", "decline_category",
        F.col("is_retryable").alias("is_retryable_decline"), "recovery_lever", "business_action",
    )
    df = _lookup(df, decline, "decline_reason_raw", "raw_acquirer_response", map_rows.get("decline_codes"), cfg)
    avs = maps.avs.select("avs_response_raw", "avs_code_std", "avs_outcome").withColumnRenamed(
        "avs_response_raw", "_avs_key"
    )
    df = _lookup(df, avs, "avs_response_raw", "_avs_key", map_rows.get("avs_codes"), cfg)
    issuer = maps.issuer.select(F.col("issuer_name_std").alias("_issuer_key"), F.col("issuer_segment").alias("_segment"))
    df = _lookup(df, issuer, "issuer_name_std", "_issuer_key", map_rows.get("issuer_segments"), cfg)
    df = df.withColumn(
        "issuer_segment",
        F.when(F.col("issuer_name_std").isNull(), "unknown").otherwise(F.coalesce("_segment", F.lit("mainstream"))),
    ).drop("_segment")

    df = df.withColumn("initiator_inferred", initiator_inferred())
    df = df.withColumn("mit_stage", mit_stage())
    df = df.withColumn("three_ds_status", three_ds_status())
    df = df.withColumn("geo_corridor", geo_corridor())
    df = df.withColumn("region", region())
    df = df.withColumn("revenue_stream", revenue_stream())
    df = df.withColumn("payment_group", payment_group())
    df = df.withColumn(
        "creator_share_usd", F.round(F.col("amount_usd") * F.lit(cfg.creator_share), 2).cast("decimal(18,2)")
    )
    df = df.withColumn("reporting_date", F.lit(cfg.reporting_period))
    return df
