"""Published tables and the scorecards built on the analysis base.

Every aggregate here is a single ``groupBy`` with partial aggregation on
low-cardinality keys; shares of a total are taken with a window over the
already aggregated result, never over detail rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlens.functions.rates import money, pct
from authlens.operators.docs import COLUMN_DEFINITIONS
from authlens.operators.quality import FLAG_COLUMNS

# The attempt fact, in published order (61 columns).
FACT_COLUMNS: tuple[str, ...] = (
    "transaction_key", "gateway", "merchant_account", "psp_reference", "scheme_reference",
    "creation_clock_raw", "creation_seconds_into_hour", "created_at", "has_resolvable_timestamp",
    "source_timezone",
    "currency", "amount", "amount_usd", "fx_basis", "is_reporting_currency", "amount_band",
    "creator_share_usd", "reporting_date", "transaction_purpose", "revenue_stream", "payment_group",
    "is_payment",
    "payment_method_raw", "card_scheme", "card_product", "card_product_std", "card_bin",
    "has_usable_card_last_4",
    "transaction_type_raw", "transaction_initiator", "initiator_inferred", "mit_stage",
    "three_ds_status", "issuer_segment",
    "fan_reference", "fan_email_token", "fan_ip", "fan_country", "billing_country", "issuer_country",
    "issuer_name", "issuer_name_std", "issuer_bin", "region", "geo_corridor",
    "gateway_status", "is_approved", "authorisation_code", "decline_reason_raw", "decline_reason_std",
    "decline_category", "is_retryable_decline", "recovery_lever", "business_action",
    "avs_response_raw", "avs_code_std", "avs_outcome", "cvc2_response_raw", "three_ds_enrolment_raw",
    "three_ds_outcome_raw",
    "is_analysis_eligible",
)

# The per-attempt quality table (29 columns).
QUALITY_COLUMNS: tuple[str, ...] = (
    ("transaction_key", "gateway", "merchant_account", "psp_reference")
    + FLAG_COLUMNS
    + ("dq_issue_count", "is_payment", "is_analysis_eligible")
)

# The analysis base: the fact without its two filter columns.
BASE_COLUMNS: tuple[str, ...] = tuple(c for c in FACT_COLUMNS if c not in ("is_payment", "is_analysis_eligible"))

DEFAULT_DECLINE_KEYS = {
    "decline_category": "data_quality_anomaly",
    "decline_reason_std": "reason_not_captured",
    "is_retryable_decline": False,
    "recovery_lever": "Pipeline fix - capture decline reason",
}


def fact_attempts(flagged: DataFrame) -> DataFrame:
    return flagged.select(*FACT_COLUMNS)


def quality_table(flagged: DataFrame) -> DataFrame:
    return flagged.select(*QUALITY_COLUMNS)


def base_table(base: DataFrame) -> DataFrame:
    return base.select(*BASE_COLUMNS)


# ---------------------------------------------------------------- measures

def approved() -> Column:
    return F.col("is_approved")


def n_rows() -> Column:
    return F.count(F.lit(1))


def n_where(cond: Column) -> Column:
    return F.count(F.when(cond, True))


def sum_where(cond: Column, value: str = "amount_usd") -> Column:
    return F.sum(F.when(cond, F.col(value)))


def avg_value(value: str = "amount_usd") -> Column:
    return F.round(F.avg(value), 2).cast("double")


# ---------------------------------------------------------------- scorecards

def gateway_performance(base: DataFrame) -> DataFrame:
    """One row per gateway: volumes, rate and values."""
    return base.groupBy("gateway").agg(
        n_rows().alias("attempts"),
        n_where(approved()).alias("approvals"),
        pct(n_where(approved()), n_rows(), 2).alias("auth_rate_pct"),
        n_where(F.col("gateway_status") == "Declined").alias("declines"),
        n_where(F.col("gateway_status") == "Failed").alias("failures"),
        money(F.sum("amount_usd")).alias("attempted_value"),
        money(sum_where(approved())).alias("approved_value"),
        money(sum_where(~approved())).alias("declined_value"),
        money(sum_where(~approved() & F.coalesce(F.col("is_retryable_decline"), F.lit(False)))).alias(
            "recoverable_declined_value"
        ),
        avg_value().alias("avg_attempt_value"),
    ).select(
        "gateway", F.col("attempts").cast("bigint"), F.col("approvals").cast("bigint"), "auth_rate_pct",
        F.col("declines").cast("bigint"), F.col("failures").cast("bigint"), "attempted_value",
        "approved_value", "declined_value", "recoverable_declined_value", "avg_attempt_value",
    )


def decline_analysis(base: DataFrame) -> DataFrame:
    """Decline mix by taxonomy keys (defaults for unmapped reasons)."""
    declines = base.filter(~approved()).select(
        *[F.coalesce(F.col(k), F.lit(v)).alias(k) for k, v in DEFAULT_DECLINE_KEYS.items()],
        "gateway", "amount_usd", "fan_email_token",
    )
    keys = list(DEFAULT_DECLINE_KEYS)
    agg = declines.groupBy(*keys).agg(
        n_rows().alias("declines"),
        money(F.sum("amount_usd")).alias("declined_value"),
        n_where(F.col("gateway") == "vendor1").alias("declines_vendor1"),
        n_where(F.col("gateway") == "vendor2").alias("declines_vendor2"),
        F.count_distinct("fan_email_token").alias("distinct_fans"),
    )
    total = F.sum("declines").over(Window.partitionBy())
    return agg.select(
        *keys,
        F.col("declines").cast("bigint"),
        pct(F.col("declines"), total, 2).alias("pct_of_all_declines"),
        "declined_value",
        F.col("declines_vendor1").cast("bigint"),
        F.col("declines_vendor2").cast("bigint"),
        F.col("distinct_fans").cast("bigint"),
    )


def regional_performance(base: DataFrame) -> DataFrame:
    """Per (region, fan country): rate, values and each gateway side by side."""
    v1, v2 = F.col("gateway") == "vendor1", F.col("gateway") == "vendor2"
    return base.groupBy("region", "fan_country").agg(
        n_rows().cast("bigint").alias("attempts"),
        pct(n_where(approved()), n_rows(), 2).alias("auth_rate_pct"),
        money(F.sum("amount_usd")).alias("attempted_value"),
        money(sum_where(~approved())).alias("declined_value"),
        n_where(v1).cast("bigint").alias("attempts_vendor1"),
        pct(n_where(v1 & approved()), n_where(v1), 2).alias("auth_rate_vendor1"),
        n_where(v2).cast("bigint").alias("attempts_vendor2"),
        pct(n_where(v2 & approved()), n_where(v2), 2).alias("auth_rate_vendor2"),
        n_where(F.col("geo_corridor") == "cross_border").cast("bigint").alias("cross_border_attempts"),
    )


# ---------------------------------------------------------------- issue register

def _flag_totals(flagged: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """One pass: rows per flag and all rows, unpivoted to (issue, rows_affected, total_rows)."""
    sums = flagged.agg(
        n_rows().alias("total_rows"),
        *[n_where(cond).alias(name) for name, cond in flags.items()],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("issue"), F.col(name).cast("bigint").alias("rows_affected"))
        for name in flags
    ])).alias("x")
    return sums.select(F.col("total_rows").cast("bigint").alias("total_rows"), stacked).select(
        "x.issue", "x.rows_affected", "total_rows"
    )


def issue_rows_by_class(flagged: DataFrame) -> DataFrame:
    """Rows and share of rows per dq_* flag, zero classes dropped."""
    totals = _flag_totals(flagged, {f: F.col(f) for f in FLAG_COLUMNS})
    return totals.filter(F.col("rows_affected") > 0).select(
        "issue", "rows_affected", pct(F.col("rows_affected"), F.col("total_rows"), 2).alias("pct_of_rows")
    )


# What each defect spoils, and who can mend it at its source.
SPOILS: dict[str, tuple[str, str]] = {
    "dq_exact_duplicate_row": ("gateway feed", "attempt counts"),
    "dq_duplicate_charge_extra": ("billing", "approved value and creator earnings"),
    "dq_status_reason_conflict": ("gateway feed", "authorisation rates"),
    "dq_suspected_duplicate_charge": ("billing", "approved value, refunds"),
    "dq_missing_timestamp": ("gateway feed", "daily figures, retry timing"),
    "dq_psp_reference_collision": ("gateway feed", "look-ups by gateway reference"),
    "dq_missing_fan_reference": ("gateway feed", "figures per fan"),
    "dq_placeholder_fan_reference": ("gateway feed", "figures per fan"),
    "dq_auth_code_contamination": ("gateway feed", "authorisation codes"),
    "dq_sentinel_auth_code": ("gateway feed", "authorisation codes"),
    "dq_approved_without_auth_code": ("gateway feed", "authorisation codes"),
    "dq_scheme_ref_precision_lost": ("export format", "look-ups by scheme reference"),
    "dq_missing_card_scheme": ("gateway feed", "rates per card scheme"),
    "dq_invalid_card_bin": ("gateway feed", "repeated charges, rates per card range"),
    "dq_missing_initiator": ("gateway feed", "rates per payment group"),
    "dq_unlabelled_card_verification": ("gateway feed", "authorisation rates over all rows"),
    "dq_missing_avs": ("gateway feed", "rates per address-check outcome"),
    "dq_decline_without_reason": ("gateway feed", "decline mix"),
    "dq_missing_issuer_country": ("gateway feed", "cross-border share"),
    "dq_issuer_name_variant": ("reference data", "rates per issuer"),
    "dq_non_reporting_currency": ("reference data", "values in the reporting currency"),
    "dq_shared_server_ip": ("gateway feed", "figures per IP address"),
    "masked_card_last_4": ("export format", "telling cards apart"),
    "never_filled_columns": ("gateway feed", "every figure per such a column"),
}

# Rows with one of these are left out of the analysis base.
EXCLUDING = ("dq_exact_duplicate_row", "dq_duplicate_charge_extra", "dq_status_reason_conflict")

# Share of rows from which a defect that excludes nothing has this severity.
SEVERITIES = ((0.25, "high"), (0.0, "medium"))


def issue_register(flagged: DataFrame) -> DataFrame:
    """Data-quality defects found, worst first.

    A defect that keeps rows out of the analysis base is ``critical``; others are graded
    by the share of rows they touch.  Besides the row flags it lists masked card digits
    and columns that no row fills; ``detail`` names those columns, or says what the
    flag means.  Defects without rows are left out.
    """
    unfilled = F.array_compact(F.array(*[
        F.when(F.count(F.col(c)) == 0, F.lit(c)) for c in FACT_COLUMNS if c in flagged.columns
    ]))
    flags = {f: F.col(f) for f in FLAG_COLUMNS} | {"masked_card_last_4": ~F.col("has_usable_card_last_4")}
    rows = flagged.agg(
        F.count(F.lit(1)).alias("total_rows"), unfilled.alias("unfilled"), *[F.count_if(c).alias(f) for f, c in flags.items()]
    ).withColumn("never_filled_columns", F.when(F.size("unfilled") > 0, F.col("total_rows")).otherwise(0))

    def entry(issue: str) -> Column:
        owner, spoils = SPOILS[issue]
        meaning = F.array_join("unfilled", ", ") if issue == "never_filled_columns" else F.lit(COLUMN_DEFINITIONS.get(issue))
        share = F.col(issue) / F.col("total_rows")
        severity = F.lit("critical") if issue in EXCLUDING else F.coalesce(*[F.when(share >= s, name) for s, name in SEVERITIES])
        return F.struct(
            F.lit(issue).alias("issue_code"), severity.alias("severity"), F.lit(owner).alias("owner"), F.lit(spoils).alias("spoils"),
            meaning.alias("detail"), F.col(issue).alias("rows_affected"), pct(F.col(issue), F.col("total_rows"), 2).alias("pct_of_rows"),
        )

    order = F.array_position(F.array(F.lit("critical"), *[F.lit(n) for _, n in SEVERITIES]), F.col("severity"))
    found = rows.select(F.explode(F.array(*map(entry, SPOILS))).alias("x")).select("x.*").where("rows_affected > 0")
    return found.orderBy(order, F.desc("rows_affected"), "issue_code")
