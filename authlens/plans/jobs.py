"""Jobs over a folder of input tables.

Every function takes ``(spark, sf_dir)``, where ``sf_dir`` holds
``gateway_attempts`` and the three lookups as Parquet, and returns a lazy
DataFrame.  Jobs that need the flagged attempts share one persisted build
per folder (see ``authlens.plans.build``), so they never rescan the raw
export.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.config import DEFAULT
from authlens.functions.rates import ratio
from authlens.operators import analyses, checks, drift, drivers, history, marts, metrics, periods, retries, scoring, segments, shifts, trends, uncertainty
from authlens.operators.conform import GATEWAYS, conform
from authlens.operators.keys import key_rows, record_hash
from authlens.plans.build import DELIVERY_TABLE, analysis_base, build_flagged, export_attempts, flagged_attempts, flagged_columns, load_feed, load_maps
from authlens.plans.incremental import IncrementalFact
from authlens.plans.workspace import named_table_path, new_table_path
from authlens.sources.feed import RAW_COLUMNS, read_deliveries, read_feed
from authlens.sources.maps import LookupMaps, lookup_key_report, require_unique_keys


def _flagged(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flagged_attempts(spark, sf_dir, DEFAULT)


def _base(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis_base(_flagged(spark, sf_dir))


def _columns(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return _flagged(spark, sf_dir).select(*columns)


def _export_columns(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return export_attempts(spark, sf_dir).select(*columns)


# ---------------------------------------------------------------- sources and keys

def ingest_raw_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the 38 declared columns, then write the export as a raw text table."""
    raw = load_feed(spark, sf_dir)
    path = new_table_path(spark, "raw_feed")
    raw.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ingest_csv_exports(spark: SparkSession, exports: str) -> DataFrame:
    """Check the header of every CSV file in a folder, then write all rows as a raw text
    table; a wrong header stops the job before anything is written."""
    raw = read_feed(spark, exports, "csv")
    path = new_table_path(spark, "raw_csv_feed")
    raw.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def key_attempts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Content hash, occurrence number and transaction key of every raw row."""
    keyed = key_rows(load_feed(spark, sf_dir), salt_buckets=DEFAULT.salt_buckets,
                     broadcast_max_copies=DEFAULT.broadcast_max_copies)
    return keyed.select("transaction_key", "record_hash", "record_occurrence", "psp_reference")


def load_reference_maps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, distinct keys and repeated keys of each lookup table."""
    return lookup_key_report(load_maps(spark, sf_dir))


def build_attempt_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 61-column attempt fact, read from the persisted flagged table."""
    return marts.fact_attempts(_flagged(spark, sf_dir))


def publish_analysis_base(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the analysis base (countable payments) and return its key columns."""
    path = named_table_path(spark, "analysis_base", sf_dir)
    marts.base_table(_base(spark, sf_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("transaction_key", "gateway", "is_approved", "amount_usd", "payment_group")


def publish_quality_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the per-attempt quality table (22 flags) and return its summary columns."""
    path = named_table_path(spark, "quality_table", sf_dir)
    marts.quality_table(_flagged(spark, sf_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(
        "transaction_key", "gateway", "dq_issue_count", "is_analysis_eligible", "is_payment"
    )


# ---------------------------------------------------------------- conformed columns

def conform_references(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "gateway", "merchant_account", "psp_reference",
                    "scheme_reference", "has_precision_lost_scheme_ref")


def conform_timing(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "creation_clock_raw", "creation_seconds_into_hour",
                    "source_timezone", "has_resolvable_timestamp")


def conform_money(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "gateway", "currency", "amount")


def conform_instrument(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "payment_method_raw", "card_product", "card_scheme",
                    "card_bin", "has_invalid_card_bin")


def conform_initiator(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "transaction_type_raw", "transaction_initiator",
                    "fan_reference", "has_placeholder_fan_reference")


def conform_outcome(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "gateway_status", "is_approved", "authorisation_code",
                    "has_sentinel_auth_code", "decline_reason_raw", "has_auth_code_contamination")


def conform_verification(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "avs_response_raw", "cvc2_response_raw",
                    "three_ds_enrolment_raw", "three_ds_outcome_raw")


def conform_geography(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "fan_country", "fan_ip", "fan_email_token",
                    "billing_country", "issuer_country", "issuer_name", "issuer_bin")


def union_feeds(spark, sf_dir):
    """Rows and approvals per gateway after stacking the conformed feeds."""
    return export_attempts(spark, sf_dir).groupBy("gateway").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("is_approved"), True)).cast("bigint").alias("approvals"),
    )


# ---------------------------------------------------------------- enrichment

def enrich_fx(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "currency", "amount_usd", "fx_basis", "is_reporting_currency")


def enrich_purpose_band(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "transaction_purpose", "amount_band")


def enrich_decline_taxonomy(spark, sf_dir):
    return _columns(spark, sf_dir, "transaction_key", "decline_reason_raw", "decline_reason_std", "decline_category",
                    "is_retryable_decline", "recovery_lever", "business_action")


def enrich_avs_outcome(spark, sf_dir):
    return _columns(spark, sf_dir, "transaction_key", "avs_response_raw", "avs_code_std", "avs_outcome")


def enrich_issuer(spark, sf_dir):
    return _columns(spark, sf_dir, "transaction_key", "issuer_name_std", "issuer_segment", "card_product_std")


def enrich_initiator_stage(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "initiator_inferred", "mit_stage")


def enrich_three_ds_status(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "gateway", "three_ds_status")


def enrich_geography(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "fan_country", "geo_corridor", "region")


def enrich_revenue_group(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "revenue_stream", "payment_group")


def enrich_creator_share(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "amount_usd", "creator_share_usd", "reporting_date")


# ---------------------------------------------------------------- the dated export

def _deliveries(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, LookupMaps]:
    """The dated export, and the lookups with only the decline texts filled."""
    maps = load_maps(spark, sf_dir)
    maps = LookupMaps(maps.decline, maps.avs.limit(0), maps.issuer.limit(0))
    return read_deliveries(spark, f"{sf_dir.rstrip('/')}/{DELIVERY_TABLE}.parquet"), maps


def _dated_attempts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Countable attempts with real times."""
    deliveries, maps = _deliveries(spark, sf_dir)
    return retries.dated_attempts(deliveries, maps, DEFAULT, require_unique_keys(maps))


def issue_trend_by_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows with each quality flag per delivered batch, from a store that merges the batches
    in order and flags earlier rows again when their groups grow."""
    deliveries, maps = _deliveries(spark, sf_dir)
    store = IncrementalFact(spark, new_table_path(spark, "delivered_fact"), maps, columns=["batch_no"])
    store.merge_deliveries(deliveries)
    return trends.issue_trend(store.fact())


def _dated_base(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Analysis base of the dated export."""
    deliveries, maps = _deliveries(spark, sf_dir)
    return analysis_base(spark.read.parquet(build_flagged(spark, deliveries, maps)))


def daily_authorisation_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily authorisation rate per gateway by real attempt date, with a seven-day rate."""
    return trends.daily_authorisation_trend(_dated_base(spark, sf_dir))


def approval_rate_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hours at which each gateway's approval rate shifted, and the rates between them."""
    return shifts.approval_rate_shifts(_dated_base(spark, sf_dir))


def period_figures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Paying fans per gateway and on both, and typical payments, per week of arrival and
    overall, from one stored summary for each batch."""
    deliveries, path = _deliveries(spark, sf_dir)[0], new_table_path(spark, "batch_summaries")
    periods.batch_summaries(deliveries, DEFAULT).write.parquet(path)
    return periods.period_figures(spark.read.parquet(path), periods.arrival_week())


def column_drift_by_batch(spark, sf_dir):
    """How far each raw column's values moved from the seven batches before."""
    rows = _deliveries(spark, sf_dir)[0].where(F.col("vendor").isin(*GATEWAYS)).withColumnRenamed("vendor", "gateway")
    return drift.column_drift(rows, [c for c in RAW_COLUMNS if c != "vendor"])


# Payments delivered before are learnt from, later ones scored.
SCORED_FROM = datetime(2026, 7, 25, tzinfo=timezone.utc)


def score_approvals(spark, sf_dir):
    """Chance of approval of every payment attempted since ``SCORED_FROM``, by a stored model of
    what was delivered before; that is built by itself, so that nothing later has a part in it."""
    deliveries, maps = _deliveries(spark, sf_dir)
    columns = ("delivery_id", "attempted_at", *scoring.TRAIT_COLUMNS)
    before = flagged_columns(spark, deliveries.where(F.col("arrived_at") < SCORED_FROM), maps, columns)
    path = new_table_path(spark, "approval_model")
    scoring.learn_approvals(analysis_base(before), path)
    payments = analysis_base(flagged_columns(spark, deliveries, maps, columns))
    return scoring.score_approvals(payments.where(F.col("attempted_at") >= SCORED_FROM), path)


def retry_recovery(spark, sf_dir):
    return retries.retry_recovery(_dated_attempts(spark, sf_dir))


def retry_timing(spark, sf_dir):
    return retries.retry_timing(_dated_attempts(spark, sf_dir))


def attempt_risk_history(spark, sf_dir):
    """Recent attempts, declines and cards of each attempt's fan, and fans of its address."""
    deliveries = _deliveries(spark, sf_dir)[0]
    keyed = deliveries.select("*", record_hash().alias("record_hash"), F.lit(1).alias("record_occurrence"), F.lit("").alias("transaction_key"))
    # Copies of one content are one attempt, at its earliest time; what is kept of it is in the content.
    kept = ("fan_email_token", "fan_ip", "card_bin", "is_approved")
    once = conform(keyed).groupBy("record_hash").agg(F.min("attempted_at").alias("attempted_at"), *[F.min(c).alias(c) for c in kept])
    path = new_table_path(spark, "attempts_once")
    once.where("attempted_at IS NOT NULL").write.parquet(path)
    return history.attempt_history(spark.read.parquet(path))


def plan_retries(spark, sf_dir):
    """Declined payments still worth retrying, as of the last delivery: when, and with what chance."""
    path = new_table_path(spark, "dated_attempts")
    _dated_attempts(spark, sf_dir).write.parquet(path)
    latest = _deliveries(spark, sf_dir)[0].agg(F.max("arrived_at")).first()[0]
    return retries.plan_retries(spark.read.parquet(path), F.lit(latest).cast("timestamp"))


# ---------------------------------------------------------------- flags

def flag_exact_duplicates(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "record_hash", "dq_exact_duplicate_row")


def flag_psp_collisions(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "psp_reference", "dq_psp_reference_collision")


def flag_duplicate_charges(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "dq_suspected_duplicate_charge", "dq_duplicate_charge_extra")


def flag_status_conflicts(spark, sf_dir):
    return _columns(spark, sf_dir, "transaction_key", "dq_status_reason_conflict", "dq_auth_code_contamination",
                    "dq_sentinel_auth_code", "dq_approved_without_auth_code", "dq_decline_without_reason")


def flag_field_defects(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "dq_missing_timestamp", "dq_missing_card_scheme",
                    "dq_missing_initiator", "dq_missing_avs", "dq_non_reporting_currency",
                    "dq_missing_fan_reference", "dq_missing_issuer_country", "dq_unlabelled_card_verification",
                    "dq_placeholder_fan_reference", "dq_scheme_ref_precision_lost", "dq_invalid_card_bin")


def flag_issuer_name_variants(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "issuer_name_std", "dq_issuer_name_variant")


def flag_shared_server_ip(spark, sf_dir):
    return _export_columns(spark, sf_dir, "transaction_key", "fan_ip", "dq_shared_server_ip")


def flag_eligibility(spark, sf_dir):
    return _columns(spark, sf_dir, "transaction_key", "is_analysis_eligible", "is_payment")


def flag_issue_count(spark, sf_dir):
    return _columns(spark, sf_dir, "transaction_key", "dq_issue_count")


# ---------------------------------------------------------------- marts and analyses

def gateway_performance(spark, sf_dir):
    return marts.gateway_performance(_base(spark, sf_dir))


def decline_analysis(spark, sf_dir):
    return marts.decline_analysis(_base(spark, sf_dir))


def regional_performance(spark, sf_dir):
    return marts.regional_performance(_base(spark, sf_dir))


def issue_register(spark, sf_dir):
    return marts.issue_register(_flagged(spark, sf_dir))


def issue_rows_by_class(spark, sf_dir):
    return marts.issue_rows_by_class(_flagged(spark, sf_dir))


def authorisation_overview(spark, sf_dir):
    return analyses.authorisation_overview(_base(spark, sf_dir))


def decline_code_mix(spark, sf_dir):
    return analyses.decline_code_mix(_base(spark, sf_dir))


def routing_market_gaps(spark, sf_dir):
    return analyses.routing_market_gaps(_base(spark, sf_dir), DEFAULT)


def mix_adjusted_gap(spark, sf_dir):
    return analyses.mix_adjusted_gap(_base(spark, sf_dir))


def mix_adjusted_gap_interval(spark, sf_dir):
    """The mix-adjusted gap with its 95 % interval, to tell a gain from chance."""
    return uncertainty.mix_adjusted_gap_interval(_base(spark, sf_dir))


def verification_impact(spark, sf_dir):
    return analyses.verification_impact(_base(spark, sf_dir))


def merchant_account_performance(spark, sf_dir):
    return analyses.merchant_account_performance(_base(spark, sf_dir))


def approval_drivers(spark, sf_dir):
    return analyses.approval_drivers(_base(spark, sf_dir))


def weak_segments(spark, sf_dir):
    """Combinations of up to three traits with clearly fewer approvals than each part of them."""
    return segments.weak_segments(_base(spark, sf_dir))


def gateway_failover_gain(spark, sf_dir):
    """Approvals that sending retryable declines to the other gateway would add."""
    return analyses.gateway_failover_gain(_base(spark, sf_dir), DEFAULT.market_min_attempts)


def adjusted_approval_drivers(spark, sf_dir):
    """Odds of approval per gateway, payment group, address check, bank type and size, each
    with the others held equal."""
    return drivers.adjusted_approval_drivers(_base(spark, sf_dir))


def like_for_like_routing(spark, sf_dir):
    return analyses.like_for_like_routing(_base(spark, sf_dir), DEFAULT)


def fill_rate_profile(spark, sf_dir):
    return analyses.fill_rate_profile(load_feed(spark, sf_dir))


def cleaning_waterfall(spark, sf_dir):
    return analyses.cleaning_waterfall(_flagged(spark, sf_dir))


def analysis_base_reconciliation(spark, sf_dir):
    return analyses.analysis_base_reconciliation(_flagged(spark, sf_dir))


def issuer_spelling_map(spark, sf_dir):
    return analyses.issuer_spelling_map(export_attempts(spark, sf_dir))


def shared_ip_register(spark, sf_dir):
    return analyses.shared_ip_register(export_attempts(spark, sf_dir), DEFAULT)


def approx_paying_fans(spark, sf_dir):
    """Estimated distinct paying fans per gateway and payment group (HyperLogLog++)."""
    return _base(spark, sf_dir).groupBy("gateway", "payment_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("payment_attempts"),
        F.approx_count_distinct(F.when(F.col("is_approved"), F.col("fan_email_token")), 0.01)
        .cast("bigint").alias("approx_paying_fans"),
    )


# ---------------------------------------------------------------- metric layer

def metric_gateway_scorecard(spark, sf_dir):
    return metrics.metric_query(
        _flagged(spark, sf_dir),
        ["payment_attempts", "authorisation_rate", "approved_value_usd", "declined_value_usd",
         "creator_earnings_lost_usd"],
        ["gateway", "revenue_stream"],
    )


def metric_decline_actions(spark, sf_dir):
    return metrics.metric_query(_flagged(spark, sf_dir), ["declined_payments", "declined_value_usd"],
                                ["business_action"])


HEADLINE_METRICS = (
    "payment_attempts", "approved_payments", "declined_payments", "authorisation_rate",
    "fan_present_authorisation_rate", "renewal_authorisation_rate", "attempted_value_usd",
    "approved_value_usd", "declined_value_usd", "value_authorisation_rate",
    "retry_eligible_declined_value_usd", "do_not_retry_declined_value_usd", "creator_earnings_usd",
    "creator_earnings_lost_usd", "platform_revenue_usd", "paying_fans",
)


def metric_headline_totals(spark, sf_dir):
    return metrics.metric_query(_flagged(spark, sf_dir), list(HEADLINE_METRICS))


def metric_trust(spark, sf_dir):
    return metrics.metric_query(
        _flagged(spark, sf_dir),
        ["all_rows", "all_row_approvals", "eligible_rows", "analysis_eligible_share", "card_verification_pass_rate"],
    )


def metric_monthly_over_spine(spark, sf_dir):
    spine = metrics.day_spine(spark, DEFAULT.spine_start, DEFAULT.spine_end)
    return metrics.metric_over_spine(
        _flagged(spark, sf_dir), spine, ["payment_attempts", "approved_payments", "authorisation_rate"],
        grain="month", zero_filled=("payment_attempts", "approved_payments"),
    )


def metric_query_by_dimension(spark, sf_dir):
    """Example of the general metric query: metrics with different filters
    (payment base, all rows, eligible card checks) side by side per
    region and card scheme."""
    return metrics.metric_query(
        _flagged(spark, sf_dir),
        ["payment_attempts", "authorisation_rate", "value_authorisation_rate", "all_rows",
         "card_verification_pass_rate", "paying_fans", "platform_revenue_usd"],
        ["region", "card_scheme"],
    )


def user_defined_metrics(spark, sf_dir):
    """Metrics declared for one report beside the layer's own, per gateway and currency."""
    def us_bins():
        return F.when(F.col("is_approved") & (F.col("fan_country") == "US"), F.col("card_bin"))

    model = metrics.PAYMENTS.extended(
        measures={
            "failures": metrics.Measure("count", lambda: F.when(F.col("gateway_status") == "Failed", 1)),
            "us_approved_bins": metrics.Measure("count_distinct", us_bins),
        },
        metrics={
            "failed_payments": metrics.Simple("failures", metrics.payment_base),
            "failure_rate": metrics.Ratio("failed_payments", "payment_attempts"),
            "us_approved_bins": metrics.Simple("us_approved_bins", metrics.payment_base),
            "attempts_per_paying_fan": metrics.Derived(("payment_attempts", "paying_fans"), ratio),
        },
        dimensions={"currency": lambda: F.col("currency")},
    )
    names = ["payment_attempts", "failure_rate", "us_approved_bins", "attempts_per_paying_fan"]
    return metrics.metric_query(_flagged(spark, sf_dir), names, ["gateway", "currency"], model=model)


def metric_rates_by_payment_group(spark, sf_dir):
    return metrics.metric_query(
        _flagged(spark, sf_dir),
        ["payment_attempts", "authorisation_rate", "value_authorisation_rate", "paying_fans", "platform_revenue_usd"],
        ["gateway", "payment_group"],
    )


# ---------------------------------------------------------------- data tests

def check_row_count_conserved(spark, sf_dir):
    return checks.row_count_conserved(load_feed(spark, sf_dir), marts.fact_attempts(_flagged(spark, sf_dir)))


def check_payments_reconcile(spark, sf_dir):
    flagged = _flagged(spark, sf_dir)
    return checks.payments_reconcile(flagged, analysis_base(flagged))


def check_unmapped_decline_reasons(spark, sf_dir):
    return checks.unmapped_decline_reasons(_flagged(spark, sf_dir), load_maps(spark, sf_dir))


def suggest_decline_mappings(spark, sf_dir):
    """Standard reasons proposed for decline texts that the lookup misses."""
    return checks.suggest_decline_mappings(export_attempts(spark, sf_dir), load_maps(spark, sf_dir), DEFAULT.broadcast_max_rows)


def check_declared_columns(spark, sf_dir):
    """Failing rows per column test of the raw export and of what is published from it."""
    flagged, base = _flagged(spark, sf_dir), _base(spark, sf_dir)
    return checks.check_declared_columns({
        "source": load_feed(spark, sf_dir), "fact": marts.fact_attempts(flagged), "base": base,
        "quality": marts.quality_table(flagged), "gateway_performance": marts.gateway_performance(base),
        "decline_analysis": marts.decline_analysis(base), "issue_register": marts.issue_register(flagged),
    })


def check_unmapped_avs_codes(spark, sf_dir):
    return checks.unmapped_avs_codes(_flagged(spark, sf_dir), load_maps(spark, sf_dir))


def monitor_missing_timestamps(spark, sf_dir):
    return checks.missing_timestamps(export_attempts(spark, sf_dir))


def monitor_psp_collisions(spark, sf_dir):
    return checks.psp_collisions(export_attempts(spark, sf_dir))


def monitor_status_conflicts(spark, sf_dir):
    return checks.status_conflicts(_flagged(spark, sf_dir))


def monitor_duplicate_charges(spark, sf_dir):
    return checks.duplicate_charges(export_attempts(spark, sf_dir))


def check_fact_columns(spark, sf_dir):
    return checks.check_fact_columns(marts.fact_attempts(_flagged(spark, sf_dir)))
