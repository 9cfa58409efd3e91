"""Figures of any period from one small summary for each delivered batch.

A summary holds sketches: distinct fans within about 1 % and payment sizes within 0.3 % of
their rank, whatever the number of payments.  Sketches of batches merge into that of a period,
and those of two gateways intersect, so nobody has to read the rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.config import Config
from authlens.operators.conform import conform
from authlens.operators.enrich import amount_usd
from authlens.operators.keys import record_hash
from authlens.operators.trends import utc_date

# Entries of the sketches: 2 ** 14 fans at most are counted exactly.
FANS_LOG_SIZE = 14
AMOUNTS_SIZE = 1_000


def batch_summaries(deliveries: DataFrame, cfg: Config) -> DataFrame:
    """One row per batch of a dated export with an approved payment: their number and
    sketches of their amounts in the reporting currency and of each gateway's fans."""
    rows = deliveries.select("*", record_hash().alias("record_hash"), F.lit(1).alias("record_occurrence"), F.lit("").alias("transaction_key"))
    paid = conform(rows).withColumn("amount_usd", amount_usd(cfg)).where("is_approved AND amount_usd > 0")
    fans = lambda gateway: F.theta_sketch_agg(F.when(F.col("gateway") == gateway, F.col("fan_email_token")), FANS_LOG_SIZE)
    return paid.groupBy("batch_no").agg(
        F.min("arrived_at").alias("arrived_at"), F.count("*").alias("approved_payments"),
        F.kll_sketch_agg_double(F.col("amount_usd").cast("double"), AMOUNTS_SIZE).alias("amounts"),
        fans("vendor1").alias("fans_vendor1"), fans("vendor2").alias("fans_vendor2"),
    )


def period_figures(summaries: DataFrame, period: Column) -> DataFrame:
    """Payments, fans per gateway and on both, and typical amounts for each value of
    ``period`` and, where it is null, for all batches."""
    every = summaries.withColumn("period_start", F.explode(F.array(period, F.lit(None))))
    merged = every.groupBy("period_start").agg(
        F.sum("approved_payments").alias("approved_payments"), F.kll_merge_agg_double("amounts").alias("amounts"),
        F.theta_union_agg("fans_vendor1", FANS_LOG_SIZE).alias("one"), F.theta_union_agg("fans_vendor2", FANS_LOG_SIZE).alias("two"),
    )
    at = lambda share, name: F.kll_sketch_get_quantile_double("amounts", F.lit(share)).alias(name)
    return merged.select(
        "period_start", "approved_payments", F.theta_sketch_estimate("one").alias("fans_vendor1"),
        F.theta_sketch_estimate("two").alias("fans_vendor2"),
        F.theta_sketch_estimate(F.theta_intersection("one", "two")).alias("fans_both"),
        at(0.5, "median_usd"), at(0.9, "p90_usd"), at(0.99, "p99_usd"),
    )


def arrival_week() -> Column:
    """Monday of the UTC week in which a batch arrived."""
    return F.trunc(utc_date(F.col("arrived_at")), "week")
