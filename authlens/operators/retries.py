"""What happens to declined payments that are attempted again.

A charge is one fan, card and amount over both gateways; attempts of a charge are
compared by their real times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlens.config import Config
from authlens.operators.conform import conform
from authlens.operators.enrich import enrich
from authlens.operators.keys import record_hash
from authlens.operators.quality import MISSING_BIN, row_flags
from authlens.sources.maps import LookupMaps

CHARGE = ("fan_email_token", "bin", "amount")
UNKNOWN_CATEGORY = "data_quality_anomaly"


def dated_attempts(deliveries: DataFrame, maps: LookupMaps, cfg: Config, map_rows: dict[str, int] | None = None) -> DataFrame:
    """Countable attempts of a dated export, each content once, at its earliest time.

    ``deliveries`` has the raw columns and ``attempted_at``.  Left out are card checks and
    attempts without fan, amount or time, or whose outcome contradicts itself.
    """
    rows = deliveries.withColumn("record_hash", record_hash())
    times = rows.groupBy("record_hash").agg(F.min("attempted_at").alias("attempted_at")).where("attempted_at IS NOT NULL")
    keyed = rows.withColumn("record_occurrence", F.lit(1).cast("bigint")).withColumn("transaction_key", F.col("record_hash"))
    attempts = row_flags(enrich(conform(keyed), maps, cfg, map_rows)).where(
        "amount > 0 AND fan_email_token IS NOT NULL AND NOT dq_status_reason_conflict"
    )
    category = F.when(~F.col("is_approved"), F.coalesce("decline_category", F.lit(UNKNOWN_CATEGORY)))
    return attempts.select(
        "record_hash", "fan_email_token", F.coalesce("card_bin", F.lit(MISSING_BIN)).alias("bin"), "amount", "is_approved",
        category.alias("decline_category"), "is_retryable_decline", "business_action",
    ).distinct().join(times, "record_hash")


def retry_recovery(attempts: DataFrame) -> DataFrame:
    """Declined payments per category, and how many a later attempt retried and recovered."""
    last = attempts.groupBy(*CHARGE).agg(
        F.max("attempted_at").alias("last_attempt"),
        F.max(F.when(F.col("is_approved"), F.col("attempted_at"))).alias("last_approval"),
    )
    later = lambda column: F.count_if(F.col(column) > F.col("attempted_at"))
    return attempts.where("NOT is_approved").join(last, list(CHARGE)).groupBy("decline_category").agg(
        F.count("*").alias("declined_payments"), later("last_attempt").alias("retried_payments"), later("last_approval").alias("recovered_payments")
    ).withColumn("recovery_rate", F.col("recovered_payments") / F.col("declined_payments"))


def retry_timing(attempts: DataFrame) -> DataFrame:
    """Approval rate of retries by the category of the decline and the whole days since.

    An attempt is a retry if nothing was approved at the charge's latest earlier time.
    """
    moments = attempts.groupBy(*CHARGE, "attempted_at").agg(
        F.count("*").alias("tries"), F.count_if("is_approved").alias("approved"), F.min("decline_category").alias("category")
    )
    before: Column = F.lag(F.struct("attempted_at", "approved", "category")).over(Window.partitionBy(*CHARGE).orderBy("attempted_at"))
    waited = F.floor((F.unix_micros("attempted_at") - F.unix_micros("before.attempted_at")) / 86_400_000_000)
    return moments.withColumn("before", before).where("before.approved = 0").groupBy(
        F.col("before.category").alias("decline_category"), waited.cast("bigint").alias("days_waited")
    ).agg(F.sum("tries").alias("retries"), F.sum("approved").alias("approved_retries")).withColumn(
        "approval_rate", F.col("approved_retries") / F.col("retries")
    )


def plan_retries(attempts: DataFrame, planned_at: Column, least_retries: int = 30) -> DataFrame:
    """One row per charge whose last attempt was declined and may succeed when retried.

    ``wait_days``: whole days after a decline of that category at which retries were approved
    most often so far, among those tried ``least_retries`` times; ``retry_at``: that much after
    the decline, but not before ``planned_at``.  Without such days the retry is due at once and
    its chance unknown.
    """
    decline = F.struct("record_hash", "decline_category", "business_action", "is_retryable_decline")
    moments = attempts.groupBy(*CHARGE, "attempted_at").agg(
        F.max("is_approved").alias("approved"), F.min(F.when(~F.col("is_approved"), decline)).alias("decline")
    )
    last = moments.groupBy(*CHARGE).agg(F.max(F.struct("attempted_at", "approved", "decline")).alias("last")).select(
        *CHARGE, F.col("last.attempted_at").alias("declined_at"), "last.approved", "last.decline.*"
    ).where("NOT approved AND is_retryable_decline")
    best = F.min(F.struct((-F.col("approval_rate")).alias("missed"), "days_waited")).alias("best")
    waits = retry_timing(attempts).where(F.col("retries") >= least_retries).groupBy("decline_category").agg(best)
    wait = F.expr("coalesce(wait_days, 0) * interval '24' hour")
    return last.join(waits, "decline_category", "left").select(
        "fan_email_token", F.nullif("bin", F.lit(MISSING_BIN)).alias("card_bin"), "amount", "declined_at", "decline_category", "business_action",
        F.col("best.days_waited").alias("wait_days"), (-F.col("best.missed")).alias("expected_approval_rate"),
    ).withColumn("retry_at", F.greatest(F.col("declined_at") + wait, planned_at))
