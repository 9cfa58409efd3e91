"""Retry chains followed in a stream: every attempt of a charge until it rests.

A chain is the attempts of one fan, card and amount with at most 72 hours from each to the
next.  It is reported once, when no further attempt can come in time: attempts count if they
arrive within 72 hours, so that is 144 hours after its last attempt, by the arrival times.

Files must be read in order of arrival, as Spark does with files that keep their times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.config import Config
from authlens.operators.enrich import enrich
from authlens.operators.quality import row_flags
from authlens.sources.maps import LookupMaps
from authlens.streaming.attempts import conformed_stream, in_time

IDLE_HOURS = 72
GROUP = ("fan_email_token", "card_bin", "amount")


def with_arrival_clock(deliveries: DataFrame) -> DataFrame:
    """Attempts that arrived in time, with a watermark on ``attempted_at`` that follows the
    arrival times of all rows.

    A watermark follows the largest value that passes by.  Attempt times would make it wait
    for the next payment, so every row passes a second time with its arrival time in their
    place; those copies are dropped at once.  A millisecond more keeps chains open that ended
    exactly 144 hours ago.
    """
    row = lambda clock, at: F.struct(F.lit(clock).alias("clock"), F.col(at).alias("at"))
    twice = F.explode(F.array_compact(F.array(F.when(in_time(IDLE_HOURS), row(False, "attempted_at")), row(True, "arrived_at"))))
    passed = deliveries.withColumn("x", twice).withColumn("attempted_at", F.col("x.at"))
    timed = passed.withWatermark("attempted_at", f"{IDLE_HOURS * 3_600_000 + 1} milliseconds")
    # A condition on the time itself stays behind the watermark, where the copies have been seen.
    return timed.where("attempted_at > if(x.clock, attempted_at, timestamp '0001-01-01 00:00:00')").drop("x")


def closed_chains(deliveries: DataFrame, maps: LookupMaps, cfg: Config) -> DataFrame:
    """Stream of chains as they close (append mode).

    Attempts without fan, time or amount, whose outcome contradicts itself, or that arrive too
    late don't count; copies of one content and time are one attempt.  State holds open
    chains and their attempts' hashes only.
    """
    rows = with_arrival_clock(deliveries)
    counted = row_flags(enrich(conformed_stream(rows), maps, cfg)).where(
        "fan_email_token IS NOT NULL AND amount > 0 AND NOT dq_status_reason_conflict"
    )
    once = counted.select("attempted_at", "record_hash", *GROUP, "is_approved").dropDuplicates(["record_hash", "attempted_at"])
    chains = once.groupBy(F.session_window("attempted_at", f"{IDLE_HOURS} hours").alias("session"), *GROUP).agg(
        F.min("attempted_at").alias("chain_start"), F.max("attempted_at").alias("chain_end"),
        F.count("*").alias("attempts"), F.count_if("is_approved").alias("approvals"),
        F.max(F.when(F.col("is_approved"), F.col("attempted_at"))).alias("last_approval"),
        F.min(F.when(~F.col("is_approved"), F.col("attempted_at"))).alias("first_failure"),
    )
    recovered = F.coalesce(F.col("last_approval") > F.col("first_failure"), F.lit(False))
    return chains.select(*GROUP, "chain_start", "chain_end", "attempts", "approvals", recovered.alias("recovered"))
