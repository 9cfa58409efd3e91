"""Retries of made-up attempts, worked out by hand."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from authlens.operators.retries import plan_retries, retry_recovery, retry_timing
from authlens.plans import jobs

START = datetime(2026, 7, 1)
# (fan, hours since the start, approved, category)
ATTEMPTS = [
    ("a", 0, False, "funds"), ("a", 23, False, "fraud"), ("a", 72, True, None), ("a", 73, True, None),
    ("b", 0, False, "funds"), ("b", 0, True, None), ("b", 5, True, None),
    ("c", 0, False, "funds"),
    ("d", 0, False, "funds"), ("d", 0, False, "data"), ("d", 49, False, "funds"), ("d", 49, True, None),
]


def _attempts(spark):
    rows = [(str(i), f, "~", 5, ok, c, START + timedelta(hours=h)) for i, (f, h, ok, c) in enumerate(ATTEMPTS)]
    return spark.createDataFrame(
        rows, "record_hash string, fan_email_token string, bin string, amount int, is_approved boolean, decline_category string, attempted_at timestamp"
    )


def test_recovery_counts_declines_with_a_later_approval(spark):
    rows = {r.decline_category: tuple(r)[1:] for r in retry_recovery(_attempts(spark)).collect()}
    assert rows == {"funds": (5, 3, 3, 0.6), "fraud": (1, 1, 1, 1.0), "data": (1, 1, 1, 1.0)}


def test_timing_counts_attempts_after_a_time_without_approval(spark):
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in retry_timing(_attempts(spark)).collect()}
    assert rows == {("funds", 0): (1, 0, 0.0), ("fraud", 2): (1, 1, 1.0), ("data", 2): (2, 1, 0.5)}


def test_plan_waits_as_long_as_paid_off_before(spark):
    later = [("e", "~", 10, "data", True), ("f", "41", 80, "data", True), ("g", "~", 10, "new", True), ("h", "~", 10, "data", False), ("i", "~", 10, "data", None)]
    attempts = _attempts(spark).select("*", F.lit(True).alias("is_retryable_decline"), F.lit("wait").alias("business_action"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in attempts.schema)
    more = spark.createDataFrame([(f, f, card, 5, False, c, START + timedelta(hours=h), r, "wait") for f, card, h, c, r in later], schema)
    planned_at = START + timedelta(hours=90)
    rows = {r.fan_email_token: r for r in plan_retries(attempts.union(more), F.lit(planned_at), least_retries=1).collect()}
    assert set(rows) == {"c", "e", "f", "g"}
    hours = lambda fan: (rows[fan].retry_at - START) / timedelta(hours=1)
    # Declines for missing data were approved best after two days, those for lack of funds never.
    assert (rows["f"].wait_days, rows["f"].expected_approval_rate, hours("f"), rows["f"].card_bin) == (2, 0.5, 128, "41")
    assert (rows["e"].wait_days, hours("e"), rows["e"].card_bin) == (2, 90, None)
    assert (rows["c"].wait_days, rows["c"].expected_approval_rate) == (0, 0.0)
    assert (rows["g"].wait_days, rows["g"].expected_approval_rate, hours("g")) == (None, None, 90)


def test_dated_export(spark, sf0001):
    rows = jobs.retry_recovery(spark, sf0001).collect()
    assert rows and all(0 <= r.recovered_payments <= r.retried_payments <= r.declined_payments for r in rows)
