"""Figures over a dated export: small made-up rows worked out by hand, and whole builds."""

from datetime import date, datetime

from pyspark.sql import functions as F

from authlens.operators.keys import key_rows
from authlens.operators.trends import daily_authorisation_trend, issue_trend
from authlens.plans import jobs
from authlens.plans.build import build_flagged


def _payments(spark, rows):
    return spark.createDataFrame(rows, "gateway string, created_at timestamp, is_approved boolean")


def test_daily_trend_fills_gaps_and_averages_seven_days(spark):
    first, later = datetime(2026, 7, 1, 23, 59), datetime(2026, 7, 8, 0, 0)
    rows = [("a", first, True), ("a", first, False), ("a", later, True), ("b", later, False), ("b", None, True)]
    out = {(r[0], r[1]): tuple(r)[2:] for r in daily_authorisation_trend(_payments(spark, rows)).collect()}
    assert len(out) == 2 * 8 + 1
    assert out["a", date(2026, 7, 1)] == (2, 1, 0.5, 0.5)
    assert out["a", date(2026, 7, 7)] == (0, 0, None, 0.5)
    assert out["a", date(2026, 7, 8)] == (1, 1, 1.0, 1.0)
    assert out["b", date(2026, 7, 7)] == (0, 0, None, None)
    assert out["b", None] == (1, 1, 1.0, None)


def test_daily_trend_without_dates_or_rows(spark):
    assert [tuple(r) for r in daily_authorisation_trend(_payments(spark, [("a", None, False)])).collect()] == [("a", None, 1, 0, 0.0, None)]
    assert daily_authorisation_trend(_payments(spark, [])).count() == 0


def test_copies_are_numbered_in_order(spark):
    rows = [("x", 3, 1), ("x", 1, 9), ("x", 1, 2), ("y", 2, 5), ("x", 2, 4)]
    keyed = key_rows(
        spark.createDataFrame(rows, "text string, batch int, id int"), ["text"], stable_input=False, order=("batch", "id")
    )
    assert {r.id: r.record_occurrence for r in keyed.collect()} == {2: 1, 9: 2, 4: 3, 1: 4, 5: 1}


def test_merged_batches_have_the_issues_of_a_full_build(spark, sf0001):
    merged = jobs.issue_trend_by_batch(spark, sf0001)
    deliveries, maps = jobs._deliveries(spark, sf0001)
    whole = issue_trend(spark.read.parquet(build_flagged(spark, deliveries, maps)))
    assert merged.exceptAll(whole).count() == whole.exceptAll(merged).count() == 0
    undated = merged.where("issue = 'dq_missing_timestamp'").agg(F.sum("rows_affected")).first()[0]
    assert undated == deliveries.where("attempted_at IS NULL AND vendor IN ('vendor1', 'vendor2')").count()
