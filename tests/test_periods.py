from datetime import date, datetime

from pyspark.sql import functions as F

from authlens.config import DEFAULT
from authlens.operators import periods
from authlens.plans import jobs
from authlens.plans.build import DELIVERY_TABLE
from authlens.sources.feed import read_deliveries


def test_weeks_from_summaries_equal_the_rows(spark, sf001):
    """Every figure against the payments themselves, within the stated errors."""
    deliveries = read_deliveries(spark, f"{sf001}/{DELIVERY_TABLE}.parquet")
    # Amounts here are plain numbers; only USD and BRL convert.
    usd = F.expr("""CASE currency WHEN 'USD' THEN try_cast(amount AS decimal(18,2))
        WHEN 'BRL' THEN round(try_cast(amount AS decimal(18,2)) / 5.50, 2) END""")
    payments = deliveries.where("acquirer_response = 'Approved'").select(
        F.trunc("arrived_at", "week").alias("week"), "vendor", F.nullif(F.trim("shopper_email"), F.lit("")).alias("fan"), usd.cast("double").alias("usd")
    ).where("usd > 0").collect()
    found = jobs.period_figures(spark, sf001).collect()
    assert {r.period_start for r in found} == {p.week for p in payments} | {None}
    for r in found:
        own = [p for p in payments if r.period_start in (None, p.week)]
        fans = [{p.fan for p in own if p.vendor == v} - {None} for v in ("vendor1", "vendor2")]
        either = len(fans[0] | fans[1])
        error = max(0.05 * either, 2 if either < 40 else 0)
        assert r.approved_payments == len(own)
        assert abs(r.fans_vendor1 - len(fans[0])) <= error and abs(r.fans_vendor2 - len(fans[1])) <= error
        assert abs(r.fans_both - len(fans[0] & fans[1])) <= error
        for share, value in ((0.5, r.median_usd), (0.9, r.p90_usd), (0.99, r.p99_usd)):
            amounts = [p.usd for p in own]
            assert value in amounts
            assert sum(a < value for a in amounts) <= (share + 0.01) * len(own) and sum(a <= value for a in amounts) >= (share - 0.01) * len(own)


def test_summaries_of_other_periods(spark, sf0001):
    """One summary per batch answers for any period, such as all batches of a month."""
    deliveries = read_deliveries(spark, f"{sf0001}/{DELIVERY_TABLE}.parquet")
    summaries = periods.batch_summaries(deliveries, DEFAULT).cache()
    assert summaries.count() == summaries.select("batch_no").distinct().count()
    months = periods.period_figures(summaries, F.trunc("arrived_at", "month")).collect()
    assert sum(r.approved_payments for r in months if r.period_start) == next(r.approved_payments for r in months if not r.period_start)
    assert periods.period_figures(summaries.limit(0), F.trunc("arrived_at", "month")).count() == 0


def test_arrival_week_starts_on_monday(spark):
    # A Sunday evening and the Monday after it.
    rows = spark.createDataFrame([(datetime(2026, 7, 5, 23, 59),), (datetime(2026, 7, 6),)], "arrived_at timestamp")
    assert [r[0] for r in rows.select(periods.arrival_week()).collect()] == [date(2026, 6, 29), date(2026, 7, 6)]
