"""How a dated export develops: its defects per delivery, its approvals per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlens.functions.rates import ratio
from authlens.operators.quality import FLAG_COLUMNS

DAYS_AVERAGED = 7


def issue_trend(flagged: DataFrame) -> DataFrame:
    """Rows with each quality flag per delivered batch, flags without rows included."""
    counts = flagged.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("batch_rows"), *[F.count_if(F.col(f)).alias(f) for f in FLAG_COLUMNS]
    )
    issues = F.array(*[F.struct(F.lit(f).alias("issue"), F.col(f).alias("rows_affected")) for f in FLAG_COLUMNS])
    return counts.select("batch_no", "batch_rows", F.explode(issues).alias("x")).select(
        "batch_no", "x.issue", "batch_rows", "x.rows_affected",
        (100 * ratio(F.col("x.rows_affected"), F.col("batch_rows"))).alias("pct_of_rows"),
    )


def utc_date(at: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86_400).cast("int"))


def daily_authorisation_trend(base: DataFrame) -> DataFrame:
    """Payments, approvals and authorisation rate per gateway and UTC day.

    Every gateway has a row for each day between the first and last of all payments;
    ``authorisation_rate_7d`` covers a day and the six before it.  Payments without a time
    are counted in a row without a date.
    """
    daily = base.groupBy("gateway", utc_date(F.col("created_at")).alias("metric_date")).agg(
        F.count(F.lit(1)).alias("payment_attempts"), F.count_if("is_approved").alias("approved_payments")
    )
    # The two ends of the period are all that the calendar needs.
    first, last = daily.agg(F.min("metric_date"), F.max("metric_date")).first()
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 day"))
    calendar = daily.select("gateway").distinct().select("gateway", F.explode(days).alias("metric_date"))
    dated = calendar.join(daily, ["gateway", "metric_date"], "left").fillna(0, ["payment_attempts", "approved_payments"])
    week = Window.partitionBy("gateway").orderBy("metric_date").rowsBetween(1 - DAYS_AVERAGED, 0)
    recent = ratio(F.sum("approved_payments").over(week), F.sum("payment_attempts").over(week))
    undated = daily.where("metric_date IS NULL").withColumn("authorisation_rate_7d", F.lit(None).cast("double"))
    return dated.withColumn("authorisation_rate_7d", recent).unionByName(undated).select(
        "gateway", "metric_date", "payment_attempts", "approved_payments",
        ratio(F.col("approved_payments"), F.col("payment_attempts")).alias("authorisation_rate"), "authorisation_rate_7d",
    )
