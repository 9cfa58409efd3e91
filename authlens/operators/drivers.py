"""Approval drivers with the other drivers held equal."""

from __future__ import annotations

from math import exp

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each driver with the segment that the others are compared with.
REFERENCE_SEGMENTS = {
    "gateway": "vendor1",
    "payment_group": "fan-initiated",
    "avs_outcome": "full_match",
    "issuer_segment": "mainstream",
    "amount_band": "02 10-25",
}


def adjusted_approval_drivers(base: DataFrame) -> DataFrame:
    """Odds of approval per driver and segment, relative to the driver's reference segment.

    A logistic regression over all drivers together, with a penalty of half the sum of
    squared coefficients, which keeps rare segments near 1.  Payments are first counted
    per combination of segments, so the fit reads a few thousand weighted rows however
    many payments there are.
    """
    drivers = list(REFERENCE_SEGMENTS)
    rows = base.withColumn("avs_outcome", F.coalesce("avs_outcome", F.lit("no_avs_returned")))
    cells = rows.groupBy(*drivers, F.col("is_approved").cast("double").alias("label")).agg(
        F.count(F.lit(1)).alias("payments")
    ).checkpoint()
    pairs = F.array(*[F.struct(F.lit(d).alias("driver"), F.col(d).alias("segment")) for d in drivers])
    found = cells.select(F.explode(pairs).alias("x"), "payments").groupBy("x.driver", "x.segment").agg(
        F.sum("payments").alias("payments")
    )
    # One name per segment of five closed vocabularies reaches the driver.
    terms = [(r.driver, r.segment) for r in found.orderBy("driver", "segment").collect()]
    terms = [(d, s) for d, s in terms if s != REFERENCE_SEGMENTS[d]]
    odds = F.lit(1.0)
    if terms:
        features = array_to_vector(F.array(*[F.col(d).eqNullSafe(F.lit(s)).cast("double") for d, s in terms]))
        total = cells.agg(F.sum("payments")).first()[0]
        # Spark averages the loss over all weights, so the penalty is divided alike.
        fit = LogisticRegression(
            weightCol="payments", regParam=1 / total, standardization=False, maxIter=1000, tol=1e-8
        ).fit(cells.select(features.alias("features"), "label", F.col("payments").cast("double")))
        for (d, s), coefficient in zip(terms, fit.coefficients):
            term = (F.col("driver") == d) & F.col("segment").eqNullSafe(F.lit(s))
            odds = F.when(term, exp(coefficient)).otherwise(odds)
    return found.select("driver", "segment", "payments", odds.alias("odds_ratio"))
