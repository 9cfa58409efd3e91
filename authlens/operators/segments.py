"""Combinations of traits whose payments are approved less often than any part of them explains.

Payments that share all traits are counted once, so the search works on combinations, not on
payments.  It goes from single traits to pairs to triples.  A segment can't hold more payments
than any of the wider ones it lies in, so only segments that are large enough are extended.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.plans.workspace import kept

TRAITS = (
    "gateway", "merchant_account", "payment_group", "fan_country", "geo_corridor", "card_scheme",
    "avs_outcome", "issuer_segment", "amount_band",
)


def weak_segments(
    base: DataFrame, traits: Sequence[str] = TRAITS, least: int = 30, points: float = 10.0, widest: int = 3,
) -> DataFrame:
    """Segments of up to ``widest`` conditions with at least ``least`` payments whose approval
    rate is ``points`` percentage points or more below that of every wider segment.

    A wider segment has one condition fewer; for a single condition it is all payments.  A null
    trait is a value, written ``(null)``.  Returns ``segment, attempts, approval_rate,
    lowest_wider_rate``.
    """
    traits = sorted(traits)
    profiles = base.groupBy(*traits).agg(F.count("*").alias("n"), F.count_if("is_approved").alias("approved"))
    # Conditions as structs: a null is told apart from the text '(null)'.
    condition = lambda t: F.struct(F.lit(t).alias("trait"), F.col(t).cast("string").alias("value"))
    profiles = kept(profiles.select("n", "approved", F.array(*map(condition, traits)).alias("all")), "trait_profiles")
    total = profiles.agg(F.sum("approved") / F.sum("n")).first()[0]

    # Each profile once for every segment that it lies in and that may still be extended.
    placed = profiles.select("n", "approved", F.col("all").alias("left"), F.slice("all", 1, 0).alias("segment"))
    known, weak = None, []
    for size in range(1, widest + 1):
        # Only conditions behind the last one are added, so that each combination is made once.
        placed = placed.select("n", "approved", "left", "segment", F.posexplode("left").alias("at", "c")).select(
            "n", "approved", F.expr("slice(left, at + 2, size(left))").alias("left"), F.concat("segment", F.array("c")).alias("segment")
        )
        counted = placed.groupBy("segment").agg(F.sum("n").alias("attempts"), F.sum("approved").alias("approved")).where(F.col("attempts") >= least)
        counted = kept(counted.withColumn("rate", F.col("approved") / F.col("attempts")), "segments")
        if size == 1:
            rated = counted.withColumn("wider", F.lit(total))
        else:
            part = F.expr(f"explode(transform(sequence(0, {size - 1}), i -> filter(segment, (_, j) -> i <> j)))").alias("part")
            wider = known.select(F.col("segment").alias("part"), F.col("rate").alias("part_rate"))
            rated = counted.select("*", part).join(wider, "part").groupBy("segment", "attempts", "rate").agg(F.min("part_rate").alias("wider"))
        weak.append(rated.select("segment", "attempts", "rate", "wider"))
        known, placed = counted, placed.join(counted.select("segment"), "segment", "left_semi")

    found = reduce(DataFrame.union, weak)
    name = F.array_join(F.transform("segment", lambda c: F.concat(c["trait"], F.lit("="), F.coalesce(c["value"], F.lit("(null)")))), " & ")
    return found.where(F.col("wider") - F.col("rate") >= points / 100 - 1e-12).select(
        name.alias("segment"), "attempts", F.col("rate").alias("approval_rate"), F.col("wider").alias("lowest_wider_rate")
    )
