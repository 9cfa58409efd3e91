"""How far chance alone moves a result: a bootstrap that reads the rows once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS_AT_ONCE = 1_000


def _gap(n1: np.ndarray, a1: np.ndarray, n2: np.ndarray, a2: np.ndarray) -> np.ndarray:
    """Percentage points that vendor2's traffic gains at the better rate of each country;
    countries in rows, NaN without vendor2."""
    with np.errstate(divide="ignore", invalid="ignore"):
        r1, r2 = a1 / n1, a2 / n2
        gain = np.where((n1 > 0) & (n2 > 0) & (r1 > r2), n2 * (r1 - r2), 0.0)
        return 100 * gain.sum(0) / n2.sum(0)


def mix_adjusted_gap_interval(base: DataFrame, draws: int = 20_000, seed: int = 1) -> DataFrame:
    """The mix-adjusted gap in percentage points, ``gap_pp``, with its 95 % interval.

    The gap is worked out anew as if each payment had been seen a random number of times,
    Poisson with mean 1.  Payments of one country, gateway and outcome count alike, and the
    number of times that n of them are seen is Poisson with mean n, so four numbers per
    country are all that the draws need.  The interval turns the draws' range about the gap.
    One row, all null without payments on vendor2.
    """
    of = lambda gateway, approved, name: F.count_if((F.col("gateway") == gateway) & (F.col("is_approved") == approved)).alias(name)
    countries = base.groupBy("fan_country").agg(
        of("vendor1", True, "a1"), of("vendor1", False, "d1"), of("vendor2", True, "a2"), of("vendor2", False, "d2")
    ).where("a2 + d2 > 0").select("a1", "d1", "a2", "d2")

    def redrawn(part: pd.DataFrame) -> pd.DataFrame:
        counts = part.sort_values(["a1", "d1", "a2", "d2"])[["a1", "d1", "a2", "d2"]].to_numpy()
        block = int(part["block"].iloc[0])
        if block < 0:
            seen = counts[:, :, None].astype(float)
        else:
            random = np.random.default_rng((seed, block))
            seen = random.poisson(counts[:, :, None], (*counts.shape, DRAWS_AT_ONCE)).astype(float)
        a1, d1, a2, d2 = seen.transpose(1, 0, 2)
        return pd.DataFrame({"gap": _gap(a1 + d1, a1, a2 + d2, a2), "drawn": block >= 0})

    # Block -1 is the gap itself.  Each block holds four numbers per country.
    blocks = F.explode(F.sequence(F.lit(-1), F.lit(max(1, draws // DRAWS_AT_ONCE) - 1))).alias("block")
    gaps = countries.select("*", blocks).groupBy("block").applyInPandas(redrawn, "gap double, drawn boolean")
    exact = F.max(F.when(~F.col("drawn"), F.col("gap")))
    drawn = F.when(F.col("drawn") & ~F.isnan("gap"), F.col("gap"))
    return gaps.agg(exact.alias("gap_pp"), F.percentile(drawn, F.array(F.lit(0.025), F.lit(0.975))).alias("q")).select(
        "gap_pp", (2 * F.col("gap_pp") - F.col("q")[1]).alias("gap_low_pp"), (2 * F.col("gap_pp") - F.col("q")[0]).alias("gap_high_pp")
    )
