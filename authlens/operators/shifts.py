"""When a gateway's approval rate shifted, to the hour."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fit(a: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Log-likelihood of ``a`` approvals among ``n`` payments at their own rate."""
    d = n - a
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(a > 0, a * np.log(a / n), 0.0) + np.where(d > 0, d * np.log(d / n), 0.0)


def best_stretches(approved: np.ndarray, payments: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """The division of a series into stretches with the highest likelihood, less ``penalty``
    for each stretch; first and last place of each.

    The best division up to each place extends one up to an earlier place.  An earlier place
    that is behind by more than the penalty now can never catch up, as cutting a stretch never
    lowers its likelihood, and is dropped.
    """
    a = np.concatenate([[0], np.cumsum(approved)])
    n = np.concatenate([[0], np.cumsum(payments)])
    best, cut = np.zeros(len(a)), np.zeros(len(a), int)
    starts = np.array([0])
    for end in range(1, len(a)):
        scores = best[starts] + _fit(a[end] - a[starts], n[end] - n[starts])
        top = scores.argmax()
        best[end], cut[end] = scores[top] - penalty, starts[top]
        starts = np.append(starts[scores >= best[end] - 1e-9 * abs(best[end])], end)
    out, end = [], len(a) - 1
    while end:
        out.append((int(cut[end]), end - 1))
        end = cut[end]
    return out[::-1]


def approval_rate_shifts(base: DataFrame, penalty: float = 10.0) -> DataFrame:
    """One row per gateway and stretch of hours with a steady approval rate.

    ``base`` has ``gateway, created_at, is_approved``; rows without a time are left out.  Hours
    without payments don't count.  A higher ``penalty`` asks for clearer shifts.  Each
    gateway's hours are divided in one task: their number grows with time, not with payments.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("created_at") / 3600) * 3600).alias("hour")
    hourly = base.where("created_at IS NOT NULL AND gateway IS NOT NULL").groupBy("gateway", hour).agg(
        F.count("*").alias("payments"), F.count_if("is_approved").alias("approved")
    )

    def divided(hours: pd.DataFrame) -> pd.DataFrame:
        hours = hours.sort_values("hour", ignore_index=True)
        approved, payments = hours["approved"].to_numpy(), hours["payments"].to_numpy()
        return pd.DataFrame([
            (hours["gateway"][0], hours["hour"][i], hours["hour"][j], payments[i : j + 1].sum(), approved[i : j + 1].sum())
            for i, j in best_stretches(approved, payments, penalty)
        ], columns=["gateway", "from_hour", "to_hour", "payment_attempts", "approved_payments"])

    schema = "gateway string, from_hour timestamp, to_hour timestamp, payment_attempts long, approved_payments long"
    found = hourly.groupBy("gateway").applyInPandas(divided, schema)
    return found.withColumn("approval_rate", F.col("approved_payments") / F.col("payment_attempts"))
