"""Adjusted odds against a plain Newton solution over single payments."""

import numpy as np
from pyspark.sql import functions as F

from authlens.operators.drivers import REFERENCE_SEGMENTS, adjusted_approval_drivers

SCHEMA = "gateway string, payment_group string, avs_outcome string, issuer_segment string, amount_band string, is_approved boolean"


def _newton(rows, terms):
    """Coefficients that minimise the loss of all rows plus half their squares."""
    names = list(REFERENCE_SEGMENTS)
    x = np.array([[1.0] + [float((r[names.index(d)] or "no_avs_returned") == s) for d, s in terms] for r in rows])
    y, w = np.array([float(r[-1]) for r in rows]), np.zeros(len(terms) + 1)
    penalty = np.diag([0.0] + [1.0] * len(terms))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ w)
    return w[1:]


def test_odds_match_a_direct_solution(spark):
    rng = np.random.default_rng(5)
    choices = [("vendor1", "vendor2"), ("fan-initiated", "unknown"), ("full_match", None, "no_match"),
               ("mainstream", "challenger"), ("02 10-25", "01 under 10", "03 25-50")]
    rows = []
    for _ in range(600):
        row = [c[rng.integers(len(c))] for c in choices]
        rows.append((*row, bool(rng.random() < (0.8 if row[0] == "vendor1" else 0.5))))
    out = {(r.driver, r.segment): r for r in adjusted_approval_drivers(spark.createDataFrame(rows, SCHEMA)).collect()}
    terms = [k for k in out if REFERENCE_SEGMENTS[k[0]] != k[1]]
    assert len(terms) == 7 and out["gateway", "vendor1"].odds_ratio == 1.0
    np.testing.assert_allclose([out[t].odds_ratio for t in terms], np.exp(_newton(rows, terms)), rtol=1e-3)
    assert out["avs_outcome", "no_avs_returned"].payments == sum(r[2] is None for r in rows)


def test_few_or_equal_outcomes(spark):
    base = spark.createDataFrame([("vendor2", "unknown", None, "mainstream", "02 10-25", True)] * 3, SCHEMA)
    rows = adjusted_approval_drivers(base).collect()
    assert {r.odds_ratio for r in rows} == {1.0} and {r.payments for r in rows} == {3}
    assert adjusted_approval_drivers(base.where(F.lit(False))).count() == 0
