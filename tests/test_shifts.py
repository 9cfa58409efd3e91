from datetime import datetime, timedelta

import numpy as np

from authlens.operators.shifts import approval_rate_shifts, best_stretches

START = datetime(2026, 7, 1)


def likelihood(a, n):
    return sum(x * np.log(x / n) for x in (a, n - a) if x)


def test_division_is_the_best_of_all():
    """Against every division of short random series."""
    random = np.random.default_rng(1)
    for _ in range(60):
        hours = random.integers(1, 9)
        n = random.integers(1, 60, hours)
        a = random.binomial(n, random.choice([0.0, 0.2, 0.9, 1.0], hours))
        scores = {}
        for cuts in range(2 ** (hours - 1)):
            ends = [i for i in range(1, hours) if cuts >> (i - 1) & 1] + [hours]
            parts = list(zip([0, *ends[:-1]], ends))
            scores[tuple((i, j - 1) for i, j in parts)] = sum(likelihood(a[i:j].sum(), n[i:j].sum()) - 3 for i, j in parts)
        assert scores[tuple(best_stretches(a, n, 3.0))] >= max(scores.values()) - 1e-9


def test_planted_shifts_are_found_and_steady_rates_left_alone(spark):
    """Made up: one gateway drops from 90 to 60 % in hour 200 and recovers; one is steady."""
    random, rows = np.random.default_rng(2), []
    for hour in range(400):
        at = START + timedelta(hours=hour, minutes=hour % 60)
        rate = 0.6 if 200 <= hour < 260 else 0.9
        rows += [("vendor1", at, bool(random.random() < rate)) for _ in range(20)] + [("vendor2", at, bool(random.random() < 0.8)) for _ in range(20)]
    rows += [("vendor1", None, True), (None, START, True)]
    found = approval_rate_shifts(spark.createDataFrame(rows, "gateway string, created_at timestamp, is_approved boolean")).orderBy("gateway", "from_hour").collect()
    assert [r.gateway for r in found] == ["vendor1"] * 3 + ["vendor2"]
    drop = found[1]
    assert abs((drop.from_hour - START) / timedelta(hours=1) - 200) <= 2 and abs((drop.to_hour - START) / timedelta(hours=1) - 259) <= 2
    assert abs(drop.approval_rate - 0.6) < 0.05 and sum(r.payment_attempts for r in found[:3]) == 8000


def test_false_alarms_are_few():
    random = np.random.default_rng(3)
    alarms = sum(len(best_stretches(random.binomial(30, 0.7, 500), np.full(500, 30), 10.0)) > 1 for _ in range(100))
    assert alarms <= 5
