import numpy as np

from authlens.operators.uncertainty import mix_adjusted_gap_interval

SCHEMA = "fan_country string, gateway string, is_approved boolean"


def feed(spark, counts):
    """Rows for each (country, gateway, approved, declined)."""
    rows = [(c, g, ok) for c, g, a, d in counts for ok, n in ((True, a), (False, d)) for _ in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_interval_equals_drawing_every_payment(spark):
    """Against a bootstrap that draws a weight for each payment of a made-up feed."""
    counts = [("US", "vendor1", 80, 20), ("US", "vendor2", 60, 40), (None, "vendor1", 9, 1), (None, "vendor2", 20, 10), ("FR", "vendor2", 5, 5)]
    found = mix_adjusted_gap_interval(feed(spark, counts)).first()
    random, gaps = np.random.default_rng(9), []
    cells = {(c, g, ok): n for c, g, a, d in counts for ok, n in ((True, a), (False, d))}
    for _ in range(8000):
        seen = {key: random.poisson(1.0, n).sum() for key, n in cells.items()}
        gain = total = 0
        for country in ("US", None, "FR"):
            a1, d1, a2, d2 = (seen.get((country, g, ok), 0) for g in ("vendor1", "vendor2") for ok in (True, False))
            total += a2 + d2
            if a1 + d1 and a2 + d2:
                gain += max(0, (a2 + d2) * (a1 / (a1 + d1) - a2 / (a2 + d2)))
        gaps.append(100 * gain / total)
    low, high = np.quantile(gaps, [0.025, 0.975])
    exact = 100 * (100 * 0.2 + 30 * (0.9 - 2 / 3)) / 140
    assert abs(found.gap_pp - exact) < 1e-9
    assert abs(found.gap_low_pp - (2 * exact - high)) < 0.05 * (high - low)
    assert abs(found.gap_high_pp - (2 * exact - low)) < 0.05 * (high - low)


def test_interval_covers_the_truth_about_as_often_as_it_says(spark):
    """Made-up feeds of gateways with known rates, so that the true gap is 20 points."""
    random, hits = np.random.default_rng(5), 0
    for _ in range(40):
        a1, a2 = random.binomial(300, 0.8), random.binomial(300, 0.6)
        r = mix_adjusted_gap_interval(feed(spark, [("US", "vendor1", a1, 300 - a1), ("US", "vendor2", a2, 300 - a2)]), draws=2000).first()
        hits += r.gap_low_pp <= 20 <= r.gap_high_pp
    assert hits >= 34


def test_without_the_second_gateway_all_is_null(spark):
    assert tuple(mix_adjusted_gap_interval(feed(spark, [("US", "vendor1", 3, 1)])).first()) == (None, None, None)
