import numpy as np
import pytest
from pyspark.sql import functions as F

from authlens.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score double"


def vectors(spark, rows):
    """With extra columns whose names the result uses."""
    return spark.createDataFrame([(*r, 0, 0.0) for r in rows], SCHEMA)


def by_hand(rows, every, least=30, most=90):
    """Every anchor scored against every row."""
    whole = [(i, np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label in rows]
    out = []
    for anchor, vector, label in whole:
        if anchor % every:
            continue
        scored = sorted((-int(v @ vector), i, other) for i, v, other in whole if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and least * -p <= 100 * -s[0] <= most * -p][:10]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made up: clustered vectors, a fifth of them equal, all of few values so that scores tie."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 6))
    x = np.round(centres[rng.integers(0, 4, 300)] + rng.normal(scale=0.4, size=(300, 6)), 1)
    x[::5] = x[0]
    return [(i, [float(v) for v in np.float32(row)], int(label)) for i, (row, label) in enumerate(zip(x, rng.integers(0, 3, 300)))]


@pytest.mark.parametrize("block", [16_384, 40])
def test_equals_scoring_every_pair(spark, rows, block, monkeypatch):
    monkeypatch.setattr(mining, "ROWS", block)
    found = mining.hard_negatives(vectors(spark, rows), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 20) != []


def test_rows_that_cannot_be_compared_take_no_part(spark, rows):
    odd = [(400, None, 1), (420, [float("nan")] * 6, 1), (440, [None] * 6, 1), (460, rows[0][1], None), (None, rows[0][1], 1), (480, [1.0], 1), (500, [0.0] * 6, 1)]
    found = mining.hard_negatives(vectors(spark, rows + odd), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == by_hand(rows + odd[-1:], 20)
    assert mining.hard_negatives(vectors(spark, rows).limit(0), F.lit(True)).count() == 0


def test_reading_stops_early_where_few_components_decide():
    """One component holds nearly all of the score, so the best rows head its list."""
    x = np.random.default_rng(1).integers(0, 3, (20_000, 3))
    x[:, 0] = np.arange(20_000)
    lists, met = mining.SortedLists(x), np.zeros(20_000, bool)
    lists.rows = Watched(x, met)
    (found, scores), = lists.search(np.array([50, 1, -1]), np.ones(20_000, bool), [(mining.LOW, mining.HIGH)], 5)
    exact = x @ np.array([50, 1, -1])
    assert sorted(scores)[-5:] == sorted(exact)[-5:] and met.sum() < 1_000


class Watched(np.ndarray):
    """Rows that note which of them were scored in full."""

    def __new__(cls, rows, met):
        self = rows.view(cls)
        self.met = met
        return self

    def __getitem__(self, at):
        if isinstance(at, np.ndarray):
            self.met[at] = True
        return np.asarray(super().__getitem__(at))
