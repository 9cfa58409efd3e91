import numpy as np
from pyspark.sql import functions as F

from authlens.llm import codes, neighbours

ROWS = "vec_id long, embedding array<float>, code string, table int, axis int"


def _frame(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", 1, 2) for i, v in zip(ids, vectors)], ROWS)


def _near(found):
    out = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_recall_against_brute_force_with_unequal_lengths(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 24)).astype("f4")
    x *= rng.uniform(0.2, 5, (1500, 1)).astype("f4")
    found = _near(neighbours.nearest(_frame(spark, x), F.col("vec_id") % 50 == 0, k=10, block=400).collect())
    hits = 0
    for q in range(0, 1500, 50):
        scores = x.astype("f8") @ x[q].astype("f8")
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & set(found[q]))
    assert hits / (10 * len(found)) >= 0.9


def test_recall_of_many_dimensions_with_unequal_lengths(spark):
    rng = np.random.default_rng(3)
    for width, least in ((64, 0.5), (200, 0.9)):
        x = rng.normal(size=(2000, width))
        x *= (rng.uniform(least, 1 / least, 2000) / np.linalg.norm(x, axis=1))[:, None]
        found = _near(neighbours.nearest(_frame(spark, x), F.col("vec_id") % 40 == 0).collect())
        hits = 0
        for q in range(0, 2000, 40):
            scores = x @ x[q]
            scores[q] = -np.inf
            hits += len(set(np.argsort(-scores)[:20].tolist()) & set(found[q]))
        assert hits / (20 * 50) >= 0.93, width


def test_every_query_finds_as_many_rows_as_there_are(spark):
    x = np.random.default_rng(4).normal(size=(21, 64))
    x[:5] *= 9
    found = _near(neighbours.nearest(_frame(spark, x), F.col("vec_id") % 2 == 0, k=20).collect())
    assert {q: len(ids) for q, ids in found.items()} == dict.fromkeys(range(0, 21, 2), 20)


def test_equal_vectors_rank_by_id_and_unusable_ones_take_no_part(spark):
    vectors = [[1, 0, 0]] * 30 + [None, [0, 0, 0], [float("nan"), 1, 1], [None, 1, 1], [float("inf"), 0, 0], [1, 2], []]
    found = neighbours.nearest(_frame(spark, vectors), F.col("vec_id") % 10 == 0, k=5, block=8)
    assert _near(found.collect()) == {0: [1, 2, 3, 4, 5], 10: [0, 1, 2, 3, 4], 20: [0, 1, 2, 3, 4]}
    assert neighbours.nearest(_frame(spark, []), F.col("vec_id") % 10 == 0).count() == 0


def test_codes_are_found_exactly(spark, monkeypatch):
    monkeypatch.setattr(codes, "ROWS", 300)
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(size=(700, 40)), np.ones((60, 40))])
    signs = codes.sign_codes(_frame(spark, x))
    found = codes.nearest_codes(signs, F.col("vec_id") % 40 == 0, k=7).collect()
    bits = x > 0
    for q in range(0, 760, 40):
        distance = (bits != bits[q]).sum(1)
        order = [i for i in np.lexsort((np.arange(760), distance)).tolist() if i != q][:7]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [(r.vec_id, r.distance) for r in mine] == [(i, distance[i]) for i in order]


def test_few_or_no_codes(spark):
    few = codes.sign_codes(_frame(spark, [[1, 2], [1, -2], None], [0, 1, 2]))
    assert _near(codes.nearest_codes(few, F.col("vec_id") == 0).collect()) == {0: [1]}
    assert codes.nearest_codes(codes.sign_codes(_frame(spark, [])), F.col("vec_id") == 0).count() == 0
