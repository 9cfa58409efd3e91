"""Learnt approval chances, on later payments than those they were learnt from."""

import random

import numpy as np
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from authlens.operators.scoring import learn_approvals, score_approvals, traits
from authlens.plans import jobs

COLUMNS = ("gateway", "transaction_type_raw", "mit_stage", "merchant_account", "card_scheme", "currency", "fan_country", "issuer_country", "geo_corridor", "issuer_segment")
SCHEMA = "delivery_id long, is_approved boolean, amount_usd double, " + ", ".join(f"{c} string" for c in COLUMNS)


def test_chances_of_known_and_unknown_payments(spark, scratch):
    """Made up: fans from US are approved nine times in ten, others one time in ten."""
    pick = random.Random(1)
    rows = []
    for i in range(3000):
        country = pick.choice(["US", "FR"])
        rows.append((i, pick.random() < (0.9 if country == "US" else 0.1), 9.0, "vendor1", None, None, "a", "Visa", "USD", country, country, "domestic", "mainstream"))
    learn_approvals(spark.createDataFrame(rows, SCHEMA), f"{scratch}/model")
    new = [(1, None, 9.0, *rows[0][3:9], "US", "US", *rows[0][11:]), (2, None, 9.0, *rows[0][3:9], "FR", "FR", *rows[0][11:]), (3, None, None, *["new"] * 10), (4, None, 1e9, *[None] * 10)]
    found = {r[0]: r[1] for r in score_approvals(spark.createDataFrame(new, SCHEMA), f"{scratch}/model").collect()}
    assert abs(found[1] - 0.9) < 0.03 and abs(found[2] - 0.1) < 0.03
    assert all(0 < found[i] < 1 for i in (3, 4))


def test_later_payments_of_an_export_are_foreseen_better_than_by_gateway(spark, sf001):
    found = {r[0]: r[1] for r in jobs.score_approvals(spark, sf001).collect()}
    base = jobs._dated_base(spark, sf001).select("delivery_id", "gateway", "is_approved", (F.col("attempted_at") >= jobs.SCORED_FROM).alias("later"), (F.col("arrived_at") < jobs.SCORED_FROM).alias("learnt")).toPandas()
    rates = base[base["learnt"]].groupby("gateway")["is_approved"].mean()
    later = base[base["later"].fillna(False).astype(bool)]
    assert set(later["delivery_id"]) == set(found) and len(found) > 1000
    loss = lambda p: -np.log(np.where(later["is_approved"], p, 1 - p)).mean()
    assert loss(later["delivery_id"].map(found).to_numpy()) <= 0.9 * loss(later["gateway"].map(rates).to_numpy())


def test_scoring_stores_only_what_it_reads(spark, sf0001, monkeypatch):
    stored, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, **options: stored.append(path) or write(self, path, **options))
    jobs.score_approvals(spark, sf0001)
    rows = [spark.read.parquet(p).columns for p in stored if "attempt_rows" in p or "flagged_attempts" in p]
    assert len(rows) == 2 and not any({"business_action", "cvc2_response_raw", "amount_band"} & set(r) for r in rows)


def test_no_trait_comes_from_an_answer():
    read = " ".join(str(c) for c in traits().values())
    assert not any(c in read for c in ("approved", "authorisation", "decline", "avs", "cvc", "batch", "arrived", "gateway_status"))
