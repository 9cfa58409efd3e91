from pyspark.sql import functions as F

from authlens.operators.keys import key_rows
from authlens.plans.build import load_feed


def test_keys_unique_and_numbered(spark, sf001):
    keyed = key_rows(load_feed(spark, sf001), salt_buckets=8)
    stats = keyed.agg(F.count("*").alias("n"), F.count_distinct("transaction_key").alias("k")).first()
    assert stats["n"] == stats["k"]
    per_hash = keyed.groupBy("record_hash").agg(
        F.count("*").alias("n"), F.min("record_occurrence").alias("lo"), F.max("record_occurrence").alias("hi")
    )
    assert per_hash.filter("lo <> 1 OR hi <> n").count() == 0


def test_key_set_invariant_under_repartition(spark, sf001):
    raw = load_feed(spark, sf001)
    a = key_rows(raw, salt_buckets=4).select("transaction_key")
    b = key_rows(raw.repartition(7, "amount"), salt_buckets=16).select("transaction_key")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hot_group_of_copies_is_numbered_across_buckets(spark):
    # Made-up rows for the test: one content repeated 3,000 times plus a few singles.
    rows = [("vendor1", "P1", "9.99")] * 3000 + [("vendor2", f"P{i}", "1.00") for i in range(5)]
    df = spark.createDataFrame(rows, "vendor string, psp_reference string, amount string").repartition(6)
    # A round-robin shuffle of in-memory rows is not a stable scan.
    keyed = key_rows(df, columns=("vendor", "psp_reference", "amount"), salt_buckets=16, stable_input=False)
    hot = keyed.filter(F.col("vendor") == "vendor1")
    occ = sorted(r[0] for r in hot.select("record_occurrence").collect())
    assert occ == list(range(1, 3001))
    assert keyed.select("transaction_key").distinct().count() == 3005


def test_hot_group_from_a_written_table_needs_no_checkpoint(spark, scratch):
    # Made-up rows for the test, written once so that every scan is the same.
    rows = [("vendor1", "P1", "9.99")] * 2000 + [("vendor2", f"P{i}", "1.00") for i in range(7)]
    spark.createDataFrame(rows, "vendor string, psp_reference string, amount string").repartition(5).write.parquet(
        f"{scratch}/rows"
    )
    keyed = key_rows(spark.read.parquet(f"{scratch}/rows"), columns=("vendor", "psp_reference", "amount"), salt_buckets=16)
    occ = sorted(r[0] for r in keyed.filter(F.col("vendor") == "vendor1").select("record_occurrence").collect())
    assert occ == list(range(1, 2001))
    assert keyed.select("transaction_key").distinct().count() == 2007


def test_shuffle_join_above_the_copy_bound_gives_the_same_keys(spark, sf0001):
    raw = load_feed(spark, sf0001)
    broadcast = key_rows(raw).select("transaction_key", "record_hash", "record_occurrence")
    shuffled = key_rows(raw, broadcast_max_copies=0).select("transaction_key", "record_hash", "record_occurrence")
    assert broadcast.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(broadcast).count() == 0


def test_rows_without_copies_all_get_occurrence_one(spark):
    # Made-up rows for the test: all distinct, one with nulls in every column.
    rows = [("vendor1", f"P{i}", "1.00") for i in range(20)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "vendor string, psp_reference string, amount string")
    keyed = key_rows(df, columns=("vendor", "psp_reference", "amount"), stable_input=False)
    assert keyed.filter(F.col("record_occurrence") != 1).count() == 0
    assert keyed.select("transaction_key").distinct().count() == 21


def test_hashes_are_counted_once(spark, sf0001):
    plan = key_rows(load_feed(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    # The filter for repeated hashes would stand above their count.
    assert "Window" in plan and "_copies" in plan and "(_copies" not in plan
