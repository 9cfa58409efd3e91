"""Incremental merge equals a full build over the same rows."""

import os

from pyspark.sql import functions as F

from authlens.config import DEFAULT
from authlens.operators.quality import FLAG_COLUMNS
from authlens.plans.build import build_flagged, load_feed, load_maps
from authlens.plans.incremental import FEW_HASHES, IncrementalFact, taken_in, whole_state

COMPARED = ("transaction_key", "record_occurrence", "is_analysis_eligible", "dq_issue_count") + FLAG_COLUMNS


def test_batches_in_any_order_equal_full_build(spark, sf0001, scratch):
    raw = load_feed(spark, sf0001)
    maps = load_maps(spark, sf0001)
    parts = raw.withColumn("_b", F.pmod(F.xxhash64("psp_reference", "shopper_name", "amount"), F.lit(3)))
    batches = {f"b{i}": parts.filter(F.col("_b") == i).drop("_b") for i in range(3)}
    # A copy of some first-batch rows re-sent in a later batch.
    batches["resent"] = batches["b0"].limit(20)

    store = IncrementalFact(spark, f"{scratch}/store", maps, DEFAULT)
    for name in ("b2", "b0", "resent", "b1"):
        assert store.merge(name, batches[name])
    assert not store.merge("b0", batches["b0"])  # already merged: skipped

    # Resume: a new handle on the same folder sees the committed batches.
    resumed = IncrementalFact(spark, f"{scratch}/store", maps, DEFAULT)
    assert resumed.committed() == ["b2", "b0", "resent", "b1"]

    everything = batches["b2"].unionByName(batches["b0"]).unionByName(batches["resent"]).unionByName(batches["b1"])
    full = spark.read.parquet(build_flagged(spark, everything, maps, DEFAULT))
    inc = resumed.fact()
    assert inc.count() == full.count() == raw.count() + 20

    # Keys are the same set; copies of one content may trade places, so flags
    # are compared on contents stored once plus per-flag totals overall.
    assert inc.select("transaction_key").exceptAll(full.select("transaction_key")).count() == 0
    single = full.groupBy("record_hash").count().filter("count = 1").select("record_hash")
    a = inc.join(single, "record_hash", "left_semi").select(*COMPARED)
    b = full.join(single, "record_hash", "left_semi").select(*COMPARED)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    totals = [F.sum(F.col(c).cast("int")).alias(c) for c in FLAG_COLUMNS + ("is_analysis_eligible",)]
    assert inc.agg(*totals).first() == full.agg(*totals).first()


def test_a_store_keeps_only_the_columns_that_are_read(spark, sf0001, scratch):
    raw = load_feed(spark, sf0001)
    store = IncrementalFact(spark, f"{scratch}/store", load_maps(spark, sf0001), columns=["region"])
    store.merge("b0", raw)
    stored = spark.read.parquet(store.rows.part(0)).columns
    assert "region" in stored and not {"merchant_account", "three_ds_status", "creator_share_usd"} & set(stored)
    assert store.fact().select("region", *FLAG_COLUMNS).count() == raw.count()


def test_merge_after_a_stop_during_the_first_commit(spark, sf0001, scratch):
    raw = load_feed(spark, sf0001).limit(50)
    store = IncrementalFact(spark, f"{scratch}/store", load_maps(spark, sf0001), DEFAULT)
    # What a commit leaves that was cut off before its data file was there.
    os.makedirs(f"{scratch}/store/commits/seq=0/_temporary")
    assert store.committed() == []
    assert store.merge("b0", raw) and store.fact().count() == 50


def test_few_flagged_groups_leave_the_stored_rows_in_place(spark, sf0001, scratch):
    store = IncrementalFact(spark, f"{scratch}/store", load_maps(spark, sf0001), DEFAULT)
    store.merge("b0", load_feed(spark, sf0001))
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Without a guess at sizes, only what was counted is broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = store.fact()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert plan.count("BroadcastHashJoin") >= 4 and "SortMergeJoin" not in plan


def test_summaries_cover_every_batch_once():
    covers = {}
    for seq in range(70):
        covers[seq] = [seq] + [b for s in taken_in(seq) for b in covers[s]]
        assert sorted(b for s in whole_state(seq) for b in covers[s]) == list(range(seq + 1))
        assert len(list(whole_state(seq))) <= 7


def test_stored_rows_are_joined_where_they_lie(spark, sf001, scratch):
    """A small batch opens the buckets of its hashes; a large one shuffles only itself."""
    store = IncrementalFact(spark, f"{scratch}/store", load_maps(spark, sf001), DEFAULT)
    raw = load_feed(spark, sf001)
    store.merge("b0", raw)
    hashes = store.rows.read([0]).select("record_hash").distinct().orderBy("record_hash")
    two = store.stored_copies(spark.createDataFrame(hashes.limit(2).collect()))
    plan = two._jdf.queryExecution().executedPlan().toString()
    assert two.count() == 2 and any(f"SelectedBucketsCount: {n} out of {DEFAULT.store_buckets}" in plan for n in (1, 2)), plan
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        arriving = spark.createDataFrame(hashes.limit(FEW_HASHES + 500).collect())
        many = store.stored_copies(arriving)
        assert many.count() == FEW_HASHES + 500
        # One exchange, of the arriving hashes; the stored scan and the count need none.
        plan = many._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and f"out of {DEFAULT.store_buckets}" in plan, plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
