"""Streams over files that land in two rounds, with a stop in between."""

from pyspark.sql import functions as F

from authlens.operators.keys import record_hash
from authlens.plans.build import load_feed
from authlens.streaming import attempts as st


def _land(raw, folder, parts):
    for p in parts:
        raw.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_resume_after_stop_without_loss_or_repeats(spark, sf001, scratch):
    raw = load_feed(spark, sf001).withColumn("_part", F.pmod(F.xxhash64("psp_reference", "amount"), F.lit(4)))
    landing = f"{scratch}/landing"
    _land(raw, landing, [0, 1])
    streams = {
        "conformed": (None, "append", st.final_conformed),
        "copies": (st.copies_per_content, "update", st.final_copies),
        "gateways": (st.gateway_counts, "update", st.final_gateway_counts),
        "alerts": (st.approved_charge_counts, "update", st.final_charge_alerts),
    }

    def run_all():
        for name, (make, mode, _final) in streams.items():
            src = st.raw_stream(spark, landing, "*.parquet", max_files_per_trigger=1)
            if make is None:
                st.run_to_end(src, f"{scratch}/{name}/table", f"{scratch}/{name}/ck", mode,
                              per_batch=st.conformed_rows, source_files_checked=True)
            else:
                st.run_to_end(make(src), f"{scratch}/{name}/table", f"{scratch}/{name}/ck", mode)

    run_all()
    # Second round: the other parts, plus late re-sent copies of first-round rows.
    _land(raw, landing, [2, 3])
    raw.filter(F.col("_part") == 0).limit(25).drop("_part").write.mode("append").parquet(landing)
    run_all()

    everything = spark.read.parquet(landing)
    conformed = st.final_conformed(spark, f"{scratch}/conformed/table")
    expected_rows = everything.filter(F.col("vendor").isin("vendor1", "vendor2"))
    assert conformed.count() == expected_rows.count()
    assert _same(conformed.select("record_hash"), expected_rows.select(record_hash().alias("record_hash")))

    copies = st.final_copies(spark, f"{scratch}/copies/table")
    expected = everything.groupBy(record_hash().alias("record_hash")).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    assert _same(copies.select("record_hash", "copies"), expected)

    gateways = st.final_gateway_counts(spark, f"{scratch}/gateways/table")
    counts = {r["gateway"]: r["attempts"] for r in gateways.collect()}
    batch = {r["vendor"]: r["count"] for r in expected_rows.groupBy("vendor").count().collect()}
    assert counts == batch

    alerts = st.final_charge_alerts(spark, f"{scratch}/alerts/table")
    keyed = st.conformed_stream(everything)
    exp_alerts = (
        keyed.filter(F.col("is_approved") & F.col("fan_email_token").isNotNull() & (F.col("amount") > 0))
        .groupBy("gateway", "fan_email_token", "card_bin", "amount")
        .agg(F.count(F.lit(1)).cast("bigint").alias("approvals"))
        .filter("approvals >= 2")
    )
    assert _same(alerts, exp_alerts)


def test_stream_refuses_files_with_other_columns(spark, sf001, scratch):
    landing = f"{scratch}/landing"
    # A made-up file missing one declared column.
    load_feed(spark, sf001).limit(10).drop("cvc2_response").write.parquet(landing)
    src = st.raw_stream(spark, landing, "*.parquet")
    try:
        st.run_to_end(src, f"{scratch}/t", f"{scratch}/ck", "append", per_batch=st.conformed_rows,
                      source_files_checked=True)
    except Exception as exc:  # the stream stops with the schema error
        assert "missing" in str(exc)
    else:
        raise AssertionError("stream accepted a file without the declared columns")
