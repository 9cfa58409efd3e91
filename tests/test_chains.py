"""Streamed retry chains against the same attempts sorted and cut by hand."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from authlens.config import DEFAULT
from authlens.operators.conform import conform
from authlens.operators.enrich import enrich
from authlens.operators.keys import record_hash
from authlens.operators.quality import row_flags
from authlens.plans.build import DELIVERY_TABLE, load_maps
from authlens.sources.feed import DELIVERY_COLUMNS, RAW_COLUMNS, read_deliveries
from authlens.streaming import attempts as st
from authlens.streaming import jobs as streams
from authlens.streaming.chains import closed_chains

COLUMNS = ["fan_email_token", "card_bin", "amount", "chain_start", "chain_end", "attempts", "approvals", "recovered"]
IDLE = timedelta(hours=72)


def by_hand(spark, deliveries, maps):
    keyed = deliveries.select("*", record_hash().alias("record_hash"), F.lit(1).alias("record_occurrence"), F.lit("").alias("transaction_key"))
    latest = deliveries.agg(F.max("arrived_at")).first()[0]
    groups = {}
    for r in row_flags(enrich(conform(keyed), maps, DEFAULT)).collect():
        if r.fan_email_token and r.attempted_at and r.amount and r.amount > 0 and not r.dq_status_reason_conflict and r.arrived_at <= r.attempted_at + IDLE:
            groups.setdefault((r.fan_email_token, r.card_bin, r.amount), set()).add((r.attempted_at, r.record_hash, r.is_approved))
    chains = []
    for group, attempts in groups.items():
        runs = []
        for attempt in sorted(attempts):
            if not runs or attempt[0] > runs[-1][-1][0] + IDLE:
                runs.append([])
            runs[-1].append(attempt)
        for run in runs:
            if latest > run[-1][0] + 2 * IDLE:
                recovered = any(a[2] and not b[2] and a[0] > b[0] for a in run for b in run)
                chains.append((*group, run[0][0], run[-1][0], len(run), sum(a[2] for a in run), recovered))
    return sorted(chains, key=str)


def test_chains_of_an_export(spark, sf001):
    expected = by_hand(spark, read_deliveries(spark, f"{sf001}/{DELIVERY_TABLE}.parquet"), load_maps(spark, sf001))
    found = streams.stream_retry_chains(spark, sf001).select(COLUMNS).collect()
    assert sorted(map(tuple, found), key=str) == expected and len(expected) > 1000


@pytest.fixture()
def landed(spark, sf0001, scratch):
    """Made-up deliveries at the limits, one file for each, to arrive one by one."""
    start = datetime(2026, 7, 1)
    hours = lambda h: start + timedelta(hours=h)
    card = {"vendor": "vendor2", "shopper_email": "f", "card_bin": "411111", "amount": "9.00", "currency": "USD", "psp_reference": "1"}
    declined, approved = card | {"acquirer_response": "Declined"}, card | {"acquirer_response": "Approved", "authorisation_code": "A1"}
    arrivals = [
        (10, [(0, declined), (0, declined), (0, declined | {"psp_reference": "2"})]),  # a copy, and another attempt at once
        (80, [(72, approved), (72.001, declined | {"shopper_email": "g"})]),  # exactly 72 hours later: the same chain
        (216, [(150, declined), (100, declined), (None, declined)]),  # one too late, one undated; the first chain ended 144 hours ago
        (217, [(216, card | {"acquirer_response": "Failed", "shopper_email": "h", "card_bin": None})]),  # closes it
        (500, [(499, declined | {"shopper_email": "i"})]),
    ]

    def land(number):
        at, rows = arrivals[number]
        full = [(number * 10 + i, number, hours(at), None if h is None else hours(h), *map(row.get, RAW_COLUMNS)) for i, (h, row) in enumerate(rows)]
        schema = "delivery_id long, batch_no long, arrived_at timestamp, attempted_at timestamp, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{DELIVERY_TABLE}.parquet")

    return land, len(arrivals)


def test_chains_close_once_and_survive_restarts(spark, sf0001, scratch, landed):
    land, files = landed
    maps, counts = load_maps(spark, sf0001), []
    st.use_rocksdb_state(spark)
    for number in range(files):
        land(number)
        rows = streams._delivery_source(spark, scratch)
        st.run_to_end(closed_chains(rows, maps, DEFAULT), f"{scratch}/table", f"{scratch}/checkpoint", "append")
        counts.append(st.read_sink(spark, f"{scratch}/table").count())
    expected = by_hand(spark, read_deliveries(spark, f"{scratch}/{DELIVERY_TABLE}.parquet"), maps)
    found = st.read_sink(spark, f"{scratch}/table").select(COLUMNS).collect()
    assert sorted(map(tuple, found), key=str) == expected and len(expected) == 4
    assert counts == [0, 0, 0, 2, 4]
    assert set(DELIVERY_COLUMNS) <= set(rows.columns)
