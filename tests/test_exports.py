"""Reading exports as they come: CSV files of any shape, part files, repeated lookup keys."""

import csv
import dataclasses

import pytest
from pyspark.sql import functions as F

from authlens.config import DEFAULT
from authlens.operators import marts, metrics, quality
from authlens.operators.quality import GROUP_FLAG_COLUMNS, block_ranges, flag_quality_by_blocks, group_flags
from authlens.plans import build, jobs
from authlens.plans.workspace import named_table_path
from authlens.sources.feed import RAW_COLUMNS, SchemaMismatch, read_feed
from authlens.streaming import jobs as streams


def _write(path, names, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(names)
        out.writerows([row.get(n, "") for n in names] for row in rows)


ODD = {"vendor": "vendor1", "psp_reference": " 12 ", "issuer_name": 'Bank "A", \\ Söhne', "billing_street": "1 Long St\nFloor 2\r\nDoor 3"}


def test_csv_files_of_different_column_orders(spark, scratch):
    _write(f"{scratch}/a.csv", RAW_COLUMNS, [ODD, ODD])
    _write(f"{scratch}/b.csv", RAW_COLUMNS[::-1], [ODD | {"vendor": "vendor2"}])
    rows = jobs.ingest_csv_exports(spark, scratch).collect()
    assert sorted(r.vendor for r in rows) == ["vendor1", "vendor1", "vendor2"]
    for r in rows:
        assert {n: v for n, v in r.asDict().items() if v is not None} == ODD | {"vendor": r.vendor}


@pytest.mark.parametrize("names", [RAW_COLUMNS[1:], [*RAW_COLUMNS, "more"], [*RAW_COLUMNS, "vendor"]])
def test_one_wrong_header_stops_the_read(spark, scratch, names):
    _write(f"{scratch}/a.csv", RAW_COLUMNS, [ODD])
    _write(f"{scratch}/b.csv", names, [ODD])
    with pytest.raises(SchemaMismatch):
        read_feed(spark, scratch, "csv")


def test_jobs_on_the_export_alone_run_beside_repeated_lookup_keys(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/gateway_attempts.parquet").count()
    assert jobs.conform_money(spark, odd_dir).count() == rows
    assert jobs.flag_psp_collisions(spark, odd_dir).count() == rows


def test_streams_read_one_file_or_a_folder_of_files(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/gateway_attempts.parquet").repartition(3).write.parquet(f"{scratch}/gateway_attempts.parquet")
    one, many = (sorted(streams.stream_gateway_performance(spark, d).collect()) for d in (sf0001, scratch))
    assert one == many and len(one) == 2


def test_group_flags_are_alike_on_either_side_of_their_bounds(spark, sf0001):
    rows = build.flagged_attempts(spark, sf0001).drop(*GROUP_FLAG_COLUMNS)
    none = dataclasses.replace(DEFAULT, broadcast_max_rows=0, broadcast_max_flagged=0)
    by_scan, by_key = (group_flags(rows, cfg).select("transaction_key", *GROUP_FLAG_COLUMNS) for cfg in (DEFAULT, none))
    assert by_scan.exceptAll(by_key).count() == by_key.exceptAll(by_scan).count() == 0
    assert by_scan.where("dq_issuer_name_variant").count() > 0


def test_only_rows_of_flagged_groups_are_joined_to_them(spark, sf0001, monkeypatch):
    rows, joined = build.flagged_attempts(spark, sf0001).drop(*GROUP_FLAG_COLUMNS), []
    join = quality.apply_group_flags
    monkeypatch.setattr(quality, "apply_group_flags", lambda df, *groups: joined.append(df.count()) or join(df, *groups))
    found = group_flags(rows, DEFAULT)
    flagged = found.where("dq_psp_reference_collision OR dq_suspected_duplicate_charge").count()
    assert 0 < flagged <= joined[0] < rows.count() / 2

    shuffled = group_flags(rows, dataclasses.replace(DEFAULT, broadcast_max_groups=0))
    assert joined[1] == rows.count()
    assert found.exceptAll(shuffled).count() == shuffled.exceptAll(found).count() == 0


def test_blocks_are_grouped_up_to_a_bound_and_all_covered():
    assert list(block_ranges([(2, 3), (5, 2), (7, 9), (8, 1)], 5)) == [(0, 6), (7, 7), (8, 2**63 - 1)]
    assert list(block_ranges([], 5)) == [(0, 2**63 - 1)]


def test_many_flagged_rows_are_flagged_in_parts_without_a_shuffle_of_all_columns(spark, sf0001, monkeypatch, scratch):
    whole = spark.read.parquet(build.build_flagged(spark, build.load_feed(spark, sf0001), build.load_maps(spark, sf0001)))
    few = dataclasses.replace(DEFAULT, broadcast_max_flagged=20)
    monkeypatch.setattr(build, "BLOCK_BITS", 7)
    maps = build.load_maps(spark, sf0001)
    parts = spark.read.parquet(build.build_flagged(spark, build.load_feed(spark, sf0001), maps, few))
    assert parts.columns == whole.columns
    assert parts.exceptAll(whole).count() == whole.exceptAll(parts).count() == 0

    whole.drop(*[c for c in whole.columns if c.startswith("dq_") or c in ("is_payment", "is_analysis_eligible")]).withColumn(
        "at", F.shiftright(F.monotonically_increasing_id(), 7)).write.parquet(f"{scratch}/rows")
    plans = [p._jdf.queryExecution().executedPlan().toString() for p in flag_quality_by_blocks(spark.read.parquet(f"{scratch}/rows"), few, "at")]
    assert len(plans) > 2 and not any("SortMergeJoin" in p or "hashpartitioning" in p for p in plans)


def test_each_input_folder_is_published_in_its_own_place(spark):
    assert named_table_path(spark, "fact", "/a") != named_table_path(spark, "fact", "/b")
    assert named_table_path(spark, "fact", "/a/") == named_table_path(spark, "fact", "/a")


def test_counts_of_the_metric_layer_are_whole(spark, sf0001):
    flagged = build.flagged_attempts(spark, sf0001)
    counts = ["payment_attempts", "approved_payments", "declined_payments", "all_row_approvals"]
    found = metrics.metric_query(flagged, counts)
    assert {f.dataType.simpleString() for f in found.schema} == {"bigint"}
    row = found.first()
    assert row.payment_attempts == row.approved_payments + row.declined_payments


def test_issue_register_lists_excluding_defects_first(spark, sf0001):
    flagged = build.flagged_attempts(spark, sf0001)
    rows = marts.issue_register(flagged).collect()
    severities = [r.severity for r in rows]
    assert severities == sorted(severities, key=["critical", "high", "medium"].index)
    counts = {r.issue_code: r.rows_affected for r in rows}
    assert counts["dq_missing_avs"] == flagged.where("dq_missing_avs").count()
    assert next(r.detail for r in rows if r.issue_code == "never_filled_columns") == "created_at"


# Made-up attempts: (gateway, approved, retryable) and how many of each.
CELLS = [("vendor1", True, None, 3), ("vendor1", False, True, 1), ("vendor2", True, None, 1), ("vendor2", False, True, 2), ("vendor2", False, None, 1)]
