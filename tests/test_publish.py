import csv
import os
import shutil

import pytest

from authlens.operators.checks import BuildFailed
from authlens.plans import publish
from authlens.plans.build import analysis_base, flagged_attempts


@pytest.fixture()
def export(sf0001, scratch):
    """A copy of the small export that a test may change."""
    for table in ("gateway_attempts", "decline_codes", "avs_codes", "issuer_segments"):
        shutil.copyfile(f"{sf0001}/{table}.parquet", f"{scratch}/{table}.parquet")  # without a read-only mode
    return scratch


def test_each_analysis_is_one_csv_file_of_its_name(spark, sf0001, scratch):
    base = analysis_base(flagged_attempts(spark, sf0001))
    for rows in (base, base.limit(0)):  # the second run replaces the files of the first
        paths = publish.export_analyses(rows, f"{scratch}/out")
        assert sorted(f for f in os.listdir(f"{scratch}/out") if f[0] != ".") == sorted(f"{name}.csv" for name in publish.EXPORTS)
        for name, path in paths.items():
            result = publish.EXPORTS[name](rows)
            with open(path, newline="") as f:
                header, *lines = csv.reader(f)
            assert header == result.columns and len(lines) == result.count()


def test_a_refreshed_export_is_built_anew(spark, export):
    before = flagged_attempts(spark, export).count()
    spark.read.parquet(f"{export}/gateway_attempts.parquet").limit(before - 7).coalesce(1).write.parquet(f"{export}/new")
    part = next(f for f in os.listdir(f"{export}/new") if f.startswith("part-"))
    shutil.copy(f"{export}/new/{part}", f"{export}/gateway_attempts.parquet")
    if os.path.exists(f"{export}/.gateway_attempts.parquet.crc"):
        os.remove(f"{export}/.gateway_attempts.parquet.crc")
    assert flagged_attempts(spark, export).count() == before - 7


def test_a_build_that_stops_leaves_the_tables_of_the_last_one(spark, sf0001, scratch, monkeypatch):
    out = f"{scratch}/marts"
    assert publish.published(spark, out) == {}
    first = publish.build_all(spark, sf0001, out)
    assert set(first) == set(publish.PUBLISHED) and spark.read.parquet(first["gateway_performance"]).count() == 2

    def stop(*_):
        raise BuildFailed("stopped for the test")

    for step in ("write_text_file", "write_published"):  # at the last step, and before any table
        with monkeypatch.context() as broken:
            broken.setattr(publish, step, stop)
            with pytest.raises(BuildFailed):
                publish.build_all(spark, sf0001, out)
        assert publish.published(spark, out) == first
    second = publish.build_all(spark, sf0001, out)
    assert publish.published(spark, out) == second != first


def test_full_build_reports_every_table(spark, sf0001):
    rows = {r.table_name: r.rows for r in publish.build_all_marts(spark, sf0001).collect()}
    flagged = flagged_attempts(spark, sf0001)
    assert rows["attempt_fact"] == rows["quality_table"] == flagged.count()
    assert rows["analysis_base"] == analysis_base(flagged).count() and set(rows) == set(publish.PUBLISHED)
    assert publish.check_quality_keys_in_fact(spark, sf0001).count() == 0


def _files(folder):
    return [f for _, _, names in os.walk(folder) for f in names if f.startswith("part-")]


def test_the_collision_monitor_of_a_build_groups_few_rows(spark, sf0001, scratch, monkeypatch):
    flagged, given, monitor = flagged_attempts(spark, sf0001), [], publish.checks.psp_collisions
    monkeypatch.setattr(publish.checks, "psp_collisions", lambda rows: given.append(rows) or monitor(rows))
    publish.build_all(spark, sf0001, f"{scratch}/marts")
    assert given[0].count() < flagged.count() / 10
    found, expected = monitor(given[0]), monitor(flagged)
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0 < expected.count()


def test_published_tables_are_packed_tightly(spark, sf0001, scratch):
    paths = publish.write_published(flagged_attempts(spark, sf0001), scratch, ["attempt_fact", "quality_table"])
    for path in paths.values():
        assert _files(path) and all(f.endswith(".zstd.parquet") for f in _files(path))


def test_partitioned_fact_is_written_without_sorting_its_rows(spark, sf0001, monkeypatch):
    seen = []
    fact = publish.marts.fact_attempts
    monkeypatch.setattr(publish.marts, "fact_attempts", lambda rows: seen.append(rows.sparkSession) or fact(rows))
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    for _ in range(2):  # the second run replaces the first
        rows = publish.publish_fact_partitions(spark, sf0001).agg({"rows": "sum"}).first()[0]
        assert rows == flagged_attempts(spark, sf0001).count()
    # Spark sorts a partitioned write unless its session lets a task keep several files open.
    assert all(int(s.conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= 2 for s in seen)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
