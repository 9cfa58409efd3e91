"""Publishing jobs: the full build with its data tests, partitioned fact
output and analysis exports."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.config import DEFAULT, Config
from authlens.operators import analyses, checks, docs, marts
from authlens.operators.checks import CountedTests, DataTest
from authlens.plans.build import analysis_base, build_flagged, export_state, flagged_attempts, load_feed, load_maps
from authlens.plans.workspace import (
    named_table_path,
    new_table_path,
    path_exists,
    read_text_file,
    write_concurrently,
    write_csv_file,
    write_text_file,
)

log = logging.getLogger(__name__)


def data_tests(raw: DataFrame, flagged: DataFrame, maps,
               extra: dict[str, DataFrame] | None = None) -> list[DataTest | CountedTests]:
    """Every declared test of the build, with its severity.

    Column tests of one table share one scan; the key-uniqueness tests of
    fact, quality table and analysis base share one grouping of the flagged
    rows (fact and quality table hold every flagged row, the base a subset).
    """
    fact = marts.fact_attempts(flagged)
    base = analysis_base(flagged)
    quality = marts.quality_table(flagged)
    source_tests = checks.row_tests(raw, [
        ("source vendor not_null", "error", F.col("vendor").isNull()),
        ("source psp_reference not_null", "error", F.col("psp_reference").isNull()),
        ("source vendor accepted_values", "warn",
         F.col("vendor").isNotNull() & ~F.col("vendor").isin(*checks.ACCEPTED_VALUES["gateway"])),
    ])
    fact_tests = checks.row_tests(fact, [("fact transaction_key not_null", "error", F.col("transaction_key").isNull())] + [
        (f"fact {column} accepted_values", "error", F.col(column).isNotNull() & ~F.col(column).isin(*values))
        for column, values in checks.ACCEPTED_VALUES.items()
    ])
    key_tests = checks.unique_over(flagged, "transaction_key", [
        ("fact transaction_key unique", "error", F.lit(True)),
        ("quality transaction_key unique", "error", F.lit(True)),
        ("base transaction_key unique", "error", F.col("is_payment") & F.col("is_analysis_eligible")),
    ])
    tests: list[DataTest | CountedTests] = [source_tests, fact_tests, key_tests]
    tests += [
        DataTest("decline lookup key unique", "error", checks.unique(maps.decline, "raw_acquirer_response")),
        DataTest("avs lookup key unique", "error", checks.unique(maps.avs, "avs_response_raw")),
        DataTest("issuer lookup key unique", "error", checks.unique(maps.issuer, "issuer_name_std")),
        DataTest("row count conserved", "error", checks.row_count_conserved(raw, fact)),
        DataTest("payments reconcile", "error", checks.payments_reconcile(flagged, base)),
        DataTest("quality and base keys in fact", "error",
                 checks.keys_in_fact(fact, {"quality_table": quality, "analysis_base": base})),
        DataTest("unmapped decline reasons", "error", checks.unmapped_decline_reasons(flagged, maps)),
        DataTest("unmapped avs codes", "error", checks.unmapped_avs_codes(flagged, maps)),
        DataTest("missing timestamps", "warn", checks.missing_timestamps(flagged)),
        DataTest("psp reference collisions", "warn", checks.psp_collisions(flagged)),
        DataTest("status reason conflicts", "warn", checks.status_conflicts(flagged)),
        DataTest("suspected duplicate charges", "warn", checks.duplicate_charges(flagged)),
    ]
    for name, df in (extra or {}).items():
        tests.append(DataTest(name, "warn", df))
    return tests


def run_data_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every declared data test with its severity and failing-row count."""
    flagged = flagged_attempts(spark, sf_dir, DEFAULT)
    return checks.test_report(data_tests(load_feed(spark, sf_dir), flagged, load_maps(spark, sf_dir)))


# The tables the full build publishes, each from the flagged attempts.
PUBLISHED = {
    "attempt_fact": marts.fact_attempts,
    "quality_table": marts.quality_table,
    "analysis_base": lambda f: marts.base_table(analysis_base(f)),
    "gateway_performance": lambda f: marts.gateway_performance(analysis_base(f)),
    "decline_analysis": lambda f: marts.decline_analysis(analysis_base(f)),
    "regional_performance": lambda f: marts.regional_performance(analysis_base(f)),
}


CURRENT = "CURRENT"


def write_published(flagged: DataFrame, out_dir: str, names: Iterable[str] = PUBLISHED) -> dict[str, str]:
    """Write published tables under ``out_dir`` with their column definitions attached;
    table name -> path."""
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in names}
    write_concurrently(
        (lambda name=name, path=path: docs.describe(PUBLISHED[name](flagged)).write.parquet(path, compression="zstd")) for name, path in paths.items()
    )
    return paths


def published(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """Tables of the last finished build under ``out_dir``, name -> path; without one, none."""
    out_dir = out_dir.rstrip("/")
    if not path_exists(spark, f"{out_dir}/{CURRENT}"):
        return {}
    build = read_text_file(spark, f"{out_dir}/{CURRENT}")
    return {name: f"{out_dir}/{build}/{name}" for name in PUBLISHED}


def _published_place(spark: SparkSession, sf_dir: str) -> str:
    """Where this run publishes what it builds from an export as it is now."""
    return named_table_path(spark, "marts", f"{sf_dir.rstrip('/')}@{export_state(spark, sf_dir)}")


def check_quality_keys_in_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keys of the published quality table and analysis base that the published fact lacks."""
    names = ("attempt_fact", "quality_table", "analysis_base")
    paths = published(spark, _published_place(spark, sf_dir))
    if not paths:
        paths = write_published(flagged_attempts(spark, sf_dir, DEFAULT), new_table_path(spark, "keys"), names)
    keys = {name: spark.read.parquet(paths[name]).select("transaction_key") for name in names}
    return checks.keys_in_fact(keys.pop("attempt_fact"), keys)


def document_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Data dictionary of the published layers.

    One row per layer and column with its type, the definition that the published table
    carries, and how many rows fill it.  Nothing is written.
    """
    flagged = flagged_attempts(spark, sf_dir, DEFAULT)
    return docs.column_catalog({name: docs.describe(make(flagged)) for name, make in PUBLISHED.items()})


def build_all(spark: SparkSession, sf_dir: str, out_dir: str, cfg: Config = DEFAULT) -> dict[str, str]:
    """Run every stage once and publish the tables under ``out_dir``.

    Order: validate the raw schema and the lookup keys; persist the flagged
    attempts once; write the tables to a folder of their own; run the error-level
    tests on those and stop on any returned row; report the warn-level monitors;
    name the new folder in the file ``CURRENT``.  That is one step, so a build that
    stops anywhere leaves all tables of the build before it in force (see
    ``published``).  Folders of earlier builds stay.  Returns table name -> path.
    """
    raw = load_feed(spark, sf_dir)
    maps = load_maps(spark, sf_dir)
    flagged = spark.read.parquet(build_flagged(spark, raw, maps, cfg))
    build = f"build-{uuid.uuid4().hex[:12]}"
    paths = write_published(flagged, f"{out_dir.rstrip('/')}/{build}")
    fact = spark.read.parquet(paths["attempt_fact"])
    base = spark.read.parquet(paths["analysis_base"])
    quality = spark.read.parquet(paths["quality_table"])
    tests = [
        DataTest("row count conserved", "error", checks.row_count_conserved(raw, fact)),
        DataTest("payments reconcile", "error", checks.payments_reconcile(flagged, base)),
        DataTest("quality and base keys in fact", "error",
                 checks.keys_in_fact(fact, {"quality_table": quality, "analysis_base": base})),
        DataTest("missing timestamps", "warn", checks.missing_timestamps(flagged)),
        DataTest("psp reference collisions", "warn", checks.psp_collisions(
            flagged.where("dq_psp_reference_collision OR psp_reference IS NULL"))),
        DataTest("status reason conflicts", "warn", checks.status_conflicts(flagged)),
        DataTest("suspected duplicate charges", "warn", checks.duplicate_charges(flagged)),
    ]
    for name, severity, rows in checks.enforce(tests):
        if rows:
            log.warning("data test %s (%s): %d rows", name, severity, rows)
    write_text_file(spark, build, f"{out_dir.rstrip('/')}/{CURRENT}")
    return published(spark, out_dir)


def build_all_marts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full build into this run's published folder; rows per published table."""
    paths = build_all(spark, sf_dir, _published_place(spark, sf_dir))
    parts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Partitions of the fact that a task writes side by side; with more, it sorts the rest.
OPEN_FILES = 16


def publish_fact_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the fact partitioned by reporting date and gateway (overwrite);
    rows per written partition.

    The fact is written straight from its scan tasks: each task writes one
    file per (date, gateway) it holds.  Shuffling by the partition columns
    first would send a whole reporting period of one gateway to one task.
    A task keeps the files of its few partitions open side by side; without
    that, Spark sorts all columns of its rows by partition, which spills.
    """
    path = named_table_path(spark, "attempt_fact_partitioned", sf_dir)
    flagged_attempts(spark, sf_dir, DEFAULT)
    unsorted = spark.newSession()
    unsorted.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)
    fact = marts.fact_attempts(flagged_attempts(unsorted, sf_dir, DEFAULT))
    fact.write.mode("overwrite").partitionBy("reporting_date", "gateway").parquet(path, compression="zstd")
    return (
        spark.read.parquet(path)
        .groupBy("reporting_date", "gateway")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


# Analyses exported as one CSV each, by file name.
EXPORTS = {
    "authorisation_overview": analyses.authorisation_overview,
    "decline_code_mix": analyses.decline_code_mix,
    "routing_market_gaps": lambda b: analyses.routing_market_gaps(b).select(
        F.lit("like_for_like_market").alias("analysis"), "*"
    ).unionByName(
        analyses.mix_adjusted_gap(b).select(
            F.lit("mix_adjusted_total").alias("analysis"), F.lit("all markets").alias("fan_country"), "*"
        ),
        allowMissingColumns=True,
    ),
    "verification_impact": analyses.verification_impact,
    "merchant_account_performance": analyses.merchant_account_performance,
    "approval_drivers": analyses.approval_drivers,
    "like_for_like_routing": analyses.like_for_like_routing,
}


def export_analyses(base: DataFrame, out_dir: str) -> dict[str, str]:
    """Write each analysis to the file ``<out_dir>/<name>.csv``, with a header.

    Results are small aggregates (bounded by segments, not by rows), so each is one file.  A
    rerun replaces the earlier files.
    """
    paths = {name: f"{out_dir.rstrip('/')}/{name}.csv" for name in EXPORTS}
    write_concurrently((lambda make=make, path=paths[name]: write_csv_file(make(base), path)) for name, make in EXPORTS.items())
    return paths


def export_analysis_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the seven analyses; data rows written per file."""
    base = analysis_base(flagged_attempts(spark, sf_dir, DEFAULT))
    paths = export_analyses(base, named_table_path(spark, "exports", sf_dir))
    parts = [
        spark.read.option("header", True).csv(p).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("analysis"), "rows"
        )
        for name, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

