from collections import Counter

from pyspark.sql import functions as F

from authlens.operators import checks
from authlens.plans.publish import run_data_tests
from authlens.sources.maps import LookupMaps

# Made-up rows for the test: null keys, a key repeated only outside the
# subset, a key repeated inside it, one hot key and odd gateway values.
ROWS = (
    [("k1", "vendor1", True), ("k1", "vendor1", False), ("k2", "vendor2", True), ("k2", "vendor2", True)]
    + [("hot", "vendor1", i % 2 == 0) for i in range(500)]
    + [(None, "vendor3", True), (None, None, True), ("k3", None, None), ("k4", "", False)]
)


def _frame(spark):
    return spark.createDataFrame(ROWS, "key string, gateway string, in_subset boolean").repartition(5)


def _report(counted):
    return {r["test"]: (r["severity"], r["failing_rows"]) for r in counted.counts.collect()}


def test_row_tests_match_brute_force(spark):
    got = _report(checks.row_tests(_frame(spark), [
        ("key not_null", "error", F.col("key").isNull()),
        ("gateway accepted", "warn", F.col("gateway").isNotNull() & ~F.col("gateway").isin("vendor1", "vendor2")),
    ]))
    assert got["key not_null"] == ("error", sum(1 for k, _, _ in ROWS if k is None))
    assert got["gateway accepted"] == (
        "warn", sum(1 for _, g, _ in ROWS if g is not None and g not in ("vendor1", "vendor2"))
    )


def test_unique_over_subsets_matches_brute_force(spark):
    got = _report(checks.unique_over(_frame(spark), "key", [
        ("all unique", "error", F.lit(True)),
        ("subset unique", "error", F.col("in_subset")),
    ]))
    every = Counter(k for k, _, _ in ROWS if k is not None)
    subset = Counter(k for k, _, s in ROWS if k is not None and s)
    assert got["all unique"] == ("error", sum(1 for n in every.values() if n > 1))
    assert got["subset unique"] == ("error", sum(1 for n in subset.values() if n > 1))


def test_report_keeps_every_declared_test(spark, sf0001):
    report = run_data_tests(spark, sf0001)
    rows = report.collect()
    names = [r["test"] for r in rows]
    assert len(names) == len(set(names))
    assert {"fact transaction_key unique", "quality transaction_key unique", "base transaction_key unique",
            "source vendor not_null", "fact payment_group accepted_values"} <= set(names)
    by_name = {r["test"]: r for r in rows}
    # Keys are unique by construction, even over repeated rows of the export.
    for name in ("fact transaction_key unique", "quality transaction_key unique", "base transaction_key unique",
                 "fact transaction_key not_null"):
        assert by_name[name]["failing_rows"] == 0 and by_name[name]["passed"]
    # The export holds texts that no lookup covers; everything else of that severity holds.
    unmapped = {"unmapped decline reasons", "unmapped avs codes"}
    assert all(by_name[name]["severity"] == "error" for name in unmapped)
    assert all(r["passed"] for r in rows if r["severity"] == "error" and r["test"] not in unmapped)


def test_report_on_odd_rows_keeps_keys_unique(spark, odd_feed_dir):
    by_name = {r["test"]: r for r in run_data_tests(spark, odd_feed_dir).collect()}
    # Repeated rows still get one key each; nulls in the export do not break the counts.
    for name in ("fact transaction_key unique", "quality transaction_key unique", "base transaction_key unique",
                 "fact transaction_key not_null", "row count conserved", "payments reconcile"):
        assert by_name[name]["failing_rows"] == 0, name


def test_declared_columns_count_every_failing_row(spark):
    schema = "issue_code string, severity string"
    # Made-up register with a repeated code, a missing one and a severity of its own.
    rows = [("a", "high"), ("a", "high"), (None, "critical"), ("b", "odd"), ("c", None)]
    report = checks.check_declared_columns({"issue_register": spark.createDataFrame(rows, schema)}).collect()
    assert {r.test: (r.failing_rows, r.passed) for r in report} == {
        "issue_register issue_code not_null": (1, False),
        "issue_register issue_code unique": (2, False),
        "issue_register severity accepted_values": (1, False),
    }


def test_suggestions_ignore_case_and_punctuation(spark):
    known = spark.createDataFrame(
        [("Do not honour", "b"), ("DO NOT HONOUR!", "a"), ("Stolen card", "c"), ("--", "d")],
        "raw_acquirer_response string, decline_reason_std string",
    )
    seen = spark.createDataFrame([("x", "do-not honour"), ("y", "do-not honour"), ("x", "stolen cards"), ("x", "?"), ("x", "--")],
                                 "gateway string, decline_reason_raw string")
    for most_broadcast in (10, 0):
        out = checks.suggest_decline_mappings(seen, LookupMaps(known, None, None), most_broadcast).collect()
        assert {tuple(r) for r in out} == {("do-not honour", 2, 0, "a"), ("stolen cards", 1, 1, "c"), ("?", 1, None, None)}
