"""Data tests: each returns its counterexample rows as a DataFrame.

A test passes when it returns no rows.  ``error`` tests stop a build;
``warn`` monitors are reported and the build goes on.  ``test_report``
turns a list of tests into one lazy DataFrame of (test, severity,
failing_rows), with no rows collected.  Row-level tests over one table
(``row_tests``) and key-uniqueness tests over subsets of one table
(``unique_over``) are counted together, one pass per table, instead of one
scan or one shuffle per test.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.sources.maps import LookupMaps

ACCEPTED_VALUES: dict[str, tuple[str, ...]] = {
    "gateway": ("vendor1", "vendor2"),
    "gateway_status": ("Approved", "Declined", "Failed"),
    "transaction_purpose": ("payment", "card_verification"),
    "payment_group": ("fan-initiated", "subscription rebill", "other merchant-initiated", "card verification", "unknown"),
}


@dataclass(frozen=True)
class DataTest:
    name: str
    severity: str  # 'error' or 'warn'
    rows: DataFrame


@dataclass(frozen=True)
class CountedTests:
    """Tests already counted together: a DataFrame of (test, severity, failing_rows)."""
    counts: DataFrame


def _stack(counts: DataFrame, names: Sequence[str], severities: Sequence[str]) -> DataFrame:
    """Turn the one-row frame of columns c0..cN into one row per test."""
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("test"), F.lit(sev).alias("severity"),
                 F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("bigint").alias("failing_rows"))
        for i, (name, sev) in enumerate(zip(names, severities))
    ])).alias("x")).select("x.test", "x.severity", "x.failing_rows")


def row_tests(table: DataFrame, tests: Sequence[tuple[str, str, Column]]) -> CountedTests:
    """Tests (name, severity, failing-row condition) over one table, in one scan."""
    counts = table.agg(*[F.count(F.when(cond, True)).alias(f"c{i}") for i, (_, _, cond) in enumerate(tests)])
    return CountedTests(_stack(counts, [t[0] for t in tests], [t[1] for t in tests]))


def unique_over(table: DataFrame, key: str, tests: Sequence[tuple[str, str, Column]]) -> CountedTests:
    """Uniqueness of ``key`` within row subsets (name, severity, subset condition) of one table.

    One grouping on the key serves every subset: each group counts its rows
    per subset, and a test fails once for every non-null key repeated in its
    subset.  Rows are partially aggregated before the shuffle, so a hot key
    moves as one partial count per task.
    """
    per_key = table.filter(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.count(F.when(cond, True)).alias(f"n{i}") for i, (_, _, cond) in enumerate(tests)]
    )
    counts = per_key.agg(*[F.count(F.when(F.col(f"n{i}") > 1, True)).alias(f"c{i}") for i in range(len(tests))])
    return CountedTests(_stack(counts, [t[0] for t in tests], [t[1] for t in tests]))


class BuildFailed(RuntimeError):
    """An error-level data test returned rows."""


# ---------------------------------------------------------------- column tests

def not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring more than once, with their counts."""
    return df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))


def related(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null key has no equal key in the parent."""
    return child.filter(F.col(key).isNotNull()).join(parent.select(key), key, "left_anti")


def check_fact_columns(fact: DataFrame) -> DataFrame:
    """Declared column tests over the fact, one row per test with its failing rows.

    Key uniqueness counts every row of a repeated key.  The value tests are
    conditional counts of one scan.
    """
    dupes = unique(fact, "transaction_key").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("failing_rows"))
    dupes = dupes.select(F.lit("transaction_key unique").alias("test"), "failing_rows")
    conds = {"transaction_key not_null": F.col("transaction_key").isNull()}
    for column, values in ACCEPTED_VALUES.items():
        conds[f"{column} accepted_values"] = F.col(column).isNotNull() & ~F.col(column).isin(*values)
    counts = fact.agg(*[F.count(F.when(c, True)).alias(f"c{i}") for i, c in enumerate(conds.values())])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("test"), F.col(f"c{i}").cast("bigint").alias("failing_rows"))
        for i, name in enumerate(conds)
    ])).alias("x")).select("x.test", "x.failing_rows")
    out = stacked.unionByName(dupes)
    return out.select("test", "failing_rows", (F.col("failing_rows") == 0).alias("passed"))


DECLINE_CATEGORIES = (
    "issuer_soft_decline", "issuer_generic", "fraud_risk_block", "issuer_policy", "card_data_issue", "authentication",
    "velocity_limit", "technical_error", "merchant_config", "data_quality_anomaly",
)

# Column tests per relation: columns never null, columns without repeats, closed vocabularies.
DECLARED_COLUMNS: dict[str, tuple[tuple[str, ...], tuple[str, ...], dict[str, tuple[str, ...]]]] = {
    "source": (("vendor", "psp_reference"), (), {
        "vendor": ACCEPTED_VALUES["gateway"], "acquirer_response": ACCEPTED_VALUES["gateway_status"],
    }),
    "fact": (
        ("gateway", "gateway_status", "is_approved", "amount", "currency", "amount_usd", "payment_group", "is_analysis_eligible"),
        (), {"decline_category": DECLINE_CATEGORIES},
    ),
    "base": (("transaction_key", "amount_usd"), ("transaction_key",), {}),
    "quality": (("transaction_key", "dq_issue_count"), ("transaction_key",), {}),
    "gateway_performance": (("gateway", "auth_rate_pct"), ("gateway",), {}),
    "decline_analysis": (("decline_reason_std",), (), {}),
    "issue_register": (("issue_code",), ("issue_code",), {"severity": ("critical", "high", "medium")}),
}


def check_declared_columns(relations: dict[str, DataFrame]) -> DataFrame:
    """Failing rows of every test in ``DECLARED_COLUMNS``; a repeated value fails with all
    its rows.  Row tests of a relation share one scan."""
    parts = []
    for name, table in relations.items():
        filled, keys, vocabularies = DECLARED_COLUMNS[name]
        tests = [(f"{name} {c} not_null", "error", F.col(c).isNull()) for c in filled]
        tests += [(f"{name} {c} accepted_values", "error", ~F.col(c).isin(*v)) for c, v in vocabularies.items()]
        parts.append(row_tests(table, tests).counts)
        for key in keys:
            repeats = unique(table, key).agg(F.sum("n").alias("c0"))
            parts.append(_stack(repeats, [f"{name} {key} unique"], ["error"]))
    return reduce(DataFrame.unionByName, parts).select("test", "failing_rows", (F.col("failing_rows") == 0).alias("passed"))


# ---------------------------------------------------------------- invariants

def row_count_conserved(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Both counts, only when the fact does not hold one row per raw row.

    The two sides are stacked and counted in one aggregation, so no join is
    needed to put the counts side by side.
    """
    sides = raw.select(F.lit(1).alias("_s"), F.lit(0).alias("_f")).unionByName(
        fact.select(F.lit(0).alias("_s"), F.lit(1).alias("_f"))
    )
    counts = sides.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("_f"), F.lit(0)).cast("bigint").alias("fact_rows"),
    )
    return counts.filter(F.col("source_rows") != F.col("fact_rows"))


def payments_reconcile(fact: DataFrame, base: DataFrame) -> DataFrame:
    """Counts, only when attempts differ from payments + checks + excluded.

    Fact and base rows are stacked with a side marker and counted in one
    aggregation.
    """
    sides = fact.select(F.lit(True).alias("_fact"), "is_payment", "is_analysis_eligible").unionByName(
        base.select(F.lit(False).alias("_fact"), F.lit(None).cast("boolean").alias("is_payment"),
                    F.lit(None).cast("boolean").alias("is_analysis_eligible"))
    )
    fact_row = F.col("_fact")
    counts = sides.agg(
        F.count(F.when(fact_row, True)).cast("bigint").alias("attempts"),
        F.count(F.when(~fact_row, True)).cast("bigint").alias("payments"),
        F.count(F.when(fact_row & ~F.col("is_payment"), True)).cast("bigint").alias("card_checks"),
        F.count(F.when(fact_row & F.col("is_payment") & ~F.col("is_analysis_eligible"), True))
        .cast("bigint").alias("excluded"),
    )
    return counts.filter(
        F.col("attempts") != F.col("payments") + F.col("card_checks") + F.col("excluded")
    ).select("attempts", "payments", "card_checks", "excluded")


def keys_in_fact(fact: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Child keys missing from the fact, labelled by child table."""
    parts = [
        related(child.select("transaction_key"), fact, "transaction_key").select(
            F.lit(name).alias("child"), "transaction_key"
        )
        for name, child in children.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmapped(conformed: DataFrame, lookup: DataFrame, column: str, lookup_key: str, count_name: str = "unmapped_rows") -> DataFrame:
    """Non-null values of ``column`` without an exactly equal lookup key, per gateway.

    No broadcast hint: Spark broadcasts the lookup's keys only when their
    measured size is under the session's broadcast threshold, and otherwise
    joins by shuffle.
    """
    keys = lookup.select(F.col(lookup_key).alias(column)).distinct()
    return (
        conformed.filter(F.col(column).isNotNull())
        .join(keys, column, "left_anti")
        .groupBy("gateway", column)
        .agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
    )


def unmapped_decline_reasons(conformed: DataFrame, maps: LookupMaps) -> DataFrame:
    return unmapped(conformed, maps.decline, "decline_reason_raw", "raw_acquirer_response")


def unmapped_avs_codes(conformed: DataFrame, maps: LookupMaps) -> DataFrame:
    return unmapped(conformed, maps.avs, "avs_response_raw", "avs_response_raw")


def plain_text(text: Column) -> Column:
    """A-Z and 0-9 only, a-z in capitals, anything between as one space."""
    capitals = F.translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return F.trim(F.regexp_replace(capitals, "[^A-Z0-9]+", " "))


def suggest_decline_mappings(conformed: DataFrame, maps: LookupMaps, most_broadcast: int) -> DataFrame:
    """For each unmapped decline text, the standard reason of the most similar known text.

    Texts compare by plain form and edit distance; of equally near ones the first
    reason in order is proposed.  A text without letters and digits gets none.  Only
    distinct unmapped texts are compared, with each distinct text of the lookup, which is
    broadcast up to ``most_broadcast`` entries.
    """
    texts = unmapped_decline_reasons(conformed, maps).groupBy("decline_reason_raw").agg(
        F.sum("unmapped_rows").alias("unmapped_rows")
    ).withColumn("plain", plain_text(F.col("decline_reason_raw")))
    known = maps.decline.select(
        plain_text(F.col("raw_acquirer_response")).alias("known"), F.col("decline_reason_std").alias("reason")
    ).where("known != ''").distinct()
    if known.count() <= most_broadcast:
        known = F.broadcast(known)
    distance = F.levenshtein("plain", "known").alias("edit_distance")
    best = F.min(F.when(F.col("known").isNotNull(), F.struct(distance, "reason"))).alias("best")
    return texts.join(known, F.col("plain") != "", "left").groupBy("decline_reason_raw", "unmapped_rows").agg(best).select(
        "decline_reason_raw", "unmapped_rows", "best.edit_distance", F.col("best.reason").alias("suggested_reason")
    )


# ---------------------------------------------------------------- monitors

def missing_timestamps(conformed: DataFrame) -> DataFrame:
    return (
        conformed.filter(~F.col("has_resolvable_timestamp"))
        .groupBy("gateway")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows_without_timestamp"),
            F.min("creation_clock_raw").alias("min_clock_fragment"),
            F.max("creation_clock_raw").alias("max_clock_fragment"),
        )
    )


def psp_collisions(conformed: DataFrame) -> DataFrame:
    """References carrying more than one fan (a missing fan counts as one).

    The colliding references are found first by a partially aggregated
    ``min <> max`` test; the distinct counts (which make Spark expand each
    row once per distinct aggregate) then run only over the rows of those
    references.  The gateway list is bounded by the number of gateways.
    """
    fan = F.coalesce(F.col("fan_email_token"), F.lit("~"))
    colliding = (
        conformed.groupBy("psp_reference")
        .agg(F.min(fan).alias("_lo"), F.max(fan).alias("_hi"))
        .filter(F.col("_lo") != F.col("_hi"))
        .select(F.col("psp_reference").alias("_ref"))
    )
    rows = conformed.join(colliding, conformed["psp_reference"].eqNullSafe(colliding["_ref"]), "left_semi")
    return rows.groupBy("psp_reference").agg(
        F.count(F.lit(1)).cast("bigint").alias("colliding_rows"),
        F.count_distinct("fan_email_token").cast("bigint").alias("distinct_fans"),
        F.count_distinct("amount").cast("bigint").alias("distinct_amounts"),
        F.array_join(F.sort_array(F.collect_set("gateway")), ", ").alias("gateways"),
    )


def status_conflicts(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col("dq_status_reason_conflict")).select(
        "transaction_key", "gateway", "gateway_status", "authorisation_code", "decline_reason_raw",
        "decline_reason_std",
    )


def duplicate_charges(conformed: DataFrame) -> DataFrame:
    """Charge groups (gateway, fan, BIN, amount) approved more than once."""
    return (
        conformed.filter(F.col("fan_email_token").isNotNull() & (F.col("amount") > 0))
        .groupBy("gateway", "fan_email_token", "card_bin", "amount")
        .agg(
            F.count(F.when(F.col("is_approved"), True)).cast("bigint").alias("approvals"),
            F.count(F.lit(1)).cast("bigint").alias("attempts"),
            F.round(F.coalesce(F.sum(F.when(F.col("is_approved"), F.col("amount_usd"))), F.lit(0)), 2)
            .cast("double").alias("approved_usd"),
        )
        .filter(F.col("approvals") > 1)
    )


# ---------------------------------------------------------------- reporting

def test_report(tests: Sequence[DataTest | CountedTests]) -> DataFrame:
    """One row per test: name, severity, failing rows and pass/fail (lazy)."""
    parts = [
        t.counts if isinstance(t, CountedTests) else
        t.rows.agg(F.count(F.lit(1)).cast("bigint").alias("failing_rows")).select(
            F.lit(t.name).alias("test"), F.lit(t.severity).alias("severity"), "failing_rows"
        )
        for t in tests
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("test", "severity", "failing_rows", (F.col("failing_rows") == 0).alias("passed"))


def enforce(tests: Sequence[DataTest | CountedTests]) -> list[tuple[str, str, int]]:
    """Run the tests; raise ``BuildFailed`` if an error-level test returned rows.

    Returns (name, severity, failing rows) for every test; only these
    per-test counts reach the driver.
    """
    results = [(r["test"], r["severity"], r["failing_rows"]) for r in test_report(tests).collect()]
    failed = [(n, c) for n, s, c in results if s == "error" and c]
    if failed:
        raise BuildFailed(f"error-level data tests failed: {failed}")
    return results
