"""Row-level data-quality flags.

Per-row flags are plain expressions.  Group flags (a reference shared by
several fans, a charge approved twice, an issuer spelled several ways, an IP
used from many countries) are computed as partial-aggregated group tables,
filtered to the offending groups, and joined back by key.  Partial
aggregation absorbs hot keys before the shuffle; the join back is left and
by key, so adaptive execution may broadcast a small offending set (its size
is measured at run time) or split a skewed partition of the detail side.
Nothing is ever collected into one group: a count of distinct values larger
than one is tested as ``min <> max``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.config import Config

# The 20 flags summed into dq_issue_count.
SCORED_FLAGS: tuple[str, ...] = (
    "dq_psp_reference_collision", "dq_exact_duplicate_row", "dq_suspected_duplicate_charge",
    "dq_status_reason_conflict", "dq_auth_code_contamination", "dq_sentinel_auth_code",
    "dq_approved_without_auth_code", "dq_missing_card_scheme", "dq_missing_initiator",
    "dq_missing_avs", "dq_decline_without_reason", "dq_non_reporting_currency",
    "dq_missing_fan_reference", "dq_missing_issuer_country", "dq_unlabelled_card_verification",
    "dq_issuer_name_variant", "dq_placeholder_fan_reference", "dq_scheme_ref_precision_lost",
    "dq_shared_server_ip", "dq_invalid_card_bin",
)

# All 22 flag columns in published order.
FLAG_COLUMNS: tuple[str, ...] = (
    "dq_missing_timestamp", "dq_psp_reference_collision", "dq_exact_duplicate_row",
    "dq_suspected_duplicate_charge", "dq_duplicate_charge_extra", "dq_status_reason_conflict",
    "dq_auth_code_contamination", "dq_sentinel_auth_code", "dq_approved_without_auth_code",
    "dq_missing_card_scheme", "dq_missing_initiator", "dq_missing_avs", "dq_decline_without_reason",
    "dq_non_reporting_currency", "dq_missing_fan_reference", "dq_missing_issuer_country",
    "dq_unlabelled_card_verification", "dq_issuer_name_variant", "dq_placeholder_fan_reference",
    "dq_scheme_ref_precision_lost", "dq_shared_server_ip", "dq_invalid_card_bin",
)

NOT_A_DECLINE = "not_a_decline_contamination"
MISSING_FAN = "~"
# Stand-in for a missing card BIN inside charge-group keys (BINs are digits).
MISSING_BIN = "~"

CHARGE_GROUP = ("gateway", "fan_email_token", "_bin_key", "amount")


def row_flags(df: DataFrame) -> DataFrame:
    """Flags that need only the row itself."""
    approved = F.col("is_approved")
    return df.select(
        "*",
        F.col("created_at").isNull().alias("dq_missing_timestamp"),
        (F.col("record_occurrence") > 1).alias("dq_exact_duplicate_row"),
        (
            (approved & F.coalesce(F.col("decline_reason_std") != NOT_A_DECLINE, F.lit(False)))
            | (~approved & F.col("authorisation_code").isNotNull())
        ).alias("dq_status_reason_conflict"),
        F.col("has_auth_code_contamination").alias("dq_auth_code_contamination"),
        F.col("has_sentinel_auth_code").alias("dq_sentinel_auth_code"),
        (approved & F.col("authorisation_code").isNull()).alias("dq_approved_without_auth_code"),
        (F.col("card_scheme") == "Unknown").alias("dq_missing_card_scheme"),
        (F.col("transaction_initiator") == "UNKNOWN").alias("dq_missing_initiator"),
        F.col("avs_response_raw").isNull().alias("dq_missing_avs"),
        (~approved & F.col("decline_reason_raw").isNull()).alias("dq_decline_without_reason"),
        (~F.col("is_reporting_currency")).alias("dq_non_reporting_currency"),
        F.col("fan_reference").isNull().alias("dq_missing_fan_reference"),
        F.col("issuer_country").isNull().alias("dq_missing_issuer_country"),
        (F.col("transaction_purpose") == "card_verification").alias("dq_unlabelled_card_verification"),
        F.col("has_placeholder_fan_reference").alias("dq_placeholder_fan_reference"),
        F.col("has_precision_lost_scheme_ref").alias("dq_scheme_ref_precision_lost"),
        F.col("has_invalid_card_bin").alias("dq_invalid_card_bin"),
    )


def colliding_references(df: DataFrame) -> DataFrame:
    """References carrying more than one fan token (a missing token counts as one)."""
    fan = F.coalesce(F.col("fan_email_token"), F.lit(MISSING_FAN))
    return (
        df.filter(F.col("psp_reference").isNotNull())
        .groupBy("psp_reference")
        .agg(F.min(fan).alias("_lo"), F.max(fan).alias("_hi"))
        .filter(F.col("_lo") != F.col("_hi"))
        .select("psp_reference")
    )


def charge_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_bin_key", F.coalesce(F.col("card_bin"), F.lit(MISSING_BIN)))


def repeated_charge_groups(df: DataFrame) -> DataFrame:
    """Charge groups approved more than once, with their first approval's key."""
    eligible = df.filter(F.col("fan_email_token").isNotNull() & (F.col("amount") > 0))
    return (
        charge_key(eligible)
        .groupBy(*CHARGE_GROUP)
        .agg(
            F.sum(F.col("is_approved").cast("int")).alias("_approvals"),
            F.min(F.when(F.col("is_approved"), F.col("transaction_key"))).alias("_first_key"),
        )
        .filter(F.col("_approvals") > 1)
        .drop("_approvals")
    )


def variant_issuer_names(df: DataFrame) -> DataFrame:
    """Standard issuer names behind more than one raw spelling."""
    return (
        df.filter(F.col("issuer_name_std").isNotNull())
        .groupBy("issuer_name_std")
        .agg(F.min("issuer_name").alias("_lo"), F.max("issuer_name").alias("_hi"))
        .filter(F.col("_lo") != F.col("_hi"))
        .select("issuer_name_std")
    )


def shared_ips(df: DataFrame, more_than: int) -> DataFrame:
    """IPs seen with more than ``more_than`` distinct fan countries."""
    return (
        df.filter(F.col("fan_ip").isNotNull() & F.col("fan_country").isNotNull())
        .groupBy("fan_ip", "fan_country")
        .agg(F.lit(1).alias("_one"))
        .groupBy("fan_ip")
        .agg(F.count(F.lit(1)).alias("_countries"))
        .filter(F.col("_countries") > more_than)
        .select("fan_ip")
    )


def _mark(df: DataFrame, keys: DataFrame, on: list[str], flag: str) -> DataFrame:
    marked = keys.withColumn(flag, F.lit(True))
    out = df.join(marked, on, "left")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def apply_group_flags(
    df: DataFrame,
    references: DataFrame,
    issuer_names: DataFrame,
    ips: DataFrame,
    charge_groups: DataFrame,
) -> DataFrame:
    """Mark rows whose group is in one of the offending-group tables.

    ``charge_groups`` holds the repeated charge groups (``CHARGE_GROUP``
    keys) with ``_first_key``, the key of each group's first approval.
    """
    out = _mark(df, references, ["psp_reference"], "dq_psp_reference_collision")
    out = _mark(out, issuer_names, ["issuer_name_std"], "dq_issuer_name_variant")
    out = _mark(out, ips, ["fan_ip"], "dq_shared_server_ip")

    groups = charge_groups.withColumn("_repeated", F.lit(True))
    out = charge_key(out).join(groups, list(CHARGE_GROUP), "left")
    suspected = F.col("is_approved") & F.coalesce(F.col("_repeated"), F.lit(False)) & F.col(
        "fan_email_token"
    ).isNotNull() & (F.col("amount") > 0)
    out = out.withColumn("dq_suspected_duplicate_charge", F.coalesce(suspected, F.lit(False)))
    out = out.withColumn(
        "dq_duplicate_charge_extra",
        F.coalesce(
            F.col("dq_suspected_duplicate_charge") & (F.col("transaction_key") != F.col("_first_key")), F.lit(False)
        ),
    )
    return out.drop("_bin_key", "_first_key", "_repeated")


GROUP_FLAG_COLUMNS: tuple[str, ...] = (
    "dq_psp_reference_collision", "dq_issuer_name_variant", "dq_shared_server_ip",
    "dq_suspected_duplicate_charge", "dq_duplicate_charge_extra",
)

# What the row tests read of a row.
ROW_INPUT_COLUMNS: tuple[str, ...] = (
    "created_at", "record_occurrence", "is_approved", "decline_reason_std", "authorisation_code",
    "has_auth_code_contamination", "has_sentinel_auth_code", "card_scheme", "transaction_initiator", "avs_response_raw",
    "decline_reason_raw", "is_reporting_currency", "fan_reference", "issuer_country", "transaction_purpose",
    "has_placeholder_fan_reference", "has_precision_lost_scheme_ref", "has_invalid_card_bin",
)

# What the group tests read of a row, besides its key.
GROUP_INPUT_COLUMNS: tuple[str, ...] = (
    "psp_reference", "issuer_name_std", "fan_ip", "gateway", "fan_email_token", "card_bin", "amount",
    "is_approved",
)


def _likely_members(rows: DataFrame, groups: list[tuple[DataFrame, list[Column]]], most: int) -> DataFrame:
    """Every row in one of the stored ``groups`` (their keys, and the same keys of a row), and
    few others.

    Only a hash of each group is broadcast, so that rows outside all groups are left out where
    they are read instead of being shuffled.  Above ``most`` groups all rows stay.
    """
    if sum(found.count() for found, _ in groups) > most:
        return rows
    columns, marks = rows.columns, []
    for found, keys in groups:
        mark = f"_mark{len(marks)}"
        hashes = found.select(F.xxhash64(*found.columns[: len(keys)]).alias(mark)).distinct()
        rows = rows.join(F.broadcast(hashes), F.xxhash64(*keys) == F.col(mark), "left")
        marks.append(F.col(mark).isNotNull())
    return rows.where(reduce(lambda a, b: a | b, marks)).select(*columns)


def _find_groups(df: DataFrame, cfg: Config, *place: str) -> tuple[DataFrame, dict[str, tuple[str, DataFrame]]]:
    """Rows with a group flag, by ``transaction_key`` and ``place``, and the values that are
    flagged where they are read (flag -> column, values)."""
    names = variant_issuer_names(df).checkpoint()
    ips = shared_ips(df, cfg.shared_ip_min_countries).checkpoint()
    in_scan, by_key = {}, {}
    for flag, column, values in (
        ("dq_issuer_name_variant", "issuer_name_std", names), ("dq_shared_server_ip", "fan_ip", ips)
    ):
        small = values.count() <= cfg.broadcast_max_rows
        (in_scan if small else by_key)[flag] = (column, values)

    references, charges = colliding_references(df).checkpoint(), repeated_charge_groups(df).checkpoint()
    charge = [F.coalesce(F.col("card_bin"), F.lit(MISSING_BIN)) if c == "_bin_key" else F.col(c) for c in CHARGE_GROUP]
    groups = [(references, [F.col("psp_reference")]), (charges, charge)]
    groups += [(values, [F.col(column)]) for column, values in by_key.values()]
    none = names.limit(0), ips.limit(0)
    marked = apply_group_flags(
        _likely_members(df.select("transaction_key", *place, *GROUP_INPUT_COLUMNS), groups, cfg.broadcast_max_groups),
        references,
        names if "dq_issuer_name_variant" in by_key else none[0],
        ips if "dq_shared_server_ip" in by_key else none[1],
        charges,
    )
    joined = [f for f in GROUP_FLAG_COLUMNS if f not in in_scan]
    hits = marked.filter(reduce(lambda a, b: a | b, [F.col(c) for c in joined])).select("transaction_key", *place, *joined)
    return hits.checkpoint(), in_scan


def _mark_groups(df: DataFrame, hits: DataFrame, in_scan: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    out = df.join(hits, "transaction_key", "left")
    for flag, (column, values) in in_scan.items():
        out = _mark(out, F.broadcast(values), [column], flag)
    return out.select(
        *[c for c in df.columns],
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in GROUP_FLAG_COLUMNS],
    )


def group_flags(df: DataFrame, cfg: Config) -> DataFrame:
    """Add the group-level flags to enriched rows.

    Issuer names spelt several ways and shared IPs are few values that many rows carry.
    Each set is written, counted and, up to ``cfg.broadcast_max_rows`` values, broadcast,
    so those rows are flagged where they are read.  Colliding references and repeated
    charges concern few rows each; they are found on a narrow projection and joined back
    by ``transaction_key``, as is a set too large to broadcast.
    """
    hits, in_scan = _find_groups(df, cfg)
    if hits.count() <= cfg.broadcast_max_flagged:
        hits = F.broadcast(hits)
    return _mark_groups(df, hits, in_scan)


def issue_count(flags: tuple[str, ...] = SCORED_FLAGS) -> Column:
    return reduce(lambda a, b: a + b, [F.col(f).cast("int") for f in flags]).cast("int")


def eligibility(df: DataFrame) -> DataFrame:
    """Add ``dq_issue_count``, ``is_analysis_eligible`` and ``is_payment``."""
    return df.select(
        "*",
        issue_count().alias("dq_issue_count"),
        (~(F.col("dq_exact_duplicate_row") | F.col("dq_duplicate_charge_extra") | F.col("dq_status_reason_conflict"))).alias(
            "is_analysis_eligible"
        ),
        (F.col("transaction_purpose") == "payment").alias("is_payment"),
    )


def flag_quality(enriched: DataFrame, cfg: Config) -> DataFrame:
    """Every flag, the issue count and the two analysis filters."""
    return eligibility(group_flags(row_flags(enriched), cfg))


def block_ranges(counts: Iterable[tuple[int, int]], most: int) -> Iterator[tuple[int, int]]:
    """Ranges (first, last) that cover every block number from 0 on, each with up to ``most``
    of the rows in ``counts`` (block, rows; ascending), or with one block that has more."""
    first, held = 0, 0
    for block, rows in counts:
        if held and held + rows > most:
            yield first, block - 1
            first, held = block, 0
        held += rows
    yield first, 2**63 - 1


def flag_quality_by_blocks(enriched: DataFrame, cfg: Config, block: str) -> Iterator[DataFrame]:
    """``flag_quality`` of a stored table, as parts that together hold every row once.

    ``block`` numbers the table's rows in the order in which they are stored.  Each part is a
    range of blocks with about ``cfg.broadcast_max_flagged`` rows in flagged groups.  Those are
    broadcast, so the wide rows are never shuffled, however many are flagged; the scan skips
    what lies outside the range.
    """
    rows = row_flags(enriched)
    hits, in_scan = _find_groups(rows, cfg, block)
    counts = hits.groupBy(block).count().orderBy(block).collect()
    for first, last in block_ranges(counts, cfg.broadcast_max_flagged):
        inside = F.col(block).between(first, last)
        flagged = _mark_groups(rows.where(inside), F.broadcast(hits.where(inside).drop(block)), in_scan)
        yield eligibility(flagged).drop(block)
