"""Content keys for raw rows.

``record_hash`` is the MD5 of the hashed columns (null as empty text, joined
by '|'); ``record_occurrence`` numbers rows sharing a hash 1..n; and
``transaction_key`` is the MD5 of ``record_hash|occurrence``.

Only rows whose hash repeats are numbered by a window.  Rows are first
counted per hash (a shuffle of the hashes alone, partially aggregated), and
the copies are numbered on a narrow projection (row id and hash).  The
numbered copies are joined back to the rows by row id.  Their number is
counted first (one small aggregate, one figure to the driver): at or below
``broadcast_max_copies`` the (row id, occurrence) pairs are broadcast, so the
wide rows of the feed are read once and never shuffled; above it the join is
a shuffle join on row id; with no copies at all there is no join.  Every
other row gets occurrence 1.

Numbering of the copies is skew-safe: rows of one hash are spread over
``salt_buckets`` sub-groups, each numbered by its own window, and the
sub-groups' sizes are turned into offsets by a window over the small
per-(hash, bucket) count table.  A single hash holding a third of all rows
is therefore split across many tasks instead of being sorted in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authlens.plans.workspace import kept

# Columns that identify an attempt's content, in hashing order.
HASHED_COLUMNS: tuple[str, ...] = (
    "vendor", "merchant_account", "psp_reference", "scheme_reference",
    "payment_method", "payment_method_variant", "creation_date_ts", "currency",
    "amount", "transaction_type", "card_bin", "shopper_ip", "shopper_country",
    "shopper_email", "issuer_name", "acquirer_response", "authorisation_code",
    "raw_acquirer_response", "avs_response", "billing_postal_code_zip",
)


def record_hash(columns: Sequence[str] = HASHED_COLUMNS):
    """MD5 hex of the columns, null as empty text, joined by '|'."""
    return F.md5(F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in columns]))


def _number_copies(rows: DataFrame, salt_buckets: int, order: Sequence[str]) -> DataFrame:
    """``record_occurrence`` 1..n per hash, hot hashes split.

    Copies are numbered in ``order``, whose first column then splits a hash instead of
    the salt; without an order any copy may come first.
    """
    rows = rows.withColumn("_salt", F.col(order[0]) if order else F.pmod(F.xxhash64("_rid"), F.lit(salt_buckets)))
    local = rows.withColumn(
        "_local_no", F.row_number().over(Window.partitionBy("record_hash", "_salt").orderBy(*order, "_rid"))
    )
    sizes = local.groupBy("record_hash", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("record_hash").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    numbered = local.join(offsets, ["record_hash", "_salt"], "inner")
    numbered = numbered.withColumn("record_occurrence", (F.col("_offset") + F.col("_local_no")).cast("bigint"))
    return numbered.drop("_salt", "_local_no", "_offset", *order)


def key_rows(
    df: DataFrame,
    columns: Sequence[str] = HASHED_COLUMNS,
    salt_buckets: int = 64,
    stable_input: bool = True,
    broadcast_max_copies: int = 2_000_000,
    order: Sequence[str] = (),
) -> DataFrame:
    """Add ``record_hash``, ``record_occurrence`` and ``transaction_key``.

    Spark evaluates the input more than once (for the counts per hash, for
    the copies and for the rows), so the row id that joins the numbered
    copies back must come out the same every time.  A file scan or a written
    table gives the same rows in the same partitions on every evaluation,
    and so does any recomputed task of it.  For any other input (in-memory
    rows shuffled round-robin, a random sample) pass ``stable_input=False``:
    the rows and their ids are then written once to the session's checkpoint
    folder and every branch reads that copy.  Copies of a hash are numbered by
    the columns in ``order`` (such as batch, then record number); without
    them, which copy gets which number is arbitrary by design.
    """
    rows = df.withColumn("_rid", F.monotonically_increasing_id())
    if not stable_input:
        rows = rows.checkpoint(eager=True)
    rows = rows.withColumn("record_hash", record_hash(columns))
    repeated = (
        rows.groupBy("record_hash")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
    )
    # Kept, as counting every hash is a shuffle of them all.
    repeated = kept(repeated, "repeated_hashes")
    n_copies = repeated.agg(F.sum("_copies")).first()[0] or 0
    if n_copies == 0:
        keyed = rows.withColumn("record_occurrence", F.lit(1).cast("bigint"))
    else:
        hashes = repeated.select("record_hash")
        if n_copies <= broadcast_max_copies:
            hashes = F.broadcast(hashes)
        copies = rows.select("_rid", "record_hash", *order).join(hashes, "record_hash", "left_semi")
        numbered = _number_copies(copies, salt_buckets, order).select(
            "_rid", F.col("record_occurrence").alias("_occurrence")
        )
        if n_copies <= broadcast_max_copies:
            numbered = F.broadcast(numbered)
        keyed = rows.join(numbered, "_rid", "left").withColumn(
            "record_occurrence", F.coalesce(F.col("_occurrence"), F.lit(1)).cast("bigint")
        )
    keyed = keyed.withColumn(
        "transaction_key", F.md5(F.concat_ws("|", "record_hash", F.col("record_occurrence").cast("string")))
    )
    return keyed.select(*df.columns, "record_hash", "record_occurrence", "transaction_key")
