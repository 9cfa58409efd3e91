"""The raw gateway export: 38 text columns, read without type inference."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The export's columns in delivery order.
RAW_COLUMNS: tuple[str, ...] = (
    "vendor", "merchant_account", "psp_reference", "scheme_reference",
    "payment_account_reference", "payment_method", "payment_method_variant",
    "creation_date_ts", "creation_date_time_zone", "currency", "amount",
    "risk_scoring", "transaction_type", "shopper_name", "card_bin", "card_last_4",
    "shopper_ip", "shopper_country", "issuer_name", "issuer_bin", "issuer_city",
    "issuer_country", "acquirer_response", "authorisation_code",
    "raw_acquirer_response", "message_authentication_code", "shopper_email",
    "shopper_reference", "three_d_directory_response",
    "three_d_authentication_response", "cvc2_response", "avs_response",
    "billing_street", "billing_house_number_name", "billing_city",
    "billing_postal_code_zip", "billing_state_province", "billing_country",
)

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])


# What a dated export, delivered in batches, has beside the raw columns.
DELIVERY_SCHEMA = "delivery_id long, batch_no long, arrived_at timestamp, attempted_at timestamp"
DELIVERY_COLUMNS = ("delivery_id", "batch_no", "arrived_at", "attempted_at")
# Later deliveries are the copies of earlier ones.
DELIVERY_ORDER = ("batch_no", "delivery_id")


class SchemaMismatch(ValueError):
    """The export's column names differ from the declared 38."""


def validate_columns(found: list[str] | tuple[str, ...], declared: tuple[str, ...] = RAW_COLUMNS) -> None:
    """Raise ``SchemaMismatch`` naming missing and unexpected columns."""
    missing = [c for c in declared if c not in found]
    extra = [c for c in found if c not in declared]
    if missing or extra:
        raise SchemaMismatch(f"raw export columns differ: missing={missing} unexpected={extra}")


def csv_headers(spark: SparkSession, path: str) -> dict[str, tuple[str, ...]]:
    """Column names of each CSV file at ``path`` (a file or a folder), from its first line.

    Only the first line of a file is opened, compressed or not; the number of files, not
    their size, decides how long this takes.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    top = jvm.org.apache.hadoop.fs.Path(path)
    files = top.getFileSystem(conf)
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    found = {}
    for status in files.listStatus(top):
        place = status.getPath()
        if status.isDirectory() or place.getName()[0] in "._":
            continue
        raw, codec = files.open(place), codecs.getCodec(place)
        stream = codec.createInputStream(raw) if codec is not None else raw
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            found[place.toString()] = tuple(next(csv.reader([(lines.readLine() or "").lstrip("\ufeff")]), ()))
        finally:
            lines.close()
    return found


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """All CSV files at ``path``, each by its own header; files of one column order are
    read together."""
    orders: dict[tuple[str, ...], list[str]] = {}
    for place, names in csv_headers(spark, path).items():
        validate_columns(names)
        if len(names) != len(set(names)):
            raise SchemaMismatch(f"{place} repeats a column name")
        orders.setdefault(names, []).append(place)
    out = spark.createDataFrame([], RAW_SCHEMA)
    for names, places in orders.items():
        schema = StructType([StructField(c, StringType(), True) for c in names])
        rows = spark.read.schema(schema).csv(
            places, header=True, enforceSchema=True, quote='"', escape='"', multiLine=True, mode="FAILFAST",
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        )
        out = out.unionByName(rows)
    return out.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in RAW_COLUMNS])


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the export as 38 string columns, checking names before any row.

    ``fmt='csv'`` reads header CSV files in any column order, with quoted commas, quotes
    and line breaks; empty texts are null, and a malformed row stops the read.  A quoted
    line break keeps a file from being split, so a large export should come as many
    files.  Parquet input is checked from its footer schema, every column read as text.
    """
    if fmt == "csv":
        return _read_csv(spark, path)
    df = spark.read.format(fmt).load(path)
    validate_columns(df.columns)
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read a dated export from Parquet: delivery columns, then the raw columns as text."""
    df = spark.read.parquet(path)
    validate_columns(df.columns, DELIVERY_COLUMNS + RAW_COLUMNS)
    return df.select(*DELIVERY_COLUMNS, *[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])
