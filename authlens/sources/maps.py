"""Lookup tables: decline texts, address-check codes and issuer segments.

Lookups are small and do not grow with the feed.  Each is checked for a
repeated key before it is joined, because a repeated key would multiply
attempt rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

DECLINE_SCHEMA = StructType([
    StructField("raw_acquirer_response", StringType()),
    StructField("decline_reason_std", StringType()),
    StructField("decline_category", StringType()),
    StructField("is_retryable", BooleanType()),
    StructField("recovery_lever", StringType()),
    StructField("business_action", StringType()),
])
AVS_SCHEMA = StructType([
    StructField("avs_response_raw", StringType()),
    StructField("avs_code_std", StringType()),
    StructField("avs_outcome", StringType()),
])
ISSUER_SCHEMA = StructType([
    StructField("issuer_name_std", StringType()),
    StructField("issuer_segment", StringType()),
    StructField("basis", StringType()),
])

# Table name -> (schema, key column).
MAP_TABLES: dict[str, tuple[StructType, str]] = {
    "decline_codes": (DECLINE_SCHEMA, "raw_acquirer_response"),
    "avs_codes": (AVS_SCHEMA, "avs_response_raw"),
    "issuer_segments": (ISSUER_SCHEMA, "issuer_name_std"),
}


class DuplicateLookupKey(ValueError):
    """A lookup table holds the same key more than once."""


@dataclass(frozen=True)
class LookupMaps:
    decline: DataFrame
    avs: DataFrame
    issuer: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {"decline_codes": self.decline, "avs_codes": self.avs, "issuer_segments": self.issuer}


def _typed(df: DataFrame, schema: StructType) -> DataFrame:
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def read_maps(spark: SparkSession, sf_dir: str, fmt: str = "parquet") -> LookupMaps:
    """Typed read of the three lookups from ``<sf_dir>/<name>.<fmt>``."""
    frames = {}
    for name, (schema, _key) in MAP_TABLES.items():
        path = f"{sf_dir}/{name}.{fmt}"
        if fmt == "csv":
            raw = spark.read.option("header", True).csv(path)
        else:
            raw = spark.read.format(fmt).load(path)
        frames[name] = _typed(raw, schema)
    return LookupMaps(frames["decline_codes"], frames["avs_codes"], frames["issuer_segments"])


def lookup_key_report(maps: LookupMaps) -> DataFrame:
    """One row per lookup: rows, distinct non-null keys and repeated keys.

    Each lookup is reduced by one aggregation over its key counts.
    """
    parts = []
    for name, df in maps.by_name().items():
        key = MAP_TABLES[name][1]
        per_key = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count("k").cast("bigint").alias("distinct_keys"),
                F.count(F.when(F.col("k").isNotNull() & (F.col("n") > 1), True)).cast("bigint").alias("duplicate_keys"),
            ).select(F.lit(name).alias("map_name"), "rows", "distinct_keys", "duplicate_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def require_unique_keys(maps: LookupMaps) -> dict[str, int]:
    """Stop with ``DuplicateLookupKey`` when any lookup repeats a key.

    Returns the row count of each lookup (used as the checked size bound
    before broadcasting it).  Only a three-row summary reaches the driver.
    """
    rows = lookup_key_report(maps).collect()
    bad = {r["map_name"]: r["duplicate_keys"] for r in rows if r["duplicate_keys"]}
    if bad:
        raise DuplicateLookupKey(f"lookup tables repeat keys: {bad}")
    return {r["map_name"]: r["rows"] for r in rows}
