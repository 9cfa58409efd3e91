"""The build: raw export -> keyed, conformed, enriched, flagged attempts.

Two tables are written per input.  The row-level table (keys, contract
columns and enrichments) is written first, which fixes every row's key once
and cuts the lineage; the group flags are then computed over it and the
flagged table is written.  Every mart, report, metric and check reads the
flagged table, so the raw export is scanned once per build.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.config import DEFAULT, Config
from authlens.operators.conform import conform
from authlens.operators.enrich import enrich
from authlens.operators.keys import key_rows
from authlens.operators.quality import GROUP_INPUT_COLUMNS, ROW_INPUT_COLUMNS, flag_quality_by_blocks
from authlens.plans.workspace import folder_state, new_table_path
from authlens.sources.feed import DELIVERY_ORDER, read_feed
from authlens.sources.maps import MAP_TABLES, DuplicateLookupKey, LookupMaps, read_maps, require_unique_keys

FEED_TABLE = "gateway_attempts"
DELIVERY_TABLE = "attempt_deliveries"

_BUILT: dict[tuple, str] = {}
_LOCK = threading.Lock()


def feed_path(sf_dir: str, fmt: str = "parquet") -> str:
    return f"{sf_dir.rstrip('/')}/{FEED_TABLE}.{fmt}"


def load_feed(spark: SparkSession, sf_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_feed(spark, feed_path(sf_dir, fmt), fmt)


def load_maps(spark: SparkSession, sf_dir: str, fmt: str = "parquet") -> LookupMaps:
    return read_maps(spark, sf_dir.rstrip("/"), fmt)


def enriched_rows(raw: DataFrame, maps: LookupMaps, cfg: Config, map_rows: dict[str, int] | None = None) -> DataFrame:
    """Row-level stages: keys, contract, enrichment (lazy)."""
    keyed = key_rows(
        raw, salt_buckets=cfg.salt_buckets, broadcast_max_copies=cfg.broadcast_max_copies,
        order=[c for c in DELIVERY_ORDER if c in raw.columns],
    )
    return enrich(conform(keyed), maps, cfg, map_rows)


# Rows of one task are stored in blocks of two to this power.
BLOCK_BITS = 19


def _flagged_parts(
    spark: SparkSession, raw: DataFrame, maps: LookupMaps, cfg: Config, columns: Sequence[str] | None = None
) -> Iterator[DataFrame]:
    """The flagged attempts in parts, over a written table of the rows, with ``columns`` or all."""
    map_rows = require_unique_keys(maps)
    stage = new_table_path(spark, "attempt_rows")
    numbered = enriched_rows(raw, maps, cfg, map_rows).withColumn("_block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS))
    if columns is not None:
        read = {"transaction_key", "_block", "issuer_name", *ROW_INPUT_COLUMNS, *GROUP_INPUT_COLUMNS, *columns}
        numbered = numbered.select(*[c for c in numbered.columns if c in read])
    numbered.write.parquet(stage, compression="zstd")
    return flag_quality_by_blocks(spark.read.parquet(stage), cfg, "_block")


def flagged_columns(spark: SparkSession, raw: DataFrame, maps: LookupMaps, columns: Sequence[str], cfg: Config = DEFAULT) -> DataFrame:
    """Flagged attempts with the named ``columns`` and all flags, for a job that reads them once.

    Other columns are neither worked out nor stored, and the flags are added as the rows are read.
    """
    return reduce(DataFrame.unionByName, _flagged_parts(spark, raw, maps, cfg, columns))


def build_flagged(spark: SparkSession, raw: DataFrame, maps: LookupMaps, cfg: Config = DEFAULT) -> str:
    """Write the flagged attempts for ``raw`` and return the table's path.

    The lookups are checked for repeated keys before any join; a repeated
    key stops the build.  Both tables are packed with zstd: half of a row is the hex
    digits of its keys, which lighter codecs leave as they are.
    """
    out = new_table_path(spark, "flagged_attempts")
    for part in _flagged_parts(spark, raw, maps, cfg):
        part.write.mode("append").parquet(out, compression="zstd")
    return out


def export_state(spark: SparkSession, sf_dir: str, fmt: str = "parquet") -> str:
    """Changes whenever the export or a lookup beside it does."""
    return "".join(
        folder_state(spark, f"{sf_dir.rstrip('/')}/{table}.{fmt}") for table in (FEED_TABLE, *MAP_TABLES)
    )


def flagged_attempts(
    spark: SparkSession, sf_dir: str, cfg: Config = DEFAULT, fmt: str = "parquet", lookups: bool = True
) -> DataFrame:
    """The flagged attempts of the export in ``sf_dir``, built once per run.

    The first call in an application builds and writes the table; later
    calls with the same folder and parameters read the written table, until
    a file in the folder changes.
    Without ``lookups`` the lookup tables count as empty.
    """
    key = (spark.sparkContext.applicationId, sf_dir.rstrip("/"), export_state(spark, sf_dir, fmt), fmt, repr(cfg), lookups)
    with _LOCK:
        path = _BUILT.get(key)
        if path is None:
            maps = load_maps(spark, sf_dir, fmt)
            if not lookups:
                maps = LookupMaps(**{name: df.limit(0) for name, df in vars(maps).items()})
            path = build_flagged(spark, load_feed(spark, sf_dir, fmt), maps, cfg)
            _BUILT[key] = path
    return spark.read.parquet(path)


def analysis_base(flagged: DataFrame) -> DataFrame:
    """Real payments that are safe to count: the population of every rate report."""
    return flagged.filter("is_payment AND is_analysis_eligible")


def export_attempts(spark: SparkSession, sf_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Flagged attempts for jobs that use nothing of the lookup tables, which therefore
    run even where a lookup repeats a key."""
    try:
        return flagged_attempts(spark, sf_dir, cfg)
    except DuplicateLookupKey:
        return flagged_attempts(spark, sf_dir, cfg, lookups=False)
