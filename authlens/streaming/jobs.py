"""Streaming jobs over ``<sf_dir>/gateway_attempts.parquet``.

Each call runs its query from a fresh checkpoint until every available file
is processed, then returns the final result read from the sink.  The same
functions in ``authlens.streaming.attempts`` run continuously against a
landing folder with ``start_continuous``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from authlens.config import DEFAULT
from authlens.plans.build import DELIVERY_TABLE, FEED_TABLE, load_maps
from authlens.plans.workspace import is_folder, new_table_path
from authlens.sources.feed import DELIVERY_SCHEMA, RAW_SCHEMA
from authlens.sources.maps import LookupMaps
from authlens.streaming import attempts as st
from authlens.streaming.chains import closed_chains

# Bounds what one micro-batch reads, however long the backlog.
FILES_PER_BATCH = 1_000


def _source(spark: SparkSession, sf_dir: str, name: str = FEED_TABLE, schema: StructType = RAW_SCHEMA) -> DataFrame:
    """An export as a stream of files, be it one file or a folder of part files."""
    folder, table = sf_dir.rstrip("/"), f"{name}.parquet"
    if is_folder(spark, f"{folder}/{table}"):
        return st.raw_stream(spark, f"{folder}/{table}", max_files_per_trigger=FILES_PER_BATCH, schema=schema)
    return st.raw_stream(spark, folder, table, schema=schema)


def _delivery_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    schema = StructType(StructType.fromDDL(DELIVERY_SCHEMA).fields + RAW_SCHEMA.fields)
    return _source(spark, sf_dir, DELIVERY_TABLE, schema)


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_table_path(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def stream_conform_attempts(spark: SparkSession, sf_dir: str) -> DataFrame:
    sink, checkpoint = _folders(spark, "stream_conformed")
    st.run_to_end(_source(spark, sf_dir), sink, checkpoint, "append", per_batch=st.conformed_rows,
                  source_files_checked=True)
    return st.final_conformed(spark, sink)


def stream_dedupe_resent_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    st.use_rocksdb_state(spark)
    sink, checkpoint = _folders(spark, "stream_copies")
    st.run_to_end(st.copies_per_content(_source(spark, sf_dir)), sink, checkpoint, "update")
    return st.final_copies(spark, sink)


def stream_gateway_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    st.use_rocksdb_state(spark)
    sink, checkpoint = _folders(spark, "stream_gateway_counts")
    st.run_to_end(st.gateway_counts(_source(spark, sf_dir)), sink, checkpoint, "update")
    return st.final_gateway_counts(spark, sink)


def stream_duplicate_charge_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    st.use_rocksdb_state(spark)
    sink, checkpoint = _folders(spark, "stream_charge_alerts")
    st.run_to_end(st.approved_charge_counts(_source(spark, sf_dir)), sink, checkpoint, "update")
    return st.final_charge_alerts(spark, sink)


def stream_hourly_approvals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approvals per gateway and hour; undated rows and those too late go to a table of
    their own, ``left_out`` beside the counts."""
    st.use_rocksdb_state(spark)
    root, rows = new_table_path(spark, "stream_hourly_approvals"), _delivery_source(spark, sf_dir)
    st.run_to_end(rows.where(~st.in_time()), f"{root}/left_out", f"{root}/left_out_checkpoint", "append")
    st.run_to_end(st.hourly_approvals(rows), f"{root}/table", f"{root}/checkpoint", "update")
    return st.final_hourly_approvals(spark, f"{root}/table")


def stream_retry_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every retry chain once it has rested for 72 hours; undated rows and those too late go
    to ``left_out`` beside the chains."""
    st.use_rocksdb_state(spark)
    root, rows = new_table_path(spark, "stream_retry_chains"), _delivery_source(spark, sf_dir)
    st.run_to_end(rows.where(~st.in_time()), f"{root}/left_out", f"{root}/left_out_checkpoint", "append")
    maps = load_maps(spark, sf_dir)
    maps = LookupMaps(maps.decline, maps.avs.limit(0), maps.issuer.limit(0))
    st.run_to_end(closed_chains(rows, maps, DEFAULT), f"{root}/table", f"{root}/checkpoint", "append")
    return st.read_sink(spark, f"{root}/table").drop("batch_id")
