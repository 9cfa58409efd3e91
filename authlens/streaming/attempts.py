"""Streaming jobs over raw export files as they arrive.

Every stream reads new Parquet files with the declared 38-column text
schema, keys and conforms each row with the same column rules as the batch
build, and writes through ``foreachBatch`` into ``<sink>/batch_id=<n>``
with overwrite.  A micro-batch that is replayed after a failure rewrites the
same folder, so output is exactly-once; progress and aggregation state live
in the checkpoint folder, so a restarted query resumes where it stopped.
Stateful aggregations keep their state without a watermark, on purpose: a
copy arriving late must still be recognised.  The state store should be
RocksDB at scale (``use_rocksdb_state``), since state grows with distinct
keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from authlens.config import DEFAULT, Config
from authlens.functions.rates import ratio
from authlens.operators.conform import conform
from authlens.operators.enrich import amount_usd
from authlens.operators.keys import record_hash
from authlens.sources.feed import RAW_COLUMNS, RAW_SCHEMA, validate_columns

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def raw_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None,
    schema: StructType = RAW_SCHEMA,
) -> DataFrame:
    """New Parquet files in ``folder`` matching ``glob``, read as raw text rows."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).withColumn("_source_file", F.col("_metadata.file_path"))


def conformed_stream(raw: DataFrame) -> DataFrame:
    """Hash and conform each arriving row (no occurrence number: that needs history)."""
    keyed = (
        raw.withColumn("record_hash", record_hash())
        .withColumn("record_occurrence", F.lit(None).cast("bigint"))
        .withColumn("transaction_key", F.lit(None).cast("string"))
    )
    return conform(keyed)


def check_batch_files(batch: DataFrame) -> None:
    """Refuse a micro-batch whose files do not carry the declared columns.

    Only the distinct file names of the batch reach the driver; each file's
    column names come from its footer.
    """
    spark = batch.sparkSession
    for row in batch.select("_source_file").distinct().collect():
        validate_columns(spark.read.parquet(row[0]).columns, RAW_COLUMNS)


def _versioned_writer(sink: str, transform: Callable[[DataFrame], DataFrame] | None,
                      check_files: bool) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        if check_files:
            check_batch_files(batch)
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def run_to_end(stream: DataFrame, sink: str, checkpoint: str, output_mode: str = "append",
               per_batch: Callable[[DataFrame], DataFrame] | None = None, source_files_checked: bool = False) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``).

    ``per_batch`` is a stateless transformation applied to each micro-batch
    before it is written; with ``source_files_checked`` the batch's files are
    validated first (the stream must then still carry ``_source_file``).
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_versioned_writer(sink, per_batch, source_files_checked))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def start_continuous(stream: DataFrame, sink: str, checkpoint: str, output_mode: str = "append",
                     every: str = "1 minute"):
    """Start the same query on a processing-time trigger; returns the handle."""
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_versioned_writer(sink, None, False))
        .trigger(processingTime=every)
        .start()
    )


# ---------------------------------------------------------------- the four streams

def conformed_rows(raw: DataFrame) -> DataFrame:
    """Stream of conformed rows: hash, gateway, outcome and money."""
    return conformed_stream(raw).select("record_hash", "gateway", "is_approved", "currency", "amount")


def copies_per_content(raw: DataFrame) -> DataFrame:
    """Running count of rows per content hash (update mode)."""
    keyed = raw.withColumn("record_hash", record_hash())
    return keyed.groupBy("record_hash").agg(
        F.max("vendor").alias("gateway"),
        F.max("psp_reference").alias("psp_reference"),
        F.count(F.lit(1)).alias("copies"),
    )


def gateway_counts(raw: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Running per-gateway counts and attempted value (update mode)."""
    rows = conformed_stream(raw).withColumn("amount_usd", amount_usd(cfg))
    return rows.groupBy("gateway").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("is_approved"), True)).alias("approvals"),
        F.count(F.when(F.col("gateway_status") == "Declined", True)).alias("declines"),
        F.count(F.when(F.col("gateway_status") == "Failed", True)).alias("failures"),
        F.sum("amount_usd").alias("attempted_value"),
    )


def approved_charge_counts(raw: DataFrame) -> DataFrame:
    """Running approvals per charge group (update mode); alerts are groups at two or more."""
    rows = conformed_stream(raw).filter(
        F.col("is_approved") & F.col("fan_email_token").isNotNull() & (F.col("amount") > 0)
    )
    return rows.groupBy("gateway", "fan_email_token", "card_bin", "amount").agg(
        F.count(F.lit(1)).alias("approvals")
    ).filter(F.col("approvals") >= 2)


def in_time(hours: int = 72) -> Column:
    """Whether a delivered row has a time and arrived at most ``hours`` after it."""
    return F.coalesce(F.col("arrived_at") <= F.col("attempted_at") + F.make_dt_interval(hours=F.lit(hours)), F.lit(False))


def hourly_approvals(deliveries: DataFrame) -> DataFrame:
    """Running counts per gateway and UTC hour of the attempt (update mode).

    Each row says itself whether it is in time, so no watermark is needed that would also
    drop rows read out of order.  State is one entry per gateway and hour.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("attempted_at") / 3600) * 3600)
    return conformed_stream(deliveries.where(in_time())).groupBy("gateway", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("is_approved").alias("approvals"),
        F.count_if(F.col("gateway_status") == "Failed").alias("failures"),
    )


# ---------------------------------------------------------------- reading sinks

def latest(sink_rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Newest version of each key across the versioned micro-batch outputs."""
    newest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v")
    return sink_rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink)


def final_conformed(spark: SparkSession, sink: str) -> DataFrame:
    return read_sink(spark, sink).select("record_hash", "gateway", "is_approved", "currency", "amount")


def final_copies(spark: SparkSession, sink: str) -> DataFrame:
    return latest(read_sink(spark, sink), ["record_hash"], ["gateway", "psp_reference", "copies"]).select(
        "record_hash", "gateway", "psp_reference", F.col("copies").cast("bigint")
    )


def final_gateway_counts(spark: SparkSession, sink: str) -> DataFrame:
    out = latest(read_sink(spark, sink), ["gateway"], ["attempts", "approvals", "declines", "failures", "attempted_value"])
    return out.select(
        "gateway", *[F.col(c).cast("bigint").alias(c) for c in ("attempts", "approvals", "declines", "failures")],
        F.col("attempted_value").cast("decimal(28,2)").alias("attempted_value"),
    )


def final_hourly_approvals(spark: SparkSession, sink: str) -> DataFrame:
    rows = latest(read_sink(spark, sink), ["gateway", "hour_start"], ["attempts", "approvals", "failures"])
    return rows.withColumn("approval_rate", ratio(F.col("approvals"), F.col("attempts")))


def final_charge_alerts(spark: SparkSession, sink: str) -> DataFrame:
    keys = ["gateway", "fan_email_token", "card_bin", "amount"]
    rows = read_sink(spark, sink)
    # Null card BINs are a group of their own; max_by over groupBy keeps them together.
    return latest(rows, keys, ["approvals"]).select(*keys, F.col("approvals").cast("bigint"))
