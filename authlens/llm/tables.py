"""Steps of a job that are written once and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from authlens.plans.workspace import new_table_path


def stored(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """``df`` as a compressed table in the shared folder: later steps neither repeat its
    work nor depend on the executors that did it."""
    place = new_table_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)
