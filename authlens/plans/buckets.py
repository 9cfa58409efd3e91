"""A stored table cut into buckets by the hash of one column.

Equal keys of all deliveries lie in buckets of the same number, so a join on the key reads
the stored side where it is: only the smaller, arriving side is shuffled.  A filter for a few
keys opens their buckets alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from authlens.plans.workspace import path_exists


@dataclass
class BucketedTable:
    """Parquet under ``folder/seq=<n>``, one part for each write, bucketed by ``key``.

    Spark keeps bucketing in its catalogue, so the folder is declared there under a name of
    its own when it is first used in an application.  ``buckets`` belongs to the stored
    files: it must stay as it was at the first write.
    """

    spark: SparkSession
    folder: str
    key: str
    buckets: int

    @property
    def name(self) -> str:
        return f"authlens_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}"

    def _declare(self, schema: StructType) -> None:
        if self.spark.catalog.tableExists(self.name):
            return
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        self.spark.sql(f"""CREATE TABLE {self.name} ({columns}, seq BIGINT) USING parquet PARTITIONED BY (seq)
            CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{self.folder}'""")
        if path_exists(self.spark, self.folder):
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    def write(self, rows: DataFrame, seq: int) -> None:
        """Write part ``seq``, in place of what it held."""
        self._declare(rows.schema)
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.name} PARTITION (seq = {int(seq)}) SELECT * FROM {{rows}}",
            rows=rows.repartition(self.buckets, self.key),
        )

    def part(self, seq: int) -> str:
        """Folder of part ``seq``."""
        return f"{self.folder}/seq={seq}"

    def read(self, parts: Sequence[int]) -> DataFrame:
        """The rows of the named parts, of which there must be one."""
        if not self.spark.catalog.tableExists(self.name):
            there = next(p for p in map(self.part, parts) if path_exists(self.spark, p))
            self._declare(self.spark.read.parquet(there).schema)
        return self.spark.table(self.name).where(F.col("seq").isin(*parts)).drop("seq")
