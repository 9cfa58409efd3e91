"""Merge arriving raw batches into a stored attempt fact.

Layout of a store folder:

* ``rows/seq=<n>``: the keyed, conformed, enriched rows of the n-th merged
  batch, with their row-level flags, bucketed by content hash.  Keys never
  change once written: a row that arrives again is numbered after the copies
  already stored, so it is a new exact duplicate, never an update.
* ``state/<group>/seq=<n>``: per-group summaries: the fan range per gateway
  reference, the spelling range per standard issuer name, the distinct
  (IP, country) pairs, and approvals and first approval key per charge group.
  Every second summary takes in the one before it, every fourth the three
  before it, and so on, so that a merge mostly writes what its batch holds and
  the whole state is still read from a few summaries.
* ``commits/seq=<n>``: the commit record (batch id) written last.

A merge finds stored copies by joining the batch's hashes to the buckets where they
lie; a small batch opens only the buckets that its hashes fall into.

The fact is the stored rows joined to the summaries, so every whose group gained members is re-flagged without rewriting it.
A batch id already committed is skipped; a merge interrupted before its
commit record is redone from the last committed state, overwriting its
partial output.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.config import DEFAULT, Config
from authlens.operators.conform import conform
from authlens.operators.enrich import enrich
from authlens.operators.keys import key_rows
from authlens.operators.quality import (
    CHARGE_GROUP,
    FLAG_COLUMNS,
    GROUP_INPUT_COLUMNS,
    MISSING_FAN,
    apply_group_flags,
    charge_key,
    eligibility,
    row_flags,
)
from authlens.plans.buckets import BucketedTable
from authlens.plans.workspace import kept, path_exists, write_concurrently
from authlens.sources.feed import DELIVERY_ORDER
from authlens.sources.maps import LookupMaps, require_unique_keys


def _fan() -> F.Column:
    return F.coalesce(F.col("fan_email_token"), F.lit(MISSING_FAN))


def _psp_partial(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("psp_reference").isNotNull()).groupBy("psp_reference").agg(
        F.min(_fan()).alias("lo"), F.max(_fan()).alias("hi")
    )


def _issuer_partial(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("issuer_name_std").isNotNull()).groupBy("issuer_name_std").agg(
        F.min("issuer_name").alias("lo"), F.max("issuer_name").alias("hi")
    )


def _ip_partial(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(F.col("fan_ip").isNotNull() & F.col("fan_country").isNotNull())
        .groupBy("fan_ip", "fan_country")
        .agg(F.lit(True).alias("seen"))
    )


def _charge_partial(rows: DataFrame) -> DataFrame:
    eligible = rows.filter(F.col("fan_email_token").isNotNull() & (F.col("amount") > 0))
    return charge_key(eligible).groupBy(*CHARGE_GROUP).agg(
        F.sum(F.col("is_approved").cast("bigint")).alias("approvals"),
        F.min(F.when(F.col("is_approved"), F.col("transaction_key"))).alias("first_key"),
    )


# Group summary: (partial summary of rows, keys, how summaries combine).
STATES = {
    "psp": (_psp_partial, ["psp_reference"], lambda: [F.min("lo").alias("lo"), F.max("hi").alias("hi")]),
    "issuer": (_issuer_partial, ["issuer_name_std"], lambda: [F.min("lo").alias("lo"), F.max("hi").alias("hi")]),
    "ip": (_ip_partial, ["fan_ip", "fan_country"], lambda: [F.max("seen").alias("seen")]),
    "charge": (
        _charge_partial,
        list(CHARGE_GROUP),
        lambda: [F.sum("approvals").alias("approvals"), F.min("first_key").alias("first_key")],
    ),
}


def _small(rows: DataFrame, most: int) -> DataFrame:
    """A written table, broadcast by joins if it has up to ``most`` rows: the other side then stays where it is."""
    return F.broadcast(rows) if rows.count() <= most else rows


# What merging and flagging read of a stored row.
MERGED_COLUMNS = (
    "transaction_key", "record_hash", "issuer_name", "fan_country", "transaction_purpose", *GROUP_INPUT_COLUMNS, *FLAG_COLUMNS,
)

# Up to so many hashes of a batch are named to the scan, which then skips other buckets.
FEW_HASHES = 1_000


def taken_in(seq: int) -> Iterator[int]:
    """Earlier summaries that summary ``seq`` takes in, besides its own batch."""
    number, step = seq + 1, 1
    while not number & step:
        yield number - step - 1
        step *= 2


def whole_state(seq: int) -> Iterator[int]:
    """Summaries that together cover all batches up to ``seq``."""
    number = seq + 1
    while number:
        yield number - 1
        number &= number - 1


@dataclass
class IncrementalFact:
    """An attempt fact kept up to date batch by batch under ``store``.

    With ``columns``, rows are stored with those and what merging and flagging read; other
    columns are neither worked out nor stored.  That is fixed at the first merge.
    """

    spark: SparkSession
    store: str
    maps: LookupMaps
    cfg: Config = DEFAULT
    columns: Sequence[str] | None = None

    def __post_init__(self) -> None:
        self.store = self.store.rstrip("/")
        self._map_rows = require_unique_keys(self.maps)
        self.rows = BucketedTable(self.spark, f"{self.store}/rows", "record_hash", self.cfg.store_buckets)

    # ---------------------------------------------------------------- commit log
    def _commits(self) -> list[tuple[int, str]]:
        path = f"{self.store}/commits"
        if not path_exists(self.spark, path):
            return []
        # A commit that was cut off left a folder without data, which counts as none.
        rows = self.spark.read.schema("batch_id string, seq long").parquet(path).collect()
        return sorted((r["seq"], r["batch_id"]) for r in rows)

    def committed(self) -> list[str]:
        return [b for _, b in self._commits()]

    # ---------------------------------------------------------------- merge
    def merge(self, batch_id: str, raw: DataFrame) -> bool:
        """Merge one raw batch; returns False when ``batch_id`` was already merged."""
        commits = self._commits()
        if batch_id in {b for _, b in commits}:
            return False
        seq = commits[-1][0] + 1 if commits else 0

        self.rows.write(self._keyed_rows(raw, commits), seq)
        written = self.spark.read.parquet(self.rows.part(seq))

        writes = []
        for name, (partial, keys, combine) in STATES.items():
            summary, earlier = partial(written), [self._summary(name, s) for s in taken_in(seq)]
            if earlier:
                summary = reduce(DataFrame.unionByName, earlier, summary).groupBy(*keys).agg(*combine())
            path = f"{self.store}/state/{name}/seq={seq}"
            writes.append(lambda df=summary, path=path: df.write.mode("overwrite").parquet(path))
        write_concurrently(writes)

        commit = self.spark.createDataFrame([(seq, batch_id)], "seq long, batch_id string")
        commit.coalesce(1).write.mode("overwrite").parquet(f"{self.store}/commits/seq={seq}")
        return True

    def _summary(self, name: str, seq: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.store}/state/{name}/seq={seq}")

    def stored_copies(self, hashes: DataFrame) -> DataFrame:
        """How many stored rows have each ``record_hash`` of ``hashes``; none: no row."""
        stored = self._stored_rows().select("record_hash")
        few = [r[0] for r in hashes.limit(FEW_HASHES + 1).collect()]
        if len(few) <= FEW_HASHES:
            stored = stored.where(F.col("record_hash").isin(few))
        else:
            stored = stored.join(hashes, "record_hash", "left_semi")
        return stored.groupBy("record_hash").agg(F.count(F.lit(1)).alias("_stored"))

    def _keyed_rows(self, raw: DataFrame, commits: list[tuple[int, str]]) -> DataFrame:
        """Key the batch after the copies already stored, conform, enrich, row flags."""
        keyed = key_rows(
            raw, salt_buckets=self.cfg.salt_buckets, broadcast_max_copies=self.cfg.broadcast_max_copies,
            order=[c for c in DELIVERY_ORDER if c in raw.columns],
        )
        if commits:
            hashes = kept(keyed.select("record_hash").distinct(), "batch_hashes")
            # Written first, as Spark doesn't write to a table that the same job reads.
            before = _small(kept(self.stored_copies(hashes), "stored_copies"), self.cfg.broadcast_max_copies)
            keyed = keyed.join(before, "record_hash", "left").withColumn(
                "record_occurrence", F.col("record_occurrence") + F.coalesce(F.col("_stored"), F.lit(0))
            ).withColumn(
                "transaction_key", F.md5(F.concat_ws("|", "record_hash", F.col("record_occurrence").cast("string")))
            ).drop("_stored")
        rows = row_flags(enrich(conform(keyed), self.maps, self.cfg, self._map_rows))
        if self.columns is None:
            return rows
        return rows.select(*[c for c in rows.columns if c in {*MERGED_COLUMNS, *self.columns}])

    def merge_deliveries(self, deliveries: DataFrame, batches_at_once: int = 20) -> None:
        """Merge the batches of a dated export that the store lacks, in order of ``batch_no``.

        A backlog is merged ``batches_at_once`` batches at a time, which gives the same fact
        as one by one.  Each step commits the numbers it holds, so a stopped run goes on
        behind the last commit; batches must arrive in order.
        """
        done = max((int(b.split("-")[1]) for b in self.committed()), default=None)
        waiting = deliveries if done is None else deliveries.where(F.col("batch_no") > done)
        numbers = [r[0] for r in waiting.select("batch_no").distinct().orderBy("batch_no").collect()]
        for at in range(0, len(numbers), batches_at_once):
            first, *_, last = numbers[at : at + batches_at_once] * 2
            self.merge(f"{first}-{last}", waiting.where(F.col("batch_no").between(first, last)))

    # ---------------------------------------------------------------- reading
    def _stored_rows(self) -> DataFrame:
        return self.rows.read([s for s, _ in self._commits()])

    def fact(self) -> DataFrame:
        """Every stored row with flags as a full build over all merged batches gives."""
        commits = self._commits()
        if not commits:
            raise ValueError("nothing merged yet")
        last = commits[-1][0]

        def state(name: str) -> DataFrame:
            _, keys, combine = STATES[name]
            parts = [self._summary(name, s) for s in whole_state(last)]
            return reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(*combine()) if len(parts) > 1 else parts[0]

        references = state("psp").filter(F.col("lo") != F.col("hi")).select("psp_reference")
        names = state("issuer").filter(F.col("lo") != F.col("hi")).select("issuer_name_std")
        ips = (
            state("ip").groupBy("fan_ip").agg(F.count(F.lit(1)).alias("_countries"))
            .filter(F.col("_countries") > self.cfg.shared_ip_min_countries).select("fan_ip")
        )
        charges = state("charge").filter(F.col("approvals") > 1).select(
            *CHARGE_GROUP, F.col("first_key").alias("_first_key")
        )
        few = [_small(kept(df, "flagged_groups"), self.cfg.broadcast_max_rows) for df in (references, names, ips, charges)]
        return eligibility(apply_group_flags(self._stored_rows(), *few))
