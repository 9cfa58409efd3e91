"""What differs between two exports of the same records, found by checksums of key ranges.

An export is stored with a tree of checksums: one for each range of keys, wider ranges on the
levels above.  Two exports are compared from the top; only below ranges that differ are the
next ones looked at, and only records of the narrowest such ranges are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Keys in a range on each level, widest first.
LEVELS = (2**24, 2**18, 2**12)
# Up to so many stretches of differing keys are named to the scan, which then skips the rest.
FEW_STRETCHES = 500


def checksums(rows: DataFrame, key: str, levels: Sequence[int] = LEVELS) -> DataFrame:
    """``level``, ``place`` (key divided by the range's width), and number and checksums of the
    records in each range.  Order doesn't matter; null and empty texts differ."""
    columns = sorted(rows.columns)
    missing = F.concat(*[F.when(F.col(f"`{c}`").isNull(), "1").otherwise("0") for c in columns])
    content = [F.col(f"`{c}`") for c in columns]
    hashed = rows.select(
        F.floor(F.col(key) / levels[-1]).alias("place"), F.xxhash64(missing, *content).alias("a"), F.hash(missing, *content).cast("long").alias("b")
    )
    sums = [F.sum("n").alias("n"), F.bit_xor("a").alias("a"), F.sum("b").alias("b")]
    level = hashed.groupBy("place").agg(F.count("*").alias("n"), F.bit_xor("a").alias("a"), F.sum("b").alias("b"))
    out = []
    for narrow, wide in zip([levels[-1], *levels[:0:-1]], levels[::-1]):
        if wide != narrow:
            level = level.groupBy(F.floor(F.col("place") / (wide // narrow)).alias("place")).agg(*sums)
        out.append(level.select(F.lit(wide).alias("level"), "place", "n", "a", "b"))
    return reduce(DataFrame.union, out)


def store_export(rows: DataFrame, folder: str, key: str, levels: Sequence[int] = LEVELS) -> None:
    """Write an export to ``folder/rows`` in order of its key, and its checksums beside it."""
    rows.repartitionByRange(key).sortWithinPartitions(key).write.parquet(f"{folder}/rows")
    stored = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
    checksums(stored, key, levels).write.partitionBy("level").parquet(f"{folder}/checksums")


def differing_ranges(spark: SparkSession, first: str, second: str, levels: Sequence[int] = LEVELS) -> DataFrame:
    """``place`` of every narrowest range in which two stored exports differ."""
    kept = "place long, n long, a long, b long, level long"
    sums = [spark.read.schema(kept).parquet(f"{folder}/checksums") for folder in (first, second)]
    found = None
    for wide, width in zip([None, *levels], levels):
        sides = [s.where(F.col("level") == width).select("place", F.struct("n", "a", "b").alias(f"of_{i}")) for i, s in enumerate(sums)]
        if found is not None:
            above = found.withColumnRenamed("place", "above")
            sides = [s.withColumn("above", F.floor(F.col("place") / (wide // width))).join(above, "above", "left_semi").drop("above") for s in sides]
        found = sides[0].join(sides[1], "place", "full").where(~F.col("of_0").eqNullSafe(F.col("of_1"))).select("place")
    return found


def export_differences(spark: SparkSession, first: str, second: str, key: str, levels: Sequence[int] = LEVELS) -> DataFrame:
    """One row per record that two stored exports don't hold alike.

    ``difference``: ``only_first``, ``only_second`` or ``changed``; ``changed_columns``: for the
    latter the columns that differ, in order.  Keys must be unique and not null in each export.
    Texts are compared exactly, and null equals null only.
    """
    exports = [spark.read.parquet(f"{folder}/rows") for folder in (first, second)]
    places, width = differing_ranges(spark, first, second, levels), levels[-1]
    few = [r[0] for r in places.limit(FEW_STRETCHES + 1).collect()]
    if len(few) <= FEW_STRETCHES:
        # A plain condition on the key, by which the scan leaves out files and row groups.
        wanted = reduce(lambda a, b: a | b, [F.col(key).between(p * width, (p + 1) * width - 1) for p in sorted(few)], F.lit(False))
        exports = [e.where(wanted) for e in exports]
    else:
        exports = [e.withColumn("place", F.floor(F.col(key) / width)).join(places, "place", "left_semi").drop("place") for e in exports]
    columns = sorted(c for c in exports[0].columns if c != key)
    one, two = (e.select(key, F.struct(*[f"`{c}`" for c in columns]).alias(name)) for e, name in zip(exports, ("one", "two")))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"one.`{c}`").eqNullSafe(F.col(f"two.`{c}`")), F.lit(c)) for c in columns]))
    kind = F.when(F.col("two").isNull(), "only_first").when(F.col("one").isNull(), "only_second").otherwise("changed")
    both = one.join(two, key, "full").select(key, kind.alias("difference"), changed.alias("changed_columns"))
    nothing = F.array().cast("array<string>")
    return both.where("difference <> 'changed' OR size(changed_columns) > 0").withColumn(
        "changed_columns", F.when(F.col("difference") == "changed", F.col("changed_columns")).otherwise(nothing)
    )
