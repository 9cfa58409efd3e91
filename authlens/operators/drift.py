"""How far each column's values move from one delivered batch to the next.

Only values that make up a twentieth of a batch or of the batches before it matter one by one,
so sketches find them first, and exact counts are made for those alone.  Columns in which
nearly every row has a value of its own cost no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authlens.plans.workspace import kept

# Entries of a sketch: counts are off by less than half a percent of the rows.
SKETCH_SIZE = 1_000
# A value counts by itself from one in so many rows on.
ONE_IN = 20


def column_drift(rows: DataFrame, columns: Sequence[str], before: int = 7, broadcast_rows: int = 200_000) -> DataFrame:
    """Distance of each column's values in a batch from those in the ``before`` last ones.

    ``rows`` has ``gateway, batch_no`` and text ``columns``.  One row per gateway, batch except
    its first, and column: ``batch_rows`` and ``drift``, half the sum of the differences of all
    values' shares, from 0 to 1.  Null is a value; rare ones count together.
    """
    # Null becomes empty, and every text gets a mark, so that empty text differs from null.
    marked = {c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in columns}
    sent = rows.select("gateway", "batch_no", *[v.alias(c) for c, v in marked.items()])
    frequent = kept(sent.groupBy("gateway", "batch_no").agg(
        F.count("*").alias("batch_rows"), *[F.expr(f"approx_top_k(`{c}`, {2 * ONE_IN}, {SKETCH_SIZE})").alias(c) for c in columns]
    ), "frequent_values")
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("top")) for c in columns]))
    top = frequent.select("gateway", "batch_rows", named.alias("x")).select("gateway", "batch_rows", "x.column_name", F.explode("x.top").alias("v"))
    # A little less than the share, as sketches may count a little too few.
    watched = kept(top.where(F.col("v.count") * (ONE_IN + 3) >= F.col("batch_rows")).select("gateway", "column_name", F.col("v.item").alias("value")).distinct(), "watched_values")
    few = watched.count() <= broadcast_rows

    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    key = ["gateway", "column_name", "value"]
    counts = kept(
        sent.select("gateway", "batch_no", cells.alias("x")).select("gateway", "batch_no", "x.*")
        .join(F.broadcast(watched) if few else watched, key, "left_semi").groupBy(*key, "batch_no").agg(F.count("*").alias("n")), "value_counts"
    )

    place = F.row_number().over(Window.partitionBy("gateway").orderBy("batch_no"))
    batches = frequent.select("gateway", "batch_no", "batch_rows", place.alias("place"))
    earlier = batches.select("gateway", F.col("batch_no").alias("earlier"), F.col("batch_rows").alias("earlier_rows"), F.explode(
        F.sequence(F.col("place") + 1, F.col("place") + before)).alias("place"))
    pairs = batches.join(earlier, ["gateway", "place"]).select("gateway", "batch_no", "batch_rows", "earlier", "earlier_rows")
    compared = pairs.groupBy("gateway", "batch_no", "batch_rows").agg(F.sum("earlier_rows").alias("base_rows"))

    own = counts.select(*key, "batch_no", "n", F.lit(0).cast("long").alias("base"))
    base = counts.withColumnRenamed("batch_no", "earlier").join(pairs.select("gateway", "batch_no", "earlier"), ["gateway", "earlier"])
    shares = own.union(base.select(*key, "batch_no", F.lit(0).cast("long"), "n")).groupBy(*key, "batch_no").agg(F.sum("n").alias("n"), F.sum("base").alias("base"))
    shares = shares.join(compared, ["gateway", "batch_no"]).where((F.col("n") * ONE_IN >= F.col("batch_rows")) | (F.col("base") * ONE_IN >= F.col("base_rows")))
    now, then = F.col("n") / F.col("batch_rows"), F.col("base") / F.col("base_rows")
    moved = shares.groupBy("gateway", "batch_no", "column_name").agg(
        F.sum(F.abs(now - then)).alias("moved"), F.sum("n").alias("n"), F.sum("base").alias("base")
    )
    # What is left of the batch and of those before it is the rare values, as one.
    every = compared.withColumn("column_name", F.explode(F.array(*map(F.lit, columns)))).join(moved, ["gateway", "batch_no", "column_name"], "left")
    rare = F.abs((F.col("batch_rows") - F.col("n")) / F.col("batch_rows") - (F.col("base_rows") - F.col("base")) / F.col("base_rows"))
    return every.select("gateway", "batch_no", "column_name", "batch_rows", F.coalesce((F.col("moved") + rare) / 2, F.lit(0.0)).alias("drift"))
