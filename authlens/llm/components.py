"""Connected components of a large graph, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node next to it.

    The smallest neighbour is a partial aggregate and comes back by a join, so no
    node's neighbours are gathered in one place.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (
        both.join(least, "a").where("b > a and b > least")
        .select(F.col("least").alias("a"), "b").distinct()
    )


def _to_root(edges: DataFrame) -> DataFrame:
    """Tie each node, and its other smaller neighbours, to its smallest neighbour."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    tied = edges.join(least, "b")
    return (
        tied.select(F.col("least").alias("a"), "b")
        .union(tied.where("a > least").select(F.col("least").alias("a"), F.col("a").alias("b")))
        .distinct()
    )


def connected_components(links: DataFrame, most_rounds: int = 100) -> DataFrame:
    """Root of every linked node.

    ``links`` has two columns of one orderable type.  Returns ``node`` and ``root``, the
    smallest node of its component; roots themselves are included.  Links with a null
    end and links of a node to itself tie nothing; without links the result is empty.
    Rounds are written to the checkpoint folder, which cuts their lineage.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = (
        links.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct().checkpoint()
    )
    before = None
    for _ in range(most_rounds):
        state = edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before or not state[0]:
            break
        before = state
        edges = _to_root(_to_smallest(edges)).checkpoint()
    else:
        raise RuntimeError(f"components did not settle in {most_rounds} rounds")
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    )
