"""Misspelt issuer names grouped under the name that most payments carry.

Two names are alike if few changes of single characters turn one into the other: at most a
fifth of the longer one's length.  Names are not compared with all others.  Cut into one more
piece than changes are allowed, a name keeps at least one piece unchanged, which the other name
must hold at nearly the same place; only names that share such a piece are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.plans.workspace import kept

# Changes allowed: the longer name's length divided by this.
SHARE = 5


def alike_names(names: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of different alike names of the column ``name``, each pair once.

    Piece i of a name of length n cut for k changes starts at n * i / (k + 1).  It is looked up
    in longer names, whose own length fixes k, from k + 1 places at most.
    """
    numbered = kept(names.select("name", F.monotonically_increasing_id().alias("id")), "numbered_names")
    sized = numbered.select("id", "name", F.length("name").alias("n"))
    lengths = sized.select("n").distinct()
    # Lengths are few: one row for each that occurs, and each longer one that it may be paired with.
    pairs = lengths.join(lengths.select(F.col("n").alias("longer")), F.expr(f"longer >= n AND longer - n <= longer div {SHARE}"))
    pairs = pairs.withColumn("k", F.expr(f"cast(longer div {SHARE} AS int)")).where("k > 0")
    start = "cast(n * i div (k + 1) AS int)"
    size = f"(cast(n * (i + 1) div (k + 1) AS int) - {start})"
    every = F.explode(F.expr("sequence(0, k)")).alias("i")
    # Pieces travel as hashes; what they bring together by chance is compared and dropped.
    piece = lambda at: F.expr(f"xxhash64(substring(name, {at} + 1, {size}))").alias("piece")

    pieces = sized.join(pairs, "n").select("id", "name", "n", "longer", "k", every)
    pieces = pieces.select(F.col("id").alias("a"), "n", "longer", "i", piece(start))

    # Changes before piece i and after it add up to k at most, the difference in length included.
    longer = sized.withColumnRenamed("n", "longer").join(pairs, "longer").select("id", "name", "n", "longer", "k", every)
    first = f"greatest(0, {start} - i, {start} + longer - n - (k - i))"
    last = f"least(longer - {size}, {start} + i, {start} + longer - n + (k - i))"
    places = longer.withColumn("first", F.expr(first)).withColumn("last", F.expr(last)).where("first <= last")
    places = places.select("*", F.explode(F.expr("sequence(first, last)")).alias("at"))
    windows = places.select(F.col("id").alias("b"), "n", "longer", "i", "k", piece("at"))
    candidates = pieces.join(windows, ["n", "longer", "i", "piece"]).where("a < b OR (a > b AND n < longer)").select("a", "b", "k").distinct()
    text = lambda side: numbered.select(F.col("id").alias(side), F.col("name").alias(f"name_{side}"))
    compared = candidates.join(text("a"), "a").join(text("b"), "b").where("levenshtein(name_a, name_b, k) BETWEEN 0 AND k")
    return compared.select(F.col("name_a").alias("a"), F.col("name_b").alias("b"))


def groups(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """``name`` and ``first``, the first name that links ``a, b`` lead to, of each linked name.

    In each round a name takes over the first name that a neighbour knows of, and then what
    that one knows of, so that long chains settle in few rounds.
    """
    both = kept(links.union(links.select("b", "a")).distinct().toDF("name", "other"), "name_links")
    known = kept(both.groupBy("name").agg(F.least("name", F.min("other")).alias("first")), "name_groups")
    for _ in range(most_rounds):
        heard = both.join(known.toDF("other", "theirs"), "other").groupBy("name").agg(F.min("theirs").alias("theirs"))
        nearer = known.join(heard, "name").select("name", F.col("first").alias("before"), F.least("first", "theirs").alias("first"))
        jump = known.toDF("first", "further")
        after = kept(nearer.join(jump, "first").select("name", "before", F.least("first", "further").alias("first")), "name_groups")
        known = after.select("name", "first")
        if after.where("before <> first").isEmpty():
            return known
    raise RuntimeError(f"groups of names did not settle in {most_rounds} rounds")


def merge_issuer_names(attempts: DataFrame, name: str = "issuer_name_std") -> DataFrame:
    """Each distinct name, its attempts, the issuer it belongs to and that one's attempts.

    An issuer is all names that alike names connect; it goes by the one with the most
    attempts, of equals the first.  Null and empty names are left out.
    """
    named = attempts.where(F.length(name) > 0).groupBy(F.col(name).alias("name")).agg(F.count("*").alias("attempts"))
    named = kept(named, "issuer_names")
    sets = named.join(groups(alike_names(named)), "name", "left").withColumn("first", F.coalesce("first", "name"))
    sets = kept(sets, "issuer_sets")
    issuers = sets.groupBy("first").agg(
        F.min(F.struct(-F.col("attempts"), "name")).getField("name").alias("issuer"), F.sum("attempts").alias("issuer_attempts")
    )
    return sets.join(issuers, "first").select(F.col("name").alias("issuer_name"), "attempts", "issuer", "issuer_attempts")
