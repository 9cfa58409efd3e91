"""Approximate nearest neighbours by cross-polytope hashing.

A vector is turned by fast pseudo-rotations (random signs, then a Hadamard transform,
three times) and hashed to the signed axis nearest to it, once per table.  A query looks
into the buckets of its nearest axes in each table; what it finds there is scored on the
original vectors.  Only hashes, never scores, are approximate.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK = 16_384


def hadamard(x: np.ndarray) -> np.ndarray:
    """Orthonormal Hadamard transform of each row; the width is a power of two."""
    rows, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(rows, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows, width)
        half *= 2
    return x / np.sqrt(width)


def nearest_axes(unit: np.ndarray, tables: int, probes: int, seed: int = 11) -> np.ndarray:
    """The ``probes`` nearest signed axes of each row in each table, best first.

    Axis i is 2i, its opposite 2i + 1.  Shape: rows, tables, probes.
    """
    rng, out = np.random.default_rng(seed), []
    for _ in range(tables):
        turned = unit
        for _ in range(3):
            turned = hadamard(turned * rng.choice((-1.0, 1.0), unit.shape[1]))
        signed = np.stack([turned, -turned], 2).reshape(len(unit), -1)
        if probes == 1:
            out.append(signed.argmax(1)[:, None])
        else:
            out.append(np.argsort(-signed, axis=1, kind="stable")[:, :probes])
    return np.stack(out, 1)


def usable_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id``, ``embedding`` in doubles and ``norm`` of the rows that can be compared:
    of the most common length, all components finite, not all zero."""
    doubles = vectors.select(vectors[vec_id].alias("vec_id"), vectors[embedding].cast("array<double>").alias("embedding"))
    length = doubles.groupBy(F.size("embedding").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    return (
        doubles.where((F.size("embedding") == (length["n"] if length else 0)) & finite)
        .withColumn("norm", norm).where("norm > 0")
    )


def further_axes(unit: np.ndarray, probes: int, filled: np.ndarray, least: int) -> list[np.ndarray]:
    """The axes of the first table that follow each row's ``probes`` nearest, up to where
    all of them hold ``least`` vectors, or all there are; ``filled``: vectors by axis."""
    near = nearest_axes(unit, 1, probes)[:, 0]
    least = min(least, filled.sum())
    more = [near[0, :0]] * len(unit)
    short = np.flatnonzero(filled[near].sum(1) < least)
    if len(short):
        for i, order in zip(short, nearest_axes(unit[short], 1, 2 * unit.shape[1])[:, 0]):
            more[i] = order[probes : np.searchsorted(filled[order].cumsum(), least) + 1]
    return more


def _axes(
    tables: int, probes: int, width: int, longest: dict[int, float] | None,
    filled: dict[int, np.ndarray] | None = None, least: int = 0,
) -> Column:
    """Nearest axes as an array of tables times probes; ``longest``: the largest norm of
    each band, by which its vectors are scaled; None for queries.  With ``filled``, the
    vectors of each band by axis of the first table, that table's further axes follow."""

    def of(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for vectors, norms, bands in parts:
            if not len(vectors):
                yield pd.Series([], dtype=object)
                continue
            x = np.stack(vectors.to_numpy())
            scale = norms.to_numpy() if longest is None else bands.map(longest).to_numpy()
            x = x / scale[:, None]
            unit = np.zeros((len(x), width))
            unit[:, : x.shape[1]] = x
            if longest is not None and width > x.shape[1]:
                unit[:, x.shape[1]] = np.sqrt(np.maximum(0, 1 - (x * x).sum(1)))
            axes = list(nearest_axes(unit, tables, probes).reshape(len(x), -1).astype(np.int32))
            for band, at in bands.groupby(bands.to_numpy()).indices.items() if filled else ():
                for i, more in zip(at, further_axes(unit[at], probes, filled[band], least)):
                    axes[i] = np.concatenate([axes[i], more.astype(np.int32)])
            yield pd.Series(axes)

    return F.pandas_udf(of, "array<int>")("embedding", "norm", "band")


def best_of_block(k: int, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """The k largest inner products of each query with the rows of a block, its own id
    left out; equal products go to the smaller id."""
    out = []
    if len(queries) and len(rows):
        rows = rows.sort_values("vec_id")
        ids, x = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy())
        reach = 1e-12 * np.sqrt((x * x).sum(1).max())
        for at in range(0, len(queries), 256):
            part = queries.iloc[at : at + 256]
            q = np.stack(part["embedding"].to_numpy())
            for query, vector, score in zip(part["vec_id"], q, q @ x.T):
                score[ids == query] = -np.inf
                keep = min(k, len(ids)) - 1
                floor = -np.partition(-score, keep)[keep] - reach * np.sqrt(vector @ vector)
                near = np.flatnonzero((score >= floor) & (score > -np.inf))
                # Summed alike for every row, so that equal vectors have equal scores.
                exact = (x[near] * vector).sum(1)
                first = np.lexsort((ids[near], -exact))[:k]
                out.append((query, ids[near][first], exact[first]))
    return pd.DataFrame(out, columns=["query_id", "vec_ids", "scores"])


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, tables: int = 6, probes: int = 32,
    vec_id: str = "vec_id", embedding: str = "embedding", block: int = BLOCK,
) -> DataFrame:
    """The k rows with the largest inner product found for each query row.

    ``is_query`` is a condition on ``vec_id``.  Returns ``query_id, rank, vec_id, score``; rows with the query's own id are left out,
    ties go to the smaller id.  Vectors that are null, zero, of another length than most
    or hold a null or non-finite component take no part.  Large buckets are compared in
    blocks of rows and queries.  Norms may differ: rows are hashed in bands of norms
    within a factor of two, each extended by a component that makes its vectors equally
    long, so that the nearest direction is the largest product.

    ``probes`` is for up to 64 dimensions and grows with them, as the same number of axes
    covers less of a wider space.  A query whose axes hold too few vectors goes on to the
    next ones, so it finds k rows wherever there are as many.
    """
    rows = usable_vectors(vectors.where(F.col(vec_id).isNotNull()), vec_id, embedding)
    rows = rows.withColumn("band", F.floor(F.log2("norm") + 0.5).cast("int"))
    # One row per power of two: at most about 2,100 whatever the input.
    bands = rows.groupBy("band").agg(F.min("norm").alias("low"), F.max("norm").alias("high"), F.max(F.size("embedding")).alias("n")).collect()
    longest = {b["band"]: b["high"] for b in bands}
    width = max((b["n"] for b in bands), default=1) + any(b["low"] < 0.99 * b["high"] for b in bands)
    width = 1 << ceil(log2(width)) if width > 1 else 2
    probes = min(probes * max(1, width // 64), 2 * width)

    # Bands times axes rows, whatever the input.
    filled = {band: np.zeros(2 * width, int) for band in longest}
    first = rows.select("band", _axes(1, 1, width, longest)[0].alias("axis"))
    for b in first.groupBy("band", "axis").agg(F.count("*").alias("n")).collect():
        filled[b["band"]][b["axis"]] = b["n"]

    hashed = rows.withColumn("axes", _axes(tables, 1, width, longest)).select("vec_id", "embedding", "band", F.posexplode("axes").alias("table", "axis"))
    asked = rows.where(is_query).select(
        "vec_id", "embedding", "norm", F.explode(F.array(*map(F.lit, sorted(longest)))).alias("band") if longest else F.lit(0).alias("band")
    ).withColumn("axes", _axes(tables, probes, width, None, filled, k + 1)).select("vec_id", "embedding", "band", F.posexplode("axes").alias("place", "axis"))
    # Further axes stand last and belong to the first table.
    asked = asked.withColumn("table", (F.floor(F.col("place") / probes) * (F.col("place") < tables * probes).cast("int")).cast("int")).drop("place")
    asked = asked.toDF(*asked.columns)  # columns of its own, so that both sides can be told apart

    bucket = ["band", "table", "axis"]
    # Bands times tables times axes rows, whatever the input.
    sizes = hashed.groupBy(bucket).agg(F.ceil(F.count("*") / block).cast("int").alias("row_parts")).join(
        asked.groupBy(bucket).agg(F.ceil(F.count("*") / block).cast("int").alias("query_parts")), bucket
    )
    part = F.pmod(F.xxhash64("vec_id"), F.col("own")).cast("int")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        spread = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1])
        return side.join(F.broadcast(sizes), bucket).withColumn("own", F.col(own)).select("vec_id", "embedding", *bucket, part.alias(own[:-1]), spread)

    key = [*bucket, "row_part", "query_part"]
    left = dealt(asked, "query_parts", "row_parts").groupBy(key)
    right = dealt(hashed, "row_parts", "query_parts").groupBy(key)
    found = left.cogroup(right).applyInPandas(
        lambda q, r: best_of_block(k, q, r), "query_id long, vec_ids array<long>, scores array<double>"
    )
    pairs = found.select("query_id", F.explode(F.arrays_zip("vec_ids", "scores")).alias("x")).groupBy("query_id", F.col("x.vec_ids").alias("vec_id")).agg(F.max("x.scores").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
