"""Exact nearest binary codes by incremental multi-index hashing.

Codes are cut into 16-bit segments and indexed by each.  A code within distance d of a
query is within d // m bits of it in one of m segments at least, so once all segments
have been searched up to radius r, every code within m * (r + 1) - 1 bits has been seen.
The radius grows until the k-th best distance found lies within that bound.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from authlens.llm.neighbours import usable_vectors

ROWS, QUERIES = 16_384, 4_096


@lru_cache(maxsize=None)
def flips(radius: int) -> np.ndarray:
    """All 16-bit masks with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(16), radius)], np.uint16)


class SegmentIndex:
    """Codes (rows of 16-bit segments) found by the value of any one segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[order], np.arange(1 << 16)) for column, order in zip(codes.T, self.order)]
        self.starts = [np.append(s, len(codes)) for s in self.starts]

    def nearest(self, query: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest codes, ties to the smaller id."""
        segments = len(query)
        distance = np.full(len(self.codes), -1)
        k = min(k, int((ids != own).sum()))
        if not k:
            return ids[:0], distance[:0]
        for radius in range(17):
            for s in range(segments):
                values = query[s] ^ flips(radius)
                a, b = self.starts[s][values], self.starts[s][values.astype(np.int64) + 1]
                n = b - a
                places = np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())
                seen = self.order[s][places]
                seen = seen[distance[seen] < 0]
                distance[seen] = np.bitwise_count(self.codes[seen] ^ query).sum(1, dtype=np.int64)
            found = np.flatnonzero((distance >= 0) & (ids != own))
            if len(found) >= k:
                best = found[np.lexsort((ids[found], distance[found]))[:k]]
                if distance[best[-1]] <= segments * (radius + 1) - 1:
                    return ids[best], distance[best]
        return ids[best], distance[best]


def sign_codes(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and ``code``: one bit per component, set where it is positive, padded
    with zeros to 16-bit segments.  Vectors that can't be compared are left out."""

    def of(batch: pd.Series) -> pd.Series:
        if not len(batch):
            return pd.Series([], dtype=object)
        bits = np.packbits(np.stack(batch.to_numpy()) > 0, axis=1)
        return pd.Series([row.tobytes() for row in np.pad(bits, ((0, 0), (0, bits.shape[1] % 2)))])

    rows = usable_vectors(vectors, vec_id, embedding)
    return rows.select("vec_id", F.pandas_udf(of, "binary")("embedding").alias("code"))


def _search(k: int, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    out = []
    if len(queries) and len(rows):
        read = lambda codes: np.frombuffer(b"".join(codes), np.uint16).reshape(len(codes), -1)
        index, ids = SegmentIndex(read(rows["code"])), rows["vec_id"].to_numpy()
        for own, code in zip(queries["vec_id"], read(queries["code"])):
            out.append((own, *index.nearest(code, ids, own, k)))
    return pd.DataFrame(out, columns=["query_id", "vec_ids", "distances"])


def nearest_codes(codes: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k codes at the smallest Hamming distance from each query's code, exactly.

    ``codes`` has ``vec_id`` and ``code`` (binary, one even length for all); ``is_query`` is
    a condition on ``vec_id``.  Returns ``query_id, rank, vec_id, distance``; rows with the
    query's own id are left out, ties go to the smaller id, null ids or codes take no
    part.  Every block of rows has an index of its own and is searched by every block of
    queries; one code that many rows share is spread over blocks like any others.
    """
    codes = codes.where("vec_id IS NOT NULL AND code IS NOT NULL")
    total = codes.agg(F.count("*").alias("n"), F.count_if(is_query).alias("q")).first()
    rows, queries = max(1, ceil(total["n"] / ROWS)), max(1, ceil(total["q"] / QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    asked = codes.where(is_query).select("vec_id", "code", every(rows).alias("row_part"), deal(queries).alias("query_part"))
    asked = asked.toDF(*asked.columns)  # columns of its own, so that both sides can be told apart
    held = codes.select("vec_id", "code", deal(rows).alias("row_part"), every(queries).alias("query_part"))
    key = ["row_part", "query_part"]
    found = asked.groupBy(key).cogroup(held.groupBy(key)).applyInPandas(
        lambda q, r: _search(k, q, r), "query_id long, vec_ids array<long>, distances array<int>"
    )
    pairs = found.select("query_id", F.explode(F.arrays_zip("vec_ids", "distances")).alias("x")).select("query_id", "x.*")
    order = Window.partitionBy("query_id").orderBy("distances", "vec_ids")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("vec_ids").alias("vec_id"), F.col("distances").alias("distance")
    )
