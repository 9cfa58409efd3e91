"""Hard negatives: rows of another label that score almost like a true match.

Scores are inner products of vectors in whole numbers, found by the threshold algorithm.
Rows are listed by each of their components.  For an anchor every list is read from the
end where the anchor's own component counts most; each row met is scored in full.  No row
still unmet can score more than the components last read would give together, so reading
stops once that is below everything wanted.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlens.llm.tables import stored

ROWS, ANCHORS = 16_384, 1_024
LOW, HIGH = -(2**63), 2**63 - 1


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in steps of 1 / ``scale``, rounded down, of the
    rows that can be compared: none of these null, all components finite, and as many of
    them as most rows have."""
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("x")).dropna()
    rows = rows.where(F.forall("x", lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)))
    length = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("x") == (length["n"] if length else 0)).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.transform("x", lambda v: F.floor(v * scale)).alias("vector")
    )


class SortedLists:
    """Rows in order of each component."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.order = rows, np.argsort(rows, axis=0, kind="stable").astype(np.int32)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[np.ndarray]:
        """For each window of scores the ``k`` best of the allowed rows in it, and with them
        all that tie with the last; and the rows' scores."""
        n = len(self.rows)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        scores, met = np.zeros(n, np.int64), np.zeros(n, bool)
        read, depth = 0, 16
        while True:
            depth = min(depth, n) if len(up) + len(down) else n
            if len(up) + len(down):
                seen = np.concatenate([self.order[n - depth : n - read, up].ravel(), self.order[read:depth, down].ravel()])
                new = np.zeros(n, bool)
                new[seen] = True
                new = np.flatnonzero(new & ~met)
            else:
                new = np.arange(n)
            scores[new] = self.rows[new] @ anchor
            met[new] = True
            last = self.rows[self.order[n - depth, up], up] @ anchor[up] + self.rows[self.order[depth - 1, down], down] @ anchor[down]
            there, found, complete = met & allowed, [], True
            for low, high in windows:
                within = np.flatnonzero(there & (scores >= low) & (scores <= high))
                least = low
                if len(within) > k:
                    least = np.partition(scores[within], len(within) - k)[len(within) - k]
                    within = within[scores[within] >= least]
                elif len(within) == k:
                    least = scores[within].min()
                found.append(within)
                complete &= bool(last < least)
            if complete or depth == n:
                return [(within, scores[within]) for within in found]
            read, depth = depth, 2 * depth


def _search(k: int, same_label: bool, anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    out = []
    if len(anchors) and len(rows):
        lists = SortedLists(np.stack(rows["vector"].to_numpy()).astype(np.int64))
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        for own, label, vector, windows in zip(anchors["vec_id"], anchors["label"], anchors["vector"], anchors["windows"]):
            allowed = (ids != own) & ((labels == label) == same_label)
            windows = [(w["low"], w["high"]) for w in windows]
            for (low, high), (found, scores) in zip(windows, lists.search(np.asarray(vector, np.int64), allowed, windows, k)):
                first = np.lexsort((ids[found], -scores))[:k]
                out.append((own, low, high, ids[found][first], scores[first]))
    return pd.DataFrame(out, columns=["anchor_id", "low", "high", "ids", "scores"])


def best_in_windows(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of each anchor's windows: ``anchor_id, low, high, rank, vec_id,
    score``.  ``anchors`` has, beside the columns of ``rows``, ``windows`` of low and high
    scores, both included.  Every block of rows is searched for every block of anchors."""
    n_rows, n_anchors = max(1, ceil(rows.count() / ROWS)), max(1, ceil(anchors.count() / ANCHORS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    asked = anchors.select("*", every(n_rows).alias("row_part"), deal(n_anchors).alias("anchor_part"))
    asked = asked.toDF(*asked.columns)  # columns of its own, so that both sides can be told apart
    held = rows.select("*", deal(n_rows).alias("row_part"), every(n_anchors).alias("anchor_part"))
    key = ["row_part", "anchor_part"]
    found = asked.groupBy(key).cogroup(held.groupBy(key)).applyInPandas(
        lambda a, r: _search(k, same_label, a, r), "anchor_id long, low long, high long, ids array<long>, scores array<long>"
    )
    pairs = found.select("anchor_id", "low", "high", F.explode(F.arrays_zip("ids", "scores")).alias("x"))
    pairs = pairs.select("anchor_id", "low", "high", F.col("x.ids").alias("vec_id"), F.col("x.scores").alias("score"))
    order = Window.partitionBy("anchor_id", "low", "high").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
) -> DataFrame:
    """For each anchor and each of its best matches, the rows of other labels that score
    from ``least`` to ``most`` percent of the match, best first.

    ``vectors`` has ``vec_id, label, embedding``; ``is_anchor`` is a condition on ``vec_id``.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.  An
    anchor's matches are the ``positives`` other rows of its label that score highest; ties go
    to the smaller id.  Rows that can't be compared take no part (see ``whole_vectors``);
    scores must fit 64 bits.  Ids should be unique: of anchors that share one, one is taken.
    Matches without a row in reach, such as those with a negative score, return nothing.
    """
    rows = stored(whole_vectors(vectors), "whole_vectors")
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("x")).select("vec_id", "x.*")
    window = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    matches = stored(best_in_windows(
        anchors.withColumn("windows", F.array(window(F.lit(LOW), F.lit(HIGH)))), rows, positives, same_label=True
    ).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.ceil(F.col("score").cast("decimal(20,0)") * least / 100).cast("long").alias("low"),
        F.floor(F.col("score").cast("decimal(20,0)") * most / 100).cast("long").alias("high"),
    ).where("low <= high").distinct(), "best_matches")
    # Matches of one score share a window.
    windows = matches.groupBy("anchor_id").agg(F.collect_set(F.struct("low", "high")).alias("windows"))
    asked = anchors.join(windows, anchors["vec_id"] == windows["anchor_id"]).select("vec_id", "label", "vector", "windows")
    found = best_in_windows(asked, rows, negatives, same_label=False)
    return matches.join(found, ["anchor_id", "low", "high"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
