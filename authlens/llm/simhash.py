"""SimHash near-duplicate groups, with pigeonring filtering of candidate pairs.

A fingerprint is cut into ``SEGMENTS`` segments on a ring.  If two fingerprints differ
in at most t bits, some chain of consecutive segments stays within its share of t at
every length: its first l segments differ in at most l * t / SEGMENTS bits together.
Candidate pairs are joined on what such a chain must have in common, dropped when no
chain holds, and only then compared over all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.llm.components import connected_components

SEGMENTS, WIDTH = 4, 16
SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash over shingles of ``shingle`` words, repeats counted.

    Words end at ASCII white space and A-Z are lower-cased.  A text of fewer words is one
    shingle; a text without words has fingerprint zero.  A bit is set if it is set in over
    half of the shingles' hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), "<u8", n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with the text replaced by its fingerprint, a long column ``fingerprint``."""

    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return docs.withColumn("fingerprint", F.pandas_udf(of, "long")(docs[text])).drop(docs[text])


def _segment(bits: Column, i: int) -> Column:
    return F.shiftrightunsigned(bits, i % SEGMENTS * WIDTH).bitwiseAND((1 << WIDTH) - 1)


def _chain_holds(apart: Column, most: int) -> Column:
    """Whether a chain of segments stays within its share of ``most`` at every length."""
    bits = [F.bit_count(_segment(apart, i)) for i in range(SEGMENTS)]
    chains = []
    for start in range(SEGMENTS):
        spent, holds = F.lit(0), F.lit(True)
        for length in range(1, SEGMENTS + 1):
            spent = spent + bits[(start + length - 1) % SEGMENTS]
            holds = holds & (spent <= length * most // SEGMENTS)
        chains.append(holds)
    return chains[0] | chains[1] | chains[2] | chains[3]


def fingerprint_links(distinct: DataFrame, most: int = 2) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints that differ in at most ``most`` bits.

    ``distinct`` has one long column of distinct values.  For up to two bits a chain has
    an equal first segment and at most one bit in the next two together, so one of these is
    equal too: pairs are joined on every two segments, 32 bits.  A fingerprint has at most
    2,080 others within two bits, which bounds the result however dense a group is.
    """
    if not 0 <= most <= 2:
        raise ValueError("the segments are laid out for a distance of at most 2")
    bits = F.col(distinct.columns[0])
    keys = [
        F.struct(F.lit(k).alias("k"), _segment(bits, i).alias("x"), _segment(bits, j).alias("y"))
        for k, (i, j) in enumerate(combinations(range(SEGMENTS), 2))
    ]
    keyed = distinct.select(bits.alias("a"), F.explode(F.array(*keys)).alias("key")).select("a", "key.*")
    other = keyed.withColumnRenamed("a", "b")
    apart = F.col("a").bitwiseXOR(F.col("b"))
    near = (F.col("a") < F.col("b")) & _chain_holds(apart, most) & (F.bit_count(apart) <= most)
    pairs = keyed.join(other, ["k", "x", "y"]).where(near)
    return pairs.select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, most: int = 2
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    id that links of up to ``most`` bits reach, the document's own included.  Null and
    wordless texts have fingerprint zero and link like any other; repeated rows stay.  A
    null id gets the group of its fingerprint, null if no member has an id.
    """
    marked = fingerprints(docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")), "text", shingle).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), most))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
