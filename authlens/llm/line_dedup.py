"""Removal of passages that repeat across documents, by content-defined line chunks.

A rolling hash over the hashes of adjacent lines decides where a chunk ends, so a passage
is cut alike wherever it stands, whatever is inserted before it.  Chunks at a passage's
edges depend on what stands around it, so the shortest runs of lines with enough words
that start or end at each line are compared too: together they cover every repeated
passage whole.  What has a hash that occurs more than once is compared byte by byte; of
equal chunks or runs the first stays.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, pairwise

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.tables import stored

# Odd multiplier of the rolling hash; hashes are taken modulo 2**64.
BASE = 0x9E3779B97F4A7C15
CHUNKS = "array<struct<start:int,end:int,hash:long>>"


def chunk_lines(text: str, spread: int = 2, long_line: int = 50, least_words: int = 10) -> list[tuple[int, int, int]]:
    """(start, end, hash) of the chunks of whole lines that have ``least_words`` words.

    A chunk ends after a line where the rolling hash over this line and the one before
    is a multiple of ``spread``.  A line of ``long_line`` words is a passage by itself and
    always a chunk of its own.  Positions are in characters, a chunk includes the line
    feed after it; hashes are signed 64-bit integers.
    """
    chunks, hashes, start, at, words, before = [], b"", 0, 0, 0, 0

    def close() -> None:
        nonlocal hashes, start, words
        if words >= least_words:
            digest = xxhash.xxh64_intdigest(hashes)
            chunks.append((start, min(at, len(text)), digest - (digest >> 63 << 64)))
        hashes, start, words = b"", at, 0

    for line in text.split("\n"):
        digest, count = xxhash.xxh64_intdigest(line.encode()), len(line.split())
        if count >= long_line:
            close()
        hashes += digest.to_bytes(8, "little")
        words += count
        at += len(line) + 1
        rolled = (before * BASE + digest) * BASE % (1 << 64) >> 32
        if count >= long_line or rolled % spread == 0:
            close()
        before = digest
    close()
    return chunks


def passage_runs(text: str, least_words: int = 50) -> set[tuple[int, int, int]]:
    """(start, end, hash) of the shortest runs of lines with ``least_words`` words from
    each line on, and of those up to each line.

    They depend on nothing outside them.  Those within a passage of as many words cover
    it from its first to its last line with words.  Positions and hashes are as in chunks.
    """
    lines = text.split("\n")
    words = [0, *accumulate(len(line.split()) for line in lines)]
    if words[-1] < least_words:
        return set()
    places = set()
    for i, (before, after) in enumerate(pairwise(words)):
        if before < after:
            if before + least_words <= words[-1]:
                places.add((i, bisect_left(words, before + least_words)))
            if after >= least_words:
                places.add((bisect_right(words, after - least_words) - 1, i + 1))
    hashes = b"".join(xxhash.xxh64_intdigest(line.encode()).to_bytes(8, "little") for line in lines)
    at = [0, *accumulate(len(line) + 1 for line in lines)]
    runs = set()
    for first, last in places:
        digest = xxhash.xxh64_intdigest(hashes[8 * first : 8 * last])
        runs.add((at[first], min(at[last], len(text)), digest - (digest >> 63 << 64)))
    return runs


def _chunks(spread: int, long_line: int, least_words: int):
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([list(passage_runs(t, long_line).union(chunk_lines(t, spread, long_line, least_words))) for t in batch], dtype=object)

    return F.pandas_udf(of, CHUNKS)("__text")


def remove_repeated_chunks(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
    spread: int = 2, long_line: int = 50, least_words: int = 10,
) -> DataFrame:
    """``docs`` without the chunks and passages that an earlier document, or an earlier
    place, has.

    Earlier means a smaller id, then a smaller position; a null id comes first.  Passages
    of whole lines with ``long_line`` words in all go whole; other chunks under
    ``least_words`` words stay, and so does the first copy of every line.  Adds
    ``removed_chunks``, the number of stretches cut out; a document may end up
    empty, none is dropped, and a null text stays null.  Rows with equal ids and texts
    are one document and keep the same chunks.  All other columns stay as they are.
    """
    names = docs.columns
    key = F.xxhash64(docs[doc_id].cast("string"), docs[text])
    keyed = docs.withColumn("__key", key)
    marked = keyed.select("__key", F.col(f"`{doc_id}`").alias("__id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("__text"))
    chunks = stored(marked.select("__key", F.explode(_chunks(spread, long_line, least_words)).alias("c")).select("__key", "c.*"), "line_chunks")

    often = chunks.groupBy("hash").count().where("count > 1").select("hash")
    asked = chunks.join(often, "hash", "left_semi").groupBy("__key").agg(F.collect_set(F.struct("start", "end")).alias("c"))
    place = F.struct("__id", "__key", "start")
    spelt = stored(marked.join(asked, "__key").select("__key", "__id", "__text", F.explode("c").alias("c")).select(
        "__key", "__id", "c.*", F.rtrim(F.substr("__text", F.col("c.start") + 1, F.col("c.end") - F.col("c.start")), F.lit("\n")).alias("chunk")
    ), "repeated_chunks")
    first = spelt.groupBy("chunk").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last")
    gone = (
        spelt.join(first, "chunk").where(place != F.col("first")).groupBy("__key")
        .agg(F.collect_set(F.struct("start", "end")).alias("__gone"))
        .select("__key", F.sort_array("__gone.start").alias("__starts"), F.sort_array("__gone.end").alias("__ends"))
    )

    # Removed stretches may overlap.  With starts and ends sorted each by itself, a gap
    # between them, which stays, is where the next start lies beyond as many ends.
    whole = F.col(f"`{text}`")
    between = F.zip_with(F.slice("__ends", 1, F.size("__ends") - 1), F.slice("__starts", 2, F.size("__starts")), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    n = F.size(F.filter(between, lambda x: x["a"] < x["b"])) + F.when(F.col("__ends").isNotNull(), 1)
    starts = F.concat(F.array(F.lit(0)), F.col("__ends"))
    ends = F.concat(F.col("__starts"), F.array(F.length(whole)))
    gaps = F.filter(F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("a"), b.alias("b"))), lambda x: x["a"] < x["b"])
    kept = F.array_join(F.transform(gaps, lambda x: F.substr(whole, x["a"] + 1, x["b"] - x["a"])), "")
    to_end = F.element_at("__ends", -1) == F.length(whole)
    kept = F.when(to_end, F.regexp_replace(kept, "\n$", "")).otherwise(kept)
    return keyed.join(gone, "__key", "left").select(
        *(F.when(n > 0, kept).otherwise(whole).alias(c) if c == text else F.col(f"`{c}`") for c in names if c != "removed_chunks"),
        F.greatest(F.coalesce(n, F.lit(0)), F.lit(0)).cast("long").alias("removed_chunks"),
    )
