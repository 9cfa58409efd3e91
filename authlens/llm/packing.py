"""Packing of documents into token sequences whose mixture of sources is controlled.

Each source is a queue of tokens.  A deficit round-robin serves the queues: every round
credits a source with its share of one sequence, it sends what its credit covers in turns
of ``turn`` tokens, and carries the rest over.  How much a queue has sent after a round
follows from the round's number alone, so any task can place any document without the
others, and credit carries across sequences and partitions alike.  The stream of turns is
cut into sequences; what is left at the end fills sequences of falling powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from authlens.llm.bpe import token_streams, words
from authlens.llm.tables import stored

UNIT = 16  # credit has this many fractional bits


@dataclass(frozen=True)
class Schedule:
    """When each queue's tokens are sent, and where they land."""

    sizes: np.ndarray  # tokens of each queue
    credit: np.ndarray  # tokens credited each round, times 2**UNIT
    length: int  # of a sequence
    turn: int

    @classmethod
    def of(cls, sizes: list[int], shares: list[float] | None, length: int, turn: int) -> Schedule:
        total = max(1, sum(sizes))
        if shares is None:
            credit = [-(-n * length * (1 << UNIT) // total) for n in sizes]
        else:
            credit = [int(np.ceil(s / sum(shares) * length * (1 << UNIT))) for s in shares]
        return cls(np.array(sizes, np.int64), np.maximum(1, np.array(credit, np.int64)), length, turn)

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens that each queue (row) has sent after each number of rounds (column)."""
        due = np.minimum(self.credit[:, None] * rounds >> UNIT, self.sizes[:, None])
        return np.where(due == self.sizes[:, None], due, due // self.turn * self.turn)

    def rounds_until(self, queue: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Fewest rounds after which the queue has sent that many tokens."""
        due = np.minimum(-(-tokens // self.turn) * self.turn, self.sizes[queue])
        return -(-(due << UNIT) // self.credit[queue])

    def starts(self) -> np.ndarray:
        """First positions of the short sequences at the end, and the end."""
        total = int(self.sizes.sum())
        at, out = total - total % self.length, []
        while at < total:
            out.append(at)
            at += 1 << (total - at).bit_length() - 1
        return np.array([*out, total], np.int64)

    def pieces(self, queue: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut documents, each ``count`` tokens from ``first`` on in its queue.

        Returns, per piece: the document's index, the piece's start in it, its length,
        its sequence and its offset there.
        """
        begin, end = self.rounds_until(queue, first + 1), self.rounds_until(queue, first + count)
        doc, rounds = _runs(begin, end - begin + 1)
        owner = queue[doc]
        position, low, high = (np.empty(len(doc), np.int64) for _ in range(3))
        step = max(1, (1 << 20) // len(self.sizes)) if len(self.sizes) else 1
        for at in range(0, len(doc), step):
            part = slice(at, at + step)
            # Documents of one task meet in the same rounds, whatever their queue.
            turns, place = np.unique(rounds[part], return_inverse=True)
            before, after = self.sent(turns - 1), self.sent(turns)
            # Queues before this one have had their turn in this round, the others not.
            ahead = np.cumsum(after, 0) - after + np.cumsum(before[::-1], 0)[::-1]
            cell = owner[part], place
            position[part], low[part], high[part] = ahead[cell], before[cell], after[cell]
        a, b = np.maximum(low, first[doc]), np.minimum(high, (first + count)[doc])
        some = b > a
        doc, a, b, position = doc[some], a[some], b[some], (position + a - low)[some]

        tail = self.starts()
        full = int(tail[0]) // self.length
        number = lambda p: np.where(p < tail[0], p // self.length, full + np.searchsorted(tail, p, side="right") - 1)
        start_of = lambda s: np.where(s < full, s * self.length, tail[np.clip(s - full, 0, len(tail) - 1)])
        ends = position + b - a
        piece, sequence = _runs(number(position), number(ends - 1) - number(position) + 1)
        left = np.maximum(position[piece], start_of(sequence))
        right = np.minimum(ends[piece], start_of(sequence + 1))
        start = a[piece] - first[doc[piece]] + left - position[piece]
        return doc[piece], start, right - left, sequence, left - start_of(sequence)


def _runs(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, ``count[i]`` consecutive numbers from ``first[i]`` on, with i."""
    owner = np.repeat(np.arange(len(first)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]


def tokenize(docs: DataFrame, vocab_path: str, end_id: int) -> DataFrame:
    """Token ids of each document and its place among those of its source in the task.

    ``docs`` has ``doc_id, source, text``.  Every document ends with ``end_id``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, sent, task = words(vocab_path), {}, TaskContext.get().partitionId()
        stop = end_id.to_bytes(4, "little")
        for batch in batches:
            ids = [b"".join([*parts, stop]) for parts in token_streams(batch["text"], known)]
            starts = []
            for source, x in zip(batch["source"], ids):
                starts.append(sent.get(source, 0))
                sent[source] = starts[-1] + len(x) // 4
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "source": batch["source"], "task": task,
                "first": starts, "tokens": [len(x) // 4 for x in ids], "ids": ids,
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(run, f"doc_id {kind}, source string, task int, first long, tokens long, ids binary")


def pack(
    docs: DataFrame, vocab_path: str, length: int = 2048, end_id: int = 1,
    shares: dict[str, float] | None = None, turn: int = 64, most_queues: int = 512,
    most_broadcast: int = 500_000, with_ids: bool = True,
) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens.

    ``docs`` has ``doc_id``, ``source`` and ``text``; a null text is empty, null sources are
    one source, other columns are ignored.  ``shares`` gives the wanted proportion of each
    source; by default each gets its share of all tokens, so that all queues end
    together.  A source without a share gets that of the least.  When a queue runs dry
    the others fill its place.  The ``most_queues - 1`` largest sources have a queue of
    their own, the rest share one; no token is left out.  Where each task's tokens begin in
    their queue is broadcast up to ``most_broadcast`` rows (sources times tasks), else joined
    by shuffle.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset`` and, with ``with_ids``, its ``ids`` (little-endian, 32 bits).
    """
    columns = docs.select(
        docs["doc_id"], F.coalesce(docs["source"], F.lit("")).alias("source"), F.coalesce(docs["text"], F.lit("")).alias("text")
    )
    ids = stored(tokenize(columns, vocab_path, end_id), "token_ids")

    runs = ids.groupBy("source", "task").agg(F.sum("tokens").alias("tokens"))
    largest = runs.groupBy("source").agg(F.sum("tokens").alias("n")).orderBy(F.desc("n"), "source").limit(most_queues - 1).collect()
    total = runs.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("n")).first()["n"]
    names = [r["source"] for r in largest]
    sizes = [r["n"] for r in largest]
    if total > sum(sizes):
        sizes.append(total - sum(sizes))
    wanted = None
    if shares:
        wanted = [max(1e-9, shares.get(n, min(shares.values()))) for n in names]
        wanted += [max(1e-9, min(shares.values()))] * (len(sizes) - len(names))
    plan = Schedule.of(sizes, wanted, length, turn)

    number = F.coalesce(F.array_position(F.array(*map(F.lit, names)), F.col("source")), F.lit(0)) if names else F.lit(0)
    queue = F.when(number > 0, number - 1).otherwise(len(names)).cast("int")
    order = Window.partitionBy("queue").orderBy("source", "task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("queue", queue).withColumn("base", F.coalesce(F.sum("tokens").over(order), F.lit(0))).drop("tokens")
    runs = stored(runs, "token_runs")
    if runs.count() <= most_broadcast:
        runs = F.broadcast(runs)
    placed = ids.join(runs, ["source", "task"]).select("doc_id", "queue", (F.col("base") + F.col("first")).alias("first"), "tokens", "ids")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            doc, start, size, sequence, offset = plan.pieces(*(batch[c].to_numpy(np.int64) for c in ("queue", "first", "tokens")))
            raw = batch["ids"].tolist()
            spans = zip(doc.tolist(), (start * 4).tolist(), ((start + size) * 4).tolist())
            parts = [memoryview(raw[d])[a:b] for d, a, b in spans]
            out = pd.DataFrame({
                "doc_id": batch["doc_id"].take(doc).array, "start": start, "length": size, "ids_crc32": list(map(zlib.crc32, parts)),
                "doc_tokens": batch["tokens"].to_numpy()[doc], "sequence_id": sequence, "offset": offset,
            })
            yield out.assign(ids=list(map(bytes, parts))) if with_ids else out

    kind = ids.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return placed.mapInPandas(cut, schema + ", ids binary" * with_ids)
