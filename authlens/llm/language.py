"""Language identification by interpolated Kneser-Ney character models.

One model per language, learnt from a bounded sample of labelled documents, all in
sorted arrays of packed character sequences.  A text gets the language with the lowest
cross-entropy per character; a calibrated bound tells texts that fit no language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
# Bits of a packed character: enough to tell all letters in use apart.
BITS = 16
UNKNOWN = "und"
# Entries of the table that holds every known sequence for every language, 4 bytes each.
TABLE_SIZE = 1 << 27


def packed(x: np.ndarray, starts: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Each character with the ``order - 1`` before it in its text, ``BITS`` each, zero
    before the text begins."""
    out = x.astype(np.uint64)
    for back in range(1, order):
        moved = np.zeros(len(x), np.uint64)
        moved[back:] = x[:-back]
        near = (starts[:, None] + np.arange(back)).ravel()
        moved[near[near < len(x)]] = 0
        out |= moved << np.uint64(BITS * back)
    return out


def letters_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the lower-cased texts one after another, and each one's length."""
    low = [t.lower() for t in texts]
    return np.frombuffer("".join(low).encode("utf-32-le", "replace"), "<u4"), np.fromiter(map(len, low), np.int64, len(low))


@dataclass
class Alphabet:
    """Character classes: 0 for all but letters, a number for each letter of the texts, the
    last for any other letter."""

    table: np.ndarray

    @classmethod
    def of(cls, texts: list[str], most: int = (1 << BITS) - 2) -> Alphabet:
        seen, counts = np.unique(letters_of(texts)[0], return_counts=True)
        frequent = [c for c in seen[np.argsort(-counts, kind="stable")].tolist() if chr(c).isalpha()][:most]
        table = np.zeros(0x110000, np.uint16)
        table[[c for c in range(0x110000) if chr(c).isalpha()]] = len(frequent) + 1
        table[frequent] = np.arange(1, len(frequent) + 1)
        return cls(table)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Classes of all texts, runs of non-letters as one zero, and where each starts."""
        points, lengths = letters_of(texts)
        x = self.table[points]
        starts = np.cumsum(lengths) - lengths
        keep = np.ones(len(x), bool)
        keep[1:] = (x[1:] != 0) | (x[:-1] != 0)
        keep[starts[lengths > 0]] = True
        before = np.append(0, np.cumsum(keep))
        return x[keep], before[np.append(starts, len(x))]


class KneserNey:
    """Interpolated Kneser-Ney probabilities of a character after the ones before it."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, classes: int):
        self.orders, self.classes = [], classes
        for order in range(ORDER, 0, -1):
            context = keys >> np.uint64(BITS)
            seen, first = np.unique(context, return_index=True)
            totals = np.add.reduceat(counts, first)
            kinds = np.diff(np.append(first, len(keys)))
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            at = np.repeat(np.arange(len(seen)), kinds)
            self.orders.append((keys, (counts - discount) / totals[at], seen, discount * kinds / totals))
            if order > 1:
                # Shorter sequences count by how many different characters stand before them.
                keys, counts = np.unique(keys & np.uint64((1 << BITS * (order - 1)) - 1), return_counts=True)
                counts = counts.astype(float)

    def log2(self, keys: np.ndarray) -> np.ndarray:
        """Of each packed sequence, the log probability of its last character."""
        p, weight = np.zeros(len(keys)), np.ones(len(keys))
        for depth, (known, share, contexts, rest) in enumerate(self.orders):
            keys = keys & np.uint64((1 << BITS * (ORDER - depth)) - 1)
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            p += np.where(known[at] == keys, weight * share[at], 0)
            context = keys >> np.uint64(BITS)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            weight = np.where(contexts[at] == context, weight * rest[at], weight)
        return np.log2(p + weight / self.classes)


@dataclass
class Identifier:
    """Models of all languages, and their log probabilities of every sequence that any of
    them has seen, in one sorted array."""

    alphabet: Alphabet
    languages: list[str]
    models: list[KneserNey]
    keys: np.ndarray
    table: np.ndarray
    sharpness: float = 4.0
    bound: float = np.inf
    spread: float = 0.0

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text in each language, and each text's letters."""
        x, starts = self.alphabet.encode(texts)
        out = np.zeros((len(texts), len(self.languages)))
        sizes, letters = np.diff(starts), np.append(0, np.cumsum(x != 0))
        if len(x):
            sequences = packed(x, starts[:-1][sizes > 0])
            at = np.minimum(np.searchsorted(self.keys, sequences), len(self.keys) - 1)
            bits = self.table[at]
            new = np.flatnonzero(self.keys[at] != sequences)
            if len(new):
                bits[new] = np.stack([m.log2(sequences[new]) for m in self.models], 1)
            out[sizes > 0] = -np.add.reduceat(bits, starts[:-1][sizes > 0], axis=0, dtype=np.float64) / sizes[sizes > 0, None]
        return out, letters[starts[1:]] - letters[starts[:-1]]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1, and whether the text fits none of the languages.

        A text without letters is UNKNOWN, with score 0, and fits none.
        """
        bits, letters = self.entropies(texts)
        best = bits.argmin(1)
        low = bits[np.arange(len(texts)), best]
        score = 1 / np.exp2(-self.sharpness * (bits - low[:, None])).sum(1)
        odd = (low > self.bound + self.spread / np.sqrt(np.maximum(1, letters))) | (letters == 0)
        names = [self.languages[b] if n else UNKNOWN for b, n in zip(best, letters)]
        return names, np.where(letters > 0, score, 0.0), odd


def sample_labelled(docs: DataFrame, may_learn: Column, per_language: int) -> pd.DataFrame:
    """About ``per_language`` different whole texts of every language, chosen by their hash.

    Copies count once, so that a text that fills half of a table leaves room for the others.
    """
    usable = docs.where(may_learn & F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.col("lang") != UNKNOWN))
    hashed = usable.select("lang", "text", F.xxhash64("text").alias("hash"))
    # One row per language.
    sizes = hashed.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"))
    share = F.least(F.lit(1.0), per_language / F.col("texts")) * (1 << 30)
    chosen = hashed.join(F.broadcast(sizes), "lang").where(F.pmod("hash", F.lit(1 << 30)) < share)
    return chosen.groupBy("lang", "hash").agg(F.min("text").alias("text")).select("lang", "text").toPandas()


def train(docs: DataFrame, may_learn: Column, per_language: int = 1_000) -> Identifier | None:
    """Learn every language from about ``per_language`` of its texts.

    ``docs`` has ``text`` and ``lang``; only rows where ``may_learn`` holds are used.  A
    fifth of the sample calibrates the scores and the bound.  None without labelled text.
    """
    rows = sample_labelled(docs, may_learn, per_language).sort_values(["lang", "text"], ignore_index=True)
    held = rows.groupby("lang").cumcount() % 5 == 4
    learn = rows[~held]
    if not len(learn):
        return None
    alphabet = Alphabet.of(learn["text"].tolist())
    classes = int(alphabet.table.max()) + 1
    languages, models = [], []
    for lang, texts in learn.groupby("lang")["text"]:
        x, starts = alphabet.encode(texts.tolist())
        if x.any():
            keys, counts = np.unique(packed(x, starts[:-1][np.diff(starts) > 0]), return_counts=True)
            languages.append(lang)
            models.append(KneserNey(keys, counts.astype(float), classes))
    if not models:
        return None
    keys, times = np.unique(np.concatenate([m.orders[0][0] for m in models]), return_counts=True)
    # With very many languages, the sequences that most of them share; others are worked out.
    keys = np.sort(keys[np.argsort(-times, kind="stable")[: max(1, TABLE_SIZE // len(models))]])
    found = Identifier(alphabet, languages, models, keys, np.stack([m.log2(keys) for m in models], 1).astype(np.float32))
    known = rows[held & rows["lang"].isin(languages)]
    if len(known) >= 20:
        calibrate(found, known["text"].tolist(), [languages.index(x) for x in known["lang"]])
    return found


def calibrate(found: Identifier, texts: list[str], right: list[int]) -> None:
    """Fit the scores to how often they are right, and bound the bits per character by
    what these texts need in their best language, with room for short ones."""
    bits, letters = found.entropies(texts)
    own, low = bits[np.arange(len(texts)), right], bits.min(1)
    found.sharpness = min((0.5, 1, 2, 4, 8, 16, 32), key=lambda s: np.log2(np.exp2(-s * (bits - own[:, None])).sum(1)).mean())
    usual = np.median(low)
    found.bound = float(usual + 2 * max(0.5, np.quantile(low, 0.999) - usual))
    # A text of n letters strays from the usual by about this much over the root of n.
    found.spread = 4 * float(np.std((low - usual) * np.sqrt(np.maximum(1, letters))))


def identify(docs: DataFrame, identifier: Identifier | None, text: str = "text") -> Column:
    """Struct of ``lang_pred``, ``score`` and ``fits_none`` for each text; null texts are
    empty.  Without an identifier every text is UNKNOWN and none is said to fit none."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(identifier)

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            names, scores, odd = [], [], []
            for texts in _groups(batch.tolist()):
                if model is None:
                    found = [UNKNOWN] * len(texts), [0.0] * len(texts), [False] * len(texts)
                else:
                    found = model.predict(texts)
                for whole, part in zip((names, scores, odd), found):
                    whole.extend(part)
            yield pd.DataFrame({"lang_pred": names, "score": scores, "fits_none": odd})

    kind = "lang_pred string, score double, fits_none boolean"
    # So marked, Spark doesn't run it once for a filter and again for the columns.
    return F.pandas_udf(of, kind).asNondeterministic()(F.coalesce(docs[text], F.lit("")))


def _groups(texts: list[str], most: int = 1 << 19) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size > most:
            yield group
            group, size = [], 0
    if group:
        yield group
