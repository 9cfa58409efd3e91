"""Secrets in texts: fixed patterns, and a character network for what they miss.

Every run of characters that could be a secret is scored, with the text around it, by
a small convolutional network in numpy.  It learns from findings of the patterns in a
bounded sample of documents; its scores are calibrated on findings it hasn't seen, and
its threshold must recall a wanted share of those.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
NAMES = (b"passw", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
DIGIT = re.compile(r"[0-9]")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.@:-]{12,}")
KINDS = ("assign", "access", "hex", "model")
SPANS = "array<struct<kind:string,start:int,end:int>>"
BEFORE, WIDTH = 20, 64


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns find, kind as a place in KINDS.

    Matches of one kind don't overlap; an assigned value has 6 characters or more.
    """
    low = text.encode().lower()
    spans = []
    if any(n in low for n in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs of 12 or more characters, a digit among them, that could be a secret."""
    if not DIGIT.search(text):
        return []
    runs = ((m.start(), m.start() + len(m.group().rstrip(".:"))) for m in CANDIDATE.finditer(text))
    return [(a, b) for a, b in runs if DIGIT.search(text, a, b)]


def window(text: str, start: int, end: int) -> np.ndarray:
    """Codes of a candidate's characters and those around it; 128 more inside it.  Of a
    candidate longer than the window, the beginning and the last characters are kept."""
    room = WIDTH - BEFORE
    shown = text[start:end] if end - start <= room else text[start : start + room - 12] + text[end - 12 : end]
    around = text[max(0, start - BEFORE) : start].rjust(BEFORE) + shown
    around += text[end : end + WIDTH - len(around)]
    codes = np.frombuffer(around.ljust(WIDTH).encode("latin-1", "replace"), np.uint8) & 127
    codes = codes.copy()
    codes[BEFORE : BEFORE + len(shown)] += 128
    return codes


def elsewhere(codes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The same candidates, each in the surroundings of another."""
    return np.where(codes < 128, codes[rng.permutation(len(codes))] & 127, codes)


@dataclass
class Network:
    """Embedding, one convolution, the maximum over places, and a logistic output."""

    weights: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    @classmethod
    def new(cls, seed: int = 5, size: int = 8, reach: int = 5, filters: int = 24) -> Network:
        rng = np.random.default_rng(seed)
        return cls({
            "embed": rng.normal(0, 0.5, (256, size)), "conv": rng.normal(0, (size * reach) ** -0.5, (size * reach, filters)),
            "bias": np.zeros(filters), "out": rng.normal(0, filters**-0.5, filters), "rest": np.zeros(1),
        })

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        size, reach = w["embed"].shape[1], len(w["conv"]) // w["embed"].shape[1]
        near = np.lib.stride_tricks.sliding_window_view(codes, reach, axis=1)
        x = w["embed"][near].reshape(*near.shape[:2], size * reach)
        y = x @ w["conv"] + w["bias"]
        top = y.argmax(1)
        best = np.maximum(0, np.take_along_axis(y, top[:, None], 1)[:, 0])
        return best @ w["out"] + w["rest"], best, top, x, near

    def logits(self, codes: np.ndarray) -> np.ndarray:
        parts = [self._forward(codes[i : i + 1024])[0] for i in range(0, len(codes), 1024)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def probability(self, codes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(codes) + self.shift, -30, 30)))

    def _gradient(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        logit, best, top, x, near = self._forward(codes)
        error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - labels) / len(labels)
        back = error[:, None] * w["out"] * (best > 0)
        chosen = np.take_along_axis(x, top[:, :, None], 1)  # rows, filters, inputs of the best place
        embed = np.zeros_like(w["embed"])
        inputs = (back[:, :, None] * w["conv"].T).reshape(*top.shape, near.shape[2], -1)
        np.add.at(embed, np.take_along_axis(near, top[:, :, None], 1), inputs)
        return {
            "embed": embed, "conv": np.einsum("nf,nfi->if", back, chosen), "bias": back.sum(0),
            "out": error @ best, "rest": error.sum(keepdims=True),
        }

    def fit(self, codes: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 128, rate: float = 0.01, seed: int = 6) -> None:
        """Adam over batches with as many secrets as other runs."""
        rng = np.random.default_rng(seed)
        sides = [np.flatnonzero(labels == y) for y in (0, 1)]
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = np.concatenate([rng.choice(s, batch // 2) for s in sides])
            # Half of the time the text around is another's, so that a secret's own looks count.
            shown = np.where(rng.random(batch)[:, None] < 0.5, codes[pick], elsewhere(codes[pick], rng))
            for k, g in self._gradient(shown, labels[pick]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, codes: np.ndarray, labels: np.ndarray, recall: float) -> None:
        """Fit the scores' scale and shift, then set the threshold.

        The highest that recalls the wanted share of the secrets among these lets the
        fewest other candidates through; so do all down to the next of those, and the
        middle between the two (in log odds) leaves room on both sides.  Where secrets are
        rare it may lie far below one half.
        """
        x, y = self.logits(codes), (labels * len(labels) + 1) / (len(labels) + 2)
        for _ in range(300):
            error = 1 / (1 + np.exp(-np.clip(self.scale * x + self.shift, -30, 30))) - y
            self.scale = max(0.05, self.scale - 0.05 * float((error * x).mean()))
            self.shift -= 0.05 * float(error.mean())
        found, others = (np.sort(self.probability(codes[labels == side])) for side in (1, 0))
        highest = found[int((1 - recall) * len(found))]
        below = others[others < highest]
        odds = [np.log(p / (1 - p)) for p in (highest, below[-1] if len(below) else highest)]
        # Rounding must not lift it over the score that it has to let through.
        self.threshold = min(float(highest), float(1 / (1 + np.exp(-np.mean(odds)))))


def labelled_findings(docs: DataFrame, text: str, sample_docs: int, most: int) -> pd.DataFrame:
    """Different windows of candidates in about ``sample_docs`` documents, labelled by
    whether a pattern finds them too.

    Half of ``most`` at most are secrets, and as many others.  They are chosen by their
    hash, so that neither the order of the documents nor one long text decides.
    """
    total = max(1, docs.count())
    chosen = docs.select(F.coalesce(docs[text], F.lit("")).alias("text")).where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(min(1, sample_docs / total) * (1 << 30))
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for t in batch["text"]:
                if runs := candidates(t):
                    known = pattern_spans(t)
                    rows += [(window(t, a, b).tobytes(), any(s < b and a < e for s, _, e in known)) for a, b in runs]
            yield pd.DataFrame(rows, columns=["codes", "secret"])

    windows = chosen.mapInPandas(run, "codes binary, secret boolean").groupBy("codes").agg(F.max("secret").alias("secret"))
    place = F.row_number().over(Window.partitionBy("secret").orderBy(F.xxhash64("codes"), "codes"))
    return windows.withColumn("place", place).where(F.col("place") <= most // 2).drop("place").toPandas()


def train(docs: DataFrame, text: str = "text", recall: float = 0.95, sample_docs: int = 20_000, most: int = 8_000, least: int = 20) -> Network | None:
    """A network trained on findings in a bounded sample; None if there are fewer than
    ``least`` secrets or other candidates to learn from, in which case patterns alone count."""
    rows = labelled_findings(docs, text, sample_docs, most).sort_values("codes")
    labels = rows["secret"].to_numpy(float)
    if min((labels == 1).sum(), (labels == 0).sum()) < least:
        return None
    codes = np.frombuffer(b"".join(rows["codes"]), np.uint8).reshape(len(rows), WIDTH)
    held = np.zeros(len(rows), bool)
    for side in (0, 1):
        held[np.flatnonzero(labels == side)[::4]] = True
    network = Network.new()
    network.fit(codes[~held], labels[~held])
    # In other surroundings, as a secret that the patterns miss lacks the usual ones.
    network.calibrate(elsewhere(codes[held], np.random.default_rng(7)), labels[held], recall)
    return network


def find_spans(texts: list[str], network: Network | None) -> list[list[tuple[int, int, int]]]:
    """Spans of each text: the patterns', and the network's where no pattern matches."""
    found, places, windows = [], [], []
    for i, text in enumerate(texts):
        spans = pattern_spans(text)
        found.append(spans)
        if network:
            for a, b in candidates(text):
                if not any(s < b and a < e for s, _, e in spans):
                    places.append((i, a, b))
                    windows.append(window(text, a, b))
    if windows:
        for (i, a, b), p in zip(places, network.probability(np.stack(windows))):
            if p >= network.threshold:
                found[i] = sorted([*found[i], (a, 3, b)])
    return found


def secret_spans(text: Column, network: Network | None) -> Column:
    """Secrets of each text by start, then kind; ``start`` and ``end`` in characters, end
    exclusive.  A null or empty text has none."""

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = find_spans(batch.tolist(), network)
            yield pd.Series([[(KINDS[k], a, b) for a, k, b in spans] for spans in found], dtype=object)

    return F.pandas_udf(of, SPANS)(F.coalesce(text, F.lit("")))


def redact(text: Column, network: Network | None, mark: str = "[secret]") -> Column:
    """The text with every secret replaced; overlapping ones become one mark."""

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            out = []
            for whole, clean, spans in zip(batch, texts, find_spans(texts, network)):
                parts, at = [], 0
                for a, _, b in spans:
                    if a >= at:
                        parts += [clean[at:a], mark]
                    at = max(at, b)
                out.append("".join([*parts, clean[at:]]) if spans else whole)
            yield pd.Series(out, dtype=object)

    return F.pandas_udf(of, "string")(text)


def span_digests(docs: DataFrame, network: Network | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts per pattern, the patterns' spans as a digest, and all spans as text.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``; a span is written
    ``kind:start:end``, spans are joined by commas.
    """
    found = docs.select(docs[doc_id].alias("doc_id"), secret_spans(docs[text], network).alias("s"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS[:3]),
        F.sha2(written(F.filter("s", lambda s: s["kind"] != KINDS[3])), 256).alias("base_sha256"),
        written(F.col("s")).alias("spans"),
    )
