"""Byte-level BPE as a bounded-lookahead streaming transducer.

``Vocabulary`` reads a tokenizers JSON file and derives from its merge list how
many bytes past a token's end can still change that token (``lookahead``).
``Encoder`` takes a text in parts of any size and emits token ids as soon as no
later text can change them; it holds back only the unfinished end, so memory does
not grow with the text.  ``Decoder`` is the inverse: it turns ids back into text
as they arrive and keeps at most one unfinished character.

``encode_documents`` applies both to a table of documents.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress, islice
from operator import not_

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a text falls into pieces before merging: contractions, then runs of letters,
# digits or other signs with an optional leading space, then white space.
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LETTERS, DIGITS, SIGNS, SPACES = (
    regex.compile(p) for p in (r"\p{L}+", r"\p{N}+", r"[^\s\p{L}\p{N}]+", r"\s+")
)
# The same pieces for Python's own, faster engine, which classes some characters otherwise.
FAST_PIECES = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?[0-9]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")


def _differing(below: int = 0x2100) -> re.Pattern:
    """A character that the two engines may class differently."""
    kinds = ((r"[^\W\d_]", LETTERS), (r"[0-9]", DIGITS), (r"\s", SPACES))
    odd = [c for c in map(chr, range(below)) if any(bool(re.match(a, c)) != bool(b.match(c)) for a, b in kinds)]
    return re.compile(f"[{re.escape(''.join(odd))}{chr(below)}-\U0010ffff]")


DIFFERING = _differing()
# Pieces of more characters than this are not remembered.
LONG = 200
NEVER = np.int32(2**31 - 1)
SLOT_BITS = 19


def pieces_of(text: str) -> list[str]:
    return (PIECES if DIFFERING.search(text) else FAST_PIECES).findall(text)


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: printable Latin-1
    characters stand for themselves, the rest for the code points from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Token ids, token bytes and the merge list of one byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, letters = spec["model"], _byte_letters()
        ids = model["vocab"]
        byte_of = {c: b for b, c in enumerate(letters)}
        self.size = max([*ids.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.token_bytes = [b""] * self.size
        for token, i in ids.items():
            if all(c in byte_of for c in token):
                self.token_bytes[i] = bytes(byte_of[c] for c in token)
            else:
                self.token_bytes[i] = token.encode()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for t in spec["added_tokens"]:
            if t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]:
                raise ValueError(f"added token {t['content']!r} asks for stripping or normalising")
            self.token_bytes[t["id"]] = t["content"].encode()
        self.byte_ids = np.array([ids[c] for c in letters], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = np.array([ids[a] for a, _ in pairs], np.int64)
        self.right = np.array([ids[b] for _, b in pairs], np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)
        keys = self.left * self.size + self.right
        self._order = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = np.append(keys[self._order], np.iinfo(np.int64).max)
        # Most pairs are settled by a slot that at most one pair of the list falls into.
        slots = self._slot(keys)
        self._slot_keys = np.full(1 << SLOT_BITS, -1, np.int64)
        self._slot_ranks = np.full(1 << SLOT_BITS, NEVER)
        self._slot_keys[slots], self._slot_ranks[slots] = keys, np.arange(len(keys))
        self._crowded = np.bincount(slots, minlength=1 << SLOT_BITS) > 1
        self.lookahead = self._sufficient_lookahead()

    def _sufficient_lookahead(self) -> int:
        """Bytes past a token's end that decide whether it is final.

        A merge across a token's end joins the token, or the part that ends with it at
        that time, to a symbol on the right; whether that symbol is there depends in turn
        on merges of lower rank only.  One pass in rank order therefore gives the longest
        chain.  It needs every operand to be made by an earlier merge.
        """
        length = [len(b) for b in self.token_bytes]
        formed = {int(i): 0 for i in self.byte_ids}
        joined = [0] * self.size
        for a, b, c in zip(self.left.tolist(), self.right.tolist(), self.merged.tolist()):
            if a not in formed or b not in formed or c in formed:
                raise ValueError("the merge list uses a token before it is made, or makes one twice")
            free = max(formed[b], joined[b])
            formed[c] = free
            joined[a] = max(joined[a], length[b] + free)
        return max(*formed.values(), *joined)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair in the merge list, NEVER if it isn't there."""
        keys = a.astype(np.int64) * self.size + b
        slots = self._slot(keys)
        out = np.where(self._slot_keys[slots] == keys, self._slot_ranks[slots], NEVER)
        rest = np.flatnonzero(self._crowded[slots])
        at = np.searchsorted(self._keys, keys[rest])
        out[rest] = np.where(self._keys[at] == keys[rest], self._order[np.minimum(at, len(self._order) - 1)], NEVER)
        return out

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids (little-endian, 32 bits) of each non-empty piece; all pieces merge side by
        side, each by its own lowest pair, leftmost first."""
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        names = np.arange(len(pieces))
        rank = np.full(len(symbols), NEVER)
        rank[:-1] = self.ranks(symbols[:-1], symbols[1:])
        rank[np.cumsum(counts) - 1] = NEVER
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(names):
            best = np.minimum.reduceat(rank, np.cumsum(counts) - counts)
            over = best == NEVER
            if over.any():
                gone = np.repeat(over, counts)
                done.append((names[over], counts[over], symbols[gone]))
                symbols, rank = symbols[~gone], rank[~gone]
                names, counts, best = names[~over], counts[~over], best[~over]
                if not len(names):
                    break
            at = np.flatnonzero(rank == np.repeat(best, counts))
            # Of overlapping equal pairs (aaa) every second one merges, from the left.
            first = np.append(True, np.diff(at) != 1)
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            ends = np.cumsum(counts)
            counts = counts - np.diff(np.searchsorted(at, np.append(0, ends)))
            at = at - np.arange(len(at))
            symbols, rank = symbols[stay], rank[stay]
            near = np.concatenate([at, at[at > 0] - 1])
            near = near[near < len(symbols) - 1]
            rank[at] = NEVER
            rank[near] = self.ranks(symbols[near], symbols[near + 1])
            rank[np.cumsum(counts) - 1] = NEVER
        out = [b""] * len(pieces)
        for name, count, ids in done:
            raw, end = ids.astype("<u4").tobytes(), (np.cumsum(count) * 4).tolist()
            for i, a, b in zip(name.tolist(), [0, *end], end):
                out[i] = raw[a:b]
        return out


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once per process."""
    return Vocabulary(path)


class Words:
    """Ids of short pieces, remembered up to ``most`` entries; the half learnt first,
    which holds the frequent ones, outlasts the rest."""

    def __init__(self, vocab: Vocabulary, most: int = 300_000):
        self.vocab, self.most, self.known = vocab, most, {}

    def encode(self, pieces: list[str]) -> bytes:
        try:
            return b"".join(map(self.known.__getitem__, pieces))
        except KeyError:
            self.learn([pieces])
            return b"".join(map(self.known.__getitem__, pieces))

    def learn(self, lists: Iterable[list[str]]) -> set[str]:
        """Encode, in one go, whatever in these lists isn't known yet; returns the pieces
        that are too long for that."""
        wanted = set().union(*lists)
        new = wanted.difference(self.known)
        if len(self.known) + len(new) > self.most:
            self.known = dict(islice(self.known.items(), self.most // 2))
            new = wanted.difference(self.known)
        long = {p for p in new if len(p) > LONG}
        if short := list(new - long if long else new):
            self.known.update(zip(short, self.vocab.merge([p.encode() for p in short])))
        return long


@lru_cache(maxsize=4)
def words(path: str) -> Words:
    return Words(vocabulary(path))


class Encoder:
    """Token ids of one text, fed in parts; ``feed`` returns what has become final."""

    def __init__(self, known: Words, block: int = 1 << 16):
        self.known, self.vocab = known, known.vocab
        self.block = max(block, 4 * self.vocab.lookahead)
        self.held = ""
        self.run: regex.Pattern | None = None  # what the unfinished piece consists of
        self.open = b""  # its bytes that have no ids yet

    def feed(self, text: str, last: bool = False) -> bytes:
        """Ids that the text so far fixes, as little-endian 32-bit integers."""
        text, self.held, out = self.held + text, "", []
        keep = 0 if last else max((len(t) for t in self.vocab.added), default=1) - 1
        while self.vocab.added:
            found = [(at, t) for t in self.vocab.added if (at := text.find(t)) >= 0]
            if not found:
                break
            at, token = min(found)
            out.append(self._plain(text[:at], True))
            out.append(self.vocab.added[token].to_bytes(4, "little"))
            text = text[at + len(token):]
        cut = max(0, len(text) - keep)
        return b"".join([*out, self._plain(text[:cut], last, text[cut:])])

    def _plain(self, text: str, last: bool, after: str = "") -> bytes:
        """Ids of text without added tokens; ``after`` follows it and is held back."""
        out = []
        if self.run is not None:
            more = self.run.match(text)
            end = more.end() if more else 0
            if self.run is SPACES and end and (end < len(text) or not last):
                end -= 1  # the last white space may belong to the next piece
            self.open += text[:end].encode()
            text = text[end:]
            if last or len(text) > (self.run is SPACES):
                out.append(self._close())
            else:
                out.append(self._settled())
                self.held = text + after
                return b"".join(out)
        if last:
            out.append(self._pieces(text))
            return b"".join(out)
        # The last start of white space is a piece boundary whatever follows.
        cut = max(text.rfind(" "), text.rfind("\n"))
        while cut > 0 and text[cut - 1].isspace():
            cut -= 1
        if cut > 0:
            out.append(self._pieces(text[:cut]))
            text = text[cut:]
        if len(text) > self.block:
            text = self._unbroken(text, out)
        self.held = text + after
        return b"".join(out)

    def _unbroken(self, text: str, out: list[bytes]) -> str:
        """Ids of a long stretch without a safe cut, but for its unfinished end."""
        start = 0
        for m in PIECES.finditer(text):
            if m.end() > len(text) - 4:
                break
            start = m.end()
        if start:
            out.append(self._pieces(text[:start]))
            text = text[start:]
        if len(text) > self.block:
            body = text.lstrip(" ") or text
            self.run = next(r for r in (LETTERS, DIGITS, SIGNS, SPACES) if r.match(body))
            if self.run is not SPACES and PIECES.match(text).end() < len(text):
                self.run = None
                return text
            take = len(text) - (self.run is SPACES)
            self.open, text = text[:take].encode(), text[take:]
            out.append(self._settled())
        return text

    def _settled(self) -> bytes:
        """Ids of the open piece that lie ``lookahead`` bytes or more before its end."""
        out = []
        while len(self.open) > self.block:
            part = self.open[: self.block]
            ids = np.frombuffer(self.vocab.merge([part])[0], "<u4")
            ends = np.cumsum([len(self.vocab.token_bytes[i]) for i in ids.tolist()])
            n = int(np.searchsorted(ends, len(part) - self.vocab.lookahead, side="right"))
            out.append(ids[:n].tobytes())
            self.open = self.open[int(ends[n - 1]):]
        return b"".join(out)

    def _close(self) -> bytes:
        out = self._settled()
        if self.open:
            out += self.vocab.merge([self.open])[0]
        self.run, self.open = None, b""
        return out

    def _pieces(self, text: str) -> bytes:
        if not text:
            return b""
        pieces = pieces_of(text)
        if max(map(len, pieces)) <= LONG:
            return self.known.encode(pieces)
        out = []
        for piece in pieces:
            if len(piece) <= LONG:
                out.append(self.known.encode([piece]))
            else:
                self.open = piece.encode()
                out.append(self._close())
        return b"".join(out)


class Decoder:
    """Text of token ids as they arrive; an unfinished character waits for its rest."""

    def __init__(self, vocab: Vocabulary):
        self.token_bytes = vocab.token_bytes
        self.text = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: bytes, last: bool = False) -> str:
        raw = b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return self.text.decode(raw, last)


def token_stream(text: str, known: Words, part: int = 1 << 19) -> Iterator[bytes]:
    """Ids of a whole text, in parts as they become final."""
    encoder = Encoder(known)
    for at in range(0, len(text), part):
        yield encoder.feed(text[at : at + part], at + part >= len(text))


def token_streams(texts: Iterable[str], known: Words, part: int = 1 << 19) -> Iterator[Iterable[bytes]]:
    """``token_stream`` of each text.  Texts that end within one part are final at once;
    the new words of several such texts are merged together."""
    group: list[tuple[str, list[str] | None]] = []
    size = 0

    def flush() -> Iterator[Iterable[bytes]]:
        found = [list(map(known.known.get, pieces or ())) for _, pieces in group]
        gaps = [list(compress(range(len(ids)), map(not_, ids))) for ids in found]
        new = [[pieces[i] for i in gap] for (_, pieces), gap in zip(group, gaps)]
        long = known.learn(new)
        for (text, pieces), ids, gap, fresh in zip(group, found, gaps, new):
            if pieces is None or long and not long.isdisjoint(fresh):
                yield token_stream(text, known, part)
                continue
            for i, ids_there in zip(gap, map(known.known.__getitem__, fresh)):
                ids[i] = ids_there
            yield [b"".join(ids)]

    for text in texts:
        short = len(text) <= part and not any(t in text for t in known.vocab.added)
        group.append((text, pieces_of(text) if short else None))
        size += len(text)
        if size > 4 * part:
            yield from flush()
            group, size = [], 0
    yield from flush()


def encode_documents(docs: DataFrame, vocab_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode each text and decode it again.

    Returns the ``keep`` columns with ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian 32-bit integers) and ``decoded_sha256`` (of the decoded text in
    UTF-8).  A null text counts as empty; other columns are left out, repeated rows
    stay repeated.
    """
    source = docs.select(*(docs[c] for c in keep), F.coalesce(docs[text], F.lit("")).alias("__text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = words(vocab_path)
        for batch in batches:
            rows = []
            for parts in token_streams(batch.pop("__text").tolist(), known):
                ids_hash, text_hash, n = hashlib.sha256(), hashlib.sha256(), 0
                decoder = Decoder(known.vocab)
                for ids in parts:
                    n += len(ids) // 4
                    ids_hash.update(ids)
                    text_hash.update(decoder.feed(ids).encode())
                text_hash.update(decoder.feed(b"", True).encode())
                rows.append((n, ids_hash.hexdigest(), text_hash.hexdigest()))
            yield batch.assign(**dict(zip(("n_tokens", "ids_sha256", "decoded_sha256"), zip(*rows)))) if rows else batch.assign(n_tokens=0, ids_sha256="", decoded_sha256="")

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1])
    return source.mapInPandas(run, f"{kept}, n_tokens long, ids_sha256 string, decoded_sha256 string")
