"""Web archives (WARC 1.1) as tables of bounded chunks.

A payload longer than ``chunk`` bytes is written as a record and continuation records,
so neither writing nor reading holds more than a chunk of it beyond the input row.
Equal payloads are stored once; further records revisit the first.  Archives are read
through Spark's text source, so they may lie in any store that Spark reads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
CHUNK = 1 << 18
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _record_id(page_id: Column, *part: Column) -> Column:
    """A page's record id, or that of a later part; pages without an id share ``none``."""
    name = F.coalesce(page_id.cast("string"), F.lit("none"))
    return F.concat(F.lit("<urn:page:"), F.concat_ws(":", name, *part), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF)))


def share_payloads(pages: DataFrame, least: int = 1000) -> DataFrame:
    """Columns ``page_id, url, payload`` with ``payload_bytes``, ``sha1`` and ``refers_to``.

    Of payloads of ``least`` bytes or more that are equal, the one with the largest id is
    kept and the others refer to it; ``refers_to`` is null for kept and for smaller ones.
    """
    sized = pages.withColumns({
        "payload_bytes": F.octet_length("payload").cast("long"),
        "sha1": F.sha1("payload"),
        "content": F.sha2("payload", 256),
    })
    repeated = (
        sized.where(F.col("payload_bytes") >= least).groupBy("content")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    other = F.when(~F.col("kept").eqNullSafe(F.col("page_id")), F.col("kept"))
    return sized.join(repeated, "content", "left").withColumn("refers_to", other).drop("content", "kept")


def archive_records(shared: DataFrame, date: str, chunk: int = CHUNK) -> DataFrame:
    """One string column: WARC records, segments of a payload in order on adjacent rows."""
    stored = F.col("refers_to").isNull()
    last = F.when(stored, F.ceil(F.col("payload_bytes") / chunk) - 1).otherwise(0)
    parts = shared.select("*", F.explode(F.sequence(F.lit(0), F.greatest(last, F.lit(0)).cast("int"))).alias("no"), last.alias("last"))
    first, split = F.col("no") == 0, F.col("last") > 0
    body = F.when(stored, F.substring("payload", F.col("no") * chunk + 1, F.lit(chunk))).otherwise(F.lit(b""))
    block = F.concat(F.when(first, F.lit(HTTP_HEAD.encode())).otherwise(F.lit(b"")), body)
    record_id = _record_id(F.col("page_id"))
    head = F.concat_ws(
        "",
        F.lit(f"WARC/1.1{CRLF}"),
        _header("WARC-Type", F.when(~first, "continuation").when(stored, "response").otherwise("revisit")),
        _header("WARC-Record-ID", F.when(first, record_id).otherwise(_record_id(F.col("page_id"), F.col("no").cast("string")))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.when(first, F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20"))),
        _header("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("sha1")))),
        _header("WARC-Refers-To", F.when(~stored, _record_id(F.col("refers_to")))),
        _header("WARC-Profile", F.when(~stored, F.lit(IDENTICAL))),
        _header("WARC-Payload-Length", F.when(~stored, F.col("payload_bytes"))),
        _header("WARC-Segment-Number", F.when(split, F.col("no") + 1)),
        _header("WARC-Segment-Origin-ID", F.when(~first, record_id)),
        _header("WARC-Segment-Total-Length", F.when(split & (F.col("no") == F.col("last")), F.col("payload_bytes") + len(HTTP_HEAD))),
        _header("Content-Type", F.when(first, F.lit("application/http;msgtype=response"))),
        _header("Content-Length", F.octet_length(block)),
        F.lit(CRLF),
    )
    return parts.select(F.concat(head.cast("binary"), block).cast("string").alias("value"))


def write_archives(pages: DataFrame, folder: str, date: str, least: int = 1000, chunk: int = CHUNK) -> None:
    """Write a gzip-compressed archive file per task.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is an empty payload, a null
    url gives no target line, other columns are ignored.  Repeated rows are records of
    their own.  A page without an id is read back without one; no other refers to it.
    """
    columns = pages.select(
        pages["page_id"], pages["url"], F.coalesce(pages["html"], F.lit("")).cast("binary").alias("payload")
    )
    records = archive_records(share_payloads(columns, least), date, chunk)
    records.write.option("lineSep", CRLF * 2).option("compression", "gzip").text(folder)


class ArchiveReader:
    """Turns the bytes of archive files, fed in parts, into rows of payload chunks.

    A row is (record_id, record_type, refers_to, chunk_no, bytes, payload_bytes, sha1,
    is_last): size and digest cover the payload up to and including the chunk.  A
    revisit is one row without bytes that carries the size and digest it declares.
    """

    def __init__(self, content: bool = True):
        self.content = content
        self.buffer, self.left, self.skip = b"", -1, False
        self.head: dict[str, str] = {}
        self.open: tuple[str, str] | None = None

    def feed(self, data: bytes) -> Iterator[tuple]:
        buffer, at = self.buffer + data, 0
        while True:
            if self.left < 0:
                end = buffer.find(b"\r\n\r\n", at)
                if end < 0:
                    break
                lines = buffer[at:end].decode().split(CRLF)
                if lines[0][:5] != "WARC/":
                    raise ValueError(f"no WARC record starts with {lines[0][:40]!r}")
                self.head = {k.lower(): v for k, _, v in (x.partition(": ") for x in lines[1:])}
                self.left, at = int(self.head["content-length"]), end + 4
            # A record that an archive splits is no longer than a chunk; the rest are small.
            if len(buffer) - at < self.left + 4:
                break
            block = memoryview(buffer)[at : at + self.left]
            yield from self._record(block)
            at, self.left = at + self.left + 4, -1
        self.buffer = buffer[at:]

    def _record(self, block: memoryview) -> Iterator[tuple]:
        head = self.head
        kind = head["warc-type"]
        if kind == "revisit":
            digest = head["warc-payload-digest"].removeprefix("sha1:")
            yield head["warc-record-id"], kind, head["warc-refers-to"], 0, b"", int(head["warc-payload-length"]), digest, True
            return
        if kind == "response":
            self.open, self.no, self.size, self.sha1 = (head["warc-record-id"], kind), 0, 0, hashlib.sha1()
            block = block[bytes(block[:4096]).index(b"\r\n\r\n") + 4 :]
        elif kind != "continuation" or not self.open or head["warc-segment-origin-id"] != self.open[0]:
            return
        self.sha1.update(block)
        self.size += len(block)
        last = "warc-segment-number" not in head or "warc-segment-total-length" in head
        yield *self.open, None, self.no, bytes(block) if self.content else b"", self.size, self.sha1.hexdigest(), last
        self.no += 1


CHUNKS = (
    "record_id string, record_type string, refers_to string, chunk_no long, bytes binary, "
    "payload_bytes long, sha1 string, is_last boolean"
)


def read_chunks(spark: SparkSession, folder: str, content: bool = True) -> DataFrame:
    """The archives of a folder as a table of payload chunks (see ``ArchiveReader``).

    A compressed file is read by one task from start to end, in batches of lines.  With
    ``content`` off the chunks' bytes are left out after they are digested.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(F.col("value").cast("binary").alias("line"))
    names = [c.split()[0] for c in CHUNKS.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = ArchiveReader(content)
        for batch in batches:
            rows = list(reader.feed(b"\n".join([*batch["line"], b""])))
            yield pd.DataFrame(rows, columns=names)

    return lines.mapInPandas(run, CHUNKS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Size, digest, record type and revisited page of each page in the archives."""
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return read_chunks(spark, folder, content=False).where("is_last").select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("sha1").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )
