"""Write web pages as WARC archives, and read archives whose records were cut into segments.

A record whose block is over a limit is written as segments: the record itself and its
continuations, which name it as their origin and may stand in any archive. Reading groups the
segments by origin, orders them by number, verifies the total length, and takes the page out of
its HTTP message, where a server's chunked framing is undone. A page that another one equals is
a revisit record, without the page.

An archive is a gzip text file whose lines end with the words that open a record. Spark's text
reader and writer handle it in any store, and no task holds more than a record at a time.
"""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha1
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.session import scratch_path

OPENING = b"WARC/1.1\r\n"
BATCH_BYTES = 1 << 23
_URL_SIGNS = "%/:?#[]@!$&'()*+,;=~"


def _record(block: bytes, fields: dict[str, object]) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"%s%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (OPENING, lines.encode(), len(block), block)


def chunked(payload: bytes, size: int) -> bytes:
    """The payload as a server sends it in chunks: each after its length in hexadecimal, and an empty one."""
    chunks = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in [*chunks, b""])


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body, or None if its framing is broken. Trailing header lines are allowed."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        length = re.match(rb"[0-9A-Fa-f]+(?=[ \t]*(;|$))", body[at:end]) if end >= 0 else None
        if not length:
            return None
        size, at = int(length[0], 16), end + 2
        if not size:
            return b"".join(parts) if body[at:].endswith(b"\r\n") else None
        if body[at + size : at + size + 2] != b"\r\n":
            return None
        parts.append(body[at : at + size])
        at += size + 2


def response_records(name: str, url: str, payload: bytes, digest: str, date: str, segment: int, chunk: int) -> Iterator[bytes]:
    """A page as a response record, in segments if its block is longer than ``segment``."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload, chunk)
    common = {"WARC-Target-URI": url, "WARC-Date": date}
    whole = {"WARC-Type": "response", "WARC-Record-ID": f"<{name}>", **common, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if len(block) <= segment:
        yield _record(block, whole)
        return
    yield _record(block[:segment], whole | {"WARC-Segment-Number": 1})
    for number, at in zip(count(2), range(segment, len(block), segment), strict=False):
        last = len(block) if at + segment >= len(block) else None
        fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{number}>", **common, "WARC-Segment-Origin-ID": f"<{name}>"}
        yield _record(block[at : at + segment], fields | {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": last})


def revisit_record(name: str, url: str, length: int, digest: str, date: str, refers_to: str) -> bytes:
    """A page that equals another one: its HTTP header alone."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % length
    fields = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Target-URI": url,
        "WARC-Date": date,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": f"<{refers_to}>",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    return _record(block, fields)


def _with_latest(rows: DataFrame) -> DataFrame:
    """Add ``latest``, the largest key among the rows of equal payload.

    A payload may belong to any share of the rows. Those of more than a ten-thousandth of all
    repeated rows are ten thousand at most, and are broadcast; the rows of the others are
    dealt by their digest.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "equal_payloads")
    copies = rows.groupBy("digest").agg(F.max("key").alias("latest"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    copies.write.parquet(path)
    copies = spark.read.schema(copies.schema).parquet(path)
    limit = (copies.agg(F.sum("n")).first()[0] or 0) // 10_000
    common = copies.filter(F.col("n") > limit) if limit else copies.limit(0)
    told = rows.join(F.broadcast(common.select("digest", F.col("latest").alias("common"), F.lit(True).alias("is_common"))), "digest", "left")
    # Rows that are done need no partner, and are dealt by their own key.
    told = told.withColumn("dealt_by", F.when(F.col("is_common"), F.concat(F.lit("key "), F.coalesce(F.col("key").cast("string"), F.lit("")))).otherwise(F.col("digest")))
    rare = copies.filter(F.col("n") <= limit) if limit else copies
    both = told.join(rare.select(F.col("digest").alias("dealt_by"), "latest"), "dealt_by", "left")
    return both.withColumn("latest", F.coalesce("common", "latest")).drop("common", "is_common", "dealt_by")


def write_archives(
    pages: DataFrame, key: str, url: str, payload: str, path: str, date: str, segment: int = 4096, chunk: int = 2048
) -> None:
    """Write one record per page to archives in the new folder ``path``.

    ``payload`` is text, written in UTF-8; NULL counts as empty. Of equal payloads, the page with
    the largest key is the response and the others revisit it. Rows that repeat a key and a payload
    make equal records, which reading returns once. NULL keys and URLs count as empty; a NULL key
    is smaller than any other. ``date`` is the time of capture, as in ``2026-01-31T00:00:00Z``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for own, address, body, latest, hexadecimal in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                digest = b32encode(bytes.fromhex(hexadecimal)).decode()
                name, source = (f"urn:page:{quote(k or '', safe='')}:{digest}" for k in (own, latest))
                address = quote(address or "", safe=_URL_SIGNS)
                if latest is None or latest == own:
                    records = list(response_records(name, address, body, digest, date, segment, chunk))
                else:
                    records = [revisit_record(name, address, len(body), digest, date, source)]
                # The writer adds the last line feed.
                out += [r[:-1] for r in records]
                size += sum(map(len, records))
                if size > BATCH_BYTES:
                    yield pa.record_batch([pa.array(out, pa.binary())], ["record"])
                    out, size = [], 0
            yield pa.record_batch([pa.array(out, pa.binary())], ["record"])

    body = F.coalesce(pages[payload], F.lit("")).cast("binary")
    rows = pages.select(pages[key].alias("key"), pages[url].cast("string").alias("url"), body.alias("payload"), F.sha1(body).alias("digest"))
    named = _with_latest(rows).select(F.col("key").cast("string"), "url", "payload", F.col("latest").cast("string"), "digest")
    named.mapInArrow(run, "record binary").select(F.col("record").cast("string")).write.option("compression", "gzip").text(path)


def _whole_records(fragments: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of each record, from the parts of a file between the words that open records.

    A page may hold these words too. The length in the header tells how far a block goes.
    """
    pending: list[bytes] = []
    missing = start = 0
    for fragment in fragments:
        if not pending:
            start = fragment.find(b"\r\n\r\n") + 4
            if start < 4:
                continue
            length = re.search(rb"(?im)^content-length:[ \t]*(\d+)", fragment[:start])
            missing = start + int(length[1]) if length else len(fragment)
        else:
            fragment = OPENING + fragment
        pending.append(fragment)
        missing -= len(fragment)
        if missing <= 0:
            whole = b"".join(pending)
            yield whole[: start - 4], whole[start : len(whole) + missing]
            pending = []


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per record: its origin, segment number and total length, other header fields, and its block."""
    fragments = (value for batch in batches for value in batch.column(0).to_pylist())
    names = ["warc-type", "warc-target-uri", "warc-refers-to", "warc-payload-digest"]
    out: list[tuple] = []
    size = 0
    for head, block in _whole_records(fragments):
        lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
        fields = {name.lower(): value.strip() for name, _, value in lines}
        origin = fields.get("warc-segment-origin-id", fields.get("warc-record-id", ""))
        total = fields.get("warc-segment-total-length")
        number = int(fields.get("warc-segment-number", 0))
        out.append((origin, number, int(total) if total else None, *map(fields.get, names), block))
        size += len(block)
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), _SEGMENT.types, strict=True)], schema=_SEGMENT)
            out, size = [], 0
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), _SEGMENT.types, strict=True)], schema=_SEGMENT)


_SEGMENT = pa.schema(
    [("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64())]
    + [(name, pa.string()) for name in ("type", "url", "refers_to", "digest")]
    + [("block", pa.binary())]
)


@dataclass
class Assembly:
    """The record that is being put together from its segments, which come in order."""

    origin: str
    kind: str | None = None
    url: str | None = None
    refers_to: str | None = None
    digest: str | None = None
    blocks: list[bytes] = field(default_factory=list)
    total: int | None = None
    last: int | None = None
    intact: bool = True

    def add(self, number: int, total: int | None, kind: str, url: str, refers_to: str, digest: str, block: bytes) -> None:
        if number == self.last or self.last == 0:
            return  # the same segment or record in another archive
        self.intact &= number == (self.last + 1 if self.last else min(number, 1))
        if self.last is None:
            self.kind, self.url, self.refers_to, self.digest = kind, url, refers_to, digest
        self.last, self.total = number, total
        self.blocks.append(block)

    def page(self) -> tuple:
        block = b"".join(self.blocks)
        whole = self.intact and self.kind != "continuation" and (not self.last or self.total == len(block))
        head, _, body = block.partition(b"\r\n\r\n")
        digest = (self.digest or "").removeprefix("sha1:")
        payload, length = None, None
        if whole and self.kind == "revisit":
            stated = re.search(rb"(?im)^content-length:[ \t]*(\d+)", head)
            length = int(stated[1]) if stated else None
        elif whole:
            payload = unchunked(body) if re.search(rb"(?im)^transfer-encoding:[ \t]*chunked", head) else body
            whole = payload is not None and b32encode(sha1(payload).digest()).decode() == digest
            payload = payload if whole else None
            length = len(payload) if whole else None
        record, refers_to = ((x or "").strip("<>") or None for x in (self.origin, self.refers_to))
        return record, self.url, self.kind, payload, length, digest, refers_to, whole


def _assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records from segments in order of origin and number."""
    types = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.bool_()]
    names = ["record_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to", "intact"]
    current: Assembly | None = None
    out: list[tuple] = []
    size = 0

    def rows() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    for batch in batches:
        for origin, *segment in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or origin != current.origin:
                if current:
                    out.append(current.page())
                    size += out[-1][4] or 0
                current = Assembly(origin)
                if size > BATCH_BYTES:
                    yield rows()
                    out, size = [], 0
            current.add(*segment)
    if current:
        out.append(current.page())
        yield rows()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages of all archives in a folder, one row per record that isn't a continuation.

    Columns: ``record_id``, ``url``, ``record_type``, ``payload`` (bytes; NULL for a revisit),
    ``payload_bytes``, ``payload_digest`` (SHA-1 in base 32), ``refers_to`` and ``intact``. A record
    that lacks a segment, or whose length, framing or digest is wrong, stays with ``intact`` false and
    no payload. A record or segment that several archives hold counts once.
    """
    lines = spark.read.option("lineSep", OPENING.decode()).text(path).select(F.col("value").cast("binary"))
    kinds = "origin string, number int, total long, type string, url string, refers_to string, digest string, block binary"
    segments = lines.mapInArrow(_segments, kinds).repartition("origin").sortWithinPartitions("origin", "number")
    schema = "record_id string, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to string, intact boolean"
    return segments.mapInArrow(_assembled, schema)


def page_key(record_id: Column) -> Column:
    """The key, as text, of the page that a record name was made from."""
    return F.url_decode(F.regexp_extract(record_id, "^urn:page:([^:]*):", 1))
