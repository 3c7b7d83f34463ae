"""Archives written and read back, and put together from damaged or shuffled segments."""

from __future__ import annotations

import hashlib
from base64 import b32encode

import pytest

from meteoflow.llm import warc
from meteoflow.session import scratch_path

SCHEMA = "page_id long, url string, html string"


def digest(body: str) -> str:
    return b32encode(hashlib.sha1(body.encode()).digest()).decode()


def write_lines(spark, records: list[bytes], path: str) -> None:
    spark.createDataFrame([(bytearray(r[:-1]),) for r in records], "r binary").coalesce(1).selectExpr("CAST(r AS STRING)").write.text(path)


@pytest.mark.parametrize("size", [1, 7, 4096])
def test_chunks(size):
    body = "é\r\n0\r\n\r\n<p>".encode() * 9
    assert warc.unchunked(warc.chunked(body, size)) == body
    assert warc.unchunked(warc.chunked(b"", size)) == b""
    assert warc.unchunked(b"3;name=value\r\nabc\r\n0\r\nTrailer: x\r\n\r\n") == b"abc"
    for broken in (b"", b"5\r\nabc\r\n0\r\n\r\n", b"x\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n"):
        assert warc.unchunked(broken) is None


@pytest.mark.parametrize("segment", [60, 4096])
def test_round_trip(spark, segment):
    bodies = ["<p>a</p>", "é" * 3000, "", None, "WARC/1.1\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n" * 40, "\r\n\r\n", "same", "same", "same", "x" * 4000 + "WARC/1.1\r\n"]
    rows = [(i, f"http://a.example/{i}?q=ü x\r\n", b) for i, b in enumerate(bodies)]
    rows += [rows[1], (None, None, "same"), (None, None, "no key")]
    path = scratch_path(spark, "archive_test")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), "page_id", "url", "html", path, "2026-01-01T00:00:00Z", segment, chunk=50)
    back = warc.read_archives(spark, path)
    back = back.withColumn("key", warc.page_key(back.record_id).try_cast("long")).withColumn("source", warc.page_key(back.refers_to).try_cast("long"))
    found = {(r.key, r.payload_digest): r for r in back.collect()}
    latest: dict[str, int] = {}
    for key, _, body in rows:
        latest[body or ""] = max(latest.get(body or "", -1), -1 if key is None else key)
    assert set(found) == {(k, digest(b or "")) for k, _, b in rows}
    for key, _, body in rows:
        row, body = found[key, digest(body or "")], body or ""
        assert row.intact and row.payload_bytes == len(body.encode())
        if latest[body] in (key, -1):
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, body.encode())
        else:
            assert (row.record_type, row.source, row.payload) == ("revisit", latest[body], None)


def test_segments_in_any_order_and_archive(spark):
    body = ("<p>long page</p>" * 50).encode()
    records = list(warc.response_records("urn:page:1:X", "http://a.example/", body, digest(body.decode()), "2026-01-01T00:00:00Z", 200, 64))
    lost = [r.replace(b"urn:page:1:", b"urn:page:2:") for r in records]
    short = [r.replace(b"urn:page:1:", b"urn:page:3:") for r in records]
    changed = [r.replace(b"urn:page:1:", b"urn:page:4:").replace(b"long", b"lang") for r in records]
    path = scratch_path(spark, "segments_test")
    write_lines(spark, [*records[::-1], *lost[:2], *lost[3:], *short[:-1]], f"{path}/archive=1")
    write_lines(spark, [records[1], *changed, *lost[:1]], f"{path}/archive=2")
    found = {r.record_id: (r.intact, r.payload) for r in warc.read_archives(spark, path).collect()}
    assert found.pop("urn:page:1:X") == (True, body)
    assert found == {f"urn:page:{i}:X": (False, None) for i in (2, 3, 4)}


def test_payloads_shared_by_most_pages(spark):
    rows = [(i, None, "same" if i % 3 else f"rare {i // 6}") for i in range(60_000)]
    told = warc._with_latest(spark.createDataFrame(rows, SCHEMA).selectExpr("page_id AS key", "sha1(html) AS digest"))
    wrong = told.filter("coalesce(latest, key) != CASE WHEN key % 3 != 0 THEN 59999 ELSE key DIV 6 * 6 + 3 END")
    assert told.count() == 60_000 and wrong.count() == 0


def test_no_pages(spark):
    path = scratch_path(spark, "no_pages_test")
    warc.write_archives(spark.createDataFrame([], SCHEMA), "page_id", "url", "html", path, "2026-01-01T00:00:00Z")
    assert warc.read_archives(spark, path).count() == 0
