"""Web archives: exact round trips, also of payloads that look like archives."""

from __future__ import annotations

import base64
import hashlib

import pytest

from clicktrail.config import scratch_path
from clicktrail.llm.web_archive import MAGIC, read_archives, write_archives

# Made-up payloads; two of them hold whole records, as a page about archives might.
INNER = (MAGIC + "WARC-Type: response\r\nWARC-Record-ID: <urn:fake:1>\r\nContent-Length: 4\r\n\r\nfake\r\n\r\n")
PAGES = {
    1: "<p>one</p>", 2: None, 3: "", 4: "<p>one</p>", 5: "before " + INNER + "after", 6: INNER * 3,
    7: "ends with magic " + MAGIC, 8: "Grüße 漢字 😀\r\n\r\n", 9: "x" * 300_000, 10: "<p>one</p>", 11: " ",
}


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("split", ["200b", "64m"])
def test_round_trip(spark, split):
    pages = spark.createDataFrame(
        [(k, None if k == 3 else f"http://example.org/{k}\r\nX: y", v) for k, v in PAGES.items()],
        "page_id long, url string, html string").coalesce(2)
    path = scratch_path(spark, "archive")
    write_archives(pages, path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split if split == "64m" else "20000b")
    try:
        rows = {int(r.record_id.rsplit(":")[-1][:-1]): r
                for r in read_archives(spark, path, payloads=True).collect()}
        narrow = {int(r.record_id.rsplit(":")[-1][:-1]): r for r in read_archives(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert set(rows) == set(narrow) == set(PAGES)
    first = {}
    for key in sorted(PAGES):
        first.setdefault(PAGES[key] or "", key)
    for key, text in PAGES.items():
        row, origin = rows[key], first[text or ""]
        assert row.payload_bytes == narrow[key].payload_bytes == len((text or "").encode())
        assert row.payload_digest == narrow[key].payload_digest == digest(text)
        if origin == key:
            assert (row.record_type, row.refers_to) == ("response", None)
            assert bytes(row.payload) == (text or "").encode()
        else:
            assert (row.record_type, row.payload) == ("revisit", None)
            assert row.refers_to.endswith(f":{origin}>")


def test_small_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame([(1, None, "ab"), (2, None, "ab"), (3, None, "abcdef"), (4, None, "abcdef")],
                                  "page_id long, url string, html string")
    path = scratch_path(spark, "archive")
    write_archives(pages, path, min_revisit_bytes=5)
    assert sorted(r.record_type for r in read_archives(spark, path).collect()) == [
        "response", "response", "response", "revisit"]


def test_pages_without_id_are_records_too(spark):
    pages = [(1, "a"), (None, "b"), (None, "b"), (2, "c"), (None, None), (3, "b")]
    path = scratch_path(spark, "archive")
    write_archives(spark.createDataFrame([(k, None, v) for k, v in pages],
                                         "page_id long, url string, html string").coalesce(1), path)
    rows = read_archives(spark, path, payloads=True).collect()
    assert sorted(bytes(r.payload).decode() for r in rows) == ["", "a", "b", "b", "b", "c"]
    assert len({r.record_id for r in rows}) == 6


def test_no_pages(spark):
    path = scratch_path(spark, "archive")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0


def test_repeated_ids_keep_every_payload(spark):
    pages = [(3, "known"), (5, "known"), (5, "new"), (5, "known"), (6, "new"), (7, "new"), (7, "new")]
    path = scratch_path(spark, "archive")
    write_archives(spark.createDataFrame([(k, None, v) for k, v in pages], "page_id long, url string, html string"), path)
    rows = read_archives(spark, path, payloads=True).collect()
    assert len(rows) == len(pages)
    texts = {r.record_id: bytes(r.payload).decode() for r in rows if r.record_type == "response"}
    found = [(int(r.record_id.rsplit(":")[-1][:-1]), texts[r.refers_to or r.record_id]) for r in rows]
    assert sorted(found) == sorted(pages) and sorted(texts.values()) == ["known", "new"]


def test_reads_version_1_0(spark, tmp_path):
    record = "WARC/1.{}\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:fake:{}>\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    texts = ["old", "as WARC/1.0 or WARC/1.1 says", "last"]
    (tmp_path / "old.warc").write_bytes("".join(record.format(k % 2, k, len(t), t) for k, t in enumerate(texts)).encode())
    rows = read_archives(spark, str(tmp_path), payloads=True).orderBy("offset").collect()
    assert [bytes(r.payload).decode() for r in rows] == texts
    assert rows[0].header.startswith("WARC-Type: resource")
