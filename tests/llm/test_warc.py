"""Web archives: exact round trips and damaged files. All pages are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random

import pytest

from credence.llm import warc
from credence.llm.warc import digest_name, read_archives, read_records, record_bytes, write_archives

PAGES = "page_id long, url string, html string, refers_to string, sha1 int"


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_pages_come_back(spark):
    rng = random.Random(1)
    long = "".join(map(chr, rng.choices(range(32, 0x2FF), k=300_000)))
    html = {0: "<p>a</p>", 3: "<p>a</p>", 4: long, 5: None, 6: "", 7: long, 8: "WARC/1.1\r\n\r\n", 2: "\U0001F600 \r\n\r\n"}
    rows = [(i, f"http://x.example/{i}", text, "x", 1) for i, text in html.items()]
    rows += [(9, None, "null url", "x", 1), (10, "http://x.example/\r\nWARC-Type: no é", "odd url", "x", 1),
             (None, "u", "<p>a</p>", "x", 1), (0, "again", "<p>a</p>", "x", 1)]
    manifest = write_archives(spark.createDataFrame(rows, PAGES).repartition(3))
    found = read_archives(manifest).collect()
    assert manifest.count() == 3 and len(found) == len(rows)
    held = {r.page_id: bytes(r.payload).decode() for r in found if r.payload is not None}
    first = {3: 0, None: 0, 7: 4, 6: 5}
    for row in found:
        text = next(r[2] for r in rows if r[0] == row.page_id)
        assert (row.payload_bytes, row.payload_digest) == (len((text or "").encode()), _digest(text))
        assert (row.record_type, row.refers_to) == (
            ("revisit", first[row.page_id]) if row.page_id in first else ("response", None))
        assert held[first.get(row.page_id, row.page_id)] == (text or "")
    urls = {r.page_id: r.url for r in found if r.page_id in (4, 9, 10)}
    assert urls == {4: "http://x.example/4", 9: None, 10: "http://x.example/%0D%0AWARC-Type:%20no%20é"}


def test_short_payloads_can_stay_responses(spark):
    pages = spark.createDataFrame([(i, "u", text, "", 0) for i, text in enumerate(["ab", "ab", "abc", "abc"])], PAGES)
    found = read_archives(write_archives(pages, least_bytes=3), with_payload=False)
    assert {(r.page_id, r.refers_to, r.payload) for r in found.collect()} == {
        (0, None, None), (1, None, None), (2, None, None), (3, 2, None)}


def test_full_archives_are_followed_by_new_ones(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 1)
    pages = spark.createDataFrame([(i, "u", str(i), "", 0) for i in range(5)], PAGES).coalesce(1)
    manifest = write_archives(pages)
    assert [r.n_records for r in manifest.collect()] == [1] * 5
    assert read_archives(manifest).count() == 5


def test_empty_table(spark):
    assert read_archives(write_archives(spark.createDataFrame([], PAGES))).collect() == []


def test_damaged_archives_are_refused():
    payload = random.Random(0).randbytes(50_000)
    record = record_bytes(1, "u", payload, digest_name(hashlib.sha1(payload).digest()), None, "2020-01-01T00:00:00Z")
    assert [r.payload for r in read_records(io.BytesIO(record * 2))] == [payload] * 2
    plain = gzip.decompress(record)
    shorter = plain.replace(b"Content-Length: 50", b"Content-Length: 49")
    damaged = [record[:-20000], gzip.compress(plain[:-9] + b"x" + plain[-8:]), gzip.compress(plain[:-4]),
               gzip.compress(plain + b"x"), gzip.compress(shorter), gzip.compress(plain[:100])]
    for archive in damaged:
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(archive)))
