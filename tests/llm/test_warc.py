import hashlib
import io

import pytest
import zstandard

from diaryfuse.llm import jobs, warc


def expected(pages):
    first = {}
    for page, html in sorted(pages):
        first.setdefault(html or "", page)
    found = {}
    for page, html in pages:
        data = (html or "").encode()
        original = first[html or ""] if len(data) >= 100 else page
        found[page] = (len(data), hashlib.sha256(data).hexdigest(), "response" if original == page else "revisit",
                       None if original == page else original, None)
    return found


def test_round_trip_of_the_whole_table(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    found = {r.page_id: tuple(r)[1:] for r in jobs.archive_pages(spark, f"{data_root}/sf0.01").collect()}
    assert found == expected([(r.page_id, r.html) for r in pages.collect()])


def test_odd_pages(spark, scratch):
    long = "é" * 50
    rows = [(4, "http://a/\r\nWARC-Type: x", long), (2, None, long), (3, "u", None), (1, "u", ""), (9, "u", "x" * 99), (8, "u", "x" * 99),
            (7, "http://b/ü", "\r\n\r\n" * 40)]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, digest string")
    found = warc.read_archives(spark, warc.write_archives(table, f"file://{scratch}/a")).collect()
    assert {int(r.record_id[12:-1]): (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to and int(r.refers_to[12:-1]), r.problem)
            for r in found} == expected([(i, h) for i, _, h in rows])
    assert next(r.payload for r in found if r.record_id == "<urn:x-page:7>").decode() == "\r\n\r\n" * 40
    assert warc.read_archives(spark, warc.write_archives(table.limit(0), f"file://{scratch}/b")).count() == 0


def test_damaged_records_are_told():
    page = {"page_id": 1, "url": "u", "payload": b"abc", "digest": hashlib.sha256(b"abc").hexdigest(), "refers_to": None}
    record = warc._record(page, "2024-01-01T00:00:00Z")
    assert warc.parse(record)["problem"] is None
    assert "digest" in warc.parse(record.replace(b"\r\n\r\nabc", b"\r\n\r\nabd"))["problem"]
    assert "content-length" in warc.parse(record + b"x")["problem"]
    assert "warc-date" in warc.parse(record.replace(b"WARC-Date", b"Date"))["problem"]
    packed = zstandard.ZstdCompressor().compress(record)
    assert list(warc.frames(io.BytesIO(packed * 3))) == [record] * 3  # an archive without a dictionary
    with pytest.raises(ValueError):
        list(warc.frames(io.BytesIO(packed[:-5])))
