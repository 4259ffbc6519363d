"""Archives read back, with the marks of equal payloads."""

from __future__ import annotations

import hashlib

import pytest
import zstandard

from rillet.llm import archives

ROWS = [(5, "http://a/5", "x" * 100), (3, "http://a/3\n", "x" * 100), (4, None, "x" * 99), (6, "u", "x" * 99), (7, "u", None),
        (8, "u", ""), (None, "u", "é" * 60), (9, "u", "é" * 60), (2, "u", "\x00\r\n\r\n<p>" * 50_000), (3, "u", "x" * 100)]


def test_records_read_back_as_written(spark, tmp_path):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS _page")
    archives.write_archives(pages, f"{tmp_path}/out")
    found = archives.read_archives(spark, f"{tmp_path}/out").collect()

    def expected(page_id, html):
        data = (html or "").encode()
        same = [i for i, _, h in ROWS if h == html and i is not None] if len(data) >= 100 else []
        first = min(same, default=page_id)
        response = first == page_id
        return (page_id, "response" if response else "revisit", None if response else first, len(data),
                hashlib.sha256(data).hexdigest(), data if response else None)

    def order(row):
        return tuple((v is None, v) for v in row)
    assert sorted([(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload)
                    if r.payload is not None else None) for r in found], key=order) == \
        sorted([expected(i, h) for i, _, h in ROWS], key=order)


def test_an_empty_table_has_no_records(spark, tmp_path):
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/out")
    assert archives.read_archives(spark, f"{tmp_path}/out").count() == 0


def test_damaged_records_are_refused():
    digest = hashlib.sha256(b"page").hexdigest()
    record = archives.make_record(1, "u", b"page", digest, None, "2026-03-02T00:00:00Z")
    assert archives.parse_record(record)["payload"] == b"page"
    for damaged in (record[:-1], record.replace(b"page\r", b"pagE\r"), record.replace(b"WARC/1.1", b"WORC/1.1"),
                    record.replace(b"WARC-Date", b"WARC-Day"), record.replace(b"msgtype=response\r\nContent-Length: ", b"x\r\nContent-Length: 1")):
        with pytest.raises(ValueError):
            archives.parse_record(damaged)
    frame = zstandard.compress(record)
    for dictionary in (b"", zstandard.compress(b"words of a page")):  # it may be compressed itself
        head = archives.DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary
        assert [r["page_id"] for r in archives.read_archive(head + frame + archives.BETWEEN + frame)] == [1, 1]
    with pytest.raises(ValueError):
        list(archives.read_archive(frame[:-9]))
