"""WARC archives: round trips of pages, links between records, and odd rows made up here."""

from __future__ import annotations

import hashlib

import pytest

LONG = "<p>made up</p>\r\n\r\n" * 9
PAGES = [
    (5, "http://a.example/x y", LONG),
    (3, "http://a.example/x?q=1", LONG),
    (9, None, LONG),
    (1, "http://b.example", "short"),
    (2, "http://b.example", "short"),
    (4, "b.example/\r\nWARC/1.1", None),
    (6, "", "WARC/1.1\r\nWARC-Type: response\r\n\r\n" + "é" * 50_000),
    (None, "http://c.example", LONG),
]


def test_round_trip(spark, scratch_dir):
    from reelstat.llm.warc import assemble_captures, read_archives, write_archives

    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, record_type string")
    write_archives(pages, f"{scratch_dir}/archives")
    rows = assemble_captures(read_archives(spark, f"{scratch_dir}/archives")).collect()
    assert len(rows) == len(PAGES)
    found = {r.metadata[0]["fields"].get("page-id"): r for r in rows}
    for page_id, _, html in PAGES:
        row = found[None if page_id is None else str(page_id)]
        again = page_id in (5, 9)
        assert row.capture.record_type == ("revisit" if again else "response")
        assert row.capture.payload.decode() == ("" if again else html or "")
        assert row.request.concurrent_to == [row.capture.record_id]
        if again:
            assert row.capture.refers_to == found["3"].capture.record_id
    assert found["5"].capture.target_uri == "http://a.example/x%20y"


def test_pages_table(spark, scratch_dir):
    from reelstat.llm.warc import archived_pages

    spark.createDataFrame([*PAGES, PAGES[0]], "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    got = {tuple(r) for r in archived_pages(spark, scratch_dir).collect()}
    want = set()
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        again = page_id in (5, 9)
        want.add((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", 3 if again else None))
    assert got == want


def test_no_pages(spark, scratch_dir):
    from reelstat.llm.warc import archived_pages

    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    assert archived_pages(spark, scratch_dir).count() == 0


def test_links_either_way(spark):
    from reelstat.llm.warc import assemble_captures

    # The response names its request, the metadata names the request.
    rows = [("r", "response", ["q"]), ("q", "request", []), ("m", "metadata", ["q"]), ("x", "metadata", ["gone"]), ("s", "resource", [])]
    records = spark.createDataFrame([*rows, rows[0]], "record_id string, record_type string, concurrent_to array<string>")
    got = {r.capture.record_id: (r.request and r.request.record_id, [m.record_id for m in r.metadata]) for r in assemble_captures(records).collect()}
    assert got == {"r": ("q", ["m"]), "s": (None, [])}


def test_broken_archives():
    from reelstat.llm.warc import parse_records

    record = b"WARC/1.0\r\nWARC-Type: metadata\r\nWARC-Record-ID: <a>\r\nX: folded\r\n line\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    assert [r["payload"] for r in parse_records(record * 2)] == [b"abcd"] * 2
    assert not list(parse_records(b""))
    for bad in (record[:-6], b"<html>"):
        with pytest.raises(ValueError):
            list(parse_records(bad))
