"""Archives of made-up pages: every record read back, by address, against plain grouping."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import pytest

from starload.llm import web_archive
from starload.llm.web_archive import archive_pages, find_captures, read_records, site_key

SCHEMA = "page_id long, url string, html string, payload string"


def made_up_pages() -> list[tuple]:
    rng = random.Random(4)
    texts = [f"<p>{rng.random()}</p>" for _ in range(30)] + ["a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nb", "ä€😀" * 20000, "", None]
    urls = ["https://www.example.com/a?b=1#c", "http://Example.com", "http://b.example.com:81/x", "not an address", "http://[bad", "a\tb\nc", "", None]
    rows = [(i, rng.choice(urls), rng.choice(texts), "x") for i in range(200)] + [(200 + i, urls[0], texts[0], None) for i in range(150)]
    return rows + [(None, urls[0], texts[1], "x"), (7, urls[1], "other text", "x"), rows[3], (900, urls[0], "once", "x")]


def expected(rows, least):
    payloads = [(r[0], (r[2] or "").encode()) for r in rows]
    largest = {}
    for i, p in payloads:
        if i is not None and len(p) >= least:
            largest[p] = max(largest.get(p, i), i)
    out = []
    for i, p in payloads:
        refers = largest.get(p) if i is not None and largest.get(p) != i else None
        out.append((i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if refers is None else "revisit", refers))
    return sorted(out, key=str)


@pytest.mark.parametrize("least,block,file_bytes", [(0, 3000, 1 << 30), (10, 7, 2000)])
def test_round_trip(spark, monkeypatch, tmp_path, least, block, file_bytes):
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", block)
    monkeypatch.setattr(web_archive, "FILE_BYTES", file_bytes)
    rows = [r for r in made_up_pages() if r[0] != 7]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    folder = f"{tmp_path}/archive"
    archive_pages(pages, folder, least_bytes=least)
    got = read_records(find_captures(spark, folder, pages), folder).collect()
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted((tuple(r[c] for c in columns) for r in got), key=str) == expected(rows, least)
    texts = {(r[0], (r[2] or "").encode()) for r in rows}
    assert all((r.page_id, bytes(r.payload)) in texts for r in got if r.record_type == "response")
    # Any reader of compressed archives can read the files from their start.
    whole = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "archive").glob("*.warc.gz"))
    assert whole.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") and whole.count(b"\r\nWARC-Record-ID: <urn:x-page:") == len(rows)


def test_single_pages_are_found(spark, tmp_path):
    rows = made_up_pages()
    folder = f"{tmp_path}/archive"
    archive_pages(spark.createDataFrame(rows, SCHEMA), folder)
    wanted = spark.createDataFrame([("http://www.example.com/a?b=1", 900), ("http://nowhere.example", 1), (rows[5][1], 5)], "url string, page_id long")
    got = read_records(find_captures(spark, folder, wanted), folder).collect()
    assert sorted(r.page_id for r in got) == [5, 900]
    assert find_captures(spark, folder, wanted.limit(0)).count() == 0


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], SCHEMA)
    archive_pages(pages, f"{tmp_path}/archive")
    assert find_captures(spark, f"{tmp_path}/archive", pages).count() == 0


def test_addresses_of_one_site_lie_together():
    assert site_key("https://www.Example.com:8080/a?b=1#c") == "com,example,www:8080)/a?b=1"
    assert site_key("http://example.com") == "com,example)/" and site_key(None) == "" and site_key("http://[bad") == "http://[bad"
