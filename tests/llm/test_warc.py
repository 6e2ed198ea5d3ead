from __future__ import annotations

import hashlib
import io
import os
import random

import zstandard

from platewise.llm import warc

PAGES = "page_id long, url string, html string"


def made_up_pages(size=300):
    rng = random.Random(0)
    html = [None, "", "short", "<p>é한😀</p>\r\n\r\n" * 20, "x" * 3_000_000]
    while len(html) < size:
        html.append(rng.choice(html) if rng.random() < 0.3 else f"<b>{rng.random()}</b>" * rng.randrange(1, 400))
    urls = [None, "http://a.b/c?d=é f\r\nX: y", "http://a.b/"]
    return [(i, rng.choice(urls), h) for i, h in zip(rng.sample(range(-50, 5000), size), html)]


def test_round_trip(spark, tmp_path):
    rows = made_up_pages()
    first = {}
    for page_id, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", page_id)
    want = set()
    for page_id, _, html in rows:
        data = (html or "").encode()
        stays = len(data) < 100 or first[html] == page_id
        want.add((page_id, len(data), hashlib.sha256(data).hexdigest(), "response" if stays else "revisit",
                  None if stays else first[html]))
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert {tuple(r) for r in warc.page_archives(spark, str(tmp_path)).collect()} == want


def test_single_records_and_plain_decompression(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://a/", f"page {i} " * 300) for i in range(50)], PAGES)
    index = warc.write_archives(pages, str(tmp_path), frame_bytes=10_000)
    assert index.agg({"frame": "max"}).first()[0] > 2
    got = warc.read_records(index.filter("record_id IN ('urn:page:7', 'urn:page:31')"), str(tmp_path)).collect()
    assert {bytes(r["payload"]).decode()[:7].strip() for r in got} == {"page 7", "page 31"}
    whole = b""
    for name in os.listdir(tmp_path):
        with open(tmp_path / name, "rb") as f:
            whole += zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f.read()), read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\n") == 50


def test_odd_rows(spark, tmp_path):
    empty = warc.archive_and_read(spark.createDataFrame([], PAGES), f"{tmp_path}/a")
    assert empty.count() == 0
    text = "t" * 200
    rows = [(None, None, text), (None, None, None), (2, "u", text), (2, "u", text), (3, "u", text)]
    got = warc.archive_and_read(spark.createDataFrame(rows, PAGES), f"{tmp_path}/b").collect()
    assert sorted((str(r["page_id"]), r["record_type"], r["refers_to"]) for r in got) == [
        ("2", "response", None), ("2", "response", None), ("3", "revisit", 2), ("None", "response", None),
        ("None", "revisit", 2)]
