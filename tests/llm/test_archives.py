"""Tests of WARC archives against the pages written to them; all pages are made up for the tests."""

import base64
import gzip
import hashlib
import random

from pyspark.sql import functions as F

from ledgerlake.llm import jobs, warc

PAGES = "page_id long, url string, html string"


def _pages() -> list[tuple]:
    noise = random.Random(4)
    html = ["", None, "<p>same</p>", "é 日本 🙂", "\r\n\r\nWARC/1.1\r\n\r\n", "x" * 200_000,
            *("".join(chr(noise.randrange(32, 1000)) for _ in range(noise.randrange(3000))) for _ in range(60))]
    html += ["<p>same</p>", "", "x" * 200_000, *html[10:20]]
    return [(i * 3 - 30, None if i % 5 == 0 else f"http://site.example/{i}", h) for i, h in enumerate(html)]


def test_pages_come_back_with_digests_and_revisits(spark, tmp_path):
    pages = _pages()
    spark.createDataFrame(pages, PAGES).repartition(4).write.parquet(f"{tmp_path}/pages.parquet")
    payload = {i: (h or "").encode() for i, _, h in pages}
    first = {}
    for i in sorted(payload):
        first.setdefault(payload[i], i)
    expected = {(i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(),
                 "response" if first[p] == i else "revisit", None if first[p] == i else first[p])
                for i, p in payload.items()}
    found = jobs.archived_pages(spark, str(tmp_path)).collect()
    assert len(found) == len(pages) and {tuple(r) for r in found} == expected


def test_ranges_smaller_than_a_file_give_every_record_once(spark):
    archives = warc.write_archives(spark.createDataFrame(_pages(), PAGES).coalesce(1))
    whole = sorted(map(tuple, warc.read_archives(archives).collect()), key=str)
    size = archives.agg(F.sum("bytes")).first()[0]
    for step in (size // 7, 997):
        parts = warc.read_archives(archives, range_bytes=step)
        assert parts.rdd.getNumPartitions() >= size // step
        assert sorted(map(tuple, parts.collect()), key=str) == whole
    assert len(whole) == len(_pages())
    assert {r[6].decode() for r in whole if r[1] == "response"} == {h or "" for _, _, h in _pages()}


def test_only_payloads_of_the_least_size_are_revisited(spark):
    pages = spark.createDataFrame([(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")], PAGES)
    found = warc.read_archives(warc.write_archives(pages, least_bytes=3)).collect()
    assert sorted((r["record_id"], r["refers_to"]) for r in found if r["record_type"] == "revisit") == [
        ("<urn:page:4>", "<urn:page:3>")]


def test_damaged_records_are_passed_over(spark, tmp_path):
    records = [warc.record(i, None, b"page %d" % i, b"", None, False, "2000-01-01T00:00:00Z") for i in range(5)]
    records[2] = records[2][:40] + b"\x00" * 20 + records[2][60:]
    data = b"".join([*records, b"no archive", gzip.compress(b"something else")])
    (tmp_path / "a.warc.gz").write_bytes(data)
    archives = spark.createDataFrame([(f"{tmp_path}/a.warc.gz", len(data))], "path string, bytes long")
    assert sorted(r["payload"] for r in warc.read_archives(archives).collect()) == [b"page 0", b"page 1", b"page 3", b"page 4"]


def test_repeated_and_missing_page_ids_and_no_pages(spark):
    pages = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, None, "a"), (None, "u", "b")], PAGES)
    found = warc.read_archives(warc.write_archives(pages)).collect()
    assert sorted((r["record_id"], r["record_type"]) for r in found) == [
        ("<urn:page:1>", "response"), ("<urn:page:1>", "response"), ("<urn:page:>", "response"), ("<urn:page:>", "response")]
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0
