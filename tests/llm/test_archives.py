"""Archives of pages made up for the tests, read back and compared row by row."""

from __future__ import annotations

import hashlib
import os

from marquee.llm import warc
from marquee.llm.queries import archived_pages

SCHEMA = "page_id long, url string, html string, payload_digest string"


def expected_records(pages) -> list[tuple]:
    payloads = [(k, (html or "").encode()) for k, _, html, _ in pages]
    found = []
    for k, payload in payloads:
        same = [other for other, p in payloads if p == payload and other is not None]
        revisits = len(payload) >= 100 and k is not None and min(same) < k
        digest = hashlib.sha256(payload).hexdigest()
        found.append((k, len(payload), digest, "revisit" if revisits else "response", min(same) if revisits else None))
    return sorted(found, key=repr)


def test_records_match_a_search_for_equal_payloads(spark, scratch):
    long, other = "é<p>\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n" * 20, "x" * 99
    pages = [
        (5, "http://a/1", long, "clash"), (5, "http://a/2", long + "\r\n\r\n", None), (3, "u r\nl", long, None), (3, None, long, None),
        (None, "n", long, None), (7, "", other, None), (8, None, other, None), (9, "e", None, None), (10, "e", "", None),
        (11, "big", "<b>" * 3_000_000, None), (12, "big", "<b>" * 3_000_000, None), (13, "end", other + "\r\n\r\n", None),
    ]
    path = os.path.join(scratch, "archives")
    warc.write_archives(spark.createDataFrame(pages, SCHEMA).repartition(3), path)
    found = warc.read_archives(spark, path).collect()
    rows = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found]
    assert sorted(rows, key=repr) == expected_records(pages)
    stored = {r.payload_digest: bytes(r.payload) for r in found if r.record_type == "response"}
    assert set(stored) == {r.payload_digest for r in found}
    assert all(hashlib.sha256(payload).hexdigest() == digest for digest, payload in stored.items())


def test_archives_are_split_at_records_wherever_tasks_start(spark, scratch):
    path = os.path.join(scratch, "archives")
    pages = [(k, f"u{k}", "line\r\n\r\n" * (k % 40), None) for k in range(500)]
    warc.write_archives(spark.createDataFrame(pages, SCHEMA).coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7001")
    try:
        found = warc.read_archives(spark, path)
        assert found.rdd.getNumPartitions() > 10
        rows = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(rows, key=repr) == expected_records(pages)


def test_archives_of_the_pages_table(spark, odd):
    pages = [(r.page_id, r.url, r.html, None) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    assert sorted(map(tuple, archived_pages(spark, odd).collect()), key=repr) == expected_records(pages)
