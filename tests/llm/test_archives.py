"""Pages written into web archives come back whole; equal payloads are stored once."""

import base64
import hashlib
import os

import pytest

from armscope.llm import warc
from armscope.llm.warc import archived_pages, page_of, read_archives, write_archives
from armscope.sources.results import work_folder

# Made-up pages; one payload looks like the start of another record.
PAGES = [(1, "http://a.example/x y", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (2, None, "é" * 70_000),
         (3, "http://a.example/3", "é" * 70_000), (4, "http://a.example/4", None), (5, "http://a.example/5", ""),
         (5, "http://a.example/5", ""), (None, "http://a.example/none", "")]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_round_trip_filters_and_revisits(spark, compression):
    path = work_folder(spark, "test-archives")
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1), path, compression)
    read = read_archives(spark, path)
    rows = {(r.page, r.record_type, r.to, r.payload_bytes) for r in read.select(
        page_of(read.record_id).alias("page"), "record_type", page_of(read.refers_to).alias("to"), "payload_bytes").collect()}
    assert rows == {("1", "response", None, len(PAGES[0][2])), ("2", "response", None, 140_000),
                    ("3", "revisit", "2", 140_000), ("4", "response", None, 0), ("5", "revisit", "4", 0),
                    (None, "response", None, 0)}
    (one,) = read.where("target_uri = 'http://a.example/x%20y'").collect()
    assert bytes(one.payload) == PAGES[0][2].encode()
    assert read.where("record_type = 'revisit' and payload_bytes > 0").count() == 1
    assert read_archives(spark, path, payloads=False).where("payload is not null").count() == 0


def test_every_page_comes_back(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    want = {(r.page_id, len((r.html or "").encode()), base64.b32encode(hashlib.sha1((r.html or "").encode()).digest()).decode())
            for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    assert {tuple(r[:3]) for r in archived_pages(spark, folder).collect()} == want


def test_paths_of_sparks_object_stores_are_understood():
    assert warc.reader_uri("s3a://bucket/a/b") == "s3://bucket/a/b"
    assert warc.reader_uri("file:/tmp/a") == "file:/tmp/a" and warc.reader_uri("/tmp/a") == "/tmp/a"
    store, path = warc.file_system("s3a://bucket/a/b?region=eu-west-1")
    assert store.type_name == "s3" and path == "bucket/a/b"
