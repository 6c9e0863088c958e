import base64
import hashlib
import os

import pytest

from orderlake.llm.warc import read_pages, read_records, reassembled, unchunked, write_archives
from orderlake.session import fresh_folder

PAGE = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def pages(spark):
    given = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "pages.parquet"))
    long = "é€ WARC/1.1\r\n\r\n" * 20000
    # Made-up rows: equal, empty, null and very long pages, a repeated id, no id, a URL with a line end.
    odd = [(901, "u", "same"), (902, "v", "same"), (903, None, None), (904, "w", ""), (905, "x", long), (906, "y", long),
           (907, "z", "x" * 65536), (908, "a\nb c", "twice"), (908, "a", "twice"), (None, None, "same"), (None, "n", "n")]
    return given.select("page_id", "url", "html").unionByName(spark.createDataFrame(odd, PAGE)).cache()


def test_round_trip(spark, pages):
    path = fresh_folder(spark, "test_warc")
    write_archives(pages, path)
    rows = pages.collect()
    latest = {}
    for r in rows:
        if r["page_id"] is not None:
            latest[r["html"] or ""] = max(r["page_id"], latest.get(r["html"] or "", -1))
    want, seen = [], set()
    for r in rows:
        body, page = r["html"] or "", r["page_id"]
        original = None if page is None or (latest[body] == page and (page, body) not in seen) else str(latest[body])
        seen.add((page, body))
        digest = base64.b32encode(hashlib.sha1(body.encode()).digest()).decode()
        want.append((None if page is None else str(page), len(body.encode()), digest, "revisit" if original else "response",
                     original, None if original else hashlib.md5(body.encode()).hexdigest()))
    got = [(r["page"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"],
            None if r["payload"] is None else hashlib.md5(r["payload"]).hexdigest()) for r in read_pages(spark, path).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    told = read_pages(spark, path, payloads=False).drop("record_id").collect()
    assert sorted(map(tuple, told), key=str) == sorted([g[:5] for g in got], key=str)
    assert read_records(spark, path).where("type = 'continuation'").count() > 5


def test_different_pages_under_one_id(spark):
    # Made-up pages: long ones without an id, with an empty one and with a repeated one, which another page revisits.
    a, b = "a" * 70000, "b" * 80000
    rows = [(None, "u", a), (None, "v", b), ("", "u", a), ("7", "u", a), ("7", "v", b), ("5", "w", b)]
    path = fresh_folder(spark, "test_warc")
    write_archives(spark.createDataFrame(rows, "page_id string, url string, html string"), path)
    got = [(r["page"], r["payload_bytes"], r["refers_to"]) for r in read_pages(spark, path).collect()]
    assert sorted(got, key=str) == sorted([(None, 70000, None), (None, 80000, None), ("", 70000, "7"), ("7", 70000, None),
                                           ("7", 80000, None), ("5", 80000, "7")], key=str)


def test_missing_segments_are_an_error(spark, pages):
    path = fresh_folder(spark, "test_warc")
    write_archives(pages.where("page_id = 905"), path)
    records = read_records(spark, path)
    whole = read_records(spark, path, segmented=False)
    assert (reassembled(whole, records).count(), whole.count()) == (1, 0)
    for lost in (2, records.count()):
        with pytest.raises(Exception, match="incomplete segments"):
            reassembled(whole, records.where(f"segment <> {lost}")).collect()


def test_small_payloads_and_empty_tables(spark, pages):
    path = fresh_folder(spark, "test_warc")
    write_archives(pages.where("page_id in (901, 902)"), path, least_revisit=5)
    assert {r["record_type"] for r in read_pages(spark, path).collect()} == {"response"}
    path = fresh_folder(spark, "test_warc")
    write_archives(pages.where("false"), path)
    assert read_pages(spark, path).count() == 0


def test_unchunked():
    assert unchunked(b"HTTP/1.1 200 OK\r\ntransfer-encoding: chunked\r\n\r\n3;x=1\r\nab\n\r\n1\r\nc\r\n0\r\n\r\n") == b"ab\nc"
    assert unchunked(b"HTTP/1.1 200 OK\r\n\r\n3\r\n") == b"3\r\n"
