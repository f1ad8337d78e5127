import base64
import gzip
import hashlib

from vitrine.llm import warc
from vitrine.session import run_folder

PAGES = [(1, "http://a/x", "é one"), (2, "http://a/\r\nEvil: 1", "é one"), (3, None, None), (4, "u", ""), (5, "u", "x\r\n\r\ny" * 9000), (5, "u", "x\r\n\r\ny" * 9000), (None, "n", "é one"), (None, None, "alone"), (0, "z", "é one")]


def test_records_come_back_whole(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 300)
    folder = run_folder(spark, "test")
    index = warc.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), folder)
    got = warc.read_records(index).collect()
    first = {}
    for i, _, html in PAGES:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    want = []
    for i, _, html in PAGES:
        payload = (html or "").encode()
        refers = first.get(html or "") if first.get(html or "") != i else None
        sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((i, len(payload), sha1, "revisit" if refers is not None else "response", refers, None if refers is not None else payload))
    assert sorted(map(str, want)) == sorted(str((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload))) for r in got)
    some = index.where("page_id = 5").collect()
    assert len(some) == 2 and warc.read_records(index.where("page_id = 5")).count() == 2
    with open(some[0].file.removeprefix("file://"), "rb") as f:
        assert gzip.decompress(f.read()).startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_only_large_payloads_are_revisited_and_empty_tables_work(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    index = warc.write_archives(pages, run_folder(spark, "test"), least_revisit_bytes=3)
    assert {r.page_id for r in index.where("refers_to is not null").collect()} == {1, 2, None}
    assert warc.read_records(warc.write_archives(pages.limit(0), run_folder(spark, "test"))).count() == 0


def test_neighbouring_ranges_are_read_together():
    rows = [("a", 0, 10), ("a", 10, 10), ("a", 20 + warc.GAP_BYTES + 1, 5), ("b", 0, warc.REQUEST_BYTES), ("b", warc.REQUEST_BYTES, 1)]
    assert [(f, len(r)) for f, r in warc._requests(iter(rows))] == [("a", 2), ("a", 1), ("b", 1), ("b", 1)]
