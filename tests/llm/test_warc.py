"""Archives hold every page and give each record back by itself."""

import gzip
import hashlib
import pathlib

from buildscope.llm import warc


def test_archives_give_pages_back(spark, tmp_path):
    # made-up pages: shared payloads, odd addresses, nulls and text that looks like the format
    big = "<p>é</p>" * 200
    rows = [(1, "http://a/1", big), (2, "http://a/2\r\nX: y", big), (3, None, big), (4, "http://b", "short"),
            (5, "http://b", "short"), (6, "http://c", None), (7, "", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"),
            (8, "u", "x" * 1000), (9, "u", "x" * 1000), (10, "u", "x" * 999), (11, "u", "x" * 999), (None, "n", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, str(tmp_path / "streams"))
    index = warc.normalise_archives(spark, str(tmp_path / "streams"), str(tmp_path / "members"))
    found = {r.record_id: r for r in warc.read_records(index).collect()}
    assert len(found) == len(rows)
    stored_once = {1: 3, 2: 3, 8: 9}
    for page_id, url, html in rows:
        record = found[f"<urn:page:{'' if page_id is None else page_id}>"]
        payload = (html or "").encode()
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == "sha1:" + hashlib.sha1(payload).hexdigest()
        if page_id in stored_once:
            assert (record.record_type, record.payload) == ("revisit", None)
            assert record.refers_to == f"<urn:page:{stored_once[page_id]}>"
        else:
            assert (record.record_type, record.refers_to, bytes(record.payload)) == ("response", None, payload)
    # the new files hold the same records, in the same order, as the streams
    flat = {gzip.decompress(p.read_bytes()) for p in pathlib.Path(tmp_path / "streams").glob("*.gz")}
    assert {gzip.decompress(p.read_bytes()) for p in pathlib.Path(tmp_path / "members").glob("*.gz")} == flat
    one = index.where("record_id = '<urn:page:7>'").first()
    data = pathlib.Path(one.archive).read_bytes()[one.offset:one.offset + one.length]
    assert gzip.decompress(data).endswith(rows[6][2].encode() + b"\r\n\r\n")


def test_no_pages_give_empty_archives(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(none, str(tmp_path / "streams"))
    index = warc.normalise_archives(spark, str(tmp_path / "streams"), str(tmp_path / "members"))
    assert index.count() == warc.read_records(index).count() == 0
