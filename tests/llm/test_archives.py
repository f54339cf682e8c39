"""Old web archives converted to WARC and read back."""

import gzip
import hashlib
import os
import uuid

from pyspark.sql import functions as F

from peerbook.llm import web_archives

PAGE = b"<p>" + b"made up for the test \xff\x00 \r\n\r\n" * 5


def _record(fields, block):
    return b" ".join([*fields, str(len(block)).encode()]) + b"\n" + block + b"\n"


def _archives(folder):
    """Made-up ARC files: version 1 plain, version 2 gzipped by record, with odd records."""
    v1 = [b"192.0.2.1", b"20010203040506", b"text/html"]
    v2 = [b"192.0.2.1", b"2002020304", b"text/html", b"200", b"-", b"-", b"0", b"b.arc"]
    http = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
    one = [_record([b"filedesc://a.arc", b"0.0.0.0", b"20010101000000", b"text/plain"], b"1 0 test\nURL IP-address ...\n"),
           _record([b"http://a/1 with space", *v1], http + PAGE), _record([b"http://a/2", *v1], http + b"short"),
           _record([b"dns:a", b"192.0.2.1", b"bad", b"text/dns"], b"a A 192.0.2.1"),
           _record([b"http://a/3", *v1], http)[:-10] + b"lost line\n"]
    two = [_record([b"filedesc://b.arc", b"0.0.0.0", b"20020101000000", b"text/plain"], b"2 0 test\nURL IP-address ...\n"),
           _record([b"http://b/1", *v2], http + PAGE), _record([b"http://b/2", *v2], http + b"short"),
           _record([b"http://b/3", *v2], b"HTTP/1.0 200 OK\n\n" + PAGE),
           _record([b"http://b/4", *v2], http + b"long" * 50)[:-60]]
    os.makedirs(folder)
    for name, data in (("a.arc", b"".join(one)), ("b.arc.gz", b"".join(map(gzip.compress, two))), ("c.arc", b"")):
        with open(f"{folder}/{name}", "wb") as f:
            f.write(data)


def test_old_archives_become_warc(spark, scratch):
    base = f"{scratch}/archives-{uuid.uuid4().hex}"
    _archives(f"{base}/arc")
    written = web_archives.warc_records(spark, f"{base}/arc")
    web_archives.write_warc(written, f"{base}/warc")
    assert sorted(written.collect()) == sorted(web_archives.warc_records(spark, f"{base}/arc").collect())
    records = web_archives.read_warc(spark, f"{base}/warc")
    rows = {r.url: r for r in records.collect() if r.url}
    assert {u: (r.record_type, r.date) for u, r in rows.items()} == {
        "http://a/1 with space": ("response", "2001-02-03T04:05:06Z"), "http://a/2": ("response", "2001-02-03T04:05:06Z"),
        "dns:a": ("resource", "2001-01-01T00:00:00Z"), "http://a/3": ("response", "2001-02-03T04:05:06Z"),
        "http://b/1": ("revisit", "2002-02-03T04:00:00Z"), "http://b/2": ("response", "2002-02-03T04:00:00Z"),
        "http://b/3": ("revisit", "2002-02-03T04:00:00Z"), "http://b/4": ("response", "2002-02-03T04:00:00Z")}
    assert bytes(rows["http://a/1 with space"].payload) == PAGE and bytes(rows["http://b/1"].payload) == b""
    assert rows["http://b/1"].refers_to == rows["http://a/1 with space"].record_id
    assert records.where("record_type = 'warcinfo'").count() == 2
    assert records.select("record_id").distinct().count() == 10
    got = {r.key: tuple(r)[1:] for r in web_archives.captures(records, F.col("url")).collect()}
    whole = (len(PAGE), hashlib.sha256(PAGE).hexdigest())
    assert got["http://b/3"] == (*whole, "revisit", "http://a/1 with space")
    assert got["http://a/1 with space"] == (*whole, "response", None) and got["http://b/2"][0] == 5


def test_a_wrong_length_loses_no_later_record():
    block = b"HTTP/1.0 200 OK\r\n\r\nhello"
    header = b"http://a/1 192.0.2.1 20010203040506 text/html "
    data = header + b"3\n" + block + b"\n" + header + b"%d\n" % len(block) + block + b"\n" + header + b"99\nHTTP"
    assert [(b, whole) for _, _, b, whole in web_archives.arc_records(data)] == [
        (b"HTT", True), (block, True), (b"HTTP", False)]
