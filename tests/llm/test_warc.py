"""WARC archives: round trips, revisits and damaged records."""

import base64
import gzip
import hashlib
import io

import pytest

from cinerank.llm import warc


def round_trip(spark, rows, folder, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int")
    archives = warc.write_archives(warc.mark_revisits(pages, **options), folder, "2024-01-01T00:00:00Z")
    return archives, warc.read_archives(archives)


def test_round_trip(spark, scratch_dir):
    rows = [
        (1, "http://a.example/x y\r\nWARC-Type: fake", "<p>Grüße</p>\r\n\r\nmore", 0), (2, None, None, 0), (3, "http://b.example", "", 0),
        (4, "http://c.example", "same", 0), (9, "http://d.example", "same", 0), (7, "http://e.example", "same", 0), (5, "u", "WARC/1.1\r\n" * 99_999, 0),
    ]
    _, read = round_trip(spark, rows, scratch_dir)
    found = {int(r.record_id): r for r in read.collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 7, 9]
    last = {1: None, 2: 3, 3: None, 4: 9, 5: None, 7: 9, 9: None}
    for key, _, html, _ in rows:
        payload, row = (html or "").encode(), found[key]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("revisit", str(last[key])) if last[key] else ("response", None))
        assert row.payload == (None if last[key] else payload)
    assert found[1].url == "http://a.example/x%20y%0D%0AWARC-Type:%20fake"


def test_small_payloads_are_stored_again(spark, scratch_dir):
    rows = [(1, "u", "ab", 0), (2, "u", "ab", 0), (2, "u", "ab", 0), (3, "u", "abc", 0), (4, "u", "abc", 0), (None, "u", "abc", 0)]
    _, read = round_trip(spark, rows, scratch_dir, revisit_from=3)
    kinds = sorted((r.record_id or "", r.record_type) for r in read.collect())
    assert kinds == [("", "response"), ("1", "response"), ("2", "response"), ("2", "response"), ("3", "revisit"), ("4", "response")]


def test_no_pages(spark, scratch_dir):
    assert round_trip(spark, [], scratch_dir)[1].collect() == []


def test_each_record_is_a_gzip_member_and_damage_is_found(spark, scratch_dir):
    archives, _ = round_trip(spark, [(1, "u", "first", 0), (2, "u", "second", 0)], scratch_dir)
    records = [m for r in archives.collect() for m in warc.members(open(r.path, "rb"))]
    assert len(records) == 2 and all(r.startswith(b"WARC/1.1\r\n") for r in records)
    assert b"".join(gzip.open(r.path).read() for r in archives.collect()) == b"".join(records)
    # Deliberately corrupted for the test.
    with pytest.raises(ValueError, match="digest"):
        warc.parse(records[0].replace(b"first", b"fjrst").replace(b"second", b"sec0nd"))
    with pytest.raises(ValueError, match="framing"):
        warc.parse(records[0][:-6])
    with pytest.raises(EOFError):
        list(warc.members(io.BytesIO(gzip.compress(records[0])[:-9])))


def record(kind, block, *headers):
    lines = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:1>", *headers, f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_records_of_other_writers(spark, scratch_dir):
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nbody"
    records = [
        record("warcinfo", b"software: other\r\n\r\n", "Content-Type: application/warc-fields"),
        record("request", b"GET / HTTP/1.1\r\n\r\n", "Content-Type: application/http; msgtype=request"),
        record("response", http, "Content-Type: application/http;msgtype=response", "WARC-Payload-Digest: sha256:00"),
        record("resource", b"plain\r\n\r\ntext", "Content-Type: text/plain"),
    ]
    with open(f"{scratch_dir}/other.warc.gz", "wb") as file:
        file.write(b"".join(map(gzip.compress, records)))
    found = warc.read_archives(spark.createDataFrame([(f"{scratch_dir}/other.warc.gz",)], "path string")).collect()
    assert [(r.record_type, bytes(r.payload)) for r in found] == [
        ("warcinfo", b"software: other\r\n\r\n"), ("request", b""), ("response", b"body"), ("resource", b"plain\r\n\r\ntext")]


def test_an_archive_cut_anywhere_is_noticed():
    members = [gzip.compress(record("resource", text)) for text in (b"one", b"two")]
    whole = b"".join(members)
    for end in range(1, len(whole)):
        if end != len(members[0]):
            with pytest.raises(EOFError):
                list(warc.members(io.BytesIO(whole[:end])))
