"""Round trips through web archives."""

from __future__ import annotations

import gzip
from base64 import b32encode
from datetime import datetime
from hashlib import sha1

import pytest

from seasonlab.llm.warc import assemble_captures, read_records, write_captures

SCHEMA = "capture_id long, uri string, date timestamp, payload string, request string, metadata string"
AT = datetime(2025, 3, 1)


def capture(i, payload, request="GET / HTTP/1.1\r\n\r\n", metadata="note: x\r\n"):
    return i, f"http://host.example/{i}", AT, payload, request, metadata


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, tmp_path, least):
    odd = "WARC/1.0\r\nContent-Length: 3\r\n\r\n\r\n\r\nü\n"
    rows = [capture(1, "same text"), capture(2, odd), capture(3, "same text"), capture(4, None), capture(5, ""),
            capture(6, "same text", None, None), capture(7, "y" * 200_000), capture(None, "no number"), capture(2, odd),
            (8, None, None, "bare", None, None)]
    write_captures(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/a", min_revisit_bytes=least)
    found = assemble_captures(read_records(spark, f"{tmp_path}/a", with_payload=True)).collect()
    assert len(found) == 9
    by_uri = {r.response.uri: r for r in found}
    names = {r.capture_id: r.response.uri for r in found}
    for i, uri, _, payload, request, metadata in rows:
        r, data = by_uri[uri], (payload or "").encode()
        again = {1: 6, 3: 6, **({4: 5} if least == 0 else {})}.get(i)
        assert (r.response.payload_bytes, r.response.payload_digest) == (len(data), b32encode(sha1(data).digest()).decode())
        assert r.response.type == ("revisit" if again else "response")
        assert names.get(r.response.refers_to) == (f"http://host.example/{again}" if again else None)
        assert r.response.payload == (b"" if again else data)
        assert (r.request is not None) == (request is not None)
        assert [m.fields for m in r.metadata] == ([{"note": "x"}] if metadata else [])


def record(kind, name, *lines, block=b""):
    head = [b"WARC/1.0", b"WARC-Type: " + kind, b"WARC-Record-ID: " + name, *lines, b"Content-Length: %d" % len(block)]
    return b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_records_joined_over_others_and_alone(spark, tmp_path):
    members = [record(b"response", b"<r>", b"WARC-Concurrent-To: <q>"), record(b"request", b"<q>"),
               record(b"metadata", b"<m>", b"warc-concurrent-to: <q>"), record(b"request", b"<lost>"),
               record(b"request", b"<s>", b"WARC-Concurrent-To: <r>"), record(b"request", b"<t>", b"WARC-Concurrent-To: <r>"), record(b"warcinfo", b"<i>")]
    (tmp_path / "x.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    found = {r.capture_id: r for r in assemble_captures(read_records(spark, str(tmp_path))).collect()}
    assert found["<r>"].request.record_id == "<q>" and [m.record_id for m in found["<r>"].metadata] == ["<m>"]
    assert [m.record_id for m in found["<r>"].other_requests] == ["<s>", "<t>"] and found["<lost>"].other_requests == []
    assert found.keys() == {"<r>", "<lost>"}  # the archive's own description is no capture
    assert found["<lost>"].response is None and found["<lost>"].request.record_id == "<lost>"


def test_broken_archive_fails(spark, tmp_path):
    (tmp_path / "x.warc").write_bytes(record(b"response", b"<r>", block=b"abc")[:-6])
    with pytest.raises(Exception, match="ends within record"):
        read_records(spark, str(tmp_path)).collect()


def test_no_captures(spark, tmp_path):
    write_captures(spark.createDataFrame([], SCHEMA), f"{tmp_path}/a")
    assert assemble_captures(read_records(spark, f"{tmp_path}/a")).collect() == []


def test_line_breaks_in_a_uri(spark, tmp_path):
    rows = [(1, "http://host.example/\r\nContent-Length: 0\n", AT, "text", None, None)]
    write_captures(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/a")
    row = read_records(spark, f"{tmp_path}/a").first()
    assert (row.uri, row.payload_bytes) == ("http://host.example/%0D%0AContent-Length: 0%0A", 4)


def test_archives_are_read_in_parts(spark, tmp_path):
    """Records that cross many batches of lines, in files that share a task; the last one breaks off."""
    block = b"HTTP/1.1 200 OK\r\n\r\n" + b"\n\r\n \xff" * 60_000
    for name in "ab":
        with gzip.open(tmp_path / f"{name}.warc.gz", "wb") as archive:
            for i in range(30):
                archive.write(record(b"response", b"<%s%d>" % (name.encode(), i), b"Content-Type: application/http", block=block))
    found = read_records(spark, str(tmp_path)).collect()
    digest = b32encode(sha1(block[19:]).digest()).decode()
    assert sorted(r.record_id for r in found) == sorted(f"<{name}{i}>" for name in "ab" for i in range(30))
    assert {(r.payload_bytes, r.payload_digest) for r in found} == {(len(block) - 19, digest)}
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(record(b"response", b"<r>", block=b"abc" * 9)[:-20]))
    with pytest.raises(Exception, match="ends within record"):
        read_records(spark, str(tmp_path)).collect()
