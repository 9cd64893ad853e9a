import base64
import gzip
import hashlib
import zlib

from marketlens.llm.warc_derivatives import derivative_records, derive, split_headers

# Response records made up for the test.
BODY = '<html><head><title>Café </title></head><body><p>Un <b>café</b></p><a href="/next?a=1&amp;b=2">go</a>'


def response(body, record_id="<urn:uuid:1>", charset="iso-8859-1", extra="", kind="response"):
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset={charset}\r\nX-Long: a\r\n b\r\n\r\n".encode() + body
    return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: http://a.example/\r\n"
            f"WARC-Date: 2024-01-02T03:04:05Z\r\n{extra}Content-Length: {len(http)}\r\n\r\n").encode() + http + b"\r\n\r\n"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_records_point_to_their_source():
    body = BODY.encode("latin-1")
    metadata, conversion = derive(response(body, extra="WARC-Payload-Digest: sha1:GIVEN\r\n"))
    for row, kind in ((metadata, "metadata"), (conversion, "conversion")):
        first, fields, rest = split_headers(row[-1])
        fields = dict(fields)
        block = rest[:int(fields["Content-Length"])]
        assert first == "WARC/1.1" and rest == block + b"\r\n\r\n" and fields["WARC-Type"] == kind
        assert fields["WARC-Refers-To"] == "<urn:uuid:1>" and fields["WARC-Target-URI"] == "http://a.example/"
        assert fields["WARC-Date"] == "2024-01-02T03:04:05Z" and fields["WARC-Block-Digest"] == sha1(block) == row[6]
        assert row[5] == "sha1:GIVEN" and fields["WARC-Record-ID"] == row[1] != "<urn:uuid:1>"
        if kind == "conversion":
            assert block.decode() == "Un café\ngo"
        else:
            lines = block.decode().split("\r\n")
            assert lines[:2] == ["title: Café", "source-payload-digest: sha1:GIVEN"]
            assert "http-header-x-long: a b" in lines and "outlink: /next?a=1&b=2" in lines


def test_rows_and_odd_records(spark):
    rows = [(1, response(b"")), (2, None), (3, b""), (4, response(b"x", kind="request")), (5, response(b"x", charset="none-such")),
            (5, response(b"x", charset="none-such")), (6, b"WARC/1.1\r\nWARC-Type: response"), (7, response(b"<p>w " * 100_000))]
    records = spark.createDataFrame(rows, "page_id long, record binary").selectExpr("*", "'x' AS refers_to")
    got = derivative_records(records, keep=("page_id",)).collect()
    assert sorted((r.page_id, r.record_type) for r in got) == [
        (i, kind) for i in (1, 5, 5, 6, 7) for kind in ("conversion", "metadata")][:2] + [
        (5, "conversion"), (5, "conversion"), (5, "metadata"), (5, "metadata"), (6, "conversion"), (6, "metadata"),
        (7, "conversion"), (7, "metadata")]
    assert {r.source_digest for r in got if r.page_id == 5} == {sha1(b"x")}
    assert len({r.record_id for r in got if r.page_id == 5}) == 2
    assert derivative_records(records.limit(0)).count() == 0


def coded(body, headers):
    http = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    return f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:2>\r\nContent-Length: {len(http)}\r\n\r\n".encode() + http


def test_coded_bodies_and_images():
    """Chunked, compressed and cut-off bodies give their text; an image gives metadata only."""
    page = "<p>Grüße</p>".encode()
    chunks = b"3;x=1\r\n" + page[:3] + b"\r\n%x\r\n" % len(page[3:]) + page[3:] + b"\r\n0\r\n\r\n"
    html = "Content-Type: text/html; charset=utf-8"
    raw = zlib.compress(page)[2:-4]
    for body, headers in ((chunks, f"{html}\r\nTransfer-Encoding: chunked"), (gzip.compress(page), f"{html}\r\nContent-Encoding: gzip"),
                          (zlib.compress(page), f"{html}\r\nContent-Encoding: deflate"), (raw, f"{html}\r\nContent-Encoding: deflate"),
                          (gzip.compress(page)[:-6], f"{html}\r\nContent-Encoding: gzip"), (page, html)):
        conversion = derive(coded(body, headers))[1]
        assert conversion[-1].endswith("\r\n\r\nGrüße\r\n\r\n".encode()), headers
    assert derive(coded(b"a <b> c", "Content-Type: text/plain"))[1][-1].endswith(b"a <b> c\r\n\r\n")
    for headers in ("Content-Type: image/png", f"{html}\r\nContent-Encoding: br"):
        assert [r[0] for r in derive(coded(b"\x89PNG\x00", headers))] == ["metadata"]
