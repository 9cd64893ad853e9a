"""Derivative records of archived web responses.

Every WARC response record gives two records that refer to it: a metadata
record with the page's title, links, original HTTP headers and digests, and a
conversion record with its plain text.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.html_blocks import blocks, outlinks, title

VERSION = "WARC/1.1"
CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
SCHEMA = ("record_type string, record_id string, refers_to string, target_uri string, record_date string, "
          "source_digest string, block_digest string, content_length long, record binary")


def split_headers(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, header fields in order and the rest of a record or HTTP message.

    Folded lines belong to the field before them; lines without a colon are skipped.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields: list[tuple[str, str]] = []
    for line in lines:
        if line[:1] in (" ", "\t") and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return first, fields, rest


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def decode_page(headers: dict[str, str], body: bytes) -> str:
    """Text of an HTML body by the charset of its headers, else of its first bytes, else UTF-8."""
    named = CHARSET.search(headers.get("content-type", "").encode()) or CHARSET.search(body[:2048])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def unchunk(body: bytes) -> bytes:
    """The body of a chunked message; what follows a broken chunk size is left out."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            break
        if size <= 0:
            break
        parts.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(parts)


def inflate(body: bytes) -> bytes:
    """Gzip or deflate data, as much of it as is whole."""
    for bits in (47, -15):  # either header, or none
        stream = zlib.decompressobj(bits)
        out = []
        try:
            for at in range(0, len(body), 1 << 16):
                out.append(stream.decompress(body[at:at + (1 << 16)]))
            return b"".join(out)
        except zlib.error:
            if out and any(out):
                return b"".join(out)
    return b""


def readable_body(headers: dict[str, str], body: bytes) -> bytes | None:
    """The body without its transfer and content codings; None if it is no text or its coding is unknown."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = unchunk(body)
    for coding in reversed(headers.get("content-encoding", "").lower().replace(" ", "").split(",")):
        if coding in ("gzip", "x-gzip", "deflate"):
            body = inflate(body)
        elif coding not in ("", "identity"):
            return None
    kind = headers.get("content-type", "text/html").split(";")[0].strip().lower()
    return body if kind.startswith("text/") or kind.endswith(("html", "xml", "json")) else None


def build(kind: str, source: dict[str, str], content_type: str, block: bytes) -> tuple:
    """One record that refers to its source; the same source always gives the same id."""
    source_id = source.get("warc-record-id", "")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"
    fields = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", source_id),
              ("WARC-Target-URI", source.get("warc-target-uri")), ("WARC-Date", source.get("warc-date")),
              ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    record = f"{VERSION}\r\n{head}\r\n".encode() + block + b"\r\n\r\n"
    return (kind, record_id, source_id, source.get("warc-target-uri"), source.get("warc-date"),
            source.get("warc-payload-digest"), digest(block), len(block), record)


def derive(data: bytes | None) -> list[tuple]:
    """The metadata and, for text, the conversion record of a response record; other records give none."""
    if not data:
        return []
    version, fields, block = split_headers(data)
    source = {name.lower(): value for name, value in fields}
    if not version.startswith("WARC/") or source.get("warc-type", "").lower() != "response":
        return []
    if source.get("content-length", "").isdigit():
        block = block[:int(source["content-length"])]
    status, http_fields, body = split_headers(block)
    source.setdefault("warc-payload-digest", digest(body))
    headers = {name.lower(): value for name, value in http_fields}
    readable = readable_body(headers, body)
    page = "" if readable is None else decode_page(headers, readable)
    is_html = "html" in headers.get("content-type", "text/html").lower()
    html = page if is_html else ""
    lines = [("title", title(html)), ("source-payload-digest", source["warc-payload-digest"]),
             ("source-block-digest", source.get("warc-block-digest") or digest(block)), ("http-status", status),
             *((f"http-header-{name.lower()}", value) for name, value in http_fields),
             *(("outlink", " ".join(target.split())) for target in outlinks(html))]
    metadata = "".join(f"{name}: {value}\r\n" for name, value in lines if value).encode("utf-8", "replace")
    records = [build("metadata", source, "application/warc-fields", metadata)]
    if readable is not None:
        text = "\n".join(b.text for b in blocks(html)) if is_html else page
        records.append(build("conversion", source, "text/plain; charset=utf-8", text.encode("utf-8", "replace")))
    return records


def derivative_records(responses: DataFrame, record_col: str = "record", keep: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per response record: its metadata and its conversion record.

    Chunked, gzip and deflate bodies are decoded first.  Images and other bodies that
    are no text, and those in an unknown coding, give the metadata record only.

    ``record_col`` holds whole uncompressed WARC records.  Each row has the new
    record's bytes with its ids, address, date and digests as columns, after the
    ``keep`` columns of the source.  Order is free: records point to their source.

    * A NULL record and a record of another type give no rows.
    * An empty or missing body gives both records, with an empty text.
    * A response without a digest gets one computed from its body.  Repeated
      records give repeated rows with the same ids.
    """
    own = responses.select(*keep, responses[record_col].alias("_record"))
    names = [*keep, *(part.split()[0] for part in SCHEMA.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 7 + [pa.int64(), pa.binary()]
        for batch in batches:
            made = [(row, record) for row, data in enumerate(batch.column(len(keep)).to_pylist()) for record in derive(data)]
            source = pa.array([row for row, _ in made], pa.int64())
            columns = [pa.array([record[i] for _, record in made], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*(c.take(source) for c in batch.columns[:-1]), *columns], names=names)

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in own.schema[:-1])
    return own.mapInArrow(run, fields + SCHEMA)
