"""Metadata and plain-text records derived from archived web responses.

Input rows are WARC response records: ``record_id``, ``target_uri``,
``warc_date``, ``headers`` (the record's own fields, a map) and ``block`` (the
HTTP response as bytes). Each gives a metadata record with the source's headers
and digests and, if its body is text, a conversion record with the plain text.
Both refer to the response, and their ids follow from its id, so a rerun
produces the same records.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbiscope.llm.dom import read_page

INPUT = ("record_id", "target_uri", "warc_date", "headers", "block")
RECORDS = ("record_id string, record_type string, refers_to string, target_uri string, warc_date string, "
           "headers map<string,string>, block string")


def digest(data: bytes) -> str:
    """A WARC digest: the SHA-1 of the data in base 32."""
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers by lower-case name (repeats joined by commas) and body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return status, headers, body


def _joined_chunks(body: bytes) -> bytes:
    """A chunked body without its chunk lengths; ValueError if it is cut off or damaged."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].partition(b";")[0].strip(), 16)
        start, at = line + 2, line + 2 + size + 2
        if size == 0:
            return b"".join(parts)
        if size < 0 or body[at - 2:at] != b"\r\n":
            raise ValueError("damaged chunk")
        parts.append(body[start:at - 2])


def _inflated(body: bytes, raw: bool = False) -> bytes:
    """A gzip or zlib body (or, if ``raw``, one without a header) unpacked; ValueError if it is cut off."""
    parts = []
    while body:
        expand = zlib.decompressobj(-zlib.MAX_WBITS if raw else zlib.MAX_WBITS | 32)
        parts.append(expand.decompress(body))
        if not expand.eof:
            raise ValueError("cut-off body")
        body = expand.unused_data.lstrip(b"\0")
    return b"".join(parts)


def plain_body(body: bytes, http: dict[str, str]) -> bytes | None:
    """The body with its transfer and content encodings undone; null if one is unknown or the body damaged."""
    names = [n.strip().lower() for k in ("content-encoding", "transfer-encoding") for n in http.get(k, "").split(",")]
    try:
        for name in reversed(names):
            if name == "chunked":
                body = _joined_chunks(body)
            elif name in ("gzip", "x-gzip"):
                body = _inflated(body)
            elif name == "deflate":  # some servers leave out the header
                try:
                    body = _inflated(body)
                except zlib.error:
                    body = _inflated(body, raw=True)
            elif name not in ("", "identity"):
                return None
    except (ValueError, zlib.error):
        return None
    return body


def decoded(body: bytes, content_type: str) -> str:
    """The body as text in its declared character set, or UTF-8; bad bytes become U+FFFD."""
    charset = re.search(r"charset=[\"']?([\w.:-]+)", content_type, re.IGNORECASE)
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derive(row) -> Iterator[tuple]:
    """The metadata record and, for text bodies, the conversion record of one response."""
    block = row.block or b""
    status, http, body = split_response(block)
    content_type = http.get("content-type", "")
    source = dict(row.headers or {})
    payload = source.get("WARC-Payload-Digest") or digest(body)

    def record(kind: str, media: str, text: str, **more: str) -> tuple:
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{row.record_id}#{kind}')}>"
        data = text.encode("utf-8", "surrogatepass")
        fields = {"WARC-Type": kind, "WARC-Record-ID": name, "WARC-Refers-To": row.record_id,
                  "WARC-Target-URI": row.target_uri, "WARC-Date": row.warc_date, "Content-Type": media,
                  "WARC-Block-Digest": digest(data), "Content-Length": str(len(data)), **more}
        return (name, kind, row.record_id, row.target_uri, row.warc_date,
                {k: v for k, v in fields.items() if v is not None}, text)

    lines = {"http-status": status, **{f"http-{k}": v for k, v in http.items()},
             **{f"source-{k.lower()}": v for k, v in source.items() if v is not None},
             "source-block-digest": source.get("WARC-Block-Digest") or digest(block), "payload-digest": payload}
    yield record("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in lines.items()))
    is_text = content_type.lower().startswith(("text/", "application/xhtml"))
    plain = plain_body(body, http) if body and is_text else None
    if plain:
        text = decoded(plain, content_type)
        if "html" in content_type.lower():
            text = "\n".join(t for _, t in read_page(text)[1])
        yield record("conversion", "text/plain", text, **{"WARC-Source-Payload-Digest": payload})


def derived_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of all responses.

    A null or empty response has a metadata record only, and so has one whose
    encoded body is damaged. An empty table gives an empty result. Repeated responses
    give repeated records with equal ids. Null fields are left out of the
    headers. Other columns of ``responses`` are not read.
    """
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at:at + 500].astype(object)
                rows = rows.where(rows.notna(), None)
                yield pd.DataFrame([r for row in rows.itertuples() for r in derive(row)], columns=names)

    return responses.select(*[F.col(c) for c in INPUT]).mapInPandas(convert, RECORDS)


def serialized(record_headers: dict[str, str], block: str) -> bytes:
    """One record as the bytes of a WARC 1.1 file."""
    head = "".join(f"{k}: {v}\r\n" for k, v in record_headers.items())
    return f"WARC/1.1\r\n{head}\r\n{block}\r\n\r\n".encode("utf-8", "surrogatepass")
