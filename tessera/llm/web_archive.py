"""Derive metadata and plain-text records from the response records of a web archive.

Each response record gives two records of its own: a ``metadata`` record (a
JSON object with the source's headers, the page's title and its links) and a
``conversion`` record (the page's text).  Both name the response they were
made from, keep its address, date and digests, and carry a digest of their own
block.  They are complete WARC/1.0 records, ready to be written to a file.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.steps import small_batches

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|title|blockquote|pre)\b[^<>]*>", re.I)
TAG = re.compile(r"<[/!?a-zA-Z][^<>]*>")
TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.I)
LINK = re.compile(r"<a\b[^<>]*?\bhref\s*=\s*(?:\"([^\"<>]*)\"|'([^'<>]*)'|([^\s\"'<>]+))", re.I)
CHUNK = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w-]+)", re.I)
SPACES, LINES = re.compile(r"[^\S\n]+"), re.compile(r"\s*\n\s*")

FIELDS = [("source_id", pa.string()), ("warc_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
          ("target_uri", pa.string()), ("block_digest", pa.string()), ("payload_digest", pa.string()),
          ("text", pa.string()), ("record", pa.binary()), ("problem", pa.string())]


def split_headers(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, headers and what follows the blank line; continued header lines are joined."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap:
        head, _, body = block.partition(b"\n\n")
    first, *lines = head.decode("utf-8", "replace").splitlines() or [""]
    headers: list[tuple[str, str]] = []
    for line in lines:
        if line[:1] in " \t" and headers:
            headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return first.strip(), headers, body


def by_name(headers: list[tuple[str, str]]) -> dict[str, str | list[str]]:
    """The value of each header, or the list of its values if the name is repeated."""
    values: dict[str, list[str]] = {}
    for name, value in headers:
        values.setdefault(name, []).append(value)
    return {name: found if len(found) > 1 else found[0] for name, found in values.items()}


def join_chunks(body: bytes) -> bytes:
    """A body sent in chunks without their sizes; one that is not in chunks, as some crawlers store it, stays as it is."""
    parts, at = [], 0
    while found := CHUNK.match(body, at):
        size = int(found[1], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[found.end():found.end() + size])
        at = found.end() + size
        at += 2 if body[at:at + 2] == b"\r\n" else body[at:at + 1] == b"\n"
    return b"".join(parts) if parts and at >= len(body) else body


def decoded_body(body: bytes, headers: list[tuple[str, str]]) -> bytes:
    """The body as the page was written: without chunks and compression.  Raises ValueError for what cannot be undone."""
    named = lambda name: [c.strip().lower() for k, v in headers if k.lower() == name for c in v.split(",") if c.strip()]
    if "chunked" in named("transfer-encoding"):
        body = join_chunks(body)
    for coding in reversed(named("content-encoding") + [c for c in named("transfer-encoding") if c != "chunked"]):
        if coding in ("gzip", "x-gzip", "deflate"):
            if coding == "deflate" and body[:1] != b"\x78":
                unpack = zlib.decompressobj(-15)
            elif coding != "deflate" and body[:2] != b"\x1f\x8b":
                continue  # stored unpacked, with the headers as they were sent
            else:
                unpack = zlib.decompressobj(47)
            try:
                body = unpack.decompress(body)
            except zlib.error as broken:
                raise ValueError(f"damaged {coding} content") from broken
        elif coding != "identity":
            raise ValueError(f"unknown content encoding {coding}")
    return body


def decode_page(body: bytes, content_type: str) -> str:
    """The page as text, by the charset its headers or its first kilobyte name, else as UTF-8."""
    named = CHARSET.search(content_type.encode()) or CHARSET.search(body[:1024])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def page_text(page: str) -> str:
    """The visible text, one block element a line."""
    text = html.unescape(TAG.sub("", BREAKS.sub("\n", HIDDEN.sub(" ", page))))
    return LINES.sub("\n", SPACES.sub(" ", text)).strip()


def sha1_digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def derive(raw: bytes) -> list[dict]:
    """The derived records of one archive record: two for a response, none for other types, one with a problem if broken."""
    version, source, block = split_headers(raw)
    names = {k.lower(): v for k, v in source}
    if not version.startswith("WARC/"):
        return [{"problem": "not an archive record"}]
    source_id = names.get("warc-record-id")
    if names.get("warc-type", "").lower() != "response":
        return []
    length = names.get("content-length", "")
    if not source_id or not re.fullmatch(r"[0-9]{1,18}", length) or int(length) > len(block):
        return [{"source_id": source_id, "problem": "no identifier" if not source_id else "cut off or without a length"}]
    block = block[:int(length)]
    status, http, body = split_headers(block)
    try:
        written = decoded_body(body, http)
    except ValueError as problem:
        return [{"source_id": source_id, "problem": str(problem)}]
    page = decode_page(written, next((v for k, v in http if k.lower() == "content-type"), ""))
    payload_digest = names.get("warc-payload-digest") or sha1_digest(body)
    title = TITLE.search(page)
    links = [html.unescape(next(g for g in m.groups() if g is not None)) for m in LINK.finditer(HIDDEN.sub(" ", page))]
    about = {"source_headers": by_name(source), "http_status": status, "http_headers": by_name(http),
             "title": html.unescape(title[1]).strip() if title else None, "links": links}
    out = []
    for kind, content_type, made in (("metadata", "application/json", json.dumps(about, ensure_ascii=False, sort_keys=True)),
                                     ("conversion", "text/plain", page_text(page))):
        made = made.encode("utf-8", "replace")
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source_id} {payload_digest}')}>"
        headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source_id,
                   "WARC-Target-URI": names.get("warc-target-uri"), "WARC-Date": names.get("warc-date"),
                   "WARC-Payload-Digest": payload_digest, "WARC-Block-Digest": sha1_digest(made),
                   "Content-Type": content_type, "Content-Length": str(len(made))}
        head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None) + "\r\n"
        out.append({"source_id": source_id, "warc_type": kind, "record_id": record_id, "refers_to": source_id,
                    "target_uri": names.get("warc-target-uri"), "block_digest": headers["WARC-Block-Digest"],
                    "payload_digest": payload_digest, "text": made.decode(), "record": head.encode() + made + b"\r\n\r\n"})
    return out


def _derive_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(FIELDS)
    for batch in small_batches(batches, "record"):
        yield pa.RecordBatch.from_pylist([d for raw in batch.column("record").to_pylist() for d in derive(raw or b"")], schema=schema)


def derive_records(responses: DataFrame, record_col: str = "record") -> DataFrame:
    """Metadata and conversion records for a column of WARC records, two rows per response.

    ``refers_to`` is the response's identifier, ``text`` the new record's block
    and ``record`` the whole new record.  Records of other types have no
    derivatives.  A record that cannot be read (NULL, empty, cut off, without
    identifier, compressed in an unknown way) gives one row with a ``problem``
    and no ``record``.  Pages sent in chunks or compressed are unpacked, very
    long ones whole.  Repeated
    responses give repeated rows with the same identifiers; an empty table
    gives an empty result; other columns are not read.
    """
    kinds = {pa.string(): "string", pa.binary(): "binary"}
    return responses.selectExpr(f"cast(`{record_col}` as binary) as record").mapInArrow(
        _derive_all, ", ".join(f"{name} {kinds[kind]}" for name, kind in FIELDS))
