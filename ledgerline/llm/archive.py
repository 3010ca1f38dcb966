"""Derived records of a web archive: metadata and plain text for every response.

The input is one WARC record for each row. A response gives two records that refer to it: a metadata record
with all headers that came with the page, the archive's own fields about it, its title and a digest of its body,
and a conversion record with the text a reader sees. Bodies sent in chunks or compressed are decoded first. Their identifiers are made from the response's own, so a rerun gives the same records.

Odd input: records of other types, null, and bytes that are no WARC record give nothing. A body that isn't
valid in its character set is decoded with replacement characters. A body that isn't coded as its headers say
(many archives store it decoded) is taken as it is, and of a damaged one what can be read. A response without a body gives an
empty text, and tags that don't end are text. Time grows with a page's length, whatever is in it. Repeated responses give repeated records. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

RECORD = "record_type string, record_id string, refers_to string, target_uri string, record_date string, content_type string, source_digest string, block_digest string, block string"

_HIDDEN = re.compile(r"<(?:(!--)|(script|style|noscript|template|head)\b)", re.I)
_HIDDEN_END = {"!--": re.compile("-->")} | {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "noscript", "template", "head")}
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|pre|blockquote)\b[^>]*>", re.I)
_TAG = re.compile(r"<[^>]*>")
_TITLE, _TITLE_END = re.compile(r"<title[^>]*>", re.I), re.compile("</title", re.I)
_CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)


#: Fields of a response that its derived records hold in columns of their own, or that describe its block alone.
_OWN = {"warc-type", "warc-record-id", "warc-target-uri", "warc-date", "content-type", "content-length"}


def headers(block: bytes) -> list[tuple[str, str]]:
    """Header fields in order, with their names in lower case; lines that continue a field belong to it."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", block).decode("utf-8", "replace").splitlines()
    return [(name.strip().lower(), value.strip()) for name, colon, value in (line.partition(":") for line in lines[1:]) if colon]


_CHUNK = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


def join_chunks(body: bytes) -> bytes:
    """The content of a body sent in chunks, each behind its size; ``body`` itself if no whole chunk comes first."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        at = size.end() + int(size[1], 16)
        whole = body[at : at + 2] == b"\r\n" or (at == size.end() and at == len(body))
        if not whole and not parts:
            return body
        parts.append(body[size.end() : at])
        if not whole or at == size.end():
            break
        at += 2
    return b"".join(parts) if parts else body


def inflate(body: bytes) -> bytes:
    """The content of a gzip or deflate body, with or without a header, in one or more members."""
    for bits in (47, -15):
        out, rest = [], body
        try:
            while rest:
                member = zlib.decompressobj(bits)
                # Small pieces, so that what stands before damaged bytes is kept.
                for at in range(0, len(rest), 1024):
                    out.append(member.decompress(rest[at : at + 1024]))
                    if member.eof:
                        break
                rest = member.unused_data + rest[at + 1024 :]
        except zlib.error:
            pass
        if any(out):
            return b"".join(out)
    return body


def _unpack(body: bytes, kind: str) -> bytes:
    out = []
    try:
        with pa.CompressedInputStream(pa.BufferReader(body), kind) as stream:
            while part := stream.read(1 << 16):
                out.append(part)
    except (pa.ArrowException, OSError):
        pass
    return b"".join(out) or body


_DECODERS = {
    "chunked": join_chunks, "gzip": inflate, "x-gzip": inflate, "deflate": inflate,
    "br": lambda body: _unpack(body, "brotli"), "zstd": lambda body: _unpack(body, "zstd"),
}


def decode(body: bytes, sent: list[tuple[str, str]], field: str) -> bytes:
    """``body`` without the codings that the header ``field`` lists, the last one undone first."""
    for coding in reversed([c.strip().lower() for name, value in sent if name == field for c in value.split(",")]):
        body = _DECODERS.get(coding, bytes)(body)
    return body


def without_hidden(html: str) -> str:
    """``html`` without comments, scripts and the like, in one pass: an end that was sought in vain isn't sought again."""
    parts, at, start, endless = [], 0, 0, set()
    while opened := _HIDDEN.search(html, start):
        kind = (opened[1] or opened[2]).lower()
        end = None if kind in endless else _HIDDEN_END[kind].search(html, opened.end())
        start = opened.end()
        if end:
            parts += html[at : opened.start()], " "
            at = start = end.end()
        else:
            endless.add(kind)
    return "".join([*parts, html[at:]])


def title_of(html: str) -> str:
    opened = _TITLE.search(html, 0, html.rfind(">") + 1)
    closed = _TITLE_END.search(html, opened.end()) if opened else None
    return " ".join(unescape(html[opened.end() : closed.start()]).split()) if closed else ""


def visible_text(html: str) -> str:
    """What a reader sees: no scripts, styles, comments or tags; one line for each block, without empty ones."""
    html = without_hidden(html)
    last = html.rfind(">") + 1  # behind it there are no tags, however many seem to start
    text = unescape(_TAG.sub("", _BREAK.sub("\n", html[:last])) + html[last:])
    return "\n".join(line for line in (" ".join(line.split()) for line in text.split("\n")) if line)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def derive(record: bytes | None) -> list[tuple]:
    """The metadata and the conversion record of one response, as rows of ``RECORD``."""
    head, _, rest = (record or b"").partition(b"\r\n\r\n")
    told = headers(head)
    source = dict(told)
    if not head.startswith(b"WARC/") or source.get("warc-type") != "response" or "warc-record-id" not in source:
        return []
    if source.get("content-length", "").isdigit():
        rest = rest[: int(source["content-length"])]
    http, _, body = rest.partition(b"\r\n\r\n")
    sent, status = headers(http), http.split(b"\r\n", 1)[0].decode("latin-1")
    body = decode(body, sent, "transfer-encoding")
    content = decode(body, sent, "content-encoding")
    charset = _CHARSET.search(dict(sent).get("content-type", ""))
    try:
        page = content.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = content.decode("utf-8", "replace")

    body_digest = source.get("warc-payload-digest") or digest(body)
    fields = [
        *((k, v) for k, v in told if k not in _OWN), ("http-status", status), *((f"http-{k}", v) for k, v in sent),
        ("title", title_of(page)),
    ]
    blocks = (
        ("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields)),
        ("conversion", "text/plain", visible_text(page)),
    )
    response = source["warc-record-id"]
    return [
        (kind, f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{response} {kind}')}>", response, source.get("warc-target-uri"), source.get("warc-date"), media_type, body_digest, digest(block.encode()), block)
        for kind, media_type, block in blocks
    ]


def derived_records(responses: DataFrame, record: str = "record") -> DataFrame:
    """The derived records of all responses in the binary column ``record``."""
    names = [field.split()[0] for field in RECORD.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([row for r in batch[record] for row in derive(r)], columns=names)

    return responses.select(record).mapInPandas(run, RECORD)


def to_warc(row) -> bytes:
    """A derived record as it stands in a WARC file."""
    block = row.block.encode()
    fields = {
        "WARC-Type": row.record_type, "WARC-Record-ID": row.record_id, "WARC-Refers-To": row.refers_to, "WARC-Target-URI": row.target_uri, "WARC-Date": row.record_date,
        "WARC-Block-Digest": row.block_digest, "Content-Type": row.content_type, "Content-Length": len(block),
    }
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode() + b"\r\n" + block + b"\r\n\r\n"
