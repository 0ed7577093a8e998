"""Parse WARC records (ISO 28500), including their headers, digests and embedded HTTP responses."""

import base64
import codecs
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from hazardlake.llm import markup

Headers = list[tuple[str, str]]

# A body that decompresses beyond this limit is reported in `problem` instead of exhausting memory.
MAX_BODY_BYTES = 256 << 20

_VERSION = re.compile(rb"WARC/\d+\.\d+\r?\n")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_STATUS = re.compile(r"HTTP/[\d.]+ +(\d{3})\b", re.ASCII)
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?\s*([\w:.-]+)""", re.IGNORECASE | re.ASCII)
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_READ_BYTES = 1 << 20


def split_archive(file: BinaryIO) -> Iterator[bytes]:
    """Yield the records of a plain or gzipped archive.

    Bytes outside any record are yielded as separate fragments. If the gzip stream is truncated or corrupt, the
    partially read record is yielded last, even when empty, so that the corruption is reported.
    """
    stream = io.BufferedReader(file)
    stream = (
        gzip.GzipFile(fileobj=stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream
    )
    buffer = bytearray()
    try:
        while line := stream.readline(_READ_BYTES):
            if buffer and (_VERSION.fullmatch(line) or len(buffer) > _READ_BYTES):
                yield bytes(buffer)
                buffer.clear()
            if buffer or not line.isspace():
                buffer += line
            if line in (b"\r\n", b"\n") and _VERSION.match(buffer):
                end = len(buffer) + (_content_length(_parse_message(buffer)[1]) or 0)
                while block := stream.read(min(end - len(buffer), _READ_BYTES)):
                    buffer += block
                yield bytes(buffer) + (b"\r\n\r\n" if len(buffer) == end else b"")
                buffer.clear()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield bytes(buffer)
    else:
        if buffer:
            yield bytes(buffer)


def parse_record(record: bytes) -> dict:
    """Parse a record into a dict of fields. `problem` holds the first error; fields parsed before it are kept."""
    fields = {}
    try:
        for name, value in _iter_record_fields(record):
            fields[name] = value
    except (ValueError, zlib.error) as error:
        fields["problem"] = str(error)
    return fields


def _iter_record_fields(record: bytes) -> Iterator[tuple[str, object]]:
    if not _VERSION.match(record):
        raise ValueError("not a WARC record")
    _, headers, rest = _parse_message(record)
    yield "warc_headers", headers
    warc_headers = _headers_to_dict(headers)
    length = _content_length(headers)
    for field in (
        "type",
        "record-id",
        "target-uri",
        "date",
        "block-digest",
        "payload-digest",
        "truncated",
    ):
        yield field.replace("-", "_"), warc_headers.get(f"warc-{field}")
    if (
        length is None
        or not warc_headers.get("warc-record-id")
        or not warc_headers.get("warc-date")
    ):
        raise ValueError("a mandatory header is missing")
    if len(block := rest[:length]) < length:
        raise ValueError("the record is cut short")
    if _has_digest_mismatch(warc_headers.get("warc-block-digest"), block):
        raise ValueError("the block digest does not match")

    content_type = warc_headers.get("content-type", "")
    body = block
    if warc_headers.get("warc-type") == "response" and content_type.lower().startswith(
        "application/http"
    ):
        status_line, headers, raw_body = _parse_message(block)
        if not (status := _STATUS.match(status_line)):
            raise ValueError("not an HTTP response")
        yield from {"http_status": int(status[1]), "http_headers": headers}.items()
        http_headers = _headers_to_dict(headers)
        payload = (
            _decode_chunked(raw_body)
            if "chunked" in http_headers.get("transfer-encoding", "").lower()
            else raw_body
        )
        # Crawlers disagree on whether this digest covers the chunk framing, and compute it before truncation.
        digest = (
            None
            if "warc-truncated" in warc_headers
            else warc_headers.get("warc-payload-digest")
        )
        if _has_digest_mismatch(digest, payload) and _has_digest_mismatch(
            digest, raw_body
        ):
            raise ValueError("the payload digest does not match")
        if not status[1].startswith("2"):
            return
        content_type = http_headers.get("content-type", "")
        body = _decompress(payload, http_headers.get("content-encoding", "").lower())
    elif warc_headers.get("warc-type") != "resource":
        return

    media_type = content_type.partition(";")[0].strip().lower()
    if media_type in _HTML_TYPES or not media_type and body.lstrip().startswith(b"<"):
        yield from _parse_html(_decode_text(body, content_type)).items()
    elif media_type == "text/plain":
        yield "text", _decode_text(body, content_type)


def _parse_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a message into its start line, its unfolded headers in order, and the bytes after the blank line."""
    separator = _BLANK_LINE.search(message)
    head, body = (
        (message[: separator.start()], message[separator.end() :])
        if separator
        else (message, b"")
    )
    start_line, *lines = _HEADER_CONTINUATION.sub(
        " ", head.decode(errors="replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    return (
        start_line,
        [
            (name.strip(), value.replace("\r", " ").strip())
            for name, colon, value in fields
            if colon
        ],
        body,
    )


def _headers_to_dict(headers: Headers) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(headers)}


def _content_length(headers: Headers) -> int | None:
    length = _headers_to_dict(headers).get("content-length", "")
    return int(length) if re.fullmatch("[0-9]{1,18}", length) else None


def _has_digest_mismatch(labelled_digest: str | None, data: bytes) -> bool:
    """Return whether the digest does not match `data`. False if it is missing or its algorithm is unknown.

    Base16, Base32 and Base64 are accepted, since all three are used in practice.
    """
    algorithm, _, expected = (labelled_digest or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data, usedforsecurity=False).digest()
    encoded_digests = (
        encode(digest).decode()
        for encode in (base64.b16encode, base64.b32encode, base64.b64encode)
    )
    return all(
        expected.rstrip("=").upper() != actual.rstrip("=").upper()
        for actual in encoded_digests
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers store the decoded body but keep the header; such a body is returned unchanged.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = min(size_match.end() + int(size_match[1], 16), len(body))
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks else body


def _decompress(payload: bytes, content_encoding: str) -> bytes:
    if content_encoding in ("", "identity"):
        return payload
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"the content coding {content_encoding} is not supported")
    has_header = payload[:2] == b"\x1f\x8b" or payload[:1] == b"\x78"
    decompressor = zlib.decompressobj(
        32 + zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
    )
    body = decompressor.decompress(payload, MAX_BODY_BYTES + 1)
    if len(body) > MAX_BODY_BYTES:
        raise ValueError(f"the body inflates to more than {MAX_BODY_BYTES} bytes")
    return body


def _decode_text(body: bytes, content_type: str) -> str:
    """By the byte order mark, the header, a declaration at the top of the page, or as UTF-8, in that order."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    for charset in (
        bom_charsets
        or _CHARSET.findall(content_type)
        or _CHARSET.findall(body[:1024].decode("latin-1"))
    ):
        try:
            # Escape codecs can yield lone surrogates, which are invalid in a string column.
            return body.decode(charset, "replace").encode().decode()
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")


def _parse_html(html: str) -> dict:
    """Extract the title, the unresolved link targets, and all visible text with one line per block."""
    titles, links, lines, text_runs = [], [], [], []
    for kind, tag, attributes, content in markup.tokenize_html(html):
        if kind == markup.TEXT:
            text_runs.append(content)
            continue
        if text_runs and tag not in markup.INLINE_TAGS:
            lines.append(markup.join_text_runs(text_runs))
            text_runs = []
        if kind == markup.RAW and tag == "title":
            titles.append(markup.join_text_runs([content]))
        if attributes and tag in (
            "a",
            "area",
            "base",
            "link",
            "img",
            "script",
            "iframe",
        ):
            parsed_attributes = markup.parse_attributes(attributes)
            links += [
                (tag, parsed_attributes[name])
                for name in ("href", "src")
                if name in parsed_attributes
            ]
    text = "\n".join(
        filter(None, [*titles[:1], *lines, markup.join_text_runs(text_runs)])
    )
    return {"title": titles[0] if titles else None, "links": links, "text": text}
