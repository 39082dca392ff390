"""Derive metadata records and plain-text conversion records from WARC responses."""

import json
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame

from tallyhouse.llm.html_text import Page, parse_html
from tallyhouse.llm.tasks import map_rows
from tallyhouse.llm.warc import fields_to_dict, digest, make_head, parse_fields

DERIVATIVE_SCHEMA = """
    warc_type string, record_id string, refers_to string, concurrent_to string, target_uri string,
    date string, source_payload_digest string, block_digest string, head binary, block binary
"""
HTML_TYPES = {"text/html", "application/xhtml+xml"}
# Guard against decompression bombs: larger payloads are reported instead of converted.
MAX_DECOMPRESSED_BYTES = 256 << 20
BLANK_LINE_RE = re.compile(rb"\r?\n\r?\n")
CHUNK_SIZE_RE = re.compile(rb"\s*([0-9a-fA-F]+)[ \t]*(?:;[^\n]*|\r)?\n")
CHARSET_RE = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` record per response, plus a ``conversion`` record if it contains text.

    Both reference the response in ``WARC-Refers-To`` and keep its URI, date and payload digest. The
    metadata is JSON with all WARC and HTTP headers, the declared and computed digests, and the
    page's title, language and links; it references its conversion in ``WARC-Concurrent-To``. The
    result can be passed directly to ``write_warc``, and requires no shuffle.

    Record ids are deterministic, so reruns and duplicate rows produce identical records. A response
    without an id is referenced by one derived from its content, and other missing fields are
    omitted. An empty page yields an empty conversion. A non-text or undecodable payload yields
    only metadata, including the reason. Other record types, and rows with a null ``head`` or
    ``block``, are skipped. Other columns are ignored.
    """
    return map_rows(
        records.select("head", "block").dropna(),
        lambda rows: (record for row in rows for record in _derive_records(*row)),
        DERIVATIVE_SCHEMA,
    )


def _derive_records(head: bytes, block: bytes) -> Iterator[tuple]:
    warc_fields = parse_fields(head)
    source_headers = fields_to_dict(warc_fields)
    if source_headers.get("warc-type") != "response":
        return
    http_head, payload = _split_message(block)
    http_fields = parse_fields(http_head)
    computed_digests = {
        "warc-block-digest": digest(block),
        "warc-payload-digest": digest(payload),
    }
    source_headers = {
        "warc-record-id": _make_record_id(digest(head + block)),
        **computed_digests,
        **source_headers,
    }

    metadata = {
        "warc_headers": warc_fields,
        "http_status": http_head.partition(b"\n")[0].decode(errors="replace").strip()
        or None,
        "http_headers": http_fields,
        "payload_bytes": len(payload),
        "computed_digests": computed_digests,
    }
    try:
        page = _parse_payload(
            payload, fields_to_dict(http_fields) if http_head else source_headers
        )
    except (ValueError, zlib.error) as error:
        metadata["not_converted"], conversion_id = str(error), None
    else:
        metadata |= {
            "title": page.title,
            "language": page.language,
            "links": page.links,
        }
        conversion = _build_record(
            "conversion", "text/plain; charset=utf-8", page.text, source_headers, None
        )
        conversion_id = conversion[1]
        yield conversion
    metadata_json = json.dumps(metadata, ensure_ascii=False)
    yield _build_record(
        "metadata", "application/json", metadata_json, source_headers, conversion_id
    )


def _make_record_id(name: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _build_record(
    warc_type: str,
    content_type: str,
    content: str,
    source_headers: dict[str, str],
    concurrent_to: str | None,
) -> tuple:
    block = content.encode(errors="replace")
    refers_to = source_headers["warc-record-id"]
    payload_digest = source_headers["warc-payload-digest"]
    uri = source_headers.get("warc-target-uri")
    date = source_headers.get("warc-date")
    record_id = _make_record_id(f"{warc_type} {refers_to} {payload_digest}")
    block_digest = digest(block)
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": refers_to,
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Target-URI": uri,
        "WARC-Date": date,
        "WARC-Source-Payload-Digest": payload_digest,
        "WARC-Block-Digest": block_digest,
    }
    head = make_head([*fields.items(), ("Content-Type", content_type)], block)
    return *fields.values(), head, block


def _split_message(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into HTTP head and payload; a non-HTTP block is treated entirely as payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, *payload = BLANK_LINE_RE.split(block, maxsplit=1)
    return head, b"".join(payload)


def _parse_payload(payload: bytes, headers: dict[str, str]) -> Page:
    content_type = headers.get("content-type", "text/html")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in HTML_TYPES and media_type != "text/plain":
        raise ValueError(f"{media_type} isn't text")
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = _dechunk_payload(payload)
    payload = _decompress_payload(payload, headers.get("content-encoding", "").lower())
    text = _decode_payload(payload, content_type)
    return parse_html(text) if media_type in HTML_TYPES else Page(text, None, None, [])


def _dechunk_payload(payload: bytes) -> bytes:
    """Decode chunked transfer encoding. Some crawlers already decode it but keep the header."""
    chunks, position = [], 0
    while (size_match := CHUNK_SIZE_RE.match(payload, position)) and (
        size := int(size_match[1], 16)
    ):
        position = min(size_match.end() + size, len(payload))
        chunks.append(payload[size_match.end() : position])
    return b"".join(chunks) if size_match or chunks else payload


def _decompress_payload(payload: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    decompressed = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
    if decompressor.unconsumed_tail:
        raise ValueError(f"the payload inflates beyond {MAX_DECOMPRESSED_BYTES} bytes")
    return decompressed


def _decode_payload(payload: bytes, content_type: str) -> str:
    """Decode using the header's charset, falling back to the page's charset and then to UTF-8."""
    for charset in CHARSET_RE.findall(content_type.encode() + b" " + payload[:1024]):
        with suppress(LookupError, UnicodeError):
            return payload.decode(charset.decode(), errors="replace").removeprefix(
                "\ufeff"
            )
    return payload.decode("utf-8-sig", errors="replace")
