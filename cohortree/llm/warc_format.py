"""Serialise and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 31


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def info_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: cohortree\r\nformat: WARC File Format 1.1\r\n"
    )


def page_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    date: str,
    original: Mapping[str, Any] | None,
) -> bytes:
    """Build a response record, or a revisit record with no payload if `original` (`page_id` and `url`) is given."""
    payload_digest = digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page_id, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, original["page_id"], payload_digest),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    http_headers = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return _build_gzip_member(
        headers, http_headers if original else http_headers + payload
    )


def read_records(compressed: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and content block. Raise on a corrupt record."""
    with gzip.open(compressed) as stream:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"a record cannot start with {line[:40]!r}")
            headers = {}
            while line := stream.readline().strip():
                name, _, value = line.decode().partition(":")
                headers[name.lower()] = value.strip()
            block = stream.read(int(headers["content-length"]))
            if stream.read(4) != b"\r\n\r\n" or headers["warc-block-digest"] != digest(
                block
            ):
                raise ValueError(f"record {headers['warc-record-id']} is damaged")
            yield headers, block


def _build_gzip_member(headers: Mapping[str, Any], block: bytes) -> bytes:
    encoded_headers = _encode_headers(
        _VERSION,
        {**headers, "WARC-Block-Digest": digest(block), "Content-Length": len(block)},
    )
    return zlib.compress(encoded_headers + block + b"\r\n\r\n", wbits=_GZIP_WBITS)


def _encode_headers(first_line: str, headers: Mapping[str, Any]) -> bytes:
    return "\r\n".join(
        [first_line, *(f"{name}: {value}" for name, value in headers.items()), "", ""]
    ).encode()


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"
