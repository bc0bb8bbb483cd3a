"""Encode and decode WARC 1.1 records (ISO 28500), using one gzip member per record for random access."""

import zlib
from base64 import b32encode
from hashlib import sha1
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

RESPONSE, REVISIT = "response", "revisit"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class Record(NamedTuple):
    """A WARC record. A revisit has no payload and carries the digest of the payload it references."""

    record_id: str | None
    record_type: str | None
    page_id: int | None
    url: str | None
    date: str | None
    payload_digest: str | None
    refers_to: str | None
    payload: bytes | None


def build_page_record(
    page_id: int | None,
    url: str | None,
    date: str,
    payload: bytes,
    stored_by: int | None,
) -> Record:
    """Build a response record, or a revisit if ``stored_by`` identifies another page storing the payload."""
    digest = _digest(payload)

    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{record_page_id} {date} {digest}').urn}>"

    # Percent-encode the URL: headers cannot contain line breaks, and URIs allow only printable ASCII.
    target_uri = quote(url, safe=punctuation) if url else None
    if stored_by is None:
        return Record(
            make_record_id(page_id),
            RESPONSE,
            page_id,
            target_uri,
            date,
            digest,
            None,
            payload,
        )
    return Record(
        make_record_id(page_id),
        REVISIT,
        page_id,
        target_uri,
        date,
        digest,
        make_record_id(stored_by),
        None,
    )


def encode(record: Record, media_type: str, gzip_level: int) -> bytes:
    block = (
        f"HTTP/1.1 200 OK\r\nContent-Type: {media_type}".encode()
        + _BLANK_LINE
        + (record.payload or b"")
    )
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": record.date,
        "WARC-Target-URI": record.url or "",
        "WARC-Page-ID": record.page_id,
        "WARC-Payload-Digest": record.payload_digest,
        "WARC-Refers-To": record.refers_to,
        "WARC-Profile": record.refers_to and _SAME_PAYLOAD_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        gzip_level,
        _GZIP_WBITS,
    )


def decode(data: bytes) -> Record:
    """Parse a gzipped or uncompressed record. Raise ``ValueError`` on truncation or a SHA-1 mismatch."""
    try:
        uncompressed = (
            zlib.decompress(data, _GZIP_WBITS) if data.startswith(b"\x1f\x8b") else data
        )
    except zlib.error as error:
        raise ValueError(f"damaged gzip member: {error}") from error
    raw_headers, _, body = uncompressed.partition(_BLANK_LINE)
    version, *lines = raw_headers.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("not a whole WARC record")

    record_type = headers.get("warc-type")
    digest = headers.get("warc-payload-digest")
    payload = body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    if record_type == REVISIT:
        payload = None
    elif digest and digest.startswith("sha1:"):
        computed_digest = _digest(payload)
        if (
            digest.upper() != computed_digest.upper()
            and digest[5:].lower() != sha1(payload).hexdigest()
        ):
            raise ValueError("the payload does not match its digest")
        digest = computed_digest
    page_id = headers.get("warc-page-id", "")
    return Record(
        headers.get("warc-record-id"),
        record_type,
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        headers.get("warc-target-uri") or None,
        headers.get("warc-date"),
        digest,
        headers.get("warc-refers-to"),
        payload,
    )


def _digest(payload: bytes) -> str:
    return "sha1:" + b32encode(sha1(payload).digest()).decode()
