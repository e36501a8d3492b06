"""Build and parse individual WARC 1.1 records, and format their CDXJ index lines."""

import base64
import gzip
import hashlib
import json
import re
import string
from collections.abc import Mapping
from datetime import datetime
from urllib.parse import quote

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HOST_AND_PATH = re.compile(r"https?://(?:www\.)?([^/?#]+)/?([^#]*)")

# Maps the output columns of `parse_record` to WARC header fields.
COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "url": "WARC-Target-URI",
    "date": "WARC-Date",
    "page_id": "WARC-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 in the `sha1:<base32>` format used by WARC tools."""
    return format_digest(hashlib.sha1(payload).digest())


def format_digest(sha1: bytes) -> str:
    """Format a raw SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def target_uri(url: str | None) -> str:
    """Percent-encode a URL for safe use in a header. A missing URL becomes `about:blank`."""
    return quote(url or "about:blank", safe=string.punctuation)


def build_record(page: Mapping, date: datetime) -> bytes:
    """Build a page's gzipped record: a revisit if `refers_to` is set, otherwise a response."""
    fields = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Date": f"{date:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": format_digest(page["sha1"]),
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": page["refers_to"] and _REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    block = _build_header("HTTP/1.1 200 OK", http_headers) + (page["payload"] or b"")
    header = _build_header("WARC/1.1", {**fields, "Content-Length": len(block)})
    return gzip.compress(header + block + _BLANK_LINE, compresslevel=3, mtime=0)


def index_line(
    page: Mapping, date: datetime, filename: str, offset: int, length: int
) -> str:
    """Build a record's CDXJ line: a SURT-style key that sorts by domain, a timestamp and JSON."""
    url = target_uri(page["url"])
    key = url.lower()
    if url_match := _HOST_AND_PATH.match(key):
        key = f"{','.join(reversed(url_match[1].split('.')))})/{url_match[2]}"
    metadata = {
        "url": url,
        "mime": "warc/revisit" if page["refers_to"] else "text/html",
        "status": "200",
        "digest": format_digest(page["sha1"]),
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    return f"{key} {date:%Y%m%d%H%M%S} {json.dumps(metadata)}\n"


def parse_record(record: bytes) -> dict:
    """Parse a plain or gzipped record into its `COLUMNS` and `payload`.

    A response's payload is verified against its digest if the digest is a base32 SHA-1.
    """
    if record.startswith(_GZIP_MAGIC):
        record = gzip.decompress(record)
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        key.lower(): value.strip()
        for key, _, value in (x.partition(":") for x in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("the index points at something other than a whole WARC record")
    payload = body[:length]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]

    parsed = {column: fields.get(name.lower()) for column, name in COLUMNS.items()}
    digest = parsed["payload_digest"] or ""
    can_verify = parsed["record_type"] == "response" and re.fullmatch(
        "sha1:[A-Z2-7]{32}", digest
    )
    if can_verify and digest != payload_digest(payload):
        raise ValueError(
            f"the payload of {parsed['record_id']} does not match its digest"
        )
    return {**parsed, "payload": payload}


def _build_header(first_line: str, fields: Mapping) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE
