"""Encode and decode individual WARC 1.1 records and format their CDXJ index lines."""

import base64
import json
import re
import zlib
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

GZIP_WINDOW = 16 + zlib.MAX_WBITS

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_URL_PATTERN = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)([^/?#]*)/?([^#]*)"
)


class Capture(NamedTuple):
    """A page to archive. For a revisit, ``refers_to`` is the ID of the record that stores the identical payload."""

    page_id: int | None
    url: str | None
    record_id: str
    digest: str
    payload_bytes: int
    payload: bytes
    refers_to: str | None
    refers_to_url: str | None


class Record(NamedTuple):
    """A parsed WARC record. ``payload`` is the HTTP body, which is empty for a revisit."""

    record_id: str | None
    record_type: str | None
    page_id: int | None
    url: str | None
    captured_at: str | None
    http_status: int | None
    stated_digest: str | None
    refers_to_record: str | None
    payload: bytes


def _sanitize_uri(url: str | None) -> str:
    """Percent-encode a URL so that spaces and control characters cannot break a header or index line."""
    return quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")


def encode_record(capture: Capture, captured_at: datetime) -> bytes:
    """Serialize a capture as a WARC record in its own gzip member, so it can be decompressed independently."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {capture.payload_bytes}"
    block = block.encode() + _BLANK_LINE + capture.payload
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    fields = {
        "WARC-Type": "revisit" if capture.refers_to else "response",
        "WARC-Record-ID": f"<{capture.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _sanitize_uri(capture.url),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(capture.digest)).decode(),
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if capture.refers_to:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{capture.refers_to}>"
        fields["WARC-Refers-To-Target-URI"] = _sanitize_uri(capture.refers_to_url)
        fields["WARC-Refers-To-Date"] = date
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, 1, GZIP_WINDOW
    )


def format_index_line(
    capture: Capture, captured_at: datetime, filename: str, offset: int, length: int
) -> str:
    """Format a CDXJ line with the record's SURT key (URL with reversed host), timestamp and file location."""
    url = url_key = _sanitize_uri(capture.url)
    if url_match := _URL_PATTERN.match(url.lower()):
        host, port, path = url_match.groups()
        url_key = f"{','.join(reversed(host.split('.')))}{port})/{path}"
    entry = {
        "url": url,
        "mime": "warc/revisit" if capture.refers_to else "text/html",
        "status": 200,
        "digest": f"sha1:{capture.digest}",
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    return f"{url_key} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n"


def _parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    start_line, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    return (
        start_line,
        {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        },
        body,
    )


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    while (line_end := body.find(b"\r\n", position)) >= 0 and (
        size := int(body[position:line_end].split(b";")[0], 16)
    ):
        chunks.append(body[line_end + 2 : line_end + 2 + size])
        position = line_end + size + 4
    return b"".join(chunks)


def decode_record(data: bytes) -> Record:
    """Parse a single, optionally gzipped WARC record. Raise an error if it is invalid or truncated."""
    version, fields, block = _parse_message(
        zlib.decompress(data, GZIP_WINDOW) if data[:2] == b"\x1f\x8b" else data
    )
    if not version.startswith("WARC/") or len(block) < (
        length := int(fields.get("content-length", ""))
    ):
        raise ValueError("Not a whole WARC record")
    payload, status = block[:length], None
    if fields.get("content-type", "").startswith("application/http"):
        start_line, headers, payload = _parse_message(payload)
        status = int(start_line.split()[1]) if start_line.startswith("HTTP/") else None
        if headers.get("transfer-encoding", "").lower() == "chunked":
            payload = _decode_chunked(payload)
    record_id, url, refers_to = (
        fields[name].strip("<>") if name in fields else None
        for name in ("warc-record-id", "warc-target-uri", "warc-refers-to")
    )
    page_id = int(fields["page-id"]) if "page-id" in fields else None
    record_type, date, digest = map(
        fields.get, ("warc-type", "warc-date", "warc-payload-digest")
    )
    return Record(
        record_id, record_type, page_id, url, date, status, digest, refers_to, payload
    )
