"""Build and parse WARC 1.1 records (ISO 28500). Each is a separate gzip member, so it can be read by offset."""

import gzip
import uuid
from string import punctuation
from urllib.parse import quote

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_END_OF_HEADER = b"\r\n\r\n"
_GZIP_LEVEL = 4


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of an archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _build_record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        fields, b"software: tableguard\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: dict, date: str) -> bytes:
    """Build a response record with the page's ``payload``, or a revisit record without one if ``refers_to`` is set."""
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _build_record_id(
            date, page["page_id"], page["payload_digest"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["refers_to"] is not None:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _build_record_id(
                date, page["refers_to"], page["payload_digest"]
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    return _build_record(
        fields, header.encode() + _END_OF_HEADER + (page["payload"] or b"")
    )


def parse_page_record(member: bytes | memoryview) -> dict:
    """Parse a record from :func:`build_page_record`. Raise on a gzip checksum or content length mismatch."""
    header, _, body = gzip.decompress(member).partition(_END_OF_HEADER)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != _END_OF_HEADER:
        raise ValueError("The byte range does not hold exactly one WARC record")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": (
            body[:length].partition(_END_OF_HEADER)[2] if refers_to is None else None
        ),
    }


def _build_record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        header + _END_OF_HEADER + block + _END_OF_HEADER, _GZIP_LEVEL, mtime=0
    )


def _build_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters in ``url`` so that it cannot break the header."""
    return quote(url or "about:blank", safe=punctuation)
