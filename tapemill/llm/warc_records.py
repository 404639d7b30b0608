"""Serialize and parse WARC 1.1 (ISO 28500) warcinfo, response and revisit records."""

import re
import uuid
from collections.abc import Iterator, Mapping
from hashlib import sha256
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Constants defined by the WARC standard.
WARC_VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"

# Extension headers that store page ids.
PAGE_ID_HEADER = "Page-ID"
REFERS_TO_PAGE_ID_HEADER = "Refers-To-Page-ID"

PLACEHOLDER_URL = "about:blank"

_CRLF = b"\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Capture(NamedTuple):
    """The fields that identify a page's record: page id, URL and hex SHA-256 digest of the payload."""

    page_id: int | None
    url: str | None
    digest: str

    @property
    def target(self) -> str:
        """The URL with spaces and control characters percent-encoded to prevent header injection."""
        return _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), self.url or PLACEHOLDER_URL
        )

    def record_id(self, duplicate_index: int = 0) -> str:
        """Return a deterministic record id, so a revisit can reference a response written by another task."""
        return _make_record_id(
            f"{self.page_id} {self.target} {self.digest} {self.url is None} {duplicate_index}"
        )


class Record(NamedTuple):
    """A parsed page record. A revisit has no ``payload``, but stores the size and digest of the referenced payload."""

    page_id: int | None
    url: str
    record_id: str
    record_type: str
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_record: str | None


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(f"{file_name} {date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, _lines({"software": "tapemill", "format": "WARC File Format 1.1"})
    )


def build_page_record(
    page: Capture,
    duplicate_index: int,
    payload: bytes,
    size: int,
    original: Capture | None,
    date: str,
) -> bytes:
    """Build a response record with the payload or, if ``original`` is given, a revisit record with only HTTP headers."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        PAGE_ID_HEADER: page.page_id,
        "Content-Type": HTTP_RESPONSE_CONTENT_TYPE,
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\n"
        + _lines({"Content-Type": "text/html; charset=utf-8", "Content-Length": size})
        + _CRLF
    )
    if not original:
        return _serialize_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID_HEADER: original.page_id,
    }
    return _serialize_record(headers | revisit_headers, http_headers)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield responses and revisits from an uncompressed stream. Raise ValueError on bad framing or a digest mismatch."""
    while version_line := stream.readline():
        if version_line != WARC_VERSION + _CRLF:
            raise ValueError(f"Expected a WARC record, found {version_line[:40]!r}")
        headers = _read_header_fields(stream)
        block = stream.read(int(headers["Content-Length"]))
        record_id = headers["WARC-Record-ID"]
        if (
            stream.read(4) != 2 * _CRLF
            or _labelled_digest(block) != headers["WARC-Block-Digest"]
        ):
            raise ValueError(f"The record {record_id} is damaged")
        if headers["WARC-Type"] == "warcinfo":
            continue
        http_headers, _, payload = block.partition(2 * _CRLF)
        is_response = headers["WARC-Type"] == "response"
        if is_response and _labelled_digest(payload) != headers["WARC-Payload-Digest"]:
            raise ValueError(f"The payload of {record_id} does not match its digest")
        yield Record(
            page_id=_parse_optional_int(headers.get(PAGE_ID_HEADER)),
            url=headers["WARC-Target-URI"],
            record_id=record_id,
            record_type=headers["WARC-Type"],
            payload=payload if is_response else None,
            payload_bytes=(
                len(payload)
                if is_response
                else int(http_headers.rpartition(b"Content-Length:")[2])
            ),
            payload_digest=headers["WARC-Payload-Digest"].removeprefix("sha256:"),
            refers_to=_parse_optional_int(headers.get(REFERS_TO_PAGE_ID_HEADER)),
            refers_to_record=headers.get("WARC-Refers-To"),
        )


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    block_headers = {
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Length": len(block),
    }
    return b"".join(
        (
            WARC_VERSION,
            _CRLF,
            _lines({**headers, **block_headers}),
            _CRLF,
            block,
            _CRLF,
            _CRLF,
        )
    )


def _lines(fields: Mapping[str, object]) -> bytes:
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ).encode()


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    headers = {}
    while line := stream.readline().removesuffix(_CRLF):
        name, _, value = line.decode().partition(": ")
        headers[name] = value
    return headers


def _make_record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _labelled_digest(content: bytes) -> str:
    return f"sha256:{sha256(content).hexdigest()}"


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
