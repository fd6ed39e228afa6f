"""Formatting and parsing of individual WARC 1.1 records and their CDXJ index lines."""

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Mapping
from urllib.parse import quote

from candlemill.llm.zip_directory import ArchiveError

# Standard profile URI for a revisit record whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as its own gzip member so it can be read independently. Null fields are omitted."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(header.encode() + block + _BLANK_LINE, 1, _GZIP_WBITS)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an optionally gzipped record into its header fields, keyed by lowercase name, and its content block."""
    if data.startswith(b"\x1f\x8b"):
        data = zlib.decompress(data, _GZIP_WBITS)
    version, fields, body = _parse_headers(data)
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ArchiveError("not a WARC record")
    if len(body) < int(fields["content-length"]):
        raise ArchiveError("the record is cut off")
    return fields, body[: int(fields["content-length"])]


def parse_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an HTTP response into headers and payload. Decodes chunked transfer encoding but not content encoding."""
    _, headers, body = _parse_headers(block)
    if "chunked" not in headers.get("transfer-encoding", "").lower():
        return headers, body
    chunks, pos = [], 0
    while (line_end := body.find(b"\r\n", pos)) >= 0 and (
        size := int(body[pos:line_end].partition(b";")[0], 16)
    ) > 0:
        chunks.append(body[line_end + 2 : line_end + 2 + size])
        pos = line_end + size + 4
    return headers, b"".join(chunks)


def to_labelled_digest(sha1_hex: str) -> str:
    """Convert a hex SHA-1 digest to the WARC ``sha1:<base32>`` format."""
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def to_hex_digest(labelled_digest: str | None) -> str | None:
    """Convert a WARC SHA-1 digest to hex. Return None for other algorithms."""
    algorithm, _, value = (labelled_digest or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        value.lower()
        if len(value) == 2 * hashlib.sha1().digest_size
        else base64.b32decode(value.upper()).hex()
    )


def encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters so the URL is safe in a header line."""
    return quote(url, safe=_URL_SAFE_CHARS) if url else "about:blank"


def format_index_line(uri: str, date: str, **location: object) -> str:
    """Format a CDXJ line: SURT key (host reversed, so a site's URLs sort together), timestamp and JSON object."""
    host, path = re.fullmatch(
        r"(?:\w+://)?(?:www\.)?([^/?#]*)([^#]*).*", uri.lower()
    ).groups()
    key = f"{','.join(reversed(host.split('.')))}){path or '/'}"
    return (
        f"{key} {re.sub(r'[^0-9]', '', date)} {json.dumps({'url': uri, **location})}\n"
    )


def parse_index_line(line: bytes) -> dict:
    """Parse the JSON object of a CDXJ line."""
    return json.loads(line.split(b" ", 2)[-1])


def _parse_headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its start line, header fields and body. Folded header lines are unfolded."""
    header, _, body = data.partition(_BLANK_LINE)
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return start_line, {name.lower(): value.strip() for name, _, value in pairs}, body
