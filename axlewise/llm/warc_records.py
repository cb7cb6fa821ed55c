"""Build and parse individual WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import string
import zlib
from collections.abc import Mapping
from urllib.parse import quote

from axlewise.llm.zip_members import GZIP_FORMAT

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def escape_header_value(value: str) -> str:
    """Percent-encode everything except visible ASCII to prevent header injection."""
    return quote(value, safe=string.punctuation)


def build_record(
    headers: Mapping[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Build a gzip-compressed record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, compression_level, GZIP_FORMAT
    )


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a plain or gzip-compressed record into its headers, keyed by lowercase name, and its payload."""
    if raw.startswith(_GZIP_MAGIC):
        raw = zlib.decompress(raw, GZIP_FORMAT)
    header_bytes, _, body = raw.partition(_BLANK_LINE)
    version, *lines = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("These bytes are no complete WARC record.")
    block = body[:length]
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(_BLANK_LINE)[2] if is_http else block
