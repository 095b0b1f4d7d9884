"""Decode HTTP payload bytes to text."""

from __future__ import annotations

import codecs
import re
import zlib
from contextlib import suppress

# A payload that decompresses to more than this is treated as a decompression bomb.
MAX_DECOMPRESSED_BYTES = 64 * 2**20

_CHARSET_PATTERN = re.compile(rb"""(?i)charset\s*=\s*["']?([\w-]+)""")
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]+) *(?:;[^\r\n]*)?\r\n")
# Browsers scan this many leading bytes of a page for a charset declaration.
_CHARSET_SCAN_BYTES = 1024


def decode_payload(
    payload: bytes | None, content_type: str, encodings: str
) -> str | None:
    """Dechunk and decompress a payload, then decode it with the header's or page's charset."""
    for encoding in reversed(re.findall(r"[\w-]+", encodings.lower())):
        if payload and encoding != "identity":
            payload = (
                _decode_chunked(payload)
                if encoding == "chunked"
                else _decompress(payload)
            )
    if payload is None:
        return None
    if payload.startswith((codecs.BOM_UTF16_BE, codecs.BOM_UTF16_LE)):
        return payload.decode("utf-16", "replace")
    charset_match = _CHARSET_PATTERN.search(
        content_type.encode() + b" " + payload[:_CHARSET_SCAN_BYTES]
    )
    if charset_match and not payload.startswith(codecs.BOM_UTF8):
        with suppress(LookupError, UnicodeError):
            return (
                payload.decode(charset_match[1].decode(), "replace").encode().decode()
            )
    return payload.decode("utf-8-sig", "replace")


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the payload but keep the header; such payloads are returned unchanged.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(payload, position):
        position = min(size_match.end() + int(size_match[1], 16), len(payload))
        chunks.append(payload[size_match.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else payload


def _decompress(payload: bytes) -> bytes | None:
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            decompressor = zlib.decompressobj(wbits)
            decompressed = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
            if decompressor.eof:
                return decompressed
    return None
