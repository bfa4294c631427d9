"""Serialize and parse WARC 1.1 records in Zstandard archives, following the IIPC warc-zstd proposal.

An archive may start with a skippable frame containing a compression dictionary. Each record is a single
frame compressed with that dictionary. Other skippable frames contain no records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

from paysieve.runtime import ship_module_to_executors

ship_module_to_executors(__name__)

# Magic numbers and sizes from RFC 8878, plus the skippable-frame magic number reserved for the dictionary.
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_MAX_FRAME_HEADER = 18
_RUN_LENGTH_BLOCK = 1

EMPTY_FRAME = struct.pack("<II", _SKIPPABLE_MAGICS[0], 0)

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DOUBLE_CRLF = b"\r\n\r\n"
_SCAN_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when a frame or record is malformed or fails validation."""


class WarcRecord(NamedTuple):
    """A parsed record: WARC and HTTP headers, keyed by lowercase name, and the payload."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by WARC fields."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``None`` fields and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [
        _VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF])


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build an archive's leading frame, which contains the compressed dictionary."""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return struct.pack("<II", _DICTIONARY_MAGIC, len(content)) + content


def _parse_header(raw_header: bytes) -> tuple[str, dict[str, str], bool]:
    """Return the start line, the fields and whether all field lines are valid. Repeated fields are comma-joined."""
    start_line, *lines = (
        raw_header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields, is_valid = {}, True
    for line in lines:
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if name and colon:
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        else:
            is_valid = False
    return start_line, fields, is_valid


def _check_digest(headers: dict[str, str], field: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(field, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, content).digest()
        if expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
            actual
        ).decode().lower().rstrip("="):
            raise CorruptArchiveError(f"{field} does not match")


def parse_record(content: bytes) -> WarcRecord:
    """Parse the record in a decompressed frame, validating its version, required fields, length and digests."""
    raw_header, _, body = content.partition(_DOUBLE_CRLF)
    version, headers, is_valid = _parse_header(raw_header)
    if version not in _VERSIONS or not is_valid:
        raise CorruptArchiveError("the header is not that of a WARC record")
    if missing := [name for name in _REQUIRED_FIELDS if not headers.get(name)]:
        raise CorruptArchiveError(f"{missing[0]} is missing")
    block = body.removesuffix(_DOUBLE_CRLF)
    if len(block) == len(body) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise CorruptArchiveError("content-length does not match")
    _check_digest(headers, "warc-block-digest", block)

    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_header, _, payload = block.partition(_DOUBLE_CRLF)
        http_headers = _parse_header(raw_http_header)[1]
    # Skip partial and transfer-encoded payloads: their digest describes different bytes than the record stores.
    is_partial = (
        headers["warc-type"] == "revisit"
        or "warc-truncated" in headers
        or "warc-segment-number" in headers
    )
    if not is_partial and "transfer-encoding" not in http_headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return WarcRecord(headers, http_headers, payload)


class ArchiveReader:
    """Reads a seekable archive frame by frame. ``max_bytes`` limits each read and each frame's decompressed size."""

    def __init__(self, stream: BinaryIO, size: int, max_bytes: int):
        self.stream = stream
        self.size = size
        self.max_bytes = max_bytes
        self.decompressor = zstandard.ZstdDecompressor()

    def _take(self, num_bytes: int) -> bytes:
        if (
            num_bytes > self.max_bytes
            or len(content := self.stream.read(num_bytes)) < num_bytes
        ):
            raise CorruptArchiveError("the frame is cut off or too large")
        return content

    def _inflate(self, magic_bytes: bytes) -> bytes:
        """Decompress the current frame block by block. The decoder validates its size and checksum."""
        header = magic_bytes + self._take(1)
        header += self._take(
            zstandard.frame_header_size(header.ljust(_MAX_FRAME_HEADER)) - len(header)
        )
        decoder = self.decompressor.decompressobj()
        content = bytearray(decoder.decompress(header))
        is_last = False
        while not is_last:
            block_header = self._take(3)
            bits = int.from_bytes(block_header, "little")
            is_last = bits & 1
            size = 1 if (bits >> 1) & 3 == _RUN_LENGTH_BLOCK else bits >> 3
            checksum_size = (
                4
                if is_last and zstandard.get_frame_parameters(header).has_checksum
                else 0
            )
            content += decoder.decompress(
                block_header + self._take(size + checksum_size)
            )
            if len(content) > self.max_bytes:
                raise CorruptArchiveError("the record is too large")
        if not decoder.eof:
            raise CorruptArchiveError("the frame does not end")
        return bytes(content)

    def _next(self, offset: int) -> WarcRecord | None:
        magic_bytes = self._take(4)
        if magic_bytes == _FRAME_MAGIC:
            return parse_record(self._inflate(magic_bytes))
        if (magic := int.from_bytes(magic_bytes, "little")) not in _SKIPPABLE_MAGICS:
            raise CorruptArchiveError("no frame starts here")
        content = self._take(int.from_bytes(self._take(4), "little"))
        if magic == _DICTIONARY_MAGIC and offset == 0:
            if content.startswith(_FRAME_MAGIC):
                if not 0 <= zstandard.frame_content_size(content) <= self.max_bytes:
                    raise CorruptArchiveError(
                        "the dictionary is too large or of unknown size"
                    )
                content = zstandard.decompress(content)
            self.decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(content)
            )
        return None

    def _skip_to_frame(self, offset: int) -> None:
        while offset < self.size:
            self.stream.seek(offset)
            if (
                magic_index := self.stream.read(_SCAN_BYTES + len(_FRAME_MAGIC)).find(
                    _FRAME_MAGIC
                )
            ) >= 0:
                self.stream.seek(offset + magic_index)
                return
            offset += _SCAN_BYTES
        self.stream.seek(self.size)

    def __iter__(self) -> Iterator[tuple[int, WarcRecord | None, str | None]]:
        """Yield ``(offset, record, None)``, or ``(offset, None, error)`` on failure, then resume at the next frame."""
        while (offset := self.stream.tell()) < self.size:
            try:
                if record := self._next(offset):
                    yield offset, record, None
            except (CorruptArchiveError, zstandard.ZstdError) as error:
                yield offset, None, str(error)
                self._skip_to_frame(offset + 1)
