"""Read and write WARC records as gzip members (ISO 28500), with support for reading from an arbitrary byte offset."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/\d\.\d+\r\n")
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 2**14
# Upper bound on the size of a stored (uncompressed) deflate block, after which a new block header is required.
_MAX_STORED_BLOCK_BYTES = 2**16


@dataclass(frozen=True)
class WarcRecord:
    """A parsed WARC record. Header names are lowercased."""

    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The raw message body for HTTP records, or the entire block for other content types."""
        is_http = (
            self.headers.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


@dataclass(frozen=True)
class GzipMember:
    """The byte range ``[start, end)`` of a file and its records. Empty ``records`` indicates a corrupt range."""

    start: int
    end: int
    records: list[WarcRecord]


def serialize_record(headers: dict[str, str], block: bytes) -> bytes:
    """Serialize a WARC record as a single gzip member."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress(
        _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""]),
        compresslevel=6,
        mtime=0,
    )


class WarcReader:
    """Reader for a seekable WARC file of ``size`` bytes. Holds one gzip member in memory at a time."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self._file, self._size = file, size

    def members(self, start: int, end: int) -> Iterator[GzipMember]:
        """Yield the members that start in ``[start, end)``, even if they extend past ``end``.

        A corrupt range belongs to the same split as the member preceding it.
        """
        offset = self._safe_start(start, end)
        in_split = start == 0
        while offset < self._size and (offset < end or in_split):
            member = self._member_at(offset)
            if member:
                in_split = start <= offset < end
            else:
                next_member = self._scan(offset + 1, self._size)
                member = GzipMember(
                    offset, next_member.start if next_member else self._size, []
                )
            if in_split:
                yield member
            offset = member.end

    def _safe_start(self, start: int, end: int) -> int:
        """Find an offset from which a sequential read visits every member that starts in the range.

        A payload may be a nested archive, which deflate stores uncompressed, so its members look like top-level ones.
        A chain of nested members cannot exceed one stored block, so the search backtracks if a chain breaks sooner.
        """
        step = _MAX_STORED_BLOCK_BYTES
        while start > 0:
            first = member = self._scan(start, end)
            if not first:
                return self._size
            while member and member.end < min(
                first.start + _MAX_STORED_BLOCK_BYTES, self._size
            ):
                member = self._member_at(member.end)
            if member:
                return first.start
            start, step = start - step, 2 * step
        return 0

    def _scan(self, start: int, end: int) -> GzipMember | None:
        """Return the first valid member whose magic bytes start in ``[start, end)``, or None."""
        for offset in range(start, end, _CHUNK_BYTES):
            self._file.seek(offset)
            chunk = self._file.read(
                min(_CHUNK_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            for candidate in re.finditer(re.escape(_GZIP_MAGIC), chunk):
                if member := self._member_at(offset + candidate.start()):
                    return member
        return None

    def _member_at(self, start: int) -> GzipMember | None:
        """Read the member at ``start``. Return None if decompression, checksum validation or parsing fails."""
        self._file.seek(start)
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        while not decompressor.eof:
            chunk = self._file.read(_CHUNK_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(content[:5]):
                return None
        records = _parse_records(bytes(content))
        return (
            GzipMember(
                start, self._file.tell() - len(decompressor.unused_data), records
            )
            if records
            else None
        )


def _parse_records(content: bytes) -> list[WarcRecord]:
    """Parse ``content`` into WARC records. Return an empty list if any record is malformed."""
    records, offset = [], 0
    while offset < len(content):
        version = _VERSION.match(content, offset)
        header_end = content.find(_BLANK_LINE, offset)
        if not version or header_end < 0:
            return []
        unfolded = re.sub(
            r"\r\n[ \t]+",
            " ",
            content[version.end() : header_end].decode(errors="replace"),
        )
        fields = (line.partition(":") for line in unfolded.split("\r\n"))
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        length = headers.get("content-length", "")
        block_start = header_end + len(_BLANK_LINE)
        if not length.isdecimal() or not content.startswith(
            _BLANK_LINE, block_start + int(length)
        ):
            return []
        records.append(
            WarcRecord(headers, content[block_start : block_start + int(length)])
        )
        offset = block_start + int(length) + len(_BLANK_LINE)
    return records
