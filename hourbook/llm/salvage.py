"""Fault-tolerant parsing of a single WARC file.

A file is a sequence of gzip members or uncompressed records. When one fails validation, its length
can't be trusted either, so the reader resynchronizes by scanning from its second byte for the next
gzip signature or version line at which all checks pass. The skipped bytes are reported as a single
gap, so the records and gaps together cover every byte of the file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

CHUNK_BYTES = 1 << 14
MAX_HEADER_BYTES = 1 << 22

_GZIP_SIGNATURE = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_SIGNATURE) + b"|" + _VERSION_LINE.pattern
)
_MAX_SIGNATURE_BYTES = 11
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A validated record, with its byte range in the file, its headers and its content block."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A skipped byte range and the validation error at its start."""

    start: int
    end: int
    problem: str


class _CorruptDataError(Exception):
    pass


class _StreamBuffer:
    """A buffer of the unconsumed bytes of a stream, starting at stream offset `position`."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = chunks
        self.data = bytearray()
        self.position = 0

    def holds(self, size: int) -> bool:
        while len(self.data) < size and (chunk := next(self._chunks, None)) is not None:
            self.data += chunk
        return len(self.data) >= size

    def advance(self, size: int) -> None:
        del self.data[:size]
        self.position += size

    def advance_to(self, pattern: re.Pattern[bytes]) -> None:
        """Advance to the next match of `pattern`, or to the end of the stream if there is none."""
        while not (match := pattern.search(self.data)):
            self.advance(max(len(self.data) - _MAX_SIGNATURE_BYTES, 0))
            if not self.holds(len(self.data) + 1):
                return self.advance(len(self.data))
        self.advance(match.start())


def recover_records(
    chunks: Iterator[bytes], max_block_bytes: int
) -> Iterator[Record | Gap]:
    """Yield a file's records and gaps in order. Header names are lowercased."""
    gap = None
    for entry in _scan_records(
        _StreamBuffer(chunks), _RECORD_START_PATTERN, max_block_bytes
    ):
        if isinstance(entry, Gap):
            gap = gap._replace(end=entry.end) if gap else entry
            continue
        if gap:
            yield gap
        gap = None
        yield entry
    if gap:
        yield gap


def _scan_records(
    buffer: _StreamBuffer, start_pattern: re.Pattern[bytes], max_block_bytes: int
) -> Iterator[Record | Gap]:
    while buffer.holds(_MAX_SIGNATURE_BYTES) or buffer.data:
        try:
            if buffer.data.startswith(_GZIP_SIGNATURE) and start_pattern.match(
                buffer.data
            ):
                yield from _read_gzip_member(buffer, max_block_bytes)
            else:
                yield _read_record(buffer, max_block_bytes)
        except _CorruptDataError as error:
            start = buffer.position
            buffer.advance(min(len(buffer.data), 1))
            buffer.advance_to(start_pattern)
            yield Gap(start, buffer.position, str(error))


def _read_gzip_member(
    buffer: _StreamBuffer, max_block_bytes: int
) -> Iterator[Record | Gap]:
    """Yield a gzip member's entries, deferring the last record until the checksum is verified.

    If the member has several records, their byte ranges are approximated from the input consumed.
    """
    start = read_offset = buffer.position

    def decompress_chunks() -> Iterator[bytes]:
        nonlocal read_offset
        decompressor = zlib.decompressobj(wbits=31)
        while not decompressor.eof:
            if not (chunk := _next_chunk(buffer, read_offset - buffer.position)):
                raise EOFError
            content = decompressor.decompress(chunk)
            read_offset += len(chunk) - len(decompressor.unused_data)
            yield content

    pending: list[Record | Gap] = []
    try:
        for entry in _scan_records(
            _StreamBuffer(decompress_chunks()), _VERSION_LINE, max_block_bytes
        ):
            if isinstance(entry, Record) and pending:
                buffer.advance(start - buffer.position)
                yield from pending
                pending = []
            # Leave one byte in the buffer, because error recovery scans from the second byte.
            pending.append(entry._replace(start=start, end=read_offset - 1))
            start = read_offset - 1
    except EOFError:
        raise _CorruptDataError("gzip member cut short") from None
    except zlib.error:
        raise _CorruptDataError("corrupt gzip member") from None
    pending = pending or [Gap(start, read_offset, "empty gzip member")]
    buffer.advance(read_offset - buffer.position)
    yield from [*pending[:-1], pending[-1]._replace(end=read_offset)]


def _next_chunk(buffer: _StreamBuffer, offset: int) -> bytearray:
    """Return a chunk ending before any gzip signature, so a truncated member can't consume the next."""
    search_end = offset + CHUNK_BYTES + len(_GZIP_SIGNATURE)
    buffer.holds(search_end)
    signature_offset = buffer.data.find(_GZIP_SIGNATURE, offset + 1, search_end)
    return buffer.data[
        offset : signature_offset if signature_offset >= 0 else offset + CHUNK_BYTES
    ]


def _read_record(buffer: _StreamBuffer, max_block_bytes: int) -> Record:
    if not _VERSION_LINE.match(buffer.data):
        raise _CorruptDataError("no version line")
    search_start = 0
    while (header_end := buffer.data.find(_BLANK_LINE, search_start)) < 0:
        search_start = len(buffer.data) - len(_BLANK_LINE)
        if search_start > MAX_HEADER_BYTES or not buffer.holds(len(buffer.data) + 1):
            raise _CorruptDataError("header without end")
    headers = _parse_headers(buffer.data[:header_end].decode(errors="replace"))
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptDataError("malformed header")
    block_start = header_end + len(_BLANK_LINE)
    length = int(headers["content-length"])
    end = block_start + length + len(_BLANK_LINE)
    if length > max_block_bytes:
        raise _CorruptDataError("block too large")
    if not buffer.holds(end):
        raise _CorruptDataError("record cut short")
    if buffer.data[block_start + length : end] != _BLANK_LINE:
        raise _CorruptDataError("wrong length")
    block = bytes(buffer.data[block_start : block_start + length])
    if not _matches_digest(block, headers.get("warc-block-digest", "")):
        raise _CorruptDataError("wrong digest")
    buffer.advance(end)
    return Record(buffer.position - end, buffer.position, headers, block)


def _parse_headers(header_text: str) -> dict[str, str]:
    """Parse WARC headers. A repeated required field signals truncation into the next record."""
    fields = [
        line.partition(":")
        for line in re.sub(r"\r\n[ \t]+", " ", header_text).split("\r\n")[1:]
    ]
    names = [name.lower() for name, _, _ in fields]
    required = ("warc-type", "warc-record-id", "content-length")
    if not all(colon for _, colon, _ in fields) or any(
        names.count(name) != 1 for name in required
    ):
        raise _CorruptDataError("malformed header")
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    """Check the block against a hex or Base32 digest. Unknown algorithms pass unchecked."""
    algorithm, _, value = expected_digest.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value.rstrip("=") == _base32(digest)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
