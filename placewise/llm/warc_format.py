"""Serialize and parse WARC records (ISO 28500), recovering all valid records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_START_MARKER = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MAX_MARKER_BYTES = 11
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 14
_BUFFER_BYTES = 1 << 20
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}


class Record(NamedTuple):
    """A validated record, with its byte range (or that of its gzip member) and fields keyed by lowercase name."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A byte range containing no valid record, with its first validation error."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    pass


def format_record(
    fields: Mapping[str, str | None], block: bytes, compress: bool
) -> bytes:
    """Serialize a record with its length and block digest, optionally as a gzip member. Omit ``None`` fields."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join([b"WARC/1.1", lines.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, wbits=_GZIP_WBITS) if compress else record


def recover_records(
    stream: BinaryIO, size: int, max_record_bytes: int
) -> Iterator[Record | CorruptRange]:
    """Yield an archive's records and corrupt ranges in order. Records may be uncompressed or in gzip members.

    A valid record has a version line, well-formed fields, the declared length, trailing blank lines and a matching
    block digest, if declared; a gzip member must also pass its CRC check. After a failure, the scan retries at every
    subsequent gzip header or version line rather than trusting a declared length to skip ahead.
    """
    reader, position, pending_error = _BufferedReader(stream), 0, None
    while position < size:
        try:
            if reader.read(position, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                records, stop = _read_gzip_member(reader, position, max_record_bytes)
            else:
                record, stop = _read_record(reader, position, max_record_bytes)
                records = [record]
        except _CorruptRecordError as error:
            pending_error = pending_error or (position, str(error))
            position = _find_next_marker(reader, position + 1, size)
            continue
        if pending_error:
            yield CorruptRange(
                pending_error[0], position - pending_error[0], pending_error[1]
            )
        yield from (Record(position, stop - position, *record) for record in records)
        position, pending_error = stop, None
    if pending_error:
        yield CorruptRange(pending_error[0], size - pending_error[0], pending_error[1])


class _BufferedReader:
    """Buffered random-access reader."""

    def __init__(self, stream: BinaryIO | None, buffer: bytes = b""):
        self._stream = stream
        self._buffer = buffer
        self._start = 0

    def read(self, position: int, count: int) -> bytes:
        if (
            self._stream
            and not self._start <= position <= self._start + len(self._buffer) - count
        ):
            self._stream.seek(min(position, self._stream.seek(0, 2)))
            self._buffer, self._start = (
                self._stream.read(max(count, _BUFFER_BYTES)),
                position,
            )
        return self._buffer[position - self._start : position - self._start + count]


def _find_next_marker(reader: _BufferedReader, position: int, size: int) -> int:
    for start in range(position, size, _CHUNK_BYTES):
        if match := _START_MARKER.search(
            reader.read(start, _CHUNK_BYTES + _MAX_MARKER_BYTES)
        ):
            return start + match.start()
    return size


def _read_gzip_member(
    reader: _BufferedReader, position: int, max_bytes: int
) -> tuple[list[tuple], int]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        if not (compressed := reader.read(position, _CHUNK_BYTES)):
            raise _CorruptRecordError("truncated gzip member")
        try:
            content += decompressor.decompress(compressed)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        if len(content) > max_bytes:
            raise _CorruptRecordError("gzip member too large")
        position += len(compressed)
    member_reader = _BufferedReader(None, bytes(content))
    records = []
    start = 0
    while start < len(content):
        record, start = _read_record(member_reader, start, max_bytes)
        records.append(record)
    return records, position - len(decompressor.unused_data)


def _read_record(
    reader: _BufferedReader, position: int, max_bytes: int
) -> tuple[tuple[dict[str, str], bytes], int]:
    prefix = reader.read(position, _CHUNK_BYTES)
    if not _VERSION_LINE.match(prefix):
        raise _CorruptRecordError("no version line")
    if _BLANK_LINE not in prefix:
        prefix = reader.read(position, _MAX_HEADER_BYTES)
    header, terminator, _ = prefix.partition(_BLANK_LINE)
    if not terminator:
        raise _CorruptRecordError("unterminated header")
    fields = _parse_fields(header)
    if "warc-type" not in fields or not re.fullmatch(
        "[0-9]{1,18}", fields.get("content-length", "")
    ):
        raise _CorruptRecordError("missing type or length")
    start = position + len(header) + len(_BLANK_LINE)
    length = int(fields["content-length"])
    if length > max_bytes:
        raise _CorruptRecordError("record too large")
    if reader.read(start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    block = reader.read(start, length)
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptRecordError("wrong block digest")
    return (fields, block), start + length + len(_BLANK_LINE)


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    fields = {}
    for line in unfolded.split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        name = name.strip().lower()
        # A duplicate type or length means this header was truncated and runs into the next record's header.
        if not colon or name in fields and name in ("warc-type", "content-length"):
            raise _CorruptRecordError("malformed header")
        fields[name] = value.strip(" \t")
    return fields


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    algorithm, _, value = expected_digest.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
