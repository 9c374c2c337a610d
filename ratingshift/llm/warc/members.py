"""Locate and decode the gzip members of an archive, starting from an arbitrary byte offset."""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from ratingshift.llm.warc.records import (
    END_OF_HEADER,
    END_OF_RECORD,
    parse_header_fields,
)

GZIP_MAGIC = b"\x1f\x8b\x08"
# Deflate stores incompressible data verbatim, so the records of a nested archive can look like top-level records.
# A stored block holds at most this many bytes, so any longer chain of consecutive records must be top-level.
MAX_STORED_BLOCK_BYTES = 65_535

_GZIP_WBITS = zlib.MAX_WBITS | 16
_WARC_SIGNATURE = b"WARC/"
_FETCH_BYTES = 1024 * 1024
_STEP_BYTES = 16 * 1024


class Member(NamedTuple):
    """A decoded WARC record and its byte range in the compressed file."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class Archive:
    """An open WARC file, read through a fixed-size buffer."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def members_starting_in(self, start: int, end: int) -> Iterator[Member]:
        """Yield the records that start in the byte range ``[start, end)``.

        Raises:
            ValueError: If the file does not start with a valid record, or a record is followed by invalid data.
        """
        end = min(end, self._size)
        position = (
            next(filter(self._opens_chain, self._candidates(start, end)), None)
            if start
            else 0
        )
        if position is None:
            return
        while position < end:
            member = self._required(position)
            yield member
            position = member.end
        # Look ahead to report corruption here: the next task would skip records just before it as false positives.
        lookahead_end = min(position + MAX_STORED_BLOCK_BYTES + 1, self._size)
        while position < lookahead_end:
            position = self._required(position).end

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for position in range(start, end, _STEP_BYTES):
            chunk = self._read(
                position, min(_STEP_BYTES, end - position) + len(GZIP_MAGIC) - 1
            )
            magic_offset = chunk.find(GZIP_MAGIC)
            while magic_offset >= 0:
                yield position + magic_offset
                magic_offset = chunk.find(GZIP_MAGIC, magic_offset + 1)

    def _opens_chain(self, position: int) -> bool:
        lookahead_end = min(position + MAX_STORED_BLOCK_BYTES + 1, self._size)
        while position < lookahead_end and (member := self._decode(position)):
            position = member.end
        return position >= lookahead_end

    def _required(self, position: int) -> Member:
        member = self._decode(position)
        if member is None:
            raise ValueError(
                f"{self._name} has no whole record in a gzip member of its own at byte {position}"
            )
        return member

    def _decode(self, start: int) -> Member | None:
        """Decode the record at ``start``. Return None as soon as the gzip data, header or length proves invalid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = start
        fields, block_slice = None, None
        while not decompressor.eof:
            compressed = self._read(position, _STEP_BYTES)
            position += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _WARC_SIGNATURE.startswith(
                content[: len(_WARC_SIGNATURE)]
            ):
                return None
            if block_slice is None and (header_end := content.find(END_OF_HEADER)) >= 0:
                fields = parse_header_fields(content[:header_end])
                if (
                    "warc-type" not in fields
                    or not fields.get("content-length", "").isdecimal()
                ):
                    return None
                block_start = header_end + len(END_OF_HEADER)
                block_slice = slice(
                    block_start, block_start + int(fields["content-length"])
                )
            if block_slice and len(content) > block_slice.stop + len(END_OF_RECORD):
                return None
        if block_slice is None or content[block_slice.stop :] != END_OF_RECORD:
            return None
        return Member(
            start,
            position - len(decompressor.unused_data),
            fields,
            bytes(content[block_slice]),
        )

    def _read(self, position: int, length: int) -> bytes:
        length = min(length, self._size - position)
        if (
            not self._buffer_start
            <= position
            <= self._buffer_start + len(self._buffer) - length
        ):
            self._buffer, self._buffer_start = (
                self._file.read_at(_FETCH_BYTES, position),
                position,
            )
        return self._buffer[
            position - self._buffer_start : position - self._buffer_start + length
        ]
