"""Decompress multi-member gzip files, recovering from corrupt members."""

import hashlib
import os
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_MAGIC = b"\x1f\x8b\x08"

# A compressed block of this size expands to at most about 16 MiB.
_BLOCK_BYTES = 2**14


class Segment(NamedTuple):
    """Decompressed bytes. For a corrupt member, length and digest describe the compressed bytes."""

    value: bytes
    length: int
    stored_sha256: str | None = None


def iter_decompressed_segments(
    stream: BinaryIO, record_start: bytes, record_end: bytes
) -> Iterator[Segment]:
    """Yield the decompressed content, split wherever `record_end` is followed by `record_start`.

    That `record_end` counts towards the segment's length but is excluded from its value. For a
    corrupt member, one segment represents all compressed bytes from its start to the next member.
    Its value is the partial output of the record in which the corruption was detected.
    """
    boundary = record_end + record_start
    buffer = bytearray()
    position = 0
    file_size = stream.seek(0, os.SEEK_END)
    while position < file_size:
        n_verified = len(buffer)
        try:
            for block in _decompress_member(stream, position):
                search_start = max(len(buffer) - len(boundary), 0)
                buffer += block
                while (index := buffer.find(boundary, search_start)) >= 0:
                    length = index + len(record_end)
                    yield Segment(bytes(buffer[:index]), length)
                    del buffer[:length]
                    n_verified, search_start = max(n_verified - length, 0), 0
            position = stream.tell()
        except zlib.error:
            if n_verified:
                yield Segment(bytes(buffer[:n_verified]), n_verified)
            end = next(
                _find_member_offsets(stream, position + 1, record_start), file_size
            )
            yield Segment(
                bytes(buffer[n_verified:]),
                end - position,
                _hash_byte_range(stream, position, end),
            )
            position, buffer = end, bytearray()
    if buffer:
        yield Segment(bytes(buffer), len(buffer))


def _decompress_member(stream: BinaryIO, start: int) -> Iterator[bytes]:
    """Yield a member's decompressed blocks, leaving the stream at the end of the member.

    If the member is corrupt, yield the data before the corruption, then raise `zlib.error`.
    """
    stream.seek(start)
    decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
    while not decompressor.eof:
        block, snapshot = stream.read(_BLOCK_BYTES), decompressor.copy()
        if not block:
            raise zlib.error("The file ends within a member")
        try:
            yield decompressor.decompress(block)
        except zlib.error:
            # A failed call returns no partial output, so replay the block byte by byte.
            yield from (
                snapshot.decompress(block[i : i + 1]) for i in range(len(block))
            )
            raise
    stream.seek(-len(decompressor.unused_data), os.SEEK_CUR)


def _find_member_offsets(
    stream: BinaryIO, position: int, record_start: bytes
) -> Iterator[int]:
    for start in range(position, stream.seek(0, os.SEEK_END), _BLOCK_BYTES):
        stream.seek(start)
        block = stream.read(_BLOCK_BYTES + len(_MAGIC) - 1)
        index = -1
        while (index := block.find(_MAGIC, index + 1)) >= 0:
            if _is_member(stream, start + index, record_start):
                yield start + index


def _is_member(stream: BinaryIO, start: int, record_start: bytes) -> bool:
    """Check whether a gzip member begins at `start`.

    The magic bytes can occur by chance, so the data must begin a record or decompress cleanly.
    """
    prefix = b""
    try:
        for block in _decompress_member(stream, start):
            prefix += block[: len(record_start) - len(prefix)]
            if prefix == record_start:
                break
    except zlib.error:
        return False
    return True


def _hash_byte_range(stream: BinaryIO, start: int, end: int) -> str:
    digest = hashlib.sha256()
    for offset in range(stream.seek(start), end, _BLOCK_BYTES):
        digest.update(stream.read(min(_BLOCK_BYTES, end - offset)))
    return digest.hexdigest()
