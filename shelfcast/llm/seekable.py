"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table is a skippable frame, so any Zstandard decoder can also read these files sequentially.
"""

from __future__ import annotations

import os
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from shelfcast.llm.batches import lengths_to_offsets
from shelfcast.runtime import ship_modules_with_tasks

ship_modules_with_tasks(__name__)

# Magic numbers and struct layouts. A checksum is the low 32 bits of the XXH64 of a frame's uncompressed content.
_NOTE_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER, _HEADER_SIZE = "<II", 8
_FOOTER, _FOOTER_SIZE = "<IBI", 9
_SEEK_TABLE_ENTRY = np.dtype(
    [("stored_size", "<u4"), ("content_size", "<u4"), ("checksum", "<u4")]
)


class DamagedFileError(ValueError):
    """Raised when a file is corrupt or truncated."""


class FrameWriter:
    """Appends frames to a stream. The file is complete once ``finish`` has returned."""

    def __init__(self, stream: BinaryIO, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[tuple[int, int, int]] = []

    def add(self, content: bytes) -> None:
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write ``metadata`` as a trailing frame that standard decoders skip, followed by the seek table."""
        self._write(
            _build_skippable_frame(
                _NOTE_MAGIC,
                zstandard.ZstdCompressor(write_checksum=True).compress(metadata),
            ),
            b"",
        )
        footer = struct.pack(_FOOTER, len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(
                _TABLE_MAGIC,
                np.array(self._entries, _SEEK_TABLE_ENTRY).tobytes() + footer,
            )
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class FrameReader:
    """Reads individual frames from a seekable stream without fetching or decompressing the others."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, os.SEEK_END) - _FOOTER_SIZE
        if footer_offset < 0:
            raise DamagedFileError("The file is cut off")
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, _FOOTER_SIZE)
        )
        table_size = n_frames * _SEEK_TABLE_ENTRY.itemsize
        if (flags, magic) != (
            _CHECKSUM_FLAG,
            _FOOTER_MAGIC,
        ) or table_size > footer_offset:
            raise DamagedFileError("The file does not end in a seek table")
        self._entries = np.frombuffer(
            self._read(footer_offset - table_size, table_size), _SEEK_TABLE_ENTRY
        )
        self._bounds = lengths_to_offsets(self._entries["stored_size"])

    def content(self, frame_idx: int) -> bytes:
        content = self._decompress(self._stored(frame_idx))
        if _checksum(content) != self._entries["checksum"][frame_idx]:
            raise DamagedFileError(f"Frame {frame_idx} does not match its checksum")
        return content

    def note(self) -> bytes:
        return self._decompress(self._stored(len(self._entries) - 1)[_HEADER_SIZE:])

    def _stored(self, frame_idx: int) -> bytes:
        start, stop = self._bounds[frame_idx : frame_idx + 2].tolist()
        return self._read(start, stop - start)

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise DamagedFileError(str(error)) from error


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
