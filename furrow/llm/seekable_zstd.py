"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard tool can still read
the file sequentially.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts defined by the format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_SKIPPABLE_HEADER = "<II"
_ENTRY = "<II"
_FOOTER = "<IBI"


class FrameWriter:
    """Groups records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int = 3) -> None:
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the uncompressed frame."""
        position = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, SEEKABLE_MAGIC)
        table = b"".join(self._entries) + footer
        self._sink.write(
            struct.pack(_SKIPPABLE_HEADER, SKIPPABLE_MAGIC, len(table)) + table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._sink.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
        self._pending = bytearray()


class FrameReader:
    """Reads individual frames from a file written by :class:`FrameWriter`."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_bytes = struct.calcsize(_FOOTER)
        source.seek(-footer_bytes, 2)
        n_frames, flags, magic = struct.unpack(_FOOTER, source.read(footer_bytes))
        if (flags, magic) != (0, SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a plain Zstandard seek table")
        table_bytes = n_frames * struct.calcsize(_ENTRY)
        source.seek(-footer_bytes - table_bytes, 2)
        entries = struct.iter_unpack(_ENTRY, source.read(table_bytes))
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _ in entries),
        ]

    def frame(self, index: int) -> bytes:
        """Read and decompress a frame, verifying its checksum."""
        self._source.seek(self._starts[index])
        compressed = self._source.read(self._starts[index + 1] - self._starts[index])
        return self._decompressor.decompress(compressed)
