"""Read and write the Zstandard seekable format: independent frames plus a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can still read the file sequentially.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers for a generic skippable frame, the seek table frame and the file footer.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1

_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class FrameWriter:
    """Appends frames to a file. The file is complete only after :meth:`finish`."""

    def __init__(self, file: BinaryIO, level: int = 3) -> None:
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> int:
        """Compress ``content`` as one frame and return the frame index."""
        return self._append(self._compressor.compress(content), len(content))

    def add_hidden(self, content: bytes) -> int:
        """Like :meth:`add`, but write a skippable frame that standard decompression ignores."""
        return self._append(
            _build_skippable_frame(
                _SKIPPABLE_MAGIC, self._compressor.compress(content)
            ),
            0,
        )

    def finish(self) -> None:
        """Append the seek table."""
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _FOOTER_MAGIC
        )
        self._file.write(_build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table))

    def _append(self, frame: bytes, content_size: int) -> int:
        self._file.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), content_size))
        return len(self._entries) - 1


class FrameReader:
    """Provides random access to individual frames of a finished file."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        file.seek(-_FOOTER.size, 2)
        n_frames, flags, magic = _FOOTER.unpack(file.read(_FOOTER.size))
        if magic != _FOOTER_MAGIC or flags:
            raise ValueError("The file does not end in a seek table")
        file.seek(-_FOOTER.size - n_frames * _ENTRY.size, 2)
        entries = _ENTRY.iter_unpack(file.read(n_frames * _ENTRY.size))
        self._starts = list(accumulate((size for size, _ in entries), initial=0))

    def __len__(self) -> int:
        return len(self._starts) - 1

    def content(self, index: int) -> bytes:
        """Decompress a regular or skippable frame. Raises an error if the frame is corrupt."""
        self._file.seek(self._starts[index])
        frame = self._file.read(self._starts[index + 1] - self._starts[index])
        if _SKIPPABLE_HEADER.unpack_from(frame)[0] == _SKIPPABLE_MAGIC:
            frame = frame[_SKIPPABLE_HEADER.size :]
        return zstandard.decompress(frame)


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content
