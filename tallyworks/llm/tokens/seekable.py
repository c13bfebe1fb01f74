"""A token file in Zstandard's seekable format, with one independent frame per document.

    document frames   token ids, little-endian, 2 or 4 bytes each
    catalogue         a skippable frame: the token id width, each document's id, and a checksum of these
    seek table        a skippable frame: each frame's compressed size, decompressed size and checksum; then the footer

Any Zstandard tool can decompress the file to raw token ids. A reader that supports the format loads the seek table
from the end of the file and then reads only the frames it needs.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from tallyworks.llm.support.arrays import lengths_to_offsets

# Magic numbers of the seekable format, and of the skippable frame that holds the catalogue.
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CATALOGUE_MAGIC = 0x184D2A50
HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_CHECKSUM = struct.Struct("<I")
_SEEK_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_CATALOGUE_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?")])


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or fails an integrity check."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


class SeekableWriter:
    """Appends documents to a stream. The file is readable only after `finish` is called."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 1):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._frames: list[tuple[int, int, int]] = []
        self._catalogue: list[tuple[int, bool]] = []
        self.documents = self.tokens = 0

    def append(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document as a compressed frame."""
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self._catalogue.append((doc_id or 0, doc_id is not None))
        self.documents += 1
        self.tokens += len(token_ids)

    def finish(self) -> None:
        """Write the catalogue and the seek table."""
        catalogue = (
            bytes([self._id_bytes])
            + np.array(self._catalogue, _CATALOGUE_ENTRY).tobytes()
        )
        self._write_frame(
            _build_skippable_frame(
                CATALOGUE_MAGIC, catalogue + _CHECKSUM.pack(_checksum(catalogue))
            ),
            b"",
        )
        footer = _FOOTER.pack(len(self._frames), HAS_CHECKSUMS, FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(
                SEEK_TABLE_MAGIC, np.array(self._frames, _SEEK_ENTRY).tobytes() + footer
            )
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class SeekableReader:
    """Random-access token file reader. `doc_ids` and `starts` hold each frame's document id and token offset."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, 2) - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(
            self._bytes(footer_offset, _FOOTER.size)
        )
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC) or not num_frames:
            raise CorruptFileError("the file does not end in a seek table")
        table_offset = footer_offset - num_frames * _SEEK_ENTRY.itemsize
        self._frames = np.frombuffer(
            self._bytes(table_offset, footer_offset - table_offset), _SEEK_ENTRY
        )
        self._offsets = lengths_to_offsets(self._frames["stored"]).tolist()
        if self._offsets[-1] != table_offset - _SKIPPABLE_HEADER.size:
            raise CorruptFileError("the seek table does not cover the file")

        payload = self._frame(num_frames - 1)[_SKIPPABLE_HEADER.size :]
        catalogue = payload[: -_CHECKSUM.size]
        if _CHECKSUM.pack(_checksum(catalogue)) != payload[-_CHECKSUM.size :]:
            raise CorruptFileError("the catalogue fails its checksum")
        self._id_bytes = catalogue[0]
        entries = np.frombuffer(catalogue[1:], _CATALOGUE_ENTRY).tolist()
        self.doc_ids: list[int | None] = [
            doc_id if has_id else None for doc_id, has_id in entries
        ]
        self.starts: list[int] = lengths_to_offsets(
            self._frames["plain"][:-1] // self._id_bytes
        ).tolist()

    def read(self, frame_index: int) -> np.ndarray:
        """Decompress and verify a frame, and return its token ids as little-endian 32-bit integers."""
        try:
            uncompressed = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        _, size, checksum = self._frames[frame_index].tolist()
        if (len(uncompressed), _checksum(uncompressed)) != (size, checksum):
            raise CorruptFileError(f"frame {frame_index} fails its checksum")
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}").astype("<u4")

    def _frame(self, frame_index: int) -> bytes:
        return self._bytes(
            self._offsets[frame_index],
            self._offsets[frame_index + 1] - self._offsets[frame_index],
        )

    def _bytes(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("the file is cut short")
        self._stream.seek(offset)
        return self._stream.read(size)
