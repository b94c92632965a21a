"""Read and write token id shards in the Zstandard seekable format, which ``zstd -d`` can also decompress to raw ids.

    frame of document 1 | ... | frame of document n | directory | seek table

The directory and the seek table are skippable frames. The directory stores the byte width of a token id and the
document ids. The seek table lists the compressed size, uncompressed size and checksum of every preceding frame, and
ends with the frame count.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tiltyard.llm.arrays import sizes_to_offsets

# Constants and struct layouts of the seekable format. The directory uses the first skippable-frame magic number.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_DIRECTORY_MAGIC = 0x184D2A50
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_FRAME_HEADER_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])

_DIRECTORY_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class CorruptShardError(ValueError):
    """Raised when a shard is truncated or fails checksum validation."""


class ShardWriter:
    """Appends documents to a stream; ``close`` adds the directory and the seek table."""

    def __init__(self, stream: pa.NativeFile, id_dtype: np.dtype, level: int):
        self._stream, self._id_type = stream, id_dtype
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._frames, self._documents = [], []

    def __len__(self) -> int:
        return len(self._documents)

    def append(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document as an independently compressed frame."""
        uncompressed = token_ids.astype(self._id_type).tobytes()
        self._write(self._compressor.compress(uncompressed), uncompressed)
        self._documents.append((doc_id or 0, doc_id is None))

    def close(self) -> None:
        """Write the directory and the seek table, then close the stream."""
        directory = (
            bytes([self._id_type.itemsize])
            + np.array(self._documents, _DIRECTORY_ENTRY_DTYPE).tobytes()
        )
        self._write(
            _build_skippable_frame(
                _DIRECTORY_MAGIC,
                zstandard.ZstdCompressor(write_checksum=True).compress(directory),
            )
        )
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._frames), _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._frames, _SEEK_ENTRY_DTYPE).tobytes() + footer,
            )
        )
        self._stream.close()

    def _write(self, frame: bytes, uncompressed: bytes = b"") -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class ShardReader:
    """Loads a shard's seek table and directory on open, then reads document frames on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._frames = self._seek_table()
        self._positions = sizes_to_offsets(self._frames["stored"]).tolist()
        directory = self._decompress(
            len(self._frames) - 1, skip=struct.calcsize(_FRAME_HEADER_FORMAT)
        )
        self._id_type = np.dtype(f"<u{directory[0]}")
        entries = np.frombuffer(directory, _DIRECTORY_ENTRY_DTYPE, offset=1)
        self.doc_ids = pa.array(
            entries["doc_id"].copy(), mask=entries["is_null"].copy()
        )
        self.starts = (
            sizes_to_offsets(self._frames["plain"][:-1]) // self._id_type.itemsize
        )

    def read(self, frame_index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index in the shard."""
        uncompressed = self._decompress(frame_index)
        if _checksum(uncompressed) != self._frames["checksum"][frame_index]:
            raise CorruptShardError(f"frame {frame_index} does not match its checksum")
        return np.frombuffer(uncompressed, self._id_type)

    def _seek_table(self) -> np.ndarray:
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        if (footer_start := self._file.size() - footer_size) > 0:
            num_frames, flags, magic = struct.unpack(
                _FOOTER_FORMAT, self._file.read_at(footer_size, footer_start)
            )
            if (flags, magic) == (_CHECKSUM_FLAG, _FOOTER_MAGIC) and 0 < (
                table_size := num_frames * _SEEK_ENTRY_DTYPE.itemsize
            ) < footer_start:
                frames = np.frombuffer(
                    self._file.read_at(table_size, footer_start - table_size),
                    _SEEK_ENTRY_DTYPE,
                )
                if (
                    frames["stored"].sum()
                    + struct.calcsize(_FRAME_HEADER_FORMAT)
                    + table_size
                    == footer_start
                ):
                    return frames
        raise CorruptShardError("the file does not end with a seek table that fits it")

    def _decompress(self, frame_index: int, skip: int = 0) -> bytes:
        start = self._positions[frame_index] + skip
        end = self._positions[frame_index + 1]
        try:
            return self._decompressor.decompress(self._file.read_at(end - start, start))
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"frame {frame_index} cannot be decompressed"
            ) from error


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_FRAME_HEADER_FORMAT, magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
