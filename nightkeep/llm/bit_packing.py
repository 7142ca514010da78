"""A bit-packed token ID file format using the minimum bit width for the vocabulary.

All numbers are little-endian::

    blocks    BLOCK_IDS IDs each, LSB first; the last block is padded to a multiple of 64 IDs
    offsets   uint64 byte offset of each block, followed by the end offset of the last block
    trailer   uint64 ID count, uint32 IDs per block, uint32 bits per ID, magic bytes
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MAGIC = b"NKTOKEN1"
TRAILER = struct.Struct("<QII8s")
BLOCK_IDS = 4096
WORD = np.dtype("<u8")
WORD_BITS = 64


def required_bit_width(max_id: int) -> int:
    """Return the minimum bit width needed to store IDs up to and including ``max_id``."""
    return max(1, max_id.bit_length())


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack IDs into ``bit_width`` bits each, zero-padding to a multiple of 64 IDs (whole words)."""
    if len(ids) and int(ids.max()) >> bit_width:
        raise ValueError(f"id {ids.max()} does not fit in {bit_width} bits")
    lanes = (
        np.pad(ids, (0, -len(ids) % WORD_BITS))
        .reshape(-1, WORD_BITS)
        .T.astype(WORD, order="C")
    )
    words = np.zeros((bit_width, lanes.shape[1]), WORD)
    for lane, word, shift in _lane_positions(bit_width):
        words[word] |= lanes[lane] << shift
        if shift + bit_width > WORD_BITS:
            words[word + 1] |= lanes[lane] >> (WORD_BITS - shift)
    return words.T.tobytes()


def unpack_bits(packed: bytes, bit_width: int) -> np.ndarray:
    """Unpack the IDs written by ``pack_bits``, including any zero padding."""
    words = np.ascontiguousarray(np.frombuffer(packed, WORD).reshape(-1, bit_width).T)
    lanes = np.empty((WORD_BITS, words.shape[1]), "<u4")
    for lane, word, shift in _lane_positions(bit_width):
        values = words[word] >> shift
        if shift + bit_width > WORD_BITS:
            values |= words[word + 1] << (WORD_BITS - shift)
        lanes[lane] = values & ((1 << bit_width) - 1)
    return lanes.T.ravel()


class ShardWriter:
    """Writes token IDs to an open stream, buffering less than one block."""

    def __init__(self, stream: pa.NativeFile, bit_width: int) -> None:
        self.n_ids = 0
        self._stream = stream
        self._bits = bit_width
        self._pending = np.empty(0, np.uint32)

    def append(self, ids: np.ndarray) -> None:
        """Append IDs, writing complete blocks and buffering the remainder."""
        self.n_ids += len(ids)
        ids = np.concatenate([self._pending, ids])
        flush_count = len(ids) - len(ids) % BLOCK_IDS
        self._stream.write(pack_bits(ids[:flush_count], self._bits))
        self._pending = ids[flush_count:]

    def finish(self) -> None:
        """Write the last block, the offsets and the trailer."""
        self._stream.write(pack_bits(self._pending, self._bits))
        end = self._stream.tell()
        offsets = np.append(np.arange(0, end, BLOCK_IDS * self._bits // 8), end)
        self._stream.write(offsets.astype(WORD).tobytes())
        self._stream.write(TRAILER.pack(self.n_ids, BLOCK_IDS, self._bits, MAGIC))


class ShardReader:
    """Provides random access to the token IDs in an open file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer_offset = file.size() - TRAILER.size
        trailer = (
            file.read_at(TRAILER.size, trailer_offset) if trailer_offset >= 0 else b""
        )
        if not trailer.endswith(MAGIC):
            raise ValueError("this is not a complete token file")
        self.n_ids, self._block_ids, self.bits, _ = TRAILER.unpack(trailer)
        table_bytes = WORD.itemsize * (-(-self.n_ids // self._block_ids) + 1)
        self._offsets = np.frombuffer(
            file.read_at(table_bytes, trailer_offset - table_bytes), WORD
        )

    def read(self, start_index: int, count: int) -> np.ndarray:
        """Return ``count`` IDs from ``start_index``, reading only the blocks that contain them."""
        if not 0 <= start_index <= start_index + count <= self.n_ids:
            raise IndexError(
                f"no {count} ids from {start_index} on in a file of {self.n_ids}"
            )
        block, index_in_block = divmod(start_index, self._block_ids)
        start, end = self._offsets[
            [block, -(-(start_index + count) // self._block_ids)]
        ].tolist()
        return unpack_bits(self._file.read_at(end - start, start), self.bits)[
            index_in_block:
        ][:count]


def _lane_positions(bit_width: int) -> Iterator[tuple[int, int, int]]:
    """Yield the lane index, starting word and bit offset for each of 64 consecutive IDs."""
    return ((lane, *divmod(lane * bit_width, WORD_BITS)) for lane in range(WORD_BITS))
