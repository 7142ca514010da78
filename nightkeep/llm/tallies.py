"""Mergeable counts keyed by hash, with a compact serialization for exchange between tasks."""

import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np


class KeyCounts(NamedTuple):
    """Distinct unsigned 64-bit ``keys`` in ascending order, and their ``counts``."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> Self:
        """Build an instance by summing the counts per key."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return cls(unique_keys, np.bincount(inverse, counts).astype(np.int64))

    @classmethod
    def total(cls, partial_counts: Sequence[Self]) -> Self:
        """Merge zero or more instances, summing the counts per key."""
        empty = cls(np.zeros(0, np.uint64), np.zeros(0, np.int64))
        return cls.of(*map(np.concatenate, zip(empty, *partial_counts)))

    @classmethod
    def unpack(cls, packed: bytes) -> Self:
        """Deserialize the output of ``pack``."""
        byte_planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1)
        deltas, counts = byte_planes.T.ravel().view("<u8").reshape(2, -1)
        return cls(np.cumsum(deltas), counts.astype(np.int64))

    def pack(self) -> bytes:
        """Serialize the delta-encoded keys and the counts, byte-shuffled so zeros compress well."""
        deltas = np.diff(self.keys, prepend=np.uint64(0))
        values = np.concatenate([deltas, self.counts.astype(np.uint64)], dtype="<u8")
        byte_planes = values.view(np.uint8).reshape(-1, 8).T
        compressor = zlib.compressobj(strategy=zlib.Z_RLE)
        return compressor.compress(byte_planes.tobytes()) + compressor.flush()

    def take(self, index: np.ndarray | slice) -> Self:
        """Select entries by Boolean mask, slice or ascending indices."""
        return type(self)(self.keys[index], self.counts[index])

    def split(self, n_partitions: int, key_bits: int) -> Iterator[tuple[int, Self]]:
        """Range-partition the key space evenly and yield each non-empty partition with its id."""
        starts = np.array(
            [(i << key_bits) // n_partitions for i in range(n_partitions)], np.uint64
        )
        offsets = np.append(np.searchsorted(self.keys, starts), len(self.keys))
        for partition_id in np.flatnonzero(np.diff(offsets)).tolist():
            yield partition_id, self.take(
                slice(offsets[partition_id], offsets[partition_id + 1])
            )
