"""Elias-Fano encoding of a sorted sequence, with random access through a select structure.

The low bits of each value are bit-packed. The remaining high part ``h`` sets bit ``h + i`` of a
bit vector, where ``i`` is the value's index. This takes at most 2 + log2(range / count) bits per
value, rounded up. A rank directory stores the number of set bits before each 512-bit block, so the
``i``-th set bit, and hence the value, can be found without decoding any other value.
"""

import struct
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import lengths_to_offsets

BLOCK_BYTES = 64
# First value, number of values, number of bit vector blocks and low bits per value.
HEADER = struct.Struct("<qIIB")

_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_POPCOUNT_TABLE = _BYTE_BITS.sum(axis=1, dtype=np.int16)
_SELECT_TABLE = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable")


@dataclass(frozen=True)
class EliasFano:
    """An encoded non-decreasing sequence of 64-bit integers."""

    first: int
    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing sequence."""
        values = np.asarray(values, np.int64)
        if not len(values) or (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano coding needs a non-empty, ascending sequence")
        offsets = (values - values[0]).view(np.uint64)
        low_bits = max((int(offsets[-1]) // len(values)).bit_length() - 1, 0)
        bits = np.unpackbits(
            offsets.astype("<u8").view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        low = np.packbits(bits[:, :low_bits], bitorder="little")

        set_bits = (offsets >> low_bits).view(np.int64) + np.arange(len(values))
        bit_vector = np.zeros(
            (set_bits[-1] // (8 * BLOCK_BYTES) + 1) * 8 * BLOCK_BYTES, bool
        )
        bit_vector[set_bits] = True
        high = np.packbits(bit_vector, bitorder="little").reshape(-1, BLOCK_BYTES)
        ones_before = lengths_to_offsets(_POPCOUNT_TABLE[high].sum(axis=1))[:-1].astype(
            "<u4"
        )
        return cls(int(values[0]), len(values), low_bits, low, high, ones_before)

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple["EliasFano", bytes]:
        """Deserialize a sequence from the start of ``data``; return it and the remaining bytes."""
        first, count, n_blocks, low_bits = HEADER.unpack_from(data)
        sizes = [
            HEADER.size,
            (count * low_bits + 7) // 8,
            n_blocks * BLOCK_BYTES,
            n_blocks * 4,
        ]
        if len(data) < sum(sizes):
            raise ValueError("The Elias-Fano sequence is cut short")
        _, low, high, ones_before, rest = np.split(
            np.frombuffer(data, np.uint8), np.cumsum(sizes)
        )
        high = high.reshape(-1, BLOCK_BYTES)
        return (
            cls(first, count, low_bits, low, high, ones_before.view("<u4")),
            rest.tobytes(),
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, bit vector and rank directory, in that order."""
        header = HEADER.pack(self.first, self.count, len(self.high), self.low_bits)
        return (
            header
            + self.low.tobytes()
            + self.high.tobytes()
            + self.ones_before.tobytes()
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, place: int) -> int:
        return int(self.select(np.array([place]))[0])

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError("place outside the sequence")
        blocks = np.searchsorted(self.ones_before, indices.astype("<u4"), "right") - 1
        rank_in_block = indices - self.ones_before[blocks]
        popcounts = _POPCOUNT_TABLE[self.high[blocks]]
        before_target = popcounts.cumsum(axis=1) <= rank_in_block[:, None]
        byte = before_target.sum(axis=1)
        bit = _SELECT_TABLE[
            self.high[blocks, byte],
            rank_in_block - (popcounts * before_target).sum(axis=1),
        ]
        high_parts = 8 * (blocks * BLOCK_BYTES + byte) + bit - indices

        shifts = np.arange(self.low_bits)
        positions = indices[:, None] * self.low_bits + shifts
        low_parts = ((self.low[positions >> 3] >> (positions & 7) & 1) << shifts).sum(
            axis=1
        )
        return (high_parts << self.low_bits | low_parts) + self.first
