"""Blocks of texts as flat byte arrays, so that tasks split and hash them without Python loops."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    splitmix64,
    lengths_to_row_indices,
)

# Blocks of this size keep their temporary arrays in the processor's cache.
BLOCK_BYTES = 1 << 18
# Each text weighs this much more than its bytes, which bounds the rows of a block.
ROW_BYTES = 64

_HASH_BASE = 0xD6E8FEB86659FD93


def build_byte_class_table(*members: bytes) -> bytes:
    """A table that numbers the given sets of bytes from 1 and gives all other bytes 0."""
    return bytes(
        next((number for number, kind in enumerate(members, 1) if byte in kind), 0)
        for byte in range(256)
    )


WHITE_SPACE = b" \t\n\v\f\r"
ALPHANUMERIC = bytes(byte for byte in range(256) if byte > 127 or chr(byte).isalnum())
VISIBLE = bytes(byte for byte in range(256) if byte not in WHITE_SPACE)

# Ways to read words. Every character outside ASCII counts as a letter.
ALPHANUMERIC_WORDS = build_byte_class_table(ALPHANUMERIC)
WHITE_SPACE_DELIMITED_WORDS = build_byte_class_table(VISIBLE)
WORDS_AND_SYMBOLS = build_byte_class_table(ALPHANUMERIC, VISIBLE)


@dataclass(frozen=True)
class TextBlock:
    """Consecutive texts: their UTF-8 bytes, and the offset of each text in them."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "TextBlock":
        """View a string or binary column. A null is an empty text."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The bytes of each text."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """The texts as a binary column, without a copy."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def split(self, limit: int = BLOCK_BYTES) -> Iterator[tuple[slice, "TextBlock"]]:
        """Cut between texts into blocks of at most ``limit`` bytes, or of one longer text."""
        for rows in bounded_slices(self.lengths + ROW_BYTES, limit):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield rows, TextBlock(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def between(self, first: int, end: int) -> "TextBlock":
        """The parts of the texts that lie between two byte positions."""
        inside = self.offsets[slice(*np.searchsorted(self.offsets, [first + 1, end]))]
        return TextBlock(
            self.data[first:end], np.concatenate([[first], inside, [end]]) - first
        )

    def strings(self) -> list[str]:
        """The texts as Python strings, with broken bytes replaced."""
        return [text.decode(errors="replace") for text in self.to_arrow().to_pylist()]

    def ascii_lower(self) -> "TextBlock":
        """The block with A to Z in lower case."""
        return TextBlock(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def lower(self) -> "TextBlock":
        """The block with the letters of all scripts in lower case."""
        return TextBlock.of(
            pa.array([text.lower() for text in self.strings()], pa.large_string())
        )

    def words(self, classes: bytes) -> "Words":
        """Split into the longest runs of bytes of one class, leaving out those of class 0."""
        kinds = np.frombuffer(self.data.tobytes().translate(classes), np.uint8)
        is_cut = np.ones(len(kinds) + 1, bool)
        is_cut[1:-1] = kinds[1:] != kinds[:-1]
        is_cut[self.offsets] = True
        cuts = np.flatnonzero(is_cut)
        kept = np.flatnonzero(kinds[cuts[:-1]] != 0)
        starts = cuts[kept]
        return Words(
            self, starts, cuts[1:][kept], np.searchsorted(starts, self.offsets)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range, which depends on its bytes alone."""
        sums, inverses = self._prefix_sums
        return splitmix64((sums[ends] - sums[starts]) * inverses[starts])

    def rolling_hashes(self, width: int) -> np.ndarray:
        """A hash of the ``width`` bytes from every position that has as many in the block."""
        sums, inverses = self._prefix_sums
        hashes = sums[width:] - sums[:-width]
        hashes *= inverses[: len(hashes)]
        return hashes

    @cached_property
    def _prefix_sums(self) -> tuple[np.ndarray, np.ndarray]:
        size = len(self.data)
        powers, inverses = (
            _block_hash_powers() if size <= BLOCK_BYTES else _compute_hash_powers(size)
        )
        sums = np.zeros(size + 1, np.uint64)
        terms = sums[1:]
        np.add(self.data, np.uint64(1), out=terms)
        terms *= powers[:size]
        return np.cumsum(sums, out=sums), inverses


@dataclass(frozen=True)
class Words:
    """The words of a block as byte ranges, and the offset of each text's words among them."""

    block: TextBlock
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The text of each word."""
        return lengths_to_row_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.block.hashes(self.starts, self.ends)

    def shingle_hashes(self, size: int) -> np.ndarray:
        """For each word, a hash of the ``size`` words from it on, or of the rest of its text."""
        places = np.arange(len(self)) + self.rows * (size - 1)
        spaced = np.zeros(len(self) + len(self.block) * (size - 1), np.uint64)
        spaced[places] = self.hashes
        combined = spaced.copy()
        for step in range(1, size):
            combined *= GOLDEN_GAMMA
            combined[:-step] += spaced[step:]
        return splitmix64(combined[places])

    def take(self, numbers: np.ndarray) -> pa.LargeBinaryArray:
        """The bytes of the chosen words."""
        return self._with_gaps.take(2 * numbers)

    @cached_property
    def _with_gaps(self) -> pa.LargeBinaryArray:
        edges = np.append(
            np.column_stack([self.starts, self.ends]), len(self.block.data)
        )
        return TextBlock(self.block.data, edges).to_arrow()


def _compute_hash_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.full(size + 1, base, np.uint64)) for base in bases)


@cache
def _block_hash_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_hash_powers(BLOCK_BYTES)
