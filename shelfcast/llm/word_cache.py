"""A word-level token cache, so that each distinct word is usually tokenized only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import from_list_array, to_list_array
from shelfcast.llm.texts import TextBlock

# Use large blocks to amortise the cost of rehashing the whole cache with each block.
CACHED_BLOCK_BYTES = 5 << 20


class WordCache:
    """An LFU cache of token ids for up to ``max_words`` words totalling at most ``max_bytes``.

    ``encode_words`` returns a list of token ids for each word in a block. When the cache is full,
    the least frequently used words are evicted until it is at most half full.
    """

    def __init__(
        self,
        encode_words: Callable[[TextBlock], pa.ListArray],
        max_words: int = 700_000,
        max_bytes: int = 16 << 20,
    ):
        self.encode_words = encode_words
        self.max_words = max_words
        self.max_bytes = max_bytes
        self.words = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.list_(pa.int32()))
        self.uses = np.zeros(0, np.int64)

    def encode(self, block: TextBlock, is_word_start: np.ndarray) -> pa.ListArray:
        """Encode each text to token ids. ``is_word_start`` marks boundaries no token can span."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[block.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        n_cached = len(self.words)
        words = TextBlock(block.data, boundaries).to_arrow()
        dict_array = pa.concat_arrays([self.words, words]).dictionary_encode()
        indices = dict_array.indices[n_cached:]

        misses = TextBlock.of(dict_array.dictionary[n_cached:]).split(2 << 20)
        self.ids = pa.concat_arrays(
            [self.ids, *(self.encode_words(chunk) for _, chunk in misses)]
        )
        self.words = dict_array.dictionary
        counts = np.bincount(indices.to_numpy(), minlength=len(self.words))
        counts[:n_cached] += self.uses
        self.uses = counts

        ids, word_offsets = from_list_array(self.ids.take(indices))
        if (
            len(self.words) > self.max_words
            or self.words.buffers()[2].size > self.max_bytes
        ):
            self._evict()
        return to_list_array(
            ids, word_offsets[np.searchsorted(boundaries, block.offsets)]
        )

    def _evict(self) -> None:
        keep = np.argsort(-self.uses)[: self.max_words // 2]
        keep = keep[
            np.cumsum(TextBlock.of(self.words).lengths[keep]) <= self.max_bytes // 2
        ]
        keep.sort()
        self.words, self.ids = self.words.take(keep), self.ids.take(keep)
        self.uses = self.uses[keep]
