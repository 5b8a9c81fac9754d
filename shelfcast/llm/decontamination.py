"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows, each represented as a set of positional word
shingles. A document span contains a window if enough of these shingles match at the same
positions. If up to ``m`` shingles may be missing, any ``m + 1`` must include a match (Chaudhuri et
al., 2006). So only each window's rarest ``m + 1`` shingles, its prefix, are joined with the corpus.

The benchmark side of the join is broadcast in bounded-size chunks, and documents are never
shuffled. Even a passage shared by a third of the corpus therefore causes no task skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    collect_list,
    flatten,
    octet_length,
)

from shelfcast.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    to_list_array,
)
from shelfcast.llm.cluster import (
    select_unique_documents,
    store,
    aggregate_text_counts,
    with_text_columns,
)
from shelfcast.llm.texts import ALPHANUMERIC_WORDS, ROW_BYTES, TextBlock, Words
from shelfcast.operators.ordering import add_running_total

SHINGLE_WORDS = 3
MAX_PAIRS_PER_BATCH = 50_000


@dataclass(frozen=True)
class _Postings:
    """Inverted index that maps each zero-based integer key to a posting list."""

    offsets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, n_keys: int) -> "_Postings":
        return cls(
            lengths_to_offsets(np.bincount(keys, minlength=n_keys)),
            values[np.argsort(keys)],
        )

    def join(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded-size batches of indices into ``keys`` and their matching values."""
        lengths = self.offsets[keys + 1] - self.offsets[keys]
        for batch in bounded_slices(lengths, MAX_PAIRS_PER_BATCH):
            value_indices = concat_ranges(self.offsets[keys[batch]], lengths[batch])
            yield batch.start + lengths_to_row_indices(lengths[batch]), self.values[
                value_indices
            ]


@dataclass(frozen=True)
class _WindowIndex:
    """Index of the distinct benchmark windows of one length.

    ``prefixes`` maps a shingle to (window, position) pairs, and ``items`` maps a window to the
    items that contain it.
    """

    length: int
    shingles_needed: int
    starts: np.ndarray
    prefixes: _Postings
    items: _Postings


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    max_index_bytes: int = 16 << 20,
) -> DataFrame:
    """Find where windows of ``benchmark`` (``item_id``, ``text``) occur in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A window is ``window_words`` consecutive words of an item, or all words of a shorter item. It
    matches a document span of the same length that contains at least the fraction ``containment``
    of its shingles, so 1 requires an exact word match.

    Returns ``doc_id``, ``n_words``, ``hit_words`` (the sorted, zero-based positions of all words
    inside a match), ``item_ids`` (distinct, sorted as strings) and ``contaminated``. Texts without
    words match nothing, duplicate items count once, and an item with a null id produces hits but
    is not listed. The corpus is scanned twice for every ``max_index_bytes`` of benchmark text.

    Other columns and rows with a null id are ignored. Documents are deduplicated by id, keeping
    the lexicographically greatest text, and an empty corpus returns no rows.
    """
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError("window_words must be positive and containment within (0, 1]")
    docs = select_unique_documents(docs)
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    chunks = _split_benchmark(items.where(col("text").isNotNull()), max_index_bytes)
    matches = (
        _find_matches(docs, chunk.toArrow(), window_words, containment)
        for chunk in chunks
    )
    overlap = (
        next(matches)
        if len(chunks) == 1
        else _merge_matches([store(df) for df in matches])
    )
    return overlap.withColumn("contaminated", F.size("hit_words") > 0)


def _split_benchmark(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    row_size = octet_length("text") + ROW_BYTES
    total_bytes = items.agg(F.sum(row_size)).first()[0] or 0
    if total_bytes <= max_bytes:
        return [items]
    with_offsets = store(add_running_total(items, [], ["item_id", "text"], row_size))
    return [
        with_offsets.where(col("before").between(start, start + max_bytes - 1))
        for start in range(0, total_bytes, max_bytes)
    ]


def _merge_matches(chunk_matches: list[DataFrame]) -> DataFrame:
    agg_exprs = [
        array_sort(array_distinct(flatten(collect_list(name)))).alias(name)
        for name in ("hit_words", "item_ids")
    ]
    return (
        reduce(DataFrame.union, chunk_matches)
        .groupBy("doc_id", "n_words")
        .agg(*agg_exprs)
    )


def _find_matches(
    docs: DataFrame, items: pa.Table, window_words: int, containment: float
) -> DataFrame:
    words = _tokenize_words(TextBlock.of(items["text"]))
    lengths = np.minimum(words.counts, window_words)
    shingle_sizes = np.minimum(lengths, SHINGLE_WORDS)[words.rows]
    sizes = np.unique(shingle_sizes).tolist()
    hashes = np.zeros(len(words), np.uint64)
    for size in sizes:
        np.copyto(hashes, words.shingle_hashes(size), where=shingle_sizes == size)
    shingle_ids, unique_hashes = pd.factorize(hashes)
    hash_index = pd.Index(unique_hashes)

    def count_shingles(block: TextBlock, counters: np.ndarray) -> None:
        np.add.at(
            counters,
            _find_benchmark_shingles(_tokenize_words(block), hash_index, sizes)[1],
            1,
        )

    frequencies = aggregate_text_counts(docs, count_shingles, len(hash_index))
    item_ids = pc.unique(items["item_id"]).drop_null().sort()
    item_codes = pc.index_in(items["item_id"], item_ids).fill_null(-1).to_numpy()
    item_tokens = words.take(np.arange(len(words)))
    word_ids = item_tokens.dictionary_encode().indices.to_numpy()

    indexes = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        starts = concat_ranges(words.offsets[rows], words.counts[rows] - length + 1)
        starts, window_items = _deduplicate_windows(
            starts, length, word_ids, item_codes[words.rows[starts]]
        )
        min_matches, prefixes = _build_prefix_index(
            starts, length, shingle_ids, frequencies, containment
        )
        indexes.append(
            _WindowIndex(length, min_matches, starts, prefixes, window_items)
        )

    def match_block(block: TextBlock) -> tuple:
        doc_words = _tokenize_words(block)
        positions, doc_shingle_ids = _find_benchmark_shingles(
            doc_words, hash_index, sizes
        )
        is_hit = np.zeros(len(doc_words), bool)
        pairs = np.zeros(0, int)
        n_items = len(item_ids) + 1
        for index in indexes:
            for starts, window_ids in _find_occurrences(
                doc_words, positions, doc_shingle_ids, index, item_tokens
            ):
                is_hit[starts[:, None] + np.arange(index.length)] = True
                for match_indices, matched_items in index.items.join(window_ids):
                    pairs = np.union1d(
                        pairs,
                        doc_words.rows[starts[match_indices]] * n_items + matched_items,
                    )
        hits = np.flatnonzero(is_hit)
        doc_indices = np.arange(len(block) + 1)
        positions_in_doc = (hits - doc_words.offsets[doc_words.rows[hits]]).astype(
            np.int32
        )
        return (
            doc_words.counts,
            to_list_array(positions_in_doc, np.searchsorted(hits, doc_words.offsets)),
            to_list_array(
                item_ids.take(pairs % n_items),
                np.searchsorted(pairs, doc_indices * n_items),
            ),
        )

    schema = "n_words long, hit_words array<int>, item_ids array<string>"
    return with_text_columns(docs, match_block, schema).drop("text")


def _deduplicate_windows(
    starts: np.ndarray, length: int, word_ids: np.ndarray, item_codes: np.ndarray
) -> tuple[np.ndarray, _Postings]:
    """Return one start offset per distinct window, and the postings from windows to items."""
    window_ids = np.zeros(len(starts), np.int64)
    for offset in range(length):
        window_ids = pd.factorize(
            window_ids * len(word_ids) + word_ids[starts + offset]
        )[0]
    first_indices = np.unique(window_ids, return_index=True)[1]
    pairs = pd.DataFrame({"window": window_ids, "item": item_codes})[
        item_codes >= 0
    ].drop_duplicates()
    return starts[first_indices], _Postings.of(*pairs.to_numpy().T, len(first_indices))


def _build_prefix_index(
    starts: np.ndarray,
    length: int,
    shingle_ids: np.ndarray,
    frequencies: np.ndarray,
    containment: float,
) -> tuple[int, _Postings]:
    """Return the minimum shingle matches required and an index of each window's rarest shingles."""
    n_shingles = max(length - SHINGLE_WORDS, 0) + 1
    min_matches = max(1, math.ceil(containment * n_shingles - 1e-9))
    window_frequencies = sliding_window_view(frequencies[shingle_ids], n_shingles)
    positions = np.empty((len(starts), n_shingles - min_matches + 1), np.int32)
    for batch in bounded_slices(np.ones(len(starts), int), MAX_PAIRS_PER_BATCH):
        positions[batch] = np.argsort(window_frequencies[starts[batch]], axis=1)[
            :, : positions.shape[1]
        ]
    keys = shingle_ids[starts[:, None] + positions]
    # Skip shingles that are absent from the corpus, since they can never match.
    window_ids, ranks = np.nonzero(frequencies[keys])
    entries = np.column_stack([window_ids, positions[window_ids, ranks]])
    return min_matches, _Postings.of(keys[window_ids, ranks], entries, len(frequencies))


def _find_occurrences(
    words: Words,
    positions: np.ndarray,
    shingle_ids: np.ndarray,
    index: _WindowIndex,
    item_tokens: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join on prefix shingles, bounds-check and verify; yield match starts and window ids."""
    long_enough = words.counts[words.rows[positions]] >= index.length
    positions = positions[long_enough]
    window_offsets = np.arange(index.length)
    for key_indices, entries in index.prefixes.join(shingle_ids[long_enough]):
        rows = words.rows[positions[key_indices]]
        starts = positions[key_indices] - entries[:, 1]
        in_bounds = (starts >= words.offsets[rows]) & (
            starts + index.length <= words.offsets[rows + 1]
        )
        starts = starts[in_bounds]
        window_ids = entries[in_bounds, 0]
        actual = words.take((starts[:, None] + window_offsets).ravel())
        expected = item_tokens.take(
            (index.starts[window_ids][:, None] + window_offsets).ravel()
        )
        word_matches = (
            pc.equal(actual, expected)
            .to_numpy(zero_copy_only=False)
            .reshape(-1, index.length)
        )
        shingle_matches = sliding_window_view(
            word_matches, min(index.length, SHINGLE_WORDS), axis=1
        ).all(axis=2)
        is_contained = shingle_matches.sum(axis=1) >= index.shingles_needed
        yield starts[is_contained], window_ids[is_contained]


def _find_benchmark_shingles(
    words: Words, hash_index: pd.Index, sizes: list[int]
) -> tuple[np.ndarray, ...]:
    """Return the start positions and ids of the benchmark shingles found in ``words``."""
    shingle_ids = np.zeros((len(sizes), len(words)), np.intp)
    for row, size in enumerate(sizes):
        shingle_ids[row] = hash_index.get_indexer(words.shingle_hashes(size))
    return np.nonzero(shingle_ids >= 0)[1], shingle_ids[shingle_ids >= 0]


def _tokenize_words(block: TextBlock) -> Words:
    return block.ascii_lower().words(ALPHANUMERIC_WORDS)
