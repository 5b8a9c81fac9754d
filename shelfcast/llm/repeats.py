"""Exact substring deduplication across documents, using suffix sorting.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is the smallest
hash among its substrings of half that length, so equal windows have equal anchors. Consecutive
windows with the same anchor form an *excerpt*. Spark shards excerpts by anchor, and each shard
sorts its suffixes blockwise, which makes equal windows adjacent. Hashes are used only for
partitioning; matches are confirmed by comparing bytes.

Three optimisations reduce shuffle size and skew:

- A first pass shuffles only the anchors. Text whose anchor is unique in the corpus cannot be a
  duplicate, and is left out of the second pass.
- Identical excerpts are combined map-side, so only those with the lowest ``doc_id`` are shuffled.
- An anchor shared by many distinct excerpts, such as one in boilerplate, is a *hot* key. Its
  windows are partitioned individually, by their own hash.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, octet_length

from shelfcast.llm import spans
from shelfcast.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    run_start_mask,
)
from shelfcast.llm.cluster import deduplicate_by_id, prepare_session, store, workspace
from shelfcast.llm.suffix_array import SuffixSorter
from shelfcast.llm.texts import TextBlock

MAP_BUFFER_BYTES = 16 << 20
# Minimum number of distinct excerpts for a map task to report an anchor as potentially hot.
MIN_VARIANTS = 4
# Cap on broadcast hot anchors. The rest stay partitioned by anchor, which gives the same result.
MAX_HOT_ANCHORS = 1_000_000

_ANCHOR_DTYPE = np.dtype(
    [("key", "<u4"), ("n_windows", "<u2"), ("start", "<u4"), ("doc_id", "<i8")]
)

# Parallel arrays of 64-bit partitioning hashes and records.
RoutedRecords = tuple[np.ndarray, np.ndarray]


class _Excerpts(NamedTuple):
    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    crowd: int = 2000,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a lower ``doc_id``.

    Matches never cross documents, may overlap, and are computed on the original text. Repeats
    within a document are kept. Returns one row per document with its input columns, the maximal
    removed spans as ``starts`` and ``ends`` (byte offsets, ends exclusive) and the remaining bytes
    as ``kept``; all three are empty for null text. With ``whole_characters``, partially removed
    characters are dropped from ``kept`` entirely, so it is valid UTF-8. An anchor with more than
    ``crowd`` distinct excerpts is treated as hot; this affects the plan but never the result.

    Rows with a null id are dropped, rows are deduplicated by id keeping the greatest text,
    existing output columns are overwritten, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs)
    return spans.remove_spans(
        docs, _find_repeated_spans(docs, min_bytes, crowd), whole_characters
    )


def _find_repeated_spans(docs: DataFrame, length: int, crowd: int) -> DataFrame:
    if not 1 <= length <= 1 << 16:
        raise ValueError("min_bytes must be between 1 and 65,536")
    prepare_session(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[RoutedRecords]:
        for block, doc_ids, origins in _iter_text_blocks(batches):
            excerpts = _extract_excerpts(block, length)
            records = _build_records(_ANCHOR_DTYPE, block, doc_ids, origins, excerpts)
            records["key"] = excerpts.anchors
            yield excerpts.anchors, records

    def emit_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[RoutedRecords]:
        for block, doc_ids, origins in _iter_text_blocks(batches):
            excerpts = _split_hot_excerpts(
                _extract_excerpts(block, length), hot_anchors, block, length
            )
            yield excerpts.anchors, _build_excerpt_records(
                block, doc_ids, origins, excerpts, length
            )

    with workspace() as materialise:
        full_texts = texts.withColumn("origin", lit(0))
        candidate_spans = _shuffle_and_find_spans(
            full_texts,
            emit_anchors,
            _ANCHOR_DTYPE,
            _combine_anchors,
            _find_shared_anchor_spans,
            length,
        )
        regions = materialise(
            spans.extract_span_texts(texts, materialise(candidate_spans))
        )
        hot_anchors = _find_hot_anchors(regions, length, crowd)
        dtype = _excerpt_dtype(length)
        return store(
            _shuffle_and_find_spans(
                regions,
                emit_excerpts,
                dtype,
                _combine_excerpts,
                _find_duplicate_windows,
                length,
            )
        )


def _shuffle_and_find_spans(
    texts: DataFrame,
    mapper: Callable[[Iterator[pa.RecordBatch]], Iterator[RoutedRecords]],
    dtype: np.dtype,
    combiner: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    reducer: Callable[[np.ndarray, int], np.ndarray],
    length: int,
) -> DataFrame:
    """Shuffle the records from ``mapper``, and merge the spans from ``reducer`` by document.

    ``combiner`` runs map-side and returns two masks: records to shuffle, and known duplicates.
    """
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_records = 2 * n_bytes // (_windows_per_excerpt(length) + 1)
    n_shards = spans.count_shards(texts.sparkSession, n_records * dtype.itemsize)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for routes, records in _buffer_records(mapper(batches)):
            to_shuffle, is_duplicate = combiner(routes, records)
            yield spans.pack(records.compress(to_shuffle), routes[to_shuffle], n_shards)
            yield spans.pack_spans(
                _records_to_spans(records.compress(is_duplicate), length), n_shards
            )

    def reduce_shard(shard: pa.Table) -> pa.Table:
        span_arrays = [
            spans.unpack_records(shard, spans.SPAN_DTYPE),
            reducer(spans.unpack_records(shard, dtype), length),
        ]
        return pa.table(spans.pack_spans(np.concatenate(span_arrays), n_shards))

    packed = texts.mapInArrow(map_partition, spans.PACKED_RECORDS_SCHEMA)
    return spans.merge_by_document(
        packed.groupBy("shard").applyInArrow(reduce_shard, spans.PACKED_RECORDS_SCHEMA)
    )


def _combine_anchors(
    anchors: np.ndarray, _: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for one occurrence of each anchor, and for all occurrences of repeated ones."""
    order = np.argsort(anchors)
    is_run_start = run_start_mask(anchors[order])
    is_first, is_repeated = np.zeros((2, len(anchors)), bool)
    is_first[order], is_repeated[order] = is_run_start, ~(
        is_run_start & np.roll(is_run_start, -1)
    )
    return is_first, is_repeated


def _find_shared_anchor_spans(records: np.ndarray, length: int) -> np.ndarray:
    is_repeated = _combine_anchors(records["key"].astype(np.uint64), records)[1]
    return _records_to_spans(records.compress(is_repeated), length)


def _combine_excerpts(
    _: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for each excerpt's copies in its lowest ``doc_id``, and for all other copies."""
    group_ids, min_doc_ids = _group_identical_excerpts(records)
    is_duplicate = records["doc_id"] > min_doc_ids[group_ids]
    return ~is_duplicate, is_duplicate


def _find_duplicate_windows(records: np.ndarray, length: int) -> np.ndarray:
    """Suffix-sort a shard and return the spans of windows that also occur in a lower ``doc_id``."""
    group_ids, min_doc_ids = _group_identical_excerpts(records)
    distinct = records.take(np.unique(group_ids, return_index=True)[1])
    n_windows = distinct["n_windows"].astype(np.int64)
    sizes = n_windows + length - 1
    text = distinct["bytes"][np.arange(distinct["bytes"].shape[1]) < sizes[:, None]]
    offsets = lengths_to_offsets(sizes)[:-1]
    first_doc_ids = np.repeat(min_doc_ids, sizes)

    sorter = SuffixSorter(text)
    for bucket in sorter.buckets(
        concat_ranges(offsets, n_windows), prefix_bytes=min(length, 8)
    ):
        is_group_start = ~sorter.same_as_previous(bucket, length)
        group_min_ids = np.minimum.reduceat(
            first_doc_ids[bucket], np.flatnonzero(is_group_start)
        )
        first_doc_ids[bucket] = group_min_ids[np.cumsum(is_group_start) - 1]

    rows = lengths_to_row_indices(n_windows[group_ids])
    window_offsets = concat_ranges(0, n_windows[group_ids])
    duplicates = np.flatnonzero(
        first_doc_ids[offsets[group_ids][rows] + window_offsets]
        < records["doc_id"][rows]
    )
    is_run_start = run_start_mask(
        rows[duplicates], duplicates - np.arange(len(duplicates))
    )
    first_windows = duplicates[is_run_start]
    last_windows = duplicates[np.roll(is_run_start, -1)]
    starts = records["start"][rows[first_windows]]
    ends = starts + window_offsets[last_windows] + length
    return spans.make_spans(
        records["doc_id"][rows[first_windows]],
        starts + window_offsets[first_windows],
        ends,
    )


def _group_identical_excerpts(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group excerpts by content; return each record's group id and each group's lowest doc id."""
    width = records.dtype["bytes"].itemsize + records.dtype["n_windows"].itemsize
    content = records.view(np.uint8).reshape(-1, records.itemsize)[:, :width].ravel()
    encoded = (
        TextBlock(content, np.arange(len(records) + 1) * width)
        .to_arrow()
        .dictionary_encode()
    )
    group_ids = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, records["doc_id"].copy())
    return group_ids, min_doc_ids


def _find_hot_anchors(regions: DataFrame, length: int, crowd: int) -> pd.Index:
    def hash_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[RoutedRecords]:
        for block, _, _ in _iter_text_blocks(batches):
            anchors, _, starts, n_windows = _extract_excerpts(block, length)
            yield anchors, block.hashes(starts, starts + n_windows + length - 1)

    def count_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, content_hashes in _buffer_records(hash_excerpts(batches)):
            is_first = _combine_anchors(content_hashes, anchors)[0]
            anchors, counts = np.unique(
                anchors[is_first].view(np.int64), return_counts=True
            )
            is_candidate = counts >= MIN_VARIANTS
            yield pa.record_batch(
                {"anchor": anchors[is_candidate], "n_variants": counts[is_candidate]}
            )

    hot_anchors = (
        regions.mapInArrow(count_variants, "anchor long, n_variants long")
        .groupBy("anchor")
        .agg(F.sum("n_variants").alias("total"))
        .where(col("total") > crowd)
        .orderBy(desc("total"), "anchor")
        .limit(MAX_HOT_ANCHORS)
    )
    return pd.Index(hot_anchors.toArrow()["anchor"].to_numpy().view(np.uint64))


def _extract_excerpts(block: TextBlock, length: int) -> _Excerpts:
    """Split the block's texts into excerpts that together cover every window."""
    max_windows = _windows_per_excerpt(length)
    min_hashes = block.rolling_hashes(length - max_windows + 1)
    n_covered = 1
    while n_covered < max_windows:
        step = min(n_covered, max_windows - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step

    has_windows = block.lengths >= length
    is_boundary = np.append(run_start_mask(min_hashes), True)
    is_boundary[block.offsets[:-1][has_windows]] = True
    is_boundary[block.offsets[1:][has_windows] - length + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    # Periodic text can keep the same anchor beyond the maximum excerpt size, so split those runs.
    if len(oversized := np.flatnonzero(np.diff(boundaries) > max_windows)):
        n_splits = (
            boundaries[oversized + 1] - boundaries[oversized] - 1
        ) // max_windows
        is_boundary[
            np.repeat(boundaries[oversized], n_splits)
            + max_windows * concat_ranges(1, n_splits)
        ] = True
        boundaries = np.flatnonzero(is_boundary)

    rows = lengths_to_row_indices(
        np.diff(np.searchsorted(boundaries[:-1], block.offsets))
    )
    in_bounds = np.flatnonzero(boundaries[:-1] + length <= block.offsets[rows + 1])
    starts = boundaries[in_bounds]
    return _Excerpts(
        splitmix64(min_hashes[starts]),
        rows[in_bounds],
        starts,
        boundaries[in_bounds + 1] - starts,
    )


def _split_hot_excerpts(
    excerpts: _Excerpts, hot_anchors: pd.Index, block: TextBlock, length: int
) -> _Excerpts:
    is_hot = hot_anchors.get_indexer(excerpts.anchors) >= 0
    counts = excerpts.n_windows[is_hot]
    rows = np.repeat(excerpts.rows[is_hot], counts)
    starts = concat_ranges(excerpts.starts[is_hot], counts)
    single_windows = (
        block.hashes(starts, starts + length),
        rows,
        starts,
        np.ones_like(starts),
    )
    return _Excerpts(
        *(np.append(old[~is_hot], new) for old, new in zip(excerpts, single_windows))
    )


def _build_records(
    dtype: np.dtype,
    block: TextBlock,
    doc_ids: np.ndarray,
    origins: np.ndarray,
    excerpts: _Excerpts,
) -> np.ndarray:
    records = np.zeros(len(excerpts.starts), dtype)
    records["doc_id"], records["n_windows"] = doc_ids[excerpts.rows], excerpts.n_windows
    records["start"] = excerpts.starts + (origins - block.offsets[:-1])[excerpts.rows]
    return records


def _build_excerpt_records(
    block: TextBlock,
    doc_ids: np.ndarray,
    origins: np.ndarray,
    excerpts: _Excerpts,
    length: int,
) -> np.ndarray:
    records = _build_records(_excerpt_dtype(length), block, doc_ids, origins, excerpts)
    width = records["bytes"].shape[1]
    content = sliding_window_view(np.pad(block.data, (0, width)), width)[
        excerpts.starts
    ]
    records["bytes"] = content * (
        np.arange(width) < excerpts.n_windows[:, None] + length - 1
    )
    return records


def _excerpt_dtype(length: int) -> np.dtype:
    width = length + _windows_per_excerpt(length) - 1
    return np.dtype([("bytes", "u1", (width,)), *_ANCHOR_DTYPE.descr[1:]])


def _windows_per_excerpt(length: int) -> int:
    return length // 2 + 1


def _records_to_spans(records: np.ndarray, length: int) -> np.ndarray:
    ends = records["start"] + records["n_windows"] + (length - 1)
    return spans.make_spans(records["doc_id"], records["start"], ends)


def _iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield text blocks with each text's ``doc_id`` and ``origin`` (offset in its document)."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        origins = batch["origin"].to_numpy()
        for rows, block in TextBlock.of(batch["text"]).split():
            yield block, doc_ids[rows], origins[rows]


def _buffer_records(chunks: Iterable[RoutedRecords]) -> Iterator[RoutedRecords]:
    buffer, n_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_bytes += sum(array.nbytes for array in chunk)
        if n_bytes >= MAP_BUFFER_BYTES:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_bytes = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))
