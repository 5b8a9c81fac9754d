"""Utilities to shuffle and merge byte spans of documents, and to extract or remove their text.

A corpus can produce a span or other small record every few bytes, so records are *packed* for
the shuffle: one row holds a map task's batch of fixed-width records for one shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from shelfcast.llm.arrays import (
    from_list_array,
    splitmix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    run_offsets,
    to_list_array,
)
from shelfcast.llm.texts import TextBlock

SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<u4"), ("end", "<u4")])
PACKED_RECORDS_SCHEMA = "shard long, holds_spans boolean, records binary"
SMALLEST_SHARD_BYTES = 1 << 19
MAX_SHARD_BYTES = 16 << 20


def count_shards(spark: SparkSession, n_bytes: int) -> int:
    """Return the shard count for ``n_bytes`` of records: many per core, each of bounded size."""
    target_bytes = n_bytes // (64 * spark.sparkContext.defaultParallelism)
    return 1 + n_bytes // min(max(target_bytes, SMALLEST_SHARD_BYTES), MAX_SHARD_BYTES)


def pack(records: np.ndarray, routes: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Pack records into one row per shard, by the upper half of the 64-bit hashes in ``routes``."""
    sorted_keys = np.sort(
        (routes >> 32) * n_shards >> 32 << 32 | np.arange(len(routes), dtype="u8")
    )
    shards = (sorted_keys >> 32).view(np.int64)
    order = (sorted_keys & 0xFFFFFFFF).view(np.int64)
    offsets = run_offsets(shards)
    payloads = TextBlock(records.take(order).view(np.uint8), offsets * records.itemsize)
    return pa.record_batch(
        {
            "shard": shards[offsets[:-1]],
            "holds_spans": np.full(len(payloads), records.dtype == SPAN_DTYPE),
            "records": payloads.to_arrow().cast(pa.binary()),
        }
    )


def unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialise the records of the given dtype from a shard's packed rows."""
    payloads = packed["records"].filter(
        pc.equal(packed["holds_spans"], dtype == SPAN_DTYPE)
    )
    return TextBlock.of(payloads).data.view(dtype)


def make_spans(doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Build a structured array of ``SPAN_DTYPE`` records."""
    spans = np.empty(len(doc_ids), SPAN_DTYPE)
    spans["doc_id"], spans["start"], spans["end"] = doc_ids, starts, ends
    return spans


def merge(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document, and return them sorted."""
    doc_ids, doc_indices = np.unique(spans["doc_id"], return_inverse=True)
    starts, ends = (
        np.sort(doc_indices << 32 | spans[field]) for field in ("start", "end")
    )
    is_new_span = starts > np.append(-1, ends)[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return make_spans(doc_ids[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)


def pack_spans(spans: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Merge spans and pack them, hash-partitioned by ``doc_id``."""
    merged = merge(spans)
    return pack(merged, splitmix64(merged["doc_id"].astype(np.uint64)), n_shards)


def merge_by_document(packed: DataFrame) -> DataFrame:
    """Merge packed spans into one row per document, with ``doc_id``, ``starts`` and ``ends``."""

    def merge_shard(shard: pa.Table) -> pa.Table:
        spans = merge(unpack_records(shard, SPAN_DTYPE))
        offsets = run_offsets(spans["doc_id"])
        starts, ends = (
            to_list_array(spans[field].astype("i4"), offsets)
            for field in ("start", "end")
        )
        return pa.table(
            {"doc_id": spans["doc_id"][offsets[:-1]], "starts": starts, "ends": ends}
        )

    schema = "doc_id long, starts array<int>, ends array<int>"
    return packed.groupBy("shard").applyInArrow(merge_shard, schema)


def extract_span_texts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return one row per span with ``doc_id``, ``origin`` (start offset) and ``text`` (bytes)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = TextBlock.of(batch["text"])
            rows, starts, ends = _locate_spans(block, batch["starts"], batch["ends"])
            span_texts = TextBlock(
                block.data[_coverage_mask(block, starts, ends)],
                lengths_to_offsets(ends - starts),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "origin": starts - block.offsets[rows],
                    "text": span_texts.to_arrow().cast(pa.binary()),
                }
            )

    joined = docs.join(spans.hint("shuffle_hash"), "doc_id")
    return joined.mapInArrow(extract, "doc_id long, origin long, text binary")


def remove_spans(
    docs: DataFrame, spans: DataFrame, whole_characters: bool
) -> DataFrame:
    """Add each document's ``starts`` and ``ends``, and the bytes outside the spans as ``kept``."""

    @arrow_udf("binary")
    def strip_spans(
        texts: pa.Array, span_starts: pa.Array, span_ends: pa.Array
    ) -> pa.Array:
        block = TextBlock.of(texts)
        rows, starts, ends = _locate_spans(block, span_starts, span_ends)
        for _ in range(3 if whole_characters else 0):
            starts -= _is_utf8_continuation(block, starts) & (
                starts > block.offsets[rows]
            )
            ends += _is_utf8_continuation(block, ends) & (
                ends < block.offsets[rows + 1]
            )
        starts[1:] = np.maximum(starts[1:], ends[:-1])
        n_removed = np.bincount(rows, ends - starts, len(block)).astype(np.int64)
        kept_bytes = block.data[~_coverage_mask(block, starts, ends)]
        return (
            TextBlock(kept_bytes, lengths_to_offsets(block.lengths - n_removed))
            .to_arrow()
            .cast(pa.binary())
        )

    joined = docs.drop("starts", "ends").join(
        spans.hint("shuffle_hash"), "doc_id", "left"
    )
    filled = joined.withColumns(
        {name: coalesce(name, array()) for name in ("starts", "ends")}
    )
    kept_col = strip_spans.asNondeterministic()(
        col("text").cast("string"), "starts", "ends"
    )
    return filled.withColumn("kept", kept_col)


def _locate_spans(
    block: TextBlock, starts: pa.Array, ends: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return each span's row index and its start and end offsets within the block."""
    starts, offsets = from_list_array(starts)
    rows = lengths_to_row_indices(np.diff(offsets))
    return (
        rows,
        starts + block.offsets[rows],
        from_list_array(ends)[0] + block.offsets[rows],
    )


def _coverage_mask(
    block: TextBlock, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
    )
    return np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)


def _is_utf8_continuation(block: TextBlock, positions: np.ndarray) -> np.ndarray:
    """Return whether the byte at each position is a UTF-8 continuation byte."""
    return block.data[np.minimum(positions, len(block.data) - 1)] >> 6 == 2
