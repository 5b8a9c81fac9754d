"""Store token ids in flat binary files with Elias-Fano encoded document boundaries.

A store is a directory of shards in ascending ``doc_id`` order:

- ``<shard>.ids`` contains the concatenated token ids as little-endian unsigned integers of
  2 bytes, or 4 if the vocabulary requires it. It has no header and can be memory-mapped.
- ``<shard>.index`` contains `MAGIC`, one byte giving the integer width, and two Elias-Fano
  sequences: the document boundaries and the document ids.
- ``manifest`` is a Parquet table with one row per shard. It is written last and is the source of
  truth for which shards are valid, so orphaned files from failed or retried tasks are harmless.

Tasks access the directory through pyarrow file systems (a shared mount, HDFS, S3, GCS or Azure).
"""

import json
import os
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from shelfcast.llm.arrays import (
    bounded_slices,
    from_list_array,
    lengths_to_offsets,
    to_list_array,
)
from shelfcast.llm.cluster import select_unique_documents, prepare_session, workspace
from shelfcast.llm.elias_fano import EliasFano
from shelfcast.llm.texts import TextBlock
from shelfcast.llm.word_cache import CACHED_BLOCK_BYTES, WordCache
from shelfcast.sources.storage import exists, qualify_path

MAGIC = b"TOKENS-EF-1\n"
MANIFEST_SCHEMA = (
    "shard string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
MAX_DOCS_PER_SHARD = 500_000
MAX_TOKENS_PER_BATCH = 1 << 20
WORDS_PER_CHUNK = 32

# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])

# (document ids, concatenated token ids, token count per document)
EncodedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


class TokenShard:
    """Random-access reader for one shard, for example for use in a training process."""

    def __init__(self, folder: str, name: str):
        self._files, root = _resolve_file_system(folder)
        self._ids_path = f"{root}/{name}.ids"
        with self._files.open_input_stream(f"{root}/{name}.index") as stream:
            index = stream.read()
        if not index.startswith(MAGIC):
            raise ValueError(f"{name}.index is not the index of a token shard")
        self.id_type = np.dtype(f"<u{index[len(MAGIC)]}")
        self.boundaries, remaining = EliasFano.from_bytes(index[len(MAGIC) + 1 :])
        self.doc_ids, _ = EliasFano.from_bytes(remaining)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in the shard's offset range ``[start, end)``."""
        width = self.id_type.itemsize
        with self._files.open_input_file(self._ids_path) as file:
            ids = np.frombuffer(
                file.read_at((end - start) * width, start * width), self.id_type
            )
        if len(ids) != end - start:
            raise ValueError(f"{self._ids_path} is shorter than its index says")
        return ids

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of one document, including its end-of-document token."""
        position = bisect_left(self.doc_ids, doc_id)
        if position == len(self.doc_ids) or self.doc_ids[position] != doc_id:
            raise KeyError(doc_id)
        return self.tokens(self.boundaries[position], self.boundaries[position + 1])


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize documents with a ``tokenizers`` file and write a new token store to ``folder``.

    No special tokens are added except ``end_id``, which terminates every document and is the only
    token of a null or empty text. A shard is closed once it reaches ``shard_tokens`` tokens.
    Raises ``FileExistsError`` if the folder already contains a store.

    Extra columns and rows with a null id are ignored. Rows are deduplicated by id, keeping the
    lexicographically greatest text. Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a token store")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        for batch in batches:
            for rows, block in TextBlock.of(batch["text"]).split(CACHED_BLOCK_BYTES):
                ids, offsets = from_list_array(text_encoder(definition)(block))
                terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
                yield batch["doc_id"].to_numpy()[rows].copy(), terminated_ids, np.diff(
                    offsets
                ) + 1

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = encode_batches(batches)
        for first_batch in encoded_batches:
            yield _write_shard(
                folder, chain([first_batch], encoded_batches), shard_tokens
            )

    sorted_docs = (
        select_unique_documents(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    with workspace() as materialise:
        shards = materialise(sorted_docs.mapInArrow(write_partition, MANIFEST_SCHEMA))
        start = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - col("n_tokens")
        shards.withColumn("start", start).write.parquet(f"{folder}/manifest")


def read_token_store(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` is an array or, with ``as_bytes``,
    a binary value of little-endian unsigned 32-bit integers.
    """
    prepare_session(spark)
    folder = qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = TokenShard(folder, entry["shard"])
            for doc_ids, boundaries in _iter_document_batches(shard):
                ids = shard.tokens(int(boundaries[0]), int(boundaries[-1])).astype(
                    "<i4"
                )
                offsets = boundaries - boundaries[0]
                packed = TextBlock(ids.view(np.uint8), 4 * offsets).to_arrow()
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": entry["start"] + boundaries[:-1],
                        "n_tokens": np.diff(boundaries),
                        "ids": (
                            packed.cast(pa.binary())
                            if as_bytes
                            else to_list_array(ids, offsets)
                        ),
                    }
                )

    manifest = spark.read.parquet(f"{folder}/manifest").select("shard", "start")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_shards, schema
    )


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[TextBlock], pa.ListArray]:
    """Return a function that encodes texts to token ids, cached per Python worker across tasks.

    A byte-level tokenizer never merges a visible character with a following space. Splitting
    texts at those positions gives the same ids, and only uncached words need to be tokenized.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(block: TextBlock) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(
            block.strings(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def encode_words(words: TextBlock) -> pa.ListArray:
        """Encode words in concatenated chunks for speed, then split the ids by byte offset."""
        is_boundary = ~np.append(_word_start_mask(words), False)[words.offsets]
        is_boundary[::WORDS_PER_CHUNK] = True
        chunks = TextBlock(words.data, words.offsets[is_boundary]).split()
        ids = np.concatenate(
            [from_list_array(encode_texts(block))[0] for _, block in chunks]
        )
        token_offsets = lengths_to_offsets(token_lengths[ids])
        if token_offsets[-1] != len(words.data) or not _is_utf8(words):
            return encode_texts(words)
        return to_list_array(ids, np.searchsorted(token_offsets, words.offsets))

    if not _splits_before_spaces(tokenizer):
        return encode_texts
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        i: len(t.content.encode())
        for i, t in tokenizer.get_added_tokens_decoder().items()
    }
    token_lengths = np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
    )
    cache = WordCache(encode_words)
    return lambda block: cache.encode(block, _word_start_mask(block))


def _word_start_mask(block: TextBlock) -> np.ndarray:
    is_visible = block.data > ord(" ")
    spaces = (
        np.flatnonzero((block.data[2:] == ord(" ")) & (block.data[1:-1] >= 0x80)) + 2
    )
    is_visible[spaces - 1] = ~_UNICODE_SPACE_BYTES[block.data[spaces - 2]]
    return (block.data == ord(" ")) & np.roll(is_visible, 1)


def _is_utf8(block: TextBlock) -> bool:
    content = block.data.tobytes()
    return content.decode(errors="replace").encode() == content


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and config.get("type") == "ByteLevel"
        and config["use_regex"]
        and not config["add_prefix_space"]
        and not any(" " in token.content or token.rstrip for token in added_tokens)
    )


def _write_shard(
    folder: str, batches: Iterator[EncodedBatch], shard_tokens: int
) -> pa.RecordBatch:
    """Write batches to a new shard until it is full, and return its manifest row."""
    file_system, root = _resolve_file_system(folder)
    file_system.create_dir(root)
    name = uuid.uuid4().hex
    doc_ids = []
    lengths = []
    n_docs = 0
    n_tokens = 0
    with file_system.open_output_stream(f"{root}/{name}.ids") as stream:
        for batch_doc_ids, ids, batch_lengths in batches:
            stream.write(ids.tobytes())
            doc_ids.append(batch_doc_ids)
            lengths.append(batch_lengths)
            n_docs, n_tokens = n_docs + len(batch_doc_ids), n_tokens + len(ids)
            if n_tokens >= shard_tokens or n_docs >= MAX_DOCS_PER_SHARD:
                break
    with file_system.open_output_stream(f"{root}/{name}.index") as stream:
        stream.write(MAGIC + bytes([ids.itemsize]))
        stream.write(
            EliasFano.encode(lengths_to_offsets(np.concatenate(lengths))).to_bytes()
        )
        stream.write(EliasFano.encode(np.concatenate(doc_ids)).to_bytes())
    return pa.record_batch(
        {
            "shard": [name],
            "first_doc_id": doc_ids[0][:1],
            "last_doc_id": doc_ids[-1][-1:],
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }
    )


def _iter_document_batches(
    shard: TokenShard,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a shard's document ids and boundaries in batches with a bounded token count."""
    for start in range(0, len(shard.doc_ids), 10_000):
        indices = np.arange(start, min(start + 10_000, len(shard.doc_ids)) + 1)
        doc_ids = shard.doc_ids.select(indices[:-1])
        boundaries = shard.boundaries.select(indices)
        for rows in bounded_slices(np.diff(boundaries), MAX_TOKENS_PER_BATCH):
            yield doc_ids[rows], boundaries[rows.start : rows.stop + 1]


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(folder, safe=":/@") if ":/" in folder else folder
    )
