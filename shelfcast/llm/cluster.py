"""Helpers to run text-block functions on Spark and materialize tables in shared storage."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, max_by
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import run_offsets
from shelfcast.llm.texts import BLOCK_BYTES, TextBlock
from shelfcast.sources.storage import (
    materialize,
    resolve_output_dir,
    scratch_table,
    write_bytes,
)

Materializer = Callable[[DataFrame], DataFrame]

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    context = spark.sparkContext
    with _ship_lock:
        if context.applicationId not in _shipped_app_ids:
            path = resolve_output_dir(spark, None, "library") + ".zip"
            write_bytes(spark, path, _build_library_archive())
            context.addPyFile(path)
            _shipped_app_ids.add(context.applicationId)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in shared storage and clean up its shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


@contextmanager
def workspace() -> Iterator[Materializer]:
    """Yield a variant of `store` whose tables are deleted when the context exits."""

    def store_temp(df: DataFrame) -> DataFrame:
        with _shuffle_cleanup_enabled(df.sparkSession):
            return stack.enter_context(scratch_table(df))

    with ExitStack() as stack:
        yield store_temp


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null id and keep the row with the lexicographically greatest text per id.

    The ids are checked first, so texts are shuffled only if there are duplicates.
    """
    docs = docs.where(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        return docs
    row = max_by(F.struct("*"), F.struct("text")).alias("row")
    return docs.groupBy("doc_id").agg(row).select("row.*")


def select_unique_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )


def with_text_columns(
    docs: DataFrame,
    compute_columns: Callable[[TextBlock], Iterable],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_columns`` to each block of texts."""
    prepare_session(docs.sparkSession)
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct_type))

    @arrow_udf(struct_type)
    def text_columns_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, block in TextBlock.of(texts).split(block_bytes):
                columns = [
                    pa.array(c, f.type) for c, f in zip(compute_columns(block), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Catalyst would re-evaluate a deterministic UDF for every filter on its result.
    return with_struct_fields(
        docs, text_columns_udf.asNondeterministic()(col("text").cast("string"))
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, overwriting any of the same name."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    with_struct = df.withColumn(temp_col, struct)
    names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def aggregate_text_counts(
    docs: DataFrame, update_counts: Callable[[TextBlock, np.ndarray], None], size: int
) -> np.ndarray:
    """Aggregate ``size`` integer counters over all texts, calling ``update_counts`` per block.

    Each task updates its own counters in place. These are summed in shards, several per core, so
    no single task receives all partial results.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    shard_size = max(1 << 16, -(-size // (4 * spark.sparkContext.defaultParallelism)))

    def encode_shard(start: int, counters: np.ndarray) -> pa.RecordBatch:
        compressed = pa.compress(counters.tobytes(), "zstd", asbytes=True)
        return pa.record_batch({"first": [start], "counters": [compressed]})

    def decode_shard(row: dict) -> np.ndarray:
        n_bytes = 8 * min(shard_size, size - row["first"])
        return np.frombuffer(pa.decompress(row["counters"], n_bytes, "zstd"), np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.int64)
        for batch in batches:
            for _, block in TextBlock.of(batch["text"]).split():
                update_counts(block, counters)
        for start in range(0, size, shard_size):
            if counters[start : start + shard_size].any():
                yield encode_shard(start, counters[start : start + shard_size])

    def sum_shards(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shards = (decode_shard(row) for batch in batches for row in batch.to_pylist())
        yield encode_shard(key[0].as_py(), sum(shards))

    schema = "first long, counters binary"
    partial_counts = docs.select(col("text").cast("string")).mapInArrow(
        count_partition, schema
    )
    totals = np.zeros(size, np.int64)
    for row in (
        partial_counts.groupBy("first").applyInArrow(sum_shards, schema).collect()
    ):
        totals[row["first"] : row["first"] + shard_size] = decode_shard(row)
    return totals


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split a partition sorted by ``keys`` at every key change and batch boundary."""
    for batch in batches:
        columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        offsets = run_offsets(*columns).tolist()
        for start, end in zip(offsets, offsets[1:]):
            yield tuple(column[start] for column in columns), batch.slice(
                start, end - start
            )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def _build_library_archive() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
