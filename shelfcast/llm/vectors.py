"""Pack embeddings into binary values, which Spark hashes, sorts and stores faster than arrays."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.llm.arrays import from_list_array, lengths_to_offsets
from shelfcast.llm.texts import TextBlock

SINGLE, DOUBLE = "array<float>", "array<double>"


@dataclass(frozen=True)
class Packing:
    """The floating-point precision of packed embeddings. Equal vectors pack to identical bytes."""

    array_type: str

    @classmethod
    def of(cls, *dfs: DataFrame) -> "Packing":
        """Return the smallest lossless packing for the DataFrames' ``embedding`` columns."""
        types = {df.select("embedding").dtypes[0][1] for df in dfs}
        return cls(SINGLE if types == {SINGLE} else DOUBLE)

    def usable_rows(self, df: DataFrame) -> DataFrame:
        """Return ``vec_id`` and packed ``embedding`` for finite, non-zero vectors with an id."""
        typed_df = df.select(
            col("vec_id").cast("long"), col("embedding").cast(self.array_type)
        )
        non_null_df = typed_df.filter(col("vec_id").isNotNull())
        return non_null_df.mapInArrow(
            _pack_valid_embeddings, "vec_id long, embedding binary"
        )

    def matrix(self, packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Unpack equal-length vectors into a float64 matrix with one row per vector."""
        dtype = np.float32 if self.array_type == SINGLE else np.float64
        return (
            TextBlock.of(packed)
            .data.view(dtype)
            .astype(np.float64)
            .reshape(len(packed), -1)
        )


def _pack_valid_embeddings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Null components are read as NaN. Adding 0 normalises -0.0 to 0.0.
        values, offsets = from_list_array(batch["embedding"])
        packed = TextBlock(
            (values + 0).view(np.uint8), offsets * values.itemsize
        ).to_arrow()
        n_nonfinite, n_nonzero = (
            np.diff(lengths_to_offsets(mask)[offsets])
            for mask in (~np.isfinite(values), values != 0)
        )
        rows = pa.record_batch(
            {"vec_id": batch["vec_id"], "embedding": packed.cast(pa.binary())}
        )
        yield rows.filter((n_nonfinite == 0) & (n_nonzero > 0))
