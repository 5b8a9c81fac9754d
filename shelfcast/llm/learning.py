"""Shared classifier utilities: bounded training samples, sparse matrices, Adam and calibration."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftrightunsigned, xxhash64

from shelfcast.llm.arrays import (
    from_list_array,
    lengths_to_row_indices,
    run_offsets,
    to_list_array,
)
from shelfcast.llm.cluster import store

SPARSE_COLUMNS = "columns array<int>, values array<float>"


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, flat_indices: np.ndarray, n_rows: int, n_columns: int
    ) -> "SparseRows":
        """Build a count matrix from flat indices of the form ``row * n_columns + column``."""
        flat_indices = np.sort(flat_indices)
        run_bounds = run_offsets(flat_indices)
        rows, columns = np.divmod(flat_indices[run_bounds[:-1]], max(n_columns, 1))
        offsets = np.searchsorted(rows, np.arange(n_rows + 1, dtype=rows.dtype))
        return cls(
            offsets, columns.astype(np.intp), np.diff(run_bounds).astype(np.float32)
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "SparseRows":
        """Build a matrix from the `SPARSE_COLUMNS` of an Arrow table."""
        columns, offsets = from_list_array(table["columns"])
        return cls(offsets, columns, from_list_array(table["values"])[0])

    def to_arrow(self) -> tuple[pa.Array, pa.Array]:
        """Convert to Arrow list arrays matching the `SPARSE_COLUMNS` schema."""
        columns = self.columns.astype(np.int32)
        values = self.values.astype(np.float32)
        return to_list_array(columns, self.offsets), to_list_array(values, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each stored value."""
        return lengths_to_row_indices(np.diff(self.offsets))

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices and values of one row."""
        row_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.columns[row_slice], self.values[row_slice]

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values``, which holds one value per stored entry, by row."""
        non_empty = np.diff(self.offsets) > 0
        sums = np.zeros(len(self))
        sums[non_empty] = np.add.reduceat(
            entry_values, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return sums

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a dense vector with one weight per column."""
        return self.row_sums(self.values * weights[self.columns])


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    seed: int,
    balanced: bool = False,
) -> DataFrame:
    """Sample at most ``max_examples`` labelled documents as ``doc_id``, ``label`` and ``text``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null or no matching document are ignored.
    Sampling is uniform or, with ``balanced``, gives every label about the same share. It uses ids
    rather than text, so only the sampled texts are shuffled. Identical texts are deduplicated, and
    conflicting labels resolve to the maximum.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample_key = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11).cast("double")
    if balanced:
        valid_labels = valid_labels.join(
            store(valid_labels.groupBy("label").count()), "label"
        )
        sample_key *= col("count")
    sampled_labels = (
        valid_labels.orderBy(sample_key, "doc_id")
        .limit(max_examples)
        .select("doc_id", "label")
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    deduped_docs = sampled_docs.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    return deduped_docs.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )


def calibration_mask(class_ids: np.ndarray) -> np.ndarray:
    """Return a mask that holds out every fifth example of each class for calibration."""
    mask = np.zeros(len(class_ids), bool)
    for class_id in np.unique(class_ids):
        mask[np.flatnonzero(class_ids == class_id)[4::5]] = True
    return mask


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to class probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, class_ids: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out logits, or 1 if there are none.

    Label smoothing with the weight of one example keeps an error-free model from driving the
    temperature to zero. The loss is convex in the inverse temperature, so the minimum is found by
    bisection on its derivative.
    """
    if not len(class_ids):
        return 1.0
    n_examples, n_classes = logits.shape
    targets = (n_examples * np.eye(n_classes)[class_ids] + 1 / n_classes) / (
        n_examples + 1
    )
    low, high = 0.02, 50.0
    for _ in range(40):
        mid = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return low


class Adam:
    """The Adam optimiser. Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self.parameters, self.steps = parameters, 0
        self.moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one optimisation step to every parameter array."""
        self.steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        for param, (first_moment, second_moment), gradient in zip(
            self.parameters, self.moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
