"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

The weights are learned with FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves
most of them exactly zero, and the probabilities are calibrated with temperature scaling.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.defaults import SEED
from shelfcast.llm.cluster import aggregate_text_counts, with_text_columns
from shelfcast.llm.learning import (
    SPARSE_COLUMNS,
    SparseRows,
    calibration_mask,
    fit_temperature,
    sample_labelled_documents,
    softmax,
)
from shelfcast.llm.texts import ALPHANUMERIC, TextBlock

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS

_LETTERS_ONLY = bytes(
    byte if byte in ALPHANUMERIC and byte not in b"0123456789" else ord(" ")
    for byte in range(256)
)


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL-Proximal hyperparameters: learning rate schedule, L1/L2 penalties and epoch count."""

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.01
    epochs: int = 3


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has one row per active n-gram hash in ``features``."""

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return temperature-scaled logits for TF-IDF rows, one column per language."""
        dense_weights = np.zeros(N_FEATURES, np.float32)
        logits = np.zeros((len(rows), len(self.languages)))
        for class_id, weights in enumerate(self.weights.T):
            dense_weights[self.features] = weights
            logits[:, class_id] = rows.dot(dense_weights)
        return logits / self.temperature


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 5000,
    settings: FtrlSettings = FtrlSettings(),
    seed: int = SEED,
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``.

    Document frequencies are computed over all input texts. The weights are fitted on a
    class-balanced sample of at most ``max_examples`` documents, with a fifth held out for
    temperature calibration. Rows with no id, no language or no letters are excluded from training;
    if no examples remain, the model has no languages.
    """

    def update_doc_freqs(block: TextBlock, counters: np.ndarray) -> None:
        np.add.at(counters, count_ngrams(block).columns, 1)
        counters[-1] += len(block)

    doc_counts = aggregate_text_counts(docs, update_doc_freqs, N_FEATURES + 1)
    idf = (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)

    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    features_df = with_text_columns(
        sample_labelled_documents(docs, labels, max_examples, seed, balanced=True),
        lambda block: (*tf_idf(block, idf).to_arrow(), _has_letter(block)),
        f"{SPARSE_COLUMNS}, has_letter boolean",
    )
    examples = features_df.filter("has_letter").drop("text").toArrow().sort_by("doc_id")
    languages, class_ids = np.unique(examples["label"].to_numpy(), return_inverse=True)
    rows = SparseRows.from_arrow(examples)
    holdout_mask = calibration_mask(class_ids)

    rng = np.random.default_rng(seed)
    epoch_indices = [
        rng.permutation(np.flatnonzero(~holdout_mask)) for _ in range(settings.epochs)
    ]
    features, weights = _fit_ftrl(
        rows, class_ids, np.concatenate(epoch_indices), settings
    )
    model = LanguageModel(tuple(languages), idf, features, weights)
    holdout_logits = model.logits(SparseRows.from_arrow(examples.filter(holdout_mask)))
    return replace(
        model, temperature=fit_temperature(holdout_logits, class_ids[holdout_mask])
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability as ``score`` to every row.

    The result is "und" with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties resolve to the language that sorts first. No shuffle is required.

    Duplicate rows are kept, existing output columns are overwritten, and empty input returns an
    empty DataFrame.
    """
    language_codes = pa.array([*model.languages, UNDETERMINED])

    def predict(block: TextBlock) -> tuple[pa.Array, np.ndarray]:
        probs = np.zeros((len(block), len(language_codes)))
        if model.languages:
            probs[:, :-1] = softmax(model.logits(tf_idf(block, model.idf)))
        has_letter = _has_letter(block)
        predicted_ids = np.where(has_letter, probs.argmax(axis=1), len(model.languages))
        return language_codes.take(predicted_ids), probs.max(axis=1) * has_letter

    return with_text_columns(docs, predict, "lang_pred string, score double")


def count_ngrams(block: TextBlock) -> SparseRows:
    """Count hashed n-grams per text, lowercased and with ASCII non-letters collapsed to a space."""
    cleaned_bytes = np.frombuffer(
        block.data.tobytes().translate(_LETTERS_ONLY), np.uint8
    )
    padding = "\0" * (MAX_NGRAM_LENGTH - 1)
    texts = [
        f" {text.lower()} {padding}"
        for text in TextBlock(cleaned_bytes, block.offsets).strings()
    ]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    row_bases = np.arange(
        len(texts), dtype=np.min_scalar_type(len(texts) << FEATURE_BITS)
    )
    row_bases = np.repeat(row_bases << FEATURE_BITS, [len(text) for text in texts])

    keep_mask = code_points != ord(" ")
    keep_mask[:-1] |= keep_mask[1:].copy()
    code_points = code_points[keep_mask]
    row_bases = row_bases[keep_mask]

    n_starts = len(code_points) - len(padding)
    hashes = np.zeros(n_starts, np.uint32)
    flat_indices = []
    in_text = code_points[:n_starts] != 0
    for offset in range(MAX_NGRAM_LENGTH):
        hashes ^= hashes >> 15
        hashes += code_points[offset : offset + n_starts]
        hashes *= np.uint32(0x9E3779B1)
        flat_indices.append(
            (row_bases[:n_starts] | hashes >> (32 - FEATURE_BITS))[in_text]
        )
    return SparseRows.counting(np.concatenate(flat_indices), len(block), N_FEATURES)


def tf_idf(block: TextBlock, idf: np.ndarray) -> SparseRows:
    """Compute an L2-normalised TF-IDF vector for each text, using sublinear term frequency."""
    counts = count_ngrams(block)
    values = (1 + np.log(counts.values)) * idf[counts.columns]
    norms = np.sqrt(counts.row_sums(values**2)).astype(np.float32)
    return replace(counts, values=values / np.repeat(norms, np.diff(counts.offsets)))


def _fit_ftrl(
    rows: SparseRows,
    class_ids: np.ndarray,
    train_indices: np.ndarray,
    settings: FtrlSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Train online with FTRL-Proximal; return features with non-zero weights and those weights."""
    is_seen = np.zeros(N_FEATURES, bool)
    is_seen[rows.columns] = True
    seen_features = np.flatnonzero(is_seen)
    feature_to_index = np.cumsum(is_seen) - 1
    linear_accum, squared_accum = np.zeros(
        (2, len(seen_features), class_ids.max(initial=-1) + 1), np.float32
    )

    def compute_weights(linear: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = linear - np.clip(linear, -settings.l1, settings.l1)
        return -soft_thresholded / (
            (settings.beta + grad_norm) / settings.alpha + settings.l2
        )

    for row_index in train_indices:
        columns, values = rows.row(row_index)
        indices = feature_to_index[columns]
        linear, squared = linear_accum.take(indices, axis=0), squared_accum.take(
            indices, axis=0
        )
        grad_norm = np.sqrt(squared)
        weights = compute_weights(linear, grad_norm)
        error = softmax(values @ weights)
        error[class_ids[row_index]] -= 1
        gradient = np.outer(values, error)
        squared += gradient**2
        linear_accum[indices] = (
            linear
            + gradient
            - (np.sqrt(squared) - grad_norm) / settings.alpha * weights
        )
        squared_accum[indices] = squared

    weights = compute_weights(linear_accum, np.sqrt(squared_accum))
    is_active = weights.any(axis=1)
    return seen_features[is_active], weights[is_active]


def _has_letter(block: TextBlock) -> np.ndarray:
    return np.array([any(map(str.isalpha, text)) for text in block.strings()], bool)
