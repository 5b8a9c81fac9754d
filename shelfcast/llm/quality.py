"""Text quality classifier: a two-layer MLP over pooled random-indexing word vectors.

Every word has a fixed, sparse, random index vector. Its word vector is the sum of the index
vectors of its neighbours across the corpus (Sahlgren, 2005). Runs of symbols count as words,
and words are hashed into a fixed number of buckets, so the table does not grow with the corpus.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.defaults import SEED
from shelfcast.llm.arrays import from_list_array, matrix_to_list_array
from shelfcast.llm.cluster import aggregate_text_counts, with_text_columns
from shelfcast.llm.learning import (
    Adam,
    SparseRows,
    calibration_mask,
    fit_temperature,
    sample_labelled_documents,
    sigmoid,
)
from shelfcast.llm.texts import WORDS_AND_SYMBOLS, TextBlock, Words

HASH_BUCKET_BITS = 15
N_HASH_BUCKETS = 1 << HASH_BUCKET_BITS
EMBEDDING_DIM = 64
# Number of (+1, -1) entry pairs in each index vector.
SIGN_PAIRS = 2
N_INPUTS = 2 * EMBEDDING_DIM + 3


@dataclass(frozen=True)
class TrainingSettings:
    """Network size and training hyperparameters."""

    hidden_units: int = 32
    steps: int = 2000
    batch_size: int = 128
    rate: float = 0.01
    weight_decay: float = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, feature scaling statistics, network weights and calibration temperature."""

    word_vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds of high quality for each row of pooled features."""
        return (
            forward(self.layers, (features - self.centre) / self.spread)[1]
            / self.temperature
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    training: TrainingSettings = TrainingSettings(),
    seed: int = SEED,
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, ``label``), where 1 is high quality and 0 is low quality.

    Word vectors are fitted on all texts, labelled or not. The network is trained on a uniform
    sample of at most ``max_examples`` labelled documents, with a fifth held out for temperature
    scaling. Null labels are ignored. If there are no examples, every text scores 0.5.
    """
    vectors = fit_word_vectors(docs)
    binary_labels = labels.select(
        "doc_id", (col("label").cast("int") > 0).cast("int").alias("label")
    )
    features_df = with_text_columns(
        sample_labelled_documents(docs, binary_labels, max_examples, seed),
        lambda block: [matrix_to_list_array(pool_word_vectors(block, vectors))],
        "pooled array<float>",
    )
    examples = features_df.drop("text").toArrow().sort_by("doc_id")
    if not len(examples):
        zero_layers = np.zeros((N_INPUTS, 1)), np.zeros(1), np.zeros(1), np.zeros(1)
        return QualityModel(vectors, np.zeros(N_INPUTS), np.ones(N_INPUTS), zero_layers)

    features = from_list_array(examples["pooled"])[0].reshape(-1, N_INPUTS)
    targets = examples["label"].to_numpy()
    held_out = calibration_mask(targets)
    mean = features[~held_out].mean(axis=0)
    std = features[~held_out].std(axis=0) + 0.01
    layers = _train_network(
        (features[~held_out] - mean) / std, targets[~held_out], training, seed
    )
    model = QualityModel(vectors, mean, std, layers)
    held_out_logits = np.outer(model.logits(features[held_out]), [0, 1])
    return replace(
        model, temperature=fit_temperature(held_out_logits, targets[held_out])
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the calibrated probability that the text is high quality.

    Null or empty text is scored as an all-zero feature vector. No shuffle is required.

    Duplicate rows are kept, an existing ``score`` is overwritten, and empty input returns no rows.
    """
    return with_text_columns(
        docs,
        lambda block: [
            sigmoid(model.logits(pool_word_vectors(block, model.word_vectors)))
        ],
        "score double",
    )


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Fit one L2-normalised vector per hash bucket from adjacent words across all texts."""

    def accumulate_context(block: TextBlock, table: np.ndarray) -> None:
        words, buckets = _hash_words_to_buckets(block)
        left = np.flatnonzero(words.rows[1:] == words.rows[:-1])
        target_offsets = buckets[np.concatenate([left, left + 1])] * EMBEDDING_DIM
        context_hashes = words.hashes[np.concatenate([left + 1, left])].view(np.int64)
        for entry, sign in enumerate((1, -1) * SIGN_PAIRS):
            np.add.at(
                table,
                target_offsets + (context_hashes >> 8 * entry & EMBEDDING_DIM - 1),
                sign,
            )

    sums = aggregate_text_counts(
        docs, accumulate_context, N_HASH_BUCKETS * EMBEDDING_DIM
    )
    vectors = sums.reshape(N_HASH_BUCKETS, EMBEDDING_DIM).astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool_word_vectors(block: TextBlock, vectors: np.ndarray) -> np.ndarray:
    """Return the per-dimension mean and standard deviation of each text's word vectors.

    Three scalar features are appended: the overall standard deviation, the log word count,
    and the normalised entropy of the text's distribution over hash buckets.
    """
    words, buckets = _hash_words_to_buckets(block)
    counts = SparseRows.counting(
        words.rows * N_HASH_BUCKETS + buckets, len(block), N_HASH_BUCKETS
    )
    term_freqs = replace(
        counts, values=counts.values / words.counts.astype(np.float32)[counts.rows]
    )
    means, mean_squares = np.zeros((2, len(block), EMBEDDING_DIM), np.float32)
    for row in range(len(block)):
        row_buckets, weights = term_freqs.row(row)
        row_vectors = vectors.take(row_buckets, axis=0)
        means[row] = np.einsum("i,ij->j", weights, row_vectors)
        mean_squares[row] = np.einsum(
            "i,ij->j", weights, np.square(row_vectors, out=row_vectors)
        )
    variances = np.maximum(mean_squares - means**2, 0)
    log_length = np.log1p(words.counts)
    entropy = -term_freqs.row_sums(
        term_freqs.values * np.log(term_freqs.values)
    ) / np.maximum(log_length, 1)
    features = [
        means,
        np.sqrt(variances),
        np.sqrt(variances.sum(axis=1)),
        log_length,
        entropy,
    ]
    return np.column_stack(features).astype(np.float32)


def forward(
    layers: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden ReLU activations and the output logit for each input row."""
    weights, biases, output_weights, output_bias = layers
    hidden = np.maximum(inputs @ weights + biases, 0)
    return hidden, hidden @ output_weights + output_bias


def compute_gradients(
    layers: tuple[np.ndarray, ...],
    inputs: np.ndarray,
    targets: np.ndarray,
    weight_decay: float,
) -> list[np.ndarray]:
    """Return the gradients of the mean log loss with an L2 penalty of ``weight_decay / 2``."""
    weights, _, output_weights, _ = layers
    hidden, logits = forward(layers, inputs)
    logit_grads = (sigmoid(logits) - targets) / len(targets)
    hidden_grads = np.outer(logit_grads, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_grads + weight_decay * weights,
        hidden_grads.sum(axis=0),
        logit_grads @ hidden + weight_decay * output_weights,
        logit_grads.sum(keepdims=True),
    ]


def _train_network(
    inputs: np.ndarray, targets: np.ndarray, training: TrainingSettings, seed: int
) -> tuple[np.ndarray, ...]:
    rng = np.random.default_rng(seed)
    n_hidden = training.hidden_units
    layers = (
        rng.normal(0, N_INPUTS**-0.5, (N_INPUTS, n_hidden)),
        np.zeros(n_hidden),
        rng.normal(0, n_hidden**-0.5, n_hidden),
        np.zeros(1),
    )
    optimiser = Adam(layers)
    for step in range(training.steps):
        batch = rng.integers(len(targets), size=training.batch_size)
        gradients = compute_gradients(
            layers, inputs[batch], targets[batch], training.weight_decay
        )
        optimiser.step(gradients, training.rate * (1 - step / training.steps))
    return layers


def _hash_words_to_buckets(block: TextBlock) -> tuple[Words, np.ndarray]:
    words = block.words(WORDS_AND_SYMBOLS)
    return words, (words.hashes >> (64 - HASH_BUCKET_BITS)).view(np.int64)
