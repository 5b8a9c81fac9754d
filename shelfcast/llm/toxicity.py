"""Toxicity grading with cumulative-link ordinal regression on sparse word features.

A single weight vector maps a text to a latent score ``s``, and ordered thresholds divide that
scale into grades: P(grade <= k) = sigmoid(threshold[k] - s) (McCullagh, 1980). Weights are
non-negative and counts are not length-normalised, so benign text cannot dilute abusive content.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, sqrt, stddev_pop

from shelfcast.defaults import SEED
from shelfcast.llm.arrays import run_start_mask, run_offsets
from shelfcast.llm.cluster import prepare_session, with_text_columns, workspace
from shelfcast.llm.learning import (
    SPARSE_COLUMNS,
    Adam,
    SparseRows,
    sample_labelled_documents,
    sigmoid,
)
from shelfcast.llm.texts import ALPHANUMERIC_WORDS, TextBlock

# Word prefixes of these lengths are used as terms too, so that unseen inflections still match.
STEM_BYTES = (4, 5, 6, 7)
# To be selected, a term's mean grade must exceed the sample mean by this many standard errors.
MIN_Z_SCORE = 4.0
FIT_STEPS = 400
# The low bits of a term hash are reserved for the text's row index within its block.
ROW_BITS = 14


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted term hashes, their weights, the grades and the grade thresholds."""

    terms: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def grade_chances(self, features: SparseRows) -> np.ndarray:
        """Return the probability of each grade, with one row per text."""
        cumulative_probs = sigmoid(
            self.thresholds - features.dot(self.weights)[:, None]
        )
        return np.diff(cumulative_probs, axis=1, prepend=0, append=1)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 4096,
    l1: float = 0.3,
    flag_grades: int = 1,
    seed: int = SEED,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``label``); 0 is clean and higher is more severe.

    Trains on a uniform sample of at most ``max_examples`` labelled documents, using the
    ``max_terms`` terms most strongly associated with high grades. The ``l1`` penalty makes the
    weights sparse. For binary labels, ``flag_grades`` above 1 bins the positive examples into
    that many grades by their score under an initial fit, then refits.

    Null labels are ignored. If the sample has only one grade, the model always predicts it. If
    the sample is empty, the model predicts every text as clean.
    """
    with workspace() as materialise:
        int_labels = labels.select("doc_id", col("label").cast("int"))
        sample = materialise(
            sample_labelled_documents(docs, int_labels, max_examples, seed)
        )
        terms = _select_informative_terms(sample, max_terms)
        features_df = with_text_columns(
            sample, lambda block: term_features(block, terms).to_arrow(), SPARSE_COLUMNS
        )
        examples = features_df.drop("text").toArrow().sort_by("doc_id")

    features = SparseRows.from_arrow(examples)
    grades = examples["label"].to_numpy()
    model = _fit_cumulative_link(terms, features, grades, l1)
    if flag_grades > 1 and model.grades.tolist() == [0, 1]:
        scores = features.dot(model.weights)
        bin_edges = np.quantile(
            scores[grades == 1], np.arange(1, flag_grades) / flag_grades
        )
        binned_grades = grades * (1 + np.searchsorted(bin_edges, scores))
        model = _fit_cumulative_link(terms, features, binned_grades, l1)
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add ``severity``, ``grade``, ``toxic_probability`` and ``toxic`` columns without a shuffle.

    ``severity`` is the expected grade and ``grade`` is the median. ``toxic_probability`` is the
    probability of a grade above 0, and ``toxic`` is true if it is at least ``cutoff``. A null or
    empty text gets the same score as any text without abusive terms.

    Duplicate rows are preserved, existing output columns are overwritten, and empty input
    produces empty output.
    """

    def predict(block: TextBlock) -> tuple[np.ndarray, ...]:
        probs = model.grade_chances(term_features(block, model.terms))
        median = model.grades[(probs.cumsum(axis=1) > 0.5).argmax(axis=1)]
        toxic_prob = np.minimum(probs[:, model.grades > 0].sum(axis=1), 1)
        return (
            (probs * model.grades).sum(axis=1),
            median,
            toxic_prob,
            toxic_prob >= cutoff,
        )

    schema = "severity double, grade int, toxic_probability double, toxic boolean"
    return with_text_columns(docs, predict, schema)


def term_features(block: TextBlock, terms: np.ndarray) -> SparseRows:
    """Return the log-scaled count of each term in each text. ``terms`` must be sorted."""
    rows, hashes = _extract_terms(block)
    may_match = np.zeros(1 << 18, bool)
    may_match[terms >> 46] = True
    candidates = np.flatnonzero(may_match[hashes >> 46])
    columns = np.minimum(np.searchsorted(terms, hashes[candidates]), len(terms) - 1)
    flat_indices = (rows[candidates] * len(terms) + columns)[
        terms[columns] == hashes[candidates]
    ]
    counts = SparseRows.counting(flat_indices, len(block), len(terms))
    return replace(counts, values=np.log2(1 + counts.values))


def _extract_terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem occurrence."""
    words = block.lower().words(ALPHANUMERIC_WORDS)
    rows, hashes = [words.rows], [~words.hashes]
    for size in STEM_BYTES:
        long_enough = np.flatnonzero(words.ends - words.starts >= size)
        starts = words.starts[long_enough]
        rows.append(words.rows[long_enough])
        hashes.append(words.block.hashes(starts, starts + size))
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64) & (
        -1 << ROW_BITS
    )


def _select_informative_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    def compute_term_stats(batches):
        for batch in batches:
            for span, block in TextBlock.of(batch["text"]).split(1 << 20):
                rows, hashes = _extract_terms(block)
                pairs = np.sort(hashes | rows)
                pairs = pairs[run_start_mask(pairs)]
                terms = pairs & (-1 << ROW_BITS)
                runs = run_offsets(terms)
                grades = batch["label"].to_numpy()[span][pairs - terms]
                totals = np.add.reduceat(grades, runs[:-1], dtype=np.int64)
                yield pa.record_batch(
                    {"term": terms[runs[:-1]], "n": np.diff(runs), "sum": totals}
                )

    prepare_session(sample.sparkSession)
    mean, stddev = sample.agg(avg("label"), stddev_pop("label")).first()
    if not stddev:
        return np.zeros(0, np.int64)
    z_score = (F.sum("sum") - mean * F.sum("n")) / (stddev * sqrt(F.sum("n")))
    top_terms = (
        sample.mapInArrow(compute_term_stats, "term long, n long, sum long")
        .groupBy("term")
        .agg(z_score.alias("z_score"), F.sum("n").alias("n_documents"))
        .filter((col("z_score") >= MIN_Z_SCORE) & (col("n_documents") > 1))
        .orderBy(desc("z_score"), "term")
        .limit(max_terms)
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy())


def _fit_cumulative_link(
    terms: np.ndarray, matrix: SparseRows, labels: np.ndarray, l1: float
) -> ToxicityModel:
    """Maximise the L1-penalised likelihood using projected gradient steps."""
    grades, classes, counts = np.unique(labels, return_inverse=True, return_counts=True)
    weights = np.zeros(len(terms))
    if len(grades) < 2:
        return ToxicityModel(
            terms, weights, np.array([grades.max(initial=0)]), np.zeros(0)
        )

    cumulative_freqs = np.cumsum(counts)[:-1] / len(labels)
    thresholds = np.log(cumulative_freqs / (1 - cumulative_freqs))
    optimiser = Adam([weights, thresholds])
    for step in range(FIT_STEPS):
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = matrix.dot(weights)
        p_below = sigmoid(edges[classes] - scores)
        p_above = sigmoid(scores - edges[classes + 1])
        # The likelihood factors as (1 - p_below) * (1 - p_above) * (1 - exp(-grade width)).
        width_grad = counts / np.expm1(np.diff(edges))
        grad_below = (np.bincount(classes, p_above) + width_grad)[:-1]
        grad_above = (np.bincount(classes, p_below) + width_grad)[1:]
        grad = np.bincount(
            matrix.columns, matrix.values * (p_above - p_below)[matrix.rows], len(terms)
        )
        optimiser.step(
            [grad + l1, grad_above - grad_below], 0.3 * (1 - step / FIT_STEPS)
        )
        np.maximum(weights, 0, out=weights)
        for i in range(1, len(thresholds)):
            thresholds[i] = max(thresholds[i], thresholds[i - 1] + 1e-3)
    return ToxicityModel(terms, weights, grades, thresholds)
