"""Queries that run each corpus operator with production settings on a data directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from shelfcast.llm.decontamination import find_benchmark_overlap
from shelfcast.llm.inputs import (
    BYTE_TOKENIZER_FILE,
    PIECE_MODEL_FILE,
    read_corpus_table,
    tokenizer_path,
    train_toxicity_model,
)
from shelfcast.llm.language import fit_language_model, identify_language
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.near_duplicates import SimilaritySettings, find_near_duplicates
from shelfcast.llm.neighbours import find_nearest_neighbours
from shelfcast.llm.pieces import encode_pieces
from shelfcast.llm.quality import fit_quality_model, score_quality
from shelfcast.llm.repeats import remove_repeats
from shelfcast.llm.token_store import read_token_store, write_token_store
from shelfcast.llm.toxicity import score_toxicity
from shelfcast.sources.storage import resolve_output_dir

log = logging.getLogger(__name__)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third is ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.85 or more."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), SimilaritySettings(0.85)
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity from 0 (clean) to 3, and flag toxic documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return scored.select("doc_id", "severity", "grade", "toxic_probability", "toxic")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    result = find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 100 == 0), k=10
    )
    log.info(
        "Recall %.3f within %d of %d points",
        result.recall,
        result.window,
        result.n_points,
    )
    return result.neighbours


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, and check that decoding round-trips."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_pieces(docs, tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return encoded.select("doc_id", "piece_ids", "n_pieces", "round_trips")


def binary_token_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents to a token store, then read back each one's offset, length and checksum."""
    store_dir = resolve_output_dir(spark, output_dir, "binary_token_shards")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_store(
        docs, store_dir, tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir), end_id=0
    )
    stored = read_token_store(spark, store_dir, as_bytes=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def quality_scores(
    spark: SparkSession, data_dir: str, *, cutoff: float = 0.3
) -> DataFrame:
    """Score each document's quality. One fifth of the labels is ``held_out`` from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(5) == 0
    train_labels = labels.filter(~held_out).select(
        "doc_id", col("quality").alias("label")
    )
    predicted = (col("score") >= cutoff).cast("int").alias("predicted")
    scored = score_quality(docs, fit_quality_model(docs, train_labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and hash the remaining text."""
    deduplicated = remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=50
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("starts").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences detected in each document, with the ids of the matching sentences."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_category", "sentence_ids")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
