"""Ordered cleaning stages that turn a raw training corpus into token ids.

Every stage takes the session, the output of the previous stage, and the data directory containing
the labels and the benchmark. All stages but the last preserve the input columns. A null or empty
text passes every stage and produces no tokens. From the second stage on, rows with a null id are
dropped and rows that share an id are treated as one document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from shelfcast.llm.cluster import deduplicate_by_id, store, workspace
from shelfcast.llm.decontamination import find_benchmark_overlap
from shelfcast.llm.inputs import (
    PIECE_MODEL_FILE,
    read_corpus_table,
    tokenizer_path,
    train_toxicity_model,
)
from shelfcast.llm.near_duplicates import SimilaritySettings, find_near_duplicates
from shelfcast.llm.pieces import encode_pieces
from shelfcast.llm.repeats import remove_repeats
from shelfcast.llm.toxicity import score_toxicity

NEAR_DUPLICATE_CONFIG = SimilaritySettings(threshold=0.8, shingle_words=5)
# Low enough to catch any passage of over 50 words, high enough to ignore common phrases.
MIN_REPEAT_BYTES = 100


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than clean."""
    scored = score_toxicity(_wrap_in_struct(docs), train_toxicity_model(spark, sf_dir))
    return scored.filter(~col("toxic")).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster."""
    return _exclude_documents(
        docs, find_near_duplicates(docs, NEAR_DUPLICATE_CONFIG).filter(~col("kept"))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents this leaves blank."""
    deduped = remove_repeats(
        _wrap_in_struct(docs), MIN_REPEAT_BYTES, whole_characters=True
    )
    is_unchanged = size("starts") == 0
    remaining_text = col("kept").cast("string")
    updated = col("document").withField("text", remaining_text)
    if "n_chars" in docs.columns:
        updated = updated.withField("n_chars", length(remaining_text))
    document = when(is_unchanged, col("document")).otherwise(updated).alias("document")
    return (
        deduped.filter(is_unchanged | remaining_text.rlike(r"\S"))
        .select(document)
        .select("document.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    overlap = find_benchmark_overlap(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _exclude_documents(docs, overlap.filter("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids and flag whether the encoding round-trips."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL_FILE)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace() as store_temp:
        for _, stage in cleaning_stages:
            docs = store_temp(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Copy each row into a struct column so operator outputs cannot overwrite its fields."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    retained = deduplicate_by_id(_wrap_in_struct(docs)).join(
        store(rejected.select("doc_id")), "doc_id", "anti"
    )
    return retained.select("document.*")
