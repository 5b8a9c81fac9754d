"""Input helpers for the corpus jobs' data and tokenizer directories.

The data directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding) as Parquet.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.llm.toxicity import ToxicityModel, fit_toxicity_model
from shelfcast.sources.tables import table_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, ranking flagged documents into three grades."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    toxicity_labels = labels.select("doc_id", col("toxic").alias("label"))
    return fit_toxicity_model(docs, toxicity_labels, flag_grades=3)


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
