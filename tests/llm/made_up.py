"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.texts import BLOCK_BYTES, TextBlock
from tests.compare import create_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
}
SYLLABLES = "ka to mi ru se na lo pe di vu ga zo".split()
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score label lang_pred severity grade toxic n_words items kept starts ends digest node bands "
    "count row document piece_ids licenses start ids origin shard point asks rank _"
).split()


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate a text of random words, each with two to four syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` random words with tokens unique to the seed and word position."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


LONG_TEXT = generate_text(10**6, BLOCK_BYTES // 5)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "12 34 !?",
    "a\0b\0",
    "Größe İstanbul 東京 🙂",
    "z" * 3000,
]


def documents(spark: SparkSession, texts: dict[int, str | None] | list) -> DataFrame:
    """Create a documents DataFrame in up to three partitions, with dict keys or list indices as IDs."""
    records = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_df(spark, "doc_id long, text string", *records).coalesce(3)


def make_dirty_documents(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Duplicate each row, add a third copy with a null key, and add conflicting columns."""
    duplicated_df = docs.union(docs).union(docs.withColumn(key, lit(None).cast("long")))
    return duplicated_df.coalesce(4).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("clash"))
    )


def block(texts: list) -> TextBlock:
    """Build a TextBlock from a list of texts."""
    return TextBlock.of(pa.array(texts, pa.large_binary()))


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
