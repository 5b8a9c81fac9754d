"""Tests for the corpus queries on sample data, checked against SQL, brute force and held-out labels."""

import hashlib
import os
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfcast.catalog import discover_jobs
from shelfcast.cli import main
from shelfcast.llm import inputs, queries, queries_sql
from shelfcast.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.compare import assert_same_rows, rows
from tests.llm import brute_force
from tests.llm.made_up import SCHEMAS, write_corpus

QUERIES = list(discover_jobs(queries).values())


@pytest.fixture(scope="module")
def result(spark, sample_dir, tmp_path_factory):
    """Run all queries concurrently on sample and empty tables, and return a result lookup function."""
    data_dirs = {
        "sample": sample_dir,
        "empty": write_corpus(tmp_path_factory.mktemp("corpus")),
    }
    with ThreadPoolExecutor(6) as pool:
        futures = {
            (query, dataset): pool.submit(
                lambda job, path: job(spark, path).toArrow(), query, data_dir
            )
            for dataset, data_dir in data_dirs.items()
            for query in QUERIES
        }
    return lambda query, dataset="sample": futures[query, dataset].result()


@pytest.fixture(scope="module")
def sample(sample_dir) -> dict[str, pd.DataFrame]:
    return {name: pd.read_parquet(f"{sample_dir}/{name}.parquet") for name in SCHEMAS}


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return sample["documents"].set_index("doc_id").sort_index()["text"].to_dict()


def by_id(table: pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in table.sort_by("doc_id").to_pylist()]


def fold(doc_ids: pd.Series, n_folds: int) -> pd.Series:
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows_with_same_schema(result, query):
    assert_same_rows(result(query, "empty"), result(query).slice(0, 0))


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.near_duplicate_groups]
)
def test_query_matches_reference_sql(result, sample, query):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.register(name, pa.table(sample[name]))
        expected = pa.table(conn.sql(getattr(queries_sql, query.__name__.upper())))
    assert_same_rows(result(query), expected)


def test_job_runs_from_cli(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, "some text")])
    main(
        ["binary_token_shards", data_dir, "--output-dir", f"{tmp_path}/out"],
        discover_jobs(queries),
    )
    assert len(list(tmp_path.glob("out/*.ids"))) == 1


def test_held_out_language_accuracy(result, sample):
    scored = result(queries.document_languages).to_pandas().merge(sample["documents"])
    assert len(scored) == len(sample["documents"])
    assert scored["held_out"].equals(fold(scored["doc_id"], 3) == 1)
    held_out = scored[scored["held_out"]]
    accuracy = (held_out["lang"] == held_out["lang_pred"]).mean()
    assert accuracy >= 0.97 and held_out["score"].mean() == pytest.approx(
        accuracy, abs=0.03
    )


def test_held_out_quality_recall_per_class(result, sample):
    scored = result(queries.quality_scores).to_pandas()
    assert scored["held_out"].equals(fold(scored["doc_id"], 5) == 0)
    assert (scored["predicted"] == (scored["score"] >= 0.3)).all()
    held_out = scored[scored["held_out"]].merge(sample["labels"])
    assert (held_out["predicted"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().min() >= 0.8


def test_held_out_toxicity_recall_and_false_positive_rate(spark):
    large_data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (
        inputs.read_corpus_table(spark, large_data_dir, t)
        for t in ("documents", "labels")
    )
    labels = labels.selectExpr("doc_id", "toxic AS label")
    model = fit_toxicity_model(docs, labels.where("doc_id % 5 > 0"), flag_grades=3)
    scored_df = score_toxicity(
        docs.join(labels.where("doc_id % 5 = 0"), "doc_id"), model
    )
    predictions = pd.DataFrame(rows(scored_df, "label", "toxic"))
    false_positive_rate, recall = predictions.groupby(0)[1].mean()
    assert false_positive_rate <= 0.01 and recall >= 0.9


def test_neighbour_recall(result, sample):
    vectors = sample["embeddings"].set_index("vec_id")["embedding"].to_dict()
    expected = brute_force.neighbours(vectors, [i for i in vectors if i % 100 == 0])
    actual = result(queries.embedding_neighbours).to_pandas()
    assert len(actual) == len(expected)
    assert len(
        expected.keys() & set(zip(actual["query_id"], actual["vec_id"]))
    ) >= 0.9 * len(expected)


def test_piece_ids_match_sentencepiece(result, texts):
    processor = SentencePieceProcessor(
        model_file=inputs.tokenizer_path(inputs.PIECE_MODEL_FILE)
    )
    encoded = zip(texts, processor.encode(list(texts.values())))
    assert by_id(result(queries.sentencepiece_ids)) == [
        (i, p, len(p), True) for i, p in encoded
    ]


def test_token_checksums_match_reference_tokenizer(result, texts):
    tokenizer = Tokenizer.from_file(inputs.tokenizer_path(inputs.BYTE_TOKENIZER_FILE))
    expected, offset = [], 0
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert by_id(result(queries.binary_token_shards)) == expected


def test_repeated_passages_match_brute_force(result, texts):
    assert by_id(result(queries.repeated_passages)) == [
        (
            i,
            len(texts[i].encode()),
            sum(ends) - sum(starts),
            len(starts),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for i, starts, ends, kept_bytes in brute_force.find_repeated_spans(texts, 50)
    ]


def test_detects_license_notices(result, texts):
    licenses_by_notice = {
        "All rights reserved.": "All-Rights-Reserved",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT",
    }
    for doc_id, licenses, *_ in by_id(result(queries.document_licenses)):
        assert licenses == [
            name
            for notice, name in licenses_by_notice.items()
            if notice in texts[doc_id]
        ]
