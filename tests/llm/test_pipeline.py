"""Tests that each pipeline stage removes its target content and leaves clean documents unchanged."""

import pytest

import corpus_pipeline
from shelfcast.llm.inputs import PIECE_MODEL_FILE, read_corpus_table, tokenizer_path
from shelfcast.llm.pieces import decode_pieces
from shelfcast.sources.storage import materialize
from tests.compare import rows
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    make_dirty_documents,
    write_corpus,
)

PASSAGE = generate_text(900, 60)
ITEM = generate_text(901, 20)
CLEAN_DOCS = dict(
    enumerate(
        [
            *(generate_text(i, 200) for i in range(60)),
            *EDGE_CASE_TEXTS,
            LONG_TEXT + PASSAGE,
        ]
    )
)
# The toxic words are synthetic.
TOXIC_DOCS = {100 + i: f"{generate_text(100 + i, 50)} blorf snargle" for i in range(30)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: replace_random_words(CLEAN_DOCS[1], 1, 2)}
REPEATED_SPAN_DOCS = {300: f"Über:{PASSAGE}:ende", 301: PASSAGE[:200]}
CONTAMINATED_DOCS = {400: f"{generate_text(400, 30)} {ITEM}"}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    texts = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | DUPLICATE_DOCS
        | REPEATED_SPAN_DOCS
        | CONTAMINATED_DOCS
    )
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[
            (i, text, None, "web", text and len(text) or None)
            for i, text in texts.items()
        ],
        labels=[
            (i, None, int(i in TOXIC_DOCS)) for i in [*range(60), *range(100, 125)]
        ],
        benchmark=[(1, ITEM)],
    )


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, corpus_dir):
    docs = make_dirty_documents(read_corpus_table(spark, corpus_dir, "documents"))
    expected_dtypes = docs.dtypes
    expected_ids = {i for (i,) in rows(docs, "doc_id")}
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES,
        [TOXIC_DOCS, {*DUPLICATE_DOCS, None}, {301}, CONTAMINATED_DOCS],
    ):
        docs, expected_ids = materialize(
            stage(spark, docs, corpus_dir)
        ), expected_ids - set(removed_ids)
        assert (
            docs.dtypes == expected_dtypes
            and {i for (i,) in rows(docs, "doc_id")} == expected_ids
        )
    assert rows(docs.filter("doc_id = 300"), "text", "n_chars", "kept") == [
        ("Über::ende", 10, "clash")
    ]


def test_token_ids_decode_to_cleaned_corpus(spark, corpus_dir):
    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, corpus_dir), tokenizer_path(PIECE_MODEL_FILE)
    )
    expected = [
        *((i, text or "") for i, text in CLEAN_DOCS.items()),
        (300, "Über::ende"),
    ]
    assert rows(decoded_df, "doc_id", "text") == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
