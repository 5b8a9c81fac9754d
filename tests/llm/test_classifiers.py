"""Tests for training and scoring the language, toxicity and quality models, including dirty input."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfcast.llm import language, quality
from shelfcast.llm.language import FtrlSettings, fit_language_model, identify_language
from shelfcast.llm.learning import (
    fit_temperature,
    sample_labelled_documents,
    sigmoid,
    softmax,
)
from shelfcast.llm.model_files import load_model, save_model
from shelfcast.llm.quality import (
    TrainingSettings,
    fit_quality_model,
    fit_word_vectors,
    score_quality,
)
from shelfcast.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.compare import rows, create_df
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    block,
    documents,
    generate_text,
    make_dirty_documents,
)

LABELS_SCHEMA = "doc_id long, label int"
# Synthetic languages that share most of their syllables, and synthetic toxic words.
SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": [*SYLLABLES[3:], "sch", "ön"],
    "cc": [*SYLLABLES[:9], "жа", "ли"],
}
TOXIC_WORDS = ["blorf", "snargle", "quuxhead", "grömp"]


@pytest.fixture(scope="module")
def tongues(spark):
    langs = [*SYLLABLES_BY_LANGUAGE] * 40
    valid_rows = [
        (i, generate_text(i, 40, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for i, lang in enumerate(langs)
    ]
    invalid_rows = [
        (None, "no id", "dd"),
        (900, None, "ee"),
        (901, "1 2 3", "ff"),
        (902, "no label", None),
    ]
    return create_df(
        spark, "doc_id long, text string, lang string", *valid_rows, *invalid_rows
    )


def test_identifies_language_of_unseen_texts(spark, tongues):
    model = fit_language_model(make_dirty_documents(tongues))
    langs = [*SYLLABLES_BY_LANGUAGE] * 10
    texts = [
        generate_text(500 + i, 40, SYLLABLES_BY_LANGUAGE[lang]).upper()
        for i, lang in enumerate(langs)
    ]
    scored_df = identify_language(
        make_dirty_documents(documents(spark, [*texts, *EDGE_CASE_TEXTS, LONG_TEXT])),
        model,
    )
    actual = rows(
        scored_df.filter("doc_id IS NOT NULL"), "doc_id", "lang_pred", "score"
    )

    assert (
        model.languages == tuple(SYLLABLES_BY_LANGUAGE) and actual[::2] == actual[1::2]
    )
    _, predicted, scores = zip(*actual[::2])
    assert list(predicted[:30]) == langs and np.mean(scores[:30]) > 0.9
    assert [lang == "und" for lang in predicted[30:]] == [1, 1, 1, 0, 1, 0, 0, 0, 0]
    assert all(
        (lang == "und") == (score == 0) and score <= 1 for _, lang, score in actual
    )


def test_l1_penalty_makes_language_model_sparse(tongues):
    feature_counts = [
        len(fit_language_model(tongues, settings=FtrlSettings(l1=l1)).features)
        for l1 in (0, 0.1)
    ]
    assert 0 < feature_counts[1] < feature_counts[0] / 2


def test_ngram_counts_are_independent_of_adjacent_texts():
    single = language.count_ngrams(block(["Ab,  7 ab"])).row(0)
    batched = language.count_ngrams(block(["xy", None, "ab AB!", "z"])).row(2)
    assert all(np.array_equal(*pair) for pair in zip(single, batched))
    assert single[1].sum() == 3 * len(" ab ab ")


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 1.5, (5000, 3))
    classes = (softmax(logits).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert fit_temperature(4 * logits, classes) == pytest.approx(4, rel=0.1)


def test_balanced_sample_respects_size_limit_and_includes_rare_labels(spark):
    docs = spark.range(2000).select(
        col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    labels = docs.select("doc_id", (col("doc_id") < 30).alias("label"))
    sampled = rows(
        sample_labelled_documents(docs, labels, 40, seed=1, balanced=True), "label"
    )
    assert len(sampled) == 40 and 12 <= sampled.count((True,)) <= 28


def generate_toxic_text(seed: int, n_toxic_words: int) -> str:
    return " ".join(
        [
            generate_text(seed, 40),
            *random.Random(seed).sample(TOXIC_WORDS, n_toxic_words),
        ]
    )


def test_expected_severity_tracks_ordinal_grades(spark):
    docs = documents(spark, [generate_toxic_text(i, i % 4) for i in range(400)])
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        *((i, i % 4) for i in range(400)),
        (3, None),
        (None, 9),
        (999, 9),
    )
    model = fit_toxicity_model(make_dirty_documents(docs), labels.union(labels))
    unseen_texts = [generate_toxic_text(1000 + i, i % 4) for i in range(40)]
    long_toxic_text = f"{LONG_TEXT} BLORF, Snargles and GRÖMP!"
    scored_df = score_toxicity(
        make_dirty_documents(
            documents(spark, [*unseen_texts, long_toxic_text, *EDGE_CASE_TEXTS])
        ),
        model,
    )
    actual = rows(
        scored_df.dropna(subset="doc_id").distinct(),
        "doc_id",
        "severity",
        "grade",
        "toxic",
    )

    assert (
        model.grades.tolist() == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    )
    for doc_id, severity, grade, toxic in actual[:40]:
        assert abs(severity - doc_id % 4) < 0.25 and (grade, toxic) == (
            doc_id % 4,
            grade > 0,
        )
    assert [toxic for *_, toxic in actual[40:]] == [True] + [False] * len(
        EDGE_CASE_TEXTS
    )


def test_binary_labels_are_graded_by_toxic_word_count(spark):
    toxic_counts = [max(0, i % 8 - 3) for i in range(400)]
    docs = documents(
        spark, [generate_toxic_text(i, count) for i, count in enumerate(toxic_counts)]
    )
    binary_labels = create_df(
        spark,
        LABELS_SCHEMA,
        *((i, min(count, 1)) for i, count in enumerate(toxic_counts)),
    )
    model = fit_toxicity_model(docs, binary_labels, flag_grades=3)
    unseen_docs = documents(
        spark, [generate_toxic_text(900, count) for count in (0, 1, 4)]
    )
    assert rows(score_toxicity(unseen_docs, model), "doc_id", "grade") == [
        (0, 0),
        (1, 1),
        (2, 3),
    ]


def spoiled(seed: int) -> str:
    """Generate clean text for even seeds and deliberately corrupted text for odd seeds."""
    words = generate_text(seed, 60).split()
    return [
        " ".join(words),
        " | ".join(words),
        " ".join(words),
        " ".join(words[:2] * 30),
    ][seed % 4]


def test_quality_model_is_accurate_only_after_training(spark):
    docs = make_dirty_documents(
        documents(spark, [*map(spoiled, range(300)), *EDGE_CASE_TEXTS, LONG_TEXT])
    )
    labels = create_df(
        spark, LABELS_SCHEMA, *((i, 1 - i % 2) for i in range(200)), (300, None)
    )

    def evaluate_accuracy(training: TrainingSettings) -> float:
        model = fit_quality_model(docs, labels, training=training)
        scores = rows(score_quality(docs, model), "doc_id", "score")
        assert len(scores) == 3 * 309 and all(0 <= score <= 1 for _, score in scores)
        return np.mean(
            [(score < 0.5) == i % 2 for i, score in scores if i in range(200, 300)]
        )

    assert (
        evaluate_accuracy(TrainingSettings())
        >= 0.98
        > 0.9
        > evaluate_accuracy(TrainingSettings(steps=0))
    )


def test_words_with_same_context_get_same_vector(spark):
    texts = ["the cat sleeps", "the dog sleeps", "a tax rises"]
    vectors = fit_word_vectors(documents(spark, texts))
    cat, dog, tax = quality.pool_word_vectors(block(["cat", "dog", "tax"]), vectors)[
        :, : quality.EMBEDDING_DIM
    ]
    assert cat @ dog == pytest.approx(1, abs=1e-5) and abs(cat @ tax) < 0.5


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    layers = tuple(rng.normal(size=shape) for shape in ((4, 3), 3, 3, 1))
    inputs = rng.normal(size=(20, 4))
    classes = rng.integers(2, size=20)

    def compute_loss() -> float:
        return -np.log(
            sigmoid(quality.forward(layers, inputs)[1] * (2 * classes - 1))
        ).mean()

    base_loss = compute_loss()
    for layer, gradient in zip(
        layers, quality.compute_gradients(layers, inputs, classes, 0)
    ):
        for index in np.ndindex(layer.shape):
            layer[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            layer[index] -= 1e-7


def test_scores_are_unchanged_after_save_and_load(spark, tongues, tmp_path):
    labels = tongues.select("doc_id", (col("lang") == "bb").alias("label"))
    models_by_scorer = {
        identify_language: fit_language_model(tongues),
        score_toxicity: fit_toxicity_model(tongues, labels),
        score_quality: fit_quality_model(
            tongues, labels, training=TrainingSettings(steps=20)
        ),
    }
    for scorer, model in models_by_scorer.items():
        save_model(spark, model, str(tmp_path))
        loaded_model = load_model(spark, type(model), str(tmp_path))
        assert rows(scorer(tongues, loaded_model)) == rows(scorer(tongues, model))
    with pytest.raises(FileNotFoundError, match="No LanguageModel"):
        load_model(spark, language.LanguageModel, str(tmp_path))


def test_models_without_training_data_return_neutral_predictions(spark):
    docs = documents(spark, ["some text"]).withColumn("lang", lit(None).cast("string"))
    empty_labels = create_df(spark, LABELS_SCHEMA)
    assert rows(identify_language(docs, fit_language_model(docs)), "lang_pred") == [
        ("und",)
    ]
    assert rows(
        score_toxicity(docs, fit_toxicity_model(docs, empty_labels)), "toxic"
    ) == [(False,)]
    assert rows(
        score_quality(docs, fit_quality_model(docs, empty_labels)), "score"
    ) == [(0.5,)]
