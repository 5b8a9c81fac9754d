"""Tests for blockwise suffix sorting and repeated-span removal against brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.repeats import remove_repeats
from shelfcast.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.compare import rows
from tests.llm import brute_force
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    make_dirty_documents,
)

COLUMNS = "doc_id", "starts", "ends", "kept"
REPETITIVE_BYTES = st.lists(
    st.tuples(
        st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"abaab"]), st.integers(1, 70)
    ),
    max_size=6,
).map(lambda runs: b"".join(pattern * count for pattern, count in runs))


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@given(
    st.one_of(REPETITIVE_BYTES, st.binary(max_size=200)), st.sampled_from([32, 1000])
)
@settings(max_examples=200, deadline=None)
def test_concatenated_buckets_form_suffix_array(text, bucket_size):
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    buckets = list(sorter.buckets(np.arange(len(text)), bucket_size))
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_removes_repeats_of_at_least_min_bytes_from_later_documents_only(spark):
    texts = {
        5: "--abcdef--",
        -3: "abcde abcde",
        7: "abcd",
        8: "e bcdef",
        9: "abcdebcdef",
    }
    assert rows(remove_repeats(documents(spark, texts), min_bytes=5), *COLUMNS) == [
        (-3, [], [], b"abcde abcde"),
        (5, [2], [7], b"--f--"),
        (7, [], [], b"abcd"),
        (8, [2], [7], b"e "),
        (9, [0], [10], b""),
    ]


@pytest.mark.parametrize(("length", "crowd"), [(50, 2000), (50, 0), (13, 5), (1, 2000)])
def test_repeats_match_brute_force(spark, length, crowd):
    boilerplate = generate_text(1, 10)
    passage = generate_text(2, 200)
    texts = [
        *(
            f"{generate_text(100 + i, 12)} {boilerplate} {generate_text(200 + i, 12)}"
            for i in range(80)
        ),
        *(replace_random_words(passage, seed, 6) for seed in range(5)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab " * 400,
        "b ab" + " ab" * 30,
        LONG_TEXT,
        LONG_TEXT[-50:] + "|" + LONG_TEXT[:49],
    ]
    texts_by_id = {(37 * i) % 211: text for i, text in enumerate(texts)}
    deduplicated_df = remove_repeats(
        make_dirty_documents(documents(spark, texts_by_id)), length, crowd=crowd
    )
    assert rows(deduplicated_df, *COLUMNS) == brute_force.find_repeated_spans(
        texts_by_id, length
    )


def test_finds_repeats_across_input_partitions_and_shards(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("shelfcast.llm.spans.SMALLEST_SHARD_BYTES", 2000)
    texts = {
        i: replace_random_words(generate_text(i % 9, 150), i, i % 7) for i in range(40)
    }
    deduplicated_df = remove_repeats(documents(spark, texts).repartition(8))
    assert rows(deduplicated_df, *COLUMNS) == brute_force.find_repeated_spans(texts, 50)


def test_whole_characters_expands_spans_to_utf8_boundaries(spark):
    # In UTF-8, "é" and "©" share their last byte, and "é" and "è" share their first byte.
    docs = documents(spark, ["é shared é", "ü© shared èü"])
    assert rows(remove_repeats(docs, 8, whole_characters=True), "kept")[1] == (
        "üü".encode(),
    )
