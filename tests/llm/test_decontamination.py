"""Tests for benchmark overlap detection against a brute-force sliding-window comparison."""

import pytest

from shelfcast.llm.decontamination import find_benchmark_overlap
from tests.compare import rows, create_df
from tests.llm import brute_force
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SCHEMAS,
    documents,
    generate_text,
    make_dirty_documents,
)

FIRST = generate_text(1, 25).split()
SECOND = generate_text(2, 12).split()
BENCHMARK_ITEMS = [
    (2, " ".join(FIRST)),
    (2, " ".join(FIRST)),
    (10, " ".join(FIRST[5:20])),
    (3, "Größe İSTANBUL"),
    (4, "x"),
    (5, "la " * 12),
    (6, "one two three four"),
    (None, " ".join(SECOND)),
    (7, None),
    (8, " ?! "),
]
TEXTS = dict(
    enumerate(
        [
            f"{generate_text(3, 9)} {', '.join(FIRST[3:17]).upper()} {generate_text(4, 9)}",
            " ".join(FIRST[:9]),
            " ".join(FIRST[9:18]),
            " ".join(FIRST[:9] + ["other"] + FIRST[10:19]),
            " ".join(FIRST[:10] + SECOND + FIRST[15:]),
            " ".join(reversed(FIRST)),
            "la " * 40,
            "one two three",
            "four, one two three four",
            *EDGE_CASE_TEXTS,
        ]
    )
)
COLUMNS = "doc_id", "n_words", "hit_words", "item_ids"


@pytest.mark.parametrize(
    ("size", "containment", "max_bytes"),
    [(10, 1.0, 1 << 20), (10, 0.6, 1 << 20), (2, 1.0, 1 << 20), (10, 1.0, 500)],
)
def test_overlap_matches_brute_force(spark, size, containment, max_bytes):
    docs = make_dirty_documents(documents(spark, TEXTS))
    benchmark_df = create_df(spark, SCHEMAS["benchmark"], *BENCHMARK_ITEMS)
    overlap_df = find_benchmark_overlap(
        docs, benchmark_df, size, containment, max_bytes
    )
    assert rows(overlap_df, *COLUMNS) == brute_force.overlap(
        TEXTS, BENCHMARK_ITEMS, size, containment
    )


def test_detects_overlap_at_end_of_long_text(spark):
    docs = documents(spark, [" ".join([LONG_TEXT, *FIRST[5:15]])])
    n_prefix_words = len(LONG_TEXT.split())
    overlap_df = find_benchmark_overlap(
        docs, create_df(spark, SCHEMAS["benchmark"], *BENCHMARK_ITEMS)
    )
    assert rows(overlap_df) == [
        (
            0,
            n_prefix_words + 10,
            [*range(n_prefix_words, n_prefix_words + 10)],
            ["10", "2"],
            True,
        )
    ]


def test_empty_benchmark_flags_no_documents(spark):
    overlap_df = find_benchmark_overlap(
        documents(spark, ["a b"]), create_df(spark, SCHEMAS["benchmark"])
    )
    assert rows(overlap_df) == [(0, 2, [], [], False)]
