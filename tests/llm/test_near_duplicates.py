"""Tests for HyperMinHash accuracy and for near-duplicate groups against an all-pairs comparison."""

import random

import numpy as np
import pytest

from shelfcast.llm import hyperminhash
from shelfcast.llm.arrays import splitmix64
from shelfcast.llm.components import connected_components
from shelfcast.llm.near_duplicates import SimilaritySettings, find_near_duplicates
from tests.compare import rows, create_df
from tests.llm import brute_force
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    make_dirty_documents,
)


def sketches(*sets: range) -> np.ndarray:
    set_indices = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    return hyperminhash.build_sketches(
        set_indices, splitmix64(np.concatenate(sets).astype(np.uint64)), len(sets)
    )


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    hashes = np.array([7 << 56 | 0b1_1010000011_1 << 38, 7 << 56 | 1 << 52], np.uint64)
    registers = hyperminhash.build_sketches(np.zeros(2, int), hashes, 1)[0]
    assert (
        registers[7] == (3 + 1) << 10 | 0b1010000011
        and np.count_nonzero(registers) == 1
    )


@pytest.mark.parametrize("size", [40, 400, 40_000])
def test_jaccard_estimate_is_accurate_across_set_sizes(size):
    left, right = sketches(range(size), range(size // 4, size + size // 4))
    estimate, _ = hyperminhash.estimate_jaccard(
        left, size, right[None], np.array([size])
    )
    assert estimate[0] == pytest.approx(0.6, abs=0.1)


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = sketches(
        *(range(start, start + 3000) for start in range(0, 900_000, 3000))
    )
    observed = np.mean(
        [(registers == np.roll(registers, i, 0)).sum(1) for i in range(1, 150)]
    )
    expected = hyperminhash.expected_collisions(3000, np.array([3000]))[0]
    assert observed == pytest.approx(expected, rel=0.1)


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    path = random.Random(0).sample(range(-50, 50), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 400)),
        (500, 500),
    ]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    random.Random(0).shuffle(edges)
    components_df = connected_components(
        create_df(spark, "a long, b long", *edges), links_per_task=20
    )
    assert rows(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_groups_match_brute_force_for_edge_cases_and_near_threshold_pairs(spark):
    words = generate_text(1, 24).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "one  two\nthree",
        "ONE TWO THREE",
        "one two",
        "la " * 9,
        "la " * 90,
        " ".join(words),
        " ".join(words[:21]),
        " ".join(words[4:]),
        LONG_TEXT,
        replace_random_words(LONG_TEXT, 1, 300),
        LONG_TEXT[: len(LONG_TEXT) // 2] + generate_text(2, 20_000),
    ]
    actual = rows(
        find_near_duplicates(
            make_dirty_documents(documents(spark, texts)), SimilaritySettings(0.85)
        )
    )
    assert actual == brute_force.near_duplicates(dict(enumerate(texts)), 85)
    assert actual[22:25] == [
        (22, 20, 22, True),
        (23, 17, 22, False),
        (24, 16, 24, True),
    ]


def test_splitting_oversized_bucket_into_blocks_preserves_groups(spark, as_if_large):
    rng = random.Random(0)
    texts = [generate_text(0, 150)]
    for seed in range(1, 250):
        texts.append(
            replace_random_words(
                rng.choice(texts[: 1 + seed // 3]), seed, rng.choice([1, 1, 2, 4])
            )
        )
    texts_by_id = dict(zip(rng.sample(range(1000), len(texts)), texts))
    groups_df = find_near_duplicates(
        documents(spark, texts_by_id), SimilaritySettings(0.85), block_shingles=4000
    )
    expected = brute_force.near_duplicates(texts_by_id, 85)
    assert (
        rows(groups_df) == expected
        and 20 < sum(is_kept for *_, is_kept in expected) < 150
    )
