"""Tests for Hilbert curve keys and for nearest-neighbour search against brute force."""

from itertools import product

import numpy as np
import pytest

from shelfcast.llm.hilbert import N_AXES, Curve, hilbert_keys
from shelfcast.llm.neighbours import find_nearest_neighbours
from shelfcast.llm.vectors import Packing
from tests.compare import rows, create_df
from tests.llm import brute_force
from tests.llm.made_up import make_dirty_documents

DOUBLE_VECTOR_SCHEMA = "vec_id long, embedding array<double>"
FLOAT_VECTOR_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)), np.uint16)
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)].astype(int)
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()
    )


def test_projection_retains_most_variance_despite_outlier():
    rng = np.random.default_rng(0)
    sample = rng.normal(size=(2000, 256)) / np.arange(1, 257)
    projection = Curve.fit(np.vstack([sample, np.full(256, 1e12)]), rng).projection
    assert projection.T @ projection == pytest.approx(np.eye(N_AXES))
    assert (sample @ projection).var(axis=0).sum() > 0.9 * sample.var(axis=0).sum()


def test_narrow_windows_reach_target_recall_on_clusters_with_many_duplicates(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(100, 32))[rng.integers(100, size=4500)]
    matrix += rng.normal(0, 0.1, matrix.shape)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = create_df(spark, DOUBLE_VECTOR_SCHEMA, *vectors.items())
    result = find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"), max_probes=100)

    actual = {
        (query_id, neighbour_id): distance
        for query_id, _, neighbour_id, distance in rows(result.neighbours)
    }
    expected = brute_force.neighbours(vectors, range(0, 4500, 20))
    matched_pairs = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(matched_pairs) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-12)
        for pair in matched_pairs
    )
    assert result.recall >= 0.95 and result.window < result.n_points / 50
    assert [
        neighbour_id for query_id, neighbour_id in actual if query_id == 4440
    ] == list(range(0, 30, 3))


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(1, [1.0, 0.0]), (4, [1.0, 0.0]), (3, [1.0, 2.0]), (2, [1.0, -2.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0] * 3,
    ]
    df = make_dirty_documents(
        create_df(
            spark, DOUBLE_VECTOR_SCHEMA, *valid_rows, *enumerate(invalid_vectors, 10)
        ),
        "vec_id",
    )
    result = find_nearest_neighbours(df, df.filter("vec_id >= 4"))
    assert rows(result.neighbours) == [(4, 1, 1, 0.0), (4, 2, 2, 2.0), (4, 3, 3, 2.0)]


def test_packing_preserves_float32_and_normalises_negative_zero(spark):
    df = create_df(
        spark, FLOAT_VECTOR_SCHEMA, (1, [0.1, 0.0]), (2, [0.1, -0.0]), (3, [0.1, None])
    )
    packed = np.array([0.1, 0], np.float32).tobytes()
    assert rows(Packing.of(df).usable_rows(df)) == [(1, packed), (2, packed)]


def test_float64_queries_keep_precision_against_float32_vectors(spark):
    vectors = create_df(spark, FLOAT_VECTOR_SCHEMA, (1, [0.1]))
    queries = create_df(spark, DOUBLE_VECTOR_SCHEMA, (2, [0.1]))
    (actual,) = find_nearest_neighbours(vectors, queries).neighbours.collect()
    assert tuple(actual) == (2, 1, 1, float(np.float32(0.1)) - 0.1)


def test_ranks_small_distances_exactly_far_from_origin(spark):
    df = create_df(
        spark,
        DOUBLE_VECTOR_SCHEMA,
        *((40 - step, [1e9, 1e9 + step / 64]) for step in range(41))
    )
    result = find_nearest_neighbours(df, df.filter("vec_id = 40"), k=3)
    assert rows(result.neighbours) == [
        (40, step, 40 - step, step / 64) for step in (1, 2, 3)
    ]


def test_empty_query_set_returns_no_rows(spark):
    df = create_df(spark, DOUBLE_VECTOR_SCHEMA, (1, [1.0]))
    assert rows(find_nearest_neighbours(df, df.limit(0)).neighbours) == []
