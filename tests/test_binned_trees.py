"""Trees trained on binned blocks match MLlib's. All test data is synthetic."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from shelfcast.models import binned_trees, blocks, regression, tuning
from shelfcast.models.regression import (
    ForestSettings,
    TreeSettings,
    fit_boosted_trees,
    fit_model,
)
from shelfcast.sources.storage import materialize
from tests.compare import rows

FEATURES = ["lag_1", "weekday", "month", *(f"family_{i}" for i in range(40))]
TREE_SETTINGS = TreeSettings(
    3, 3, learning_rate=0.3, row_share=1.0, column_share=1.0, min_leaf_rows=10
)


@pytest.fixture(scope="module")
def days(spark):
    features_df = spark.range(0, 3000, 1, 2).selectExpr(
        "id",
        "1 AS store_nbr",
        "id div 100 AS item_nbr",
        "date_add(DATE '2014-01-01', int(id % 100)) AS date",
        "rand(1) AS lag_1",
        "id % 7 AS weekday",
        "3 AS month",
        "nullif(string(id % 41), '40') AS family",
    )
    label_expr = (
        "9 * lag_1 + 4 * int(weekday > 4) + 20 * int(family <=> '35') + rand(7)"
    )
    return materialize(features_df.selectExpr("*", f"{label_expr} AS units"))


@pytest.fixture
def count_as_large(monkeypatch):
    def force_binned_fit():
        monkeypatch.setattr(regression, "BINNED_FIT_ROWS", 100)
        monkeypatch.setattr(binned_trees, "CHECKPOINT_TREES", 2)
        for estimator in (GBTRegressor, RandomForestRegressor):
            monkeypatch.setattr(
                estimator, "fit", lambda *_: pytest.fail("fitted row by row")
            )

    return force_binned_fit


def predictions(model, days):
    return np.array(rows(model.predict(days), "id", "y_pred"))[:, 1]


def test_binned_forest_matches_mllib_accuracy(days, count_as_large):
    forest = ForestSettings(n_trees=30, max_depth=5, column_share=0.9).estimator()
    units = np.array(rows(days, "id", "units"))[:, 1]
    mllib_mae = np.abs(
        predictions(fit_model(forest, days, FEATURES), days) - units
    ).mean()
    count_as_large()
    binned_model = fit_model(forest, days, FEATURES)
    assert binned_model.regressor.getNumTrees == 30
    assert np.abs(predictions(binned_model, days) - units).mean() == pytest.approx(
        mllib_mae, rel=0.15
    )


def test_unsupported_settings_fall_back_to_mllib(spark):
    assert binned_trees.can_fit(TREE_SETTINGS.estimator())
    assert not binned_trees.can_fit(TREE_SETTINGS.estimator().setLossType("absolute"))
    assert not binned_trees.can_fit(replace(TREE_SETTINGS, max_depth=20).estimator())


def test_binned_search_matches_mllib_score_and_early_stopping(
    days, count_as_large, monkeypatch
):
    monkeypatch.setattr(tuning, "LEAST_IMPROVEMENT", 0.5)
    # With this few distinct values, any two folds give the same bin edges as all three.
    days = days.withColumn("lag_1", (days.lag_1 * 20).cast("int"))
    candidates = [replace(TREE_SETTINGS, n_trees=50)]
    (expected,) = tuning.random_search(days, FEATURES, candidates)
    count_as_large()
    (actual,) = tuning.random_search(days, FEATURES, candidates)
    assert 1 < actual.useful_trees == expected.useful_trees < 50
    assert actual.cv_mae == pytest.approx(expected.cv_mae)


def test_binned_feature_importances_do_not_rescan_training_data(
    days, count_as_large, monkeypatch
):
    count_as_large()
    model = fit_boosted_trees(days, FEATURES, TREE_SETTINGS)
    expected = dict(rows(model.importances(days.select("*")), "feature", "importance"))
    monkeypatch.setattr(
        regression, "training_rows", lambda *_: pytest.fail("read again")
    )
    assert dict(
        rows(model.importances(days), "feature", "importance")
    ) == pytest.approx(expected)


def test_grouped_columns_share_bincount_calls_and_keep_exact_histograms(monkeypatch):
    widths = [32, 32, 2, 7, 12, 1, 32, 32, 32]
    rng = np.random.default_rng(0)
    codes = np.stack([rng.integers(0, width, 5000, np.uint8) for width in widths])
    targets = rng.random(5000)
    calls = []
    bincount = np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(1) or bincount(*args)
    )
    block = ((0, 0), codes, targets, None)
    tree = ((0, 0), [[(0, 3, 5, 1)]], None)
    ((counts, sums),) = next(blocks.histograms([block], [tree], widths, []))
    assert len(calls) == 6
    split_mask = codes[3] >= 5
    for column, bins in enumerate(codes[:, split_mask]):
        np.testing.assert_array_equal(
            counts[0, column], bincount(bins, None, blocks.N_BINS)
        )
        np.testing.assert_allclose(
            sums[0, column], bincount(bins, targets[split_mask], blocks.N_BINS)
        )


def test_skewed_input_is_rebalanced_to_one_partition_per_core(spark, count_as_large):
    count_as_large()
    n_cores = spark.sparkContext.defaultParallelism
    n_skewed_rows = n_cores * blocks.BLOCK_ROWS
    skewed_df = spark.range(0, n_skewed_rows, 1, 1).union(
        spark.range(0, n_cores, 1, n_cores)
    )
    train_df = skewed_df.selectExpr("id % 7 AS weekday")
    with regression.training_blocks(train_df, ["weekday"], train_df.weekday) as binned:
        partition_sizes = (
            binned.blocks.map(lambda block: len(block[2])).glom().map(sum).collect()
        )
    assert partition_sizes == [blocks.BLOCK_ROWS + 1] * n_cores


def test_cv_folds_are_trained_in_shared_passes(days, count_as_large, monkeypatch):
    count_as_large()
    batch_sizes = []
    original_grow = binned_trees._grow

    def grow_spy(trees, *args):
        batch_sizes.append(len(trees))
        original_grow(trees, *args)

    monkeypatch.setattr(binned_trees, "_grow", grow_spy)
    tuning.random_search(days, FEATURES, [replace(TREE_SETTINGS, n_trees=2)])
    assert batch_sizes == [3, 3]


def test_lookup_routing_matches_per_split_routing_on_wide_levels(monkeypatch):
    codes = np.random.default_rng(0).integers(0, blocks.N_BINS, (9, 5000), np.uint8)
    split_params = [(16, 15), (32, 239), (3, 0), (4, 254)]
    routes = [
        [
            (node, (node + level) % 9, *split_params[node % 4])
            for node in range(2**level)
            if node % 7 < 6
        ]
        for level in range(9)
    ]
    lookup_nodes = blocks.route_to_nodes(codes, routes)
    monkeypatch.setattr(blocks, "MOST_TESTED_SPLITS", 2**9)
    np.testing.assert_array_equal(lookup_nodes, blocks.route_to_nodes(codes, routes))


def test_last_level_of_subsampled_tree_uses_joint_histograms(monkeypatch):
    widths = [32, 32, 2, 7, 2, 2, 2, 26, 26, 32, 4]
    rng = np.random.default_rng(0)
    codes = np.stack([rng.integers(0, width, 5000, np.uint8) for width in widths])
    routes = [
        [(node, node % 2, 3 * level, 9) for node in range(2**level)]
        for level in range(5)
    ]
    block = ((0, 0), codes, rng.random(5000), None)
    args = [block], [((42, 0), routes, None)], widths, [0.2]
    assert len(blocks.column_groups(widths, blocks.MOST_CELLS // 16)) == 4
    joint_histograms = next(blocks.histograms(*args))
    monkeypatch.setattr(blocks, "MOST_CELLS", 0)
    np.testing.assert_allclose(joint_histograms, next(blocks.histograms(*args)))


@pytest.fixture
def fit_and_count_passes(days, count_as_large, monkeypatch):
    count_as_large()
    passes, tree_reduce = [], RDD.treeReduce
    monkeypatch.setattr(
        RDD, "treeReduce", lambda *args: passes.append(1) or tree_reduce(*args)
    )

    def fit(settings):
        passes.clear()
        model = fit_model(settings.estimator(), days, ["item_nbr", "id", *FEATURES])
        return predictions(model, days), len(passes)

    return fit


@pytest.mark.parametrize(
    ("settings", "n_passes"),
    [
        (TreeSettings(n_trees=3), (12, 18)),
        (ForestSettings(n_trees=2, max_depth=5), (3, 5)),
    ],
    ids=["boosted", "forest"],
)
def test_two_levels_per_pass_matches_one_level_per_pass(
    fit_and_count_passes, monkeypatch, settings, n_passes
):
    two_level_preds, two_level_passes = fit_and_count_passes(settings)
    assert two_level_passes == n_passes[0]
    monkeypatch.setattr(binned_trees, "MOST_PAIR_ADDITIONS", 1)
    one_level_preds, one_level_passes = fit_and_count_passes(settings)
    assert one_level_passes == n_passes[1]
    np.testing.assert_allclose(two_level_preds, one_level_preds)
