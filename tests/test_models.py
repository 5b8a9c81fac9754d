"""Tests for model training, tuning and persistence on synthetic sales with a known signal."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor, LinearRegression

from shelfcast.defaults import QUARTER_CUTOFF, SERIES_KEYS
from shelfcast.models import lstm, regression, tuning
from shelfcast.models.regression import TreeSettings, fit_boosted_trees, fit_model
from shelfcast.models.sequence import recursive_forecast
from shelfcast.operators.baselines import weekday_baseline
from shelfcast.operators.features import SALES_FEATURES, make_series_features
from shelfcast.operators.filters import split_by_time
from shelfcast.operators.history import HISTORY_FEATURES
from shelfcast.operators.metrics import compute_mean_errors
from shelfcast.operators.series import day_rows, build_series_vectors
from shelfcast.sources.storage import materialize
from shelfcast.sources.tables import read_sales
from tests.compare import rows, create_df

SMALL_ENSEMBLE_SETTINGS = TreeSettings(
    n_trees=3, max_depth=4, learning_rate=0.4, column_share=1.0
)


@pytest.fixture(scope="module")
def features(spark, planted_dir):
    return materialize(make_series_features(day_rows(read_sales(spark, planted_dir))))


@pytest.fixture(scope="module")
def train(features):
    return split_by_time(features, QUARTER_CUTOFF)[0]


@pytest.fixture(scope="module")
def march(features):
    return split_by_time(features, QUARTER_CUTOFF)[1]


@pytest.fixture(scope="module")
def model(train):
    return fit_boosted_trees(train, SALES_FEATURES, SMALL_ENSEMBLE_SETTINGS)


@pytest.mark.usefixtures("spark")
def test_default_settings_are_passed_to_estimator():
    gbt = TreeSettings().estimator()
    assert (gbt.getMaxIter(), gbt.getMaxDepth(), gbt.getStepSize()) == (400, 6, 0.1)
    assert (gbt.getSubsamplingRate(), gbt.getFeatureSubsetStrategy()) == (0.8, "0.8")
    assert (gbt.getLossType(), gbt.getSeed()) == ("squared", 42)


def test_boosted_trees_beat_weekday_baseline_and_recover_signal(
    model, features, train, march
):
    baseline = compute_mean_errors(
        weekday_baseline(features, SERIES_KEYS, QUARTER_CUTOFF)
    ).first()
    assert (
        compute_mean_errors(model.score(march, SERIES_KEYS)).first().mae
        < 0.2 * baseline.mae
    )
    importances = model.importances(train).collect()
    assert (importances[0].feature, importances[0].feature_rank) == ("onpromotion", 1)
    assert sum(row.importance for row in importances) == pytest.approx(1)
    promo_var = 12**2 * 0.25 * 0.75
    weekend_var = 4**2 * (2 / 7) * (5 / 7)
    item_var = np.var(range(6))
    expected_importance = promo_var / (promo_var + weekend_var + item_var)
    assert importances[0].importance == pytest.approx(expected_importance, abs=0.02)


def test_lineage_truncation_does_not_change_predictions(
    model, train, march, monkeypatch
):
    monkeypatch.setattr(regression, "LONG_FIT_TREES", 1)
    refit_model = fit_boosted_trees(train, SALES_FEATURES, SMALL_ENSEMBLE_SETTINGS)
    assert rows(refit_model.score(march, SERIES_KEYS)) == rows(
        model.score(march, SERIES_KEYS)
    )


def test_single_partition_training_data_is_repartitioned_without_row_loss(
    spark, train, monkeypatch
):
    single_partition_df = regression.training_rows(
        train.coalesce(1), SALES_FEATURES, train.units
    )
    monkeypatch.setattr(regression, "ROWS_PER_TASK", train.count() // 2)
    repartitioned_df = regression.training_rows(
        train.coalesce(1), SALES_FEATURES, train.units
    )
    assert single_partition_df.rdd.getNumPartitions() == 1
    assert repartitioned_df.rdd.getNumPartitions() == min(
        2, spark.sparkContext.defaultParallelism
    )
    assert rows(repartitioned_df, "label") == rows(train, "units")


def test_model_predicts_zero_when_training_data_is_empty(train, march):
    untrained_model = fit_boosted_trees(train.limit(0), SALES_FEATURES, TreeSettings())
    assert set(rows(untrained_model.predict(march), "y_pred")) == {(0.0,)}


def test_recursive_forecast_matches_reference_implementation(train):
    feature_cols = ["weekday", *HISTORY_FEATURES]
    linear_model = fit_model(LinearRegression(regParam=0.01), train, feature_cols)
    vectors = build_series_vectors(train, SERIES_KEYS)
    expected = []
    for store, item, values in rows(vectors, *SERIES_KEYS, "values"):
        for step in range(1, 10):
            weekday = (QUARTER_CUTOFF.weekday() + step - 1) % 7
            row = [weekday, values[-1], values[-7], np.mean(values[-7:])]
            values.append(
                linear_model.regressor.coefficients.dot(row)
                + linear_model.regressor.intercept
            )
            expected.append((store, item, step, values[-1]))
    forecasts = recursive_forecast(
        linear_model, vectors, SERIES_KEYS, QUARTER_CUTOFF, horizon=9
    )
    np.testing.assert_allclose(
        rows(forecasts, *SERIES_KEYS, "step", "y_pred"), expected
    )


def test_candidates_are_distinct_reproducible_and_within_search_space():
    candidates = tuning.sample_candidates(20)
    assert len(set(candidates)) == 20
    assert (
        candidates
        == tuning.sample_candidates(20)
        != tuning.sample_candidates(20, seed=1)
    )
    for name, values in tuning.SEARCH_SPACE.items():
        assert {getattr(candidate, name) for candidate in candidates} <= set(values)


def test_random_search_ranks_best_candidate_first_and_stops_early(train):
    stump = replace(SMALL_ENSEMBLE_SETTINGS, n_trees=1, max_depth=1)
    ensemble = replace(SMALL_ENSEMBLE_SETTINGS, n_trees=200)
    best, worst = tuning.random_search(train, SALES_FEATURES, [stump, ensemble])
    assert (best.settings, worst.settings) == (ensemble, stump)
    assert best.cv_mae < 0.5 * worst.cv_mae
    assert 1 < best.refit_settings.n_trees < 200


def test_cross_validation_trains_on_all_rows_of_other_folds(train, monkeypatch):
    train_fold_counts = []
    original_fit = GBTRegressor.fit

    def fit_spy(estimator, df):
        train_df = df.filter(~df[estimator.getValidationIndicatorCol()])
        train_fold_counts.append(rows(train_df.groupBy("fold").count()))
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTRegressor, "fit", fit_spy)
    tuning.random_search(
        train,
        SALES_FEATURES,
        [replace(SMALL_ENSEMBLE_SETTINGS, n_trees=1, max_depth=1)],
    )
    fold_size = 24 * 59 // 3
    assert sorted(train_fold_counts) == [
        [(a, fold_size), (b, fold_size)] for a, b in ((0, 1), (0, 2), (1, 2))
    ]


def test_high_cardinality_family_yields_sparse_vector_in_manifest_order(spark):
    manifest = ["lag_1", *(f"family_{i}" for i in range(2000)), "family_a", "family_A"]
    df = create_df(
        spark, "lag_1 double, family string", (1.0, "A"), (2.0, "7"), (3.0, None)
    )
    vectors = rows(regression.with_feature_vector(df, manifest), "lag_1", "features")
    assert [vector.indices.tolist() for _, vector in vectors] == [
        [0, 2002],
        [0, 8],
        [0],
    ]


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    layers = lstm.init_layers(rng)
    inputs = rng.normal(size=(5, 14))
    targets = rng.normal(size=5)
    for i, gradient in enumerate(lstm.compute_gradients(layers, inputs, targets)):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        losses = []
        for sign in (1, -1):
            perturbed_layers = [*layers[:i], layers[i] + sign * delta, *layers[i + 1 :]]
            losses.append(
                np.mean((lstm.forward(perturbed_layers, inputs)[0] - targets) ** 2)
            )
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            np.sum(gradient * delta), rel=1e-5
        )


def test_lstm_handles_constant_series():
    inputs = np.full((45, 14), 3.0)
    assert lstm.fit_predict(
        inputs, inputs[:, 0], inputs[:2], epochs=2, seed=1
    ) == pytest.approx([3, 3])
