"""Autoregressive forecasting jobs for zero-filled series.

The family-level jobs aggregate sales across all stores, or only the snapshot at ``snapshot_dir``.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast import defaults
from shelfcast.defaults import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.models import lstm
from shelfcast.models.per_series import (
    forecast_each_series,
    recurrent_model,
    ridge_model,
)
from shelfcast.models.regression import ROUTINE_TREES, TreeSettings, fit_boosted_trees
from shelfcast.models.sequence import recursive_forecast, sequence_forecast
from shelfcast.operators.cleaning import with_calendar_columns
from shelfcast.operators.features import make_series_features
from shelfcast.operators.filters import filter_dates, split_by_time
from shelfcast.operators.forecasts import add_actuals, validate_horizon
from shelfcast.operators.history import (
    HISTORY_FEATURES,
    next_step_history_features,
    make_sequences,
)
from shelfcast.operators.metrics import compute_mean_errors, union_predictions
from shelfcast.operators.series import (
    day_rows,
    densify_calendar,
    aggregate_family_totals,
    build_series_vectors,
)
from shelfcast.sources.published import publish
from shelfcast.sources.storage import materialize, resolve_output_dir
from shelfcast.sources.tables import read_items, read_period_sales, read_sales

FAMILY = ("family",)


def family_sequence_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    snapshot_dir: str | None = None,
    start: date = defaults.QUARTER_START,
    end: date = defaults.QUARTER_END,
    cutoff: date = defaults.QUARTER_CUTOFF,
    window: int = defaults.SEQUENCE_DAYS,
) -> DataFrame:
    """Predict each family's daily total from the preceding days, with one shared linear model.

    Returns the test predictions and writes each family's MAE and RMSE to ``metrics``.
    """
    job_dir = resolve_output_dir(spark, output_dir, "family_sequence_forecast")
    vectors = _build_family_vectors(spark, data_dir, start, end, snapshot_dir)
    sequences = materialize(make_sequences(vectors, FAMILY, window))
    predictions = sequence_forecast(sequences, FAMILY, cutoff, window)
    publish(compute_mean_errors(predictions, FAMILY), f"{job_dir}/metrics")
    return predictions


def family_recurrent_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    snapshot_dir: str | None = None,
    start: date = defaults.QUARTER_START,
    end: date = defaults.QUARTER_END,
    cutoff: date = defaults.QUARTER_CUTOFF,
    window: int = defaults.SEQUENCE_DAYS,
    epochs: int = lstm.EPOCHS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Train a small LSTM network on each family's daily totals and report its test MAE and RMSE.

    Also writes the daily test predictions to ``predictions``.
    """
    job_dir = resolve_output_dir(spark, output_dir, "family_recurrent_forecast")
    vectors = _repartition_for_training(
        _build_family_vectors(spark, data_dir, start, end, snapshot_dir)
    )
    predictions = forecast_each_series(
        vectors, FAMILY, cutoff, recurrent_model(epochs, seed), window
    )
    return _compute_holdout_errors(
        publish(predictions, f"{job_dir}/predictions"), FAMILY
    )


def compare_family_models(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_dir: str | None = None,
    start: date = defaults.QUARTER_START,
    end: date = defaults.QUARTER_END,
    cutoff: date = defaults.QUARTER_CUTOFF,
    trees: TreeSettings = ROUTINE_TREES,
) -> DataFrame:
    """Evaluate the sequence models, boosted trees and a lag-7 baseline on daily family totals.

    Family-level and item-level errors have different scales, so the models must be evaluated on
    the same test rows to determine which one suits a family.
    """
    vectors = materialize(
        _build_family_vectors(spark, data_dir, start, end, snapshot_dir)
    )
    sequences = make_sequences(vectors, FAMILY)
    samples = sequences.withColumnsRenamed({"target_date": "date", "target": "units"})
    features = with_calendar_columns(
        samples.withColumns(next_step_history_features(col("inputs")))
    )
    train, test = split_by_time(features, cutoff)
    tree_model = fit_boosted_trees(train, ["weekday", *HISTORY_FEATURES], trees)
    predictions_by_model = {
        "last_week": test.withColumnsRenamed({"units": "y_true", "lag_7": "y_pred"}),
        "linear": sequence_forecast(sequences, FAMILY, cutoff),
        "recurrent": forecast_each_series(
            _repartition_for_training(vectors), FAMILY, cutoff, recurrent_model()
        ),
        "boosted_trees": tree_model.score(test, FAMILY),
    }
    return compute_mean_errors(
        union_predictions(predictions_by_model, "model_kind", FAMILY),
        [*FAMILY, "model_kind"],
    )


def series_autoregression(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = defaults.HISTORY_CUTOFF,
    window: int = defaults.SEQUENCE_DAYS,
    min_train: int = 45,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge autoregression to each series with enough history, and report its test error."""
    vectors = build_series_vectors(day_rows(read_sales(spark, data_dir)), SERIES_KEYS)
    predictions = forecast_each_series(
        vectors, SERIES_KEYS, cutoff, ridge_model(penalty), window, min_train
    )
    return _compute_holdout_errors(predictions, SERIES_KEYS)


def recursive_week_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = defaults.QUARTER_START,
    cutoff: date = defaults.QUARTER_CUTOFF,
    horizon: int = defaults.HORIZON,
    trees: TreeSettings = ROUTINE_TREES,
) -> DataFrame:
    """Forecast every series recursively for ``horizon`` calendar days, starting at the cutoff.

    The model is trained on zero-filled daily sales from ``start`` up to the cutoff. Unlike the
    one-step-ahead jobs, this one uses its own predictions as history, never the test actuals.
    """
    validate_horizon(horizon)
    sales = read_sales(spark, data_dir)
    train_end = cutoff - timedelta(days=1)
    daily_sales = day_rows(filter_dates(sales, start, train_end))
    features = make_series_features(
        densify_calendar(daily_sales, SERIES_KEYS, {"units": 0.0}, start, train_end)
    )
    model = fit_boosted_trees(
        materialize(features), ["weekday", *HISTORY_FEATURES], trees
    )
    vectors = build_series_vectors(daily_sales, SERIES_KEYS, start, train_end)
    forecasts = recursive_forecast(model, vectors, SERIES_KEYS, cutoff, horizon)
    with_actuals = add_actuals(
        forecasts, filter_dates(sales, cutoff, train_end + timedelta(days=horizon))
    )
    return with_actuals.select(*SERIES_DAY_KEYS, "step", "y_true", "y_pred")


def _build_family_vectors(
    spark: SparkSession, data_dir: str, start: date, end: date, snapshot_dir: str | None
) -> DataFrame:
    sales = read_period_sales(spark, data_dir, start, end, snapshot_dir)
    totals = aggregate_family_totals(sales, read_items(spark, data_dir))
    return build_series_vectors(totals, FAMILY, start, end)


def _repartition_for_training(vectors: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, since each family's row is small but slow to fit."""
    return vectors.repartition(vectors.sparkSession.sparkContext.defaultParallelism)


def _compute_holdout_errors(predictions: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return compute_mean_errors(predictions, [*keys, "n_train"]).withColumnRenamed(
        "n_scored", "n_test"
    )
