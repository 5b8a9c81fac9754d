"""Tests for the series, history, baseline and metric operators against hand-computed values."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from shelfcast.defaults import SERIES_KEYS
from shelfcast.operators import (
    baselines,
    coverage,
    forecasts,
    history,
    metrics,
    patterns,
    series,
)
from shelfcast.operators.cleaning import clip_returns
from shelfcast.operators.features import make_series_features, assign_row_folds
from shelfcast.operators.filters import filter_dates
from shelfcast.sources.schemas import SALES_SCHEMA
from shelfcast.sources.tables import read_sales
from tests.compare import assert_same_rows, rows, create_df

CUTOFF = date(2014, 3, 1)

# Each record is (day offset from CUTOFF, store, item, units).
PANEL = [
    *[
        (day, 1, 100, units)
        for day, units in zip((-9, -8, -7, -6, -4), (3.0, 5.0, -2.0, 8.0, 1.0))
    ],
    *[
        (day, 1, 100, units)
        for day, units in zip((-3, -2, -1, 0, 2), (4.0, 7.0, 2.5, 10.0, 6.0))
    ],
    (-7, 1, 200, 4.0),
    (0, 1, 200, 9.0),
    (0, 2, 999, 1.0),
]


def make_sales_df(spark, panel):
    records = [
        (n, CUTOFF + timedelta(day), *rest, None)
        for n, (day, *rest) in enumerate(panel)
    ]
    return create_df(spark, SALES_SCHEMA, *records)


def collect_in_series_order(df, column):
    return [row[-1] for row in rows(df, *SERIES_KEYS, "date", column)]


@pytest.fixture
def sales(spark):
    return make_sales_df(spark, PANEL)


def test_history_features_are_row_based_and_require_full_window(sales):
    features = history.add_history_features(series.day_rows(sales))
    assert collect_in_series_order(features, "lag_1") == [
        0,
        3,
        5,
        0,
        8,
        1,
        4,
        7,
        2.5,
        10,
        0,
        4,
        0,
    ]
    assert collect_in_series_order(features, "lag_7") == [0] * 7 + [3, 5, 0] + [0] * 3
    expected_means = [0] * 7 + [4, 3.928571, 4.642857] + [0] * 3
    assert collect_in_series_order(features, "roll_mean_7") == pytest.approx(
        expected_means
    )


def test_features_do_not_leak_current_or_future_sales(spark, odd_dir):
    sales = read_sales(spark, odd_dir)
    perturbed_units = when(col("date") >= CUTOFF, 1000.0).otherwise(col("unit_sales"))
    expected, actual = (
        filter_dates(make_series_features(series.day_rows(df)), end=CUTOFF).drop(
            "units"
        )
        for df in (sales, sales.withColumn("unit_sales", perturbed_units))
    )
    assert_same_rows(actual, expected)


def test_day_rows_do_not_depend_on_partitioning(spark, odd_dir):
    sales = read_sales(spark, odd_dir)
    assert_same_rows(
        series.day_rows(sales.repartition(5)), series.day_rows(sales.coalesce(1))
    )


def test_explicit_date_range_pads_both_ends(spark):
    daily_df = series.day_rows(make_sales_df(spark, [(1, 1, 1, 5.0), (3, 1, 1, 7.0)]))
    date_range = CUTOFF, CUTOFF + timedelta(5)
    dense_df = series.densify_calendar(
        daily_df, SERIES_KEYS, {"units": 0.0}, *date_range
    )
    assert collect_in_series_order(dense_df, "units") == [0, 5, 0, 7, 0, 0]
    assert rows(series.build_series_vectors(daily_df, SERIES_KEYS, *date_range)) == [
        (1, 1, *date_range, [0, 5, 0, 7, 0, 0])
    ]


def test_quarter_yields_45_training_and_31_test_sequences(sales):
    quarter = date(2014, 1, 1), date(2014, 3, 31)
    vectors = series.build_series_vectors(series.daily_totals(sales), [], *quarter)
    train, test = history.split_sequences(history.make_sequences(vectors, []), CUTOFF)
    assert (train.count(), test.count()) == (45, 31)
    assert rows(test)[0] == (CUTOFF, [0, 0, 0, 0, 0, 3, 5, 4, 8, 0, 1, 4, 7, 2.5], 20)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    start=st.dates(date(1969, 6, 1), date(1970, 6, 1)),
    seen=st.lists(st.booleans(), min_size=140),
)
def test_missing_date_ranges_cover_exactly_the_unobserved_days(spark, start, seen):
    observed = {
        start + timedelta(n) for n, is_seen in enumerate([True, *seen, True]) if is_seen
    }
    dates_df = create_df(
        spark, "store_nbr long, date date", *[(1, day) for day in observed] * 2
    )
    gaps = coverage.find_missing_date_ranges(dates_df, ["store_nbr"]).collect()
    missing = sorted(
        gap.gap_start + timedelta(n) for gap in gaps for n in range(gap.n_days)
    )
    assert missing == [
        start + timedelta(n + 1) for n, is_seen in enumerate(seen) if not is_seen
    ]
    for gap in gaps:
        assert {gap.gap_start - timedelta(1), gap.gap_end + timedelta(1)} <= observed


def test_row_folds_are_contiguous_and_balanced(sales):
    folds = collect_in_series_order(assign_row_folds(series.day_rows(sales), 3), "fold")
    assert folds == [0] * 5 + [1] * 4 + [2] * 4


def test_store_baselines(sales):
    cleaned_df = clip_returns(sales)
    weekday_df = baselines.weekday_baseline(
        cleaned_df, ["store_nbr"], CUTOFF, "unit_sales"
    )
    assert collect_in_series_order(weekday_df, "y_pred") == [2, 0, 2, 0]
    assert collect_in_series_order(
        baselines.booking_lag_baseline(cleaned_df, CUTOFF), "y_pred"
    ) == [
        0,
        8,
        4,
        0,
    ]


def test_regression_metrics(spark):
    pairs = (0.0, 1.0), (2.0, 2.0), (4.0, 2.0), (10.0, 14.0), (None, 3.0)
    metrics_df = metrics.compute_regression_metrics(
        create_df(spark, "y_true double, y_pred double", *pairs)
    )
    expected = dict(
        MAE=1.75, RMSE=2.291288, BIAS=0.75, MAD=1.5, rMAD=0.5, MAPE=25_000_000_022.5
    )
    assert metrics.metrics_to_dict(metrics_df.first()) == pytest.approx(expected)


def test_autocorrelation_and_confidence_band(spark):
    totals = [(day, 1, 1, float(units)) for day, units in enumerate([1, 3, 2, 6, 4, 9])]
    acf = rows(
        patterns.compute_differenced_autocorrelation(
            series.daily_totals(make_sales_df(spark, totals)), []
        )
    )
    assert len(acf) == 5
    assert acf[0] == (0, 5, 1, 0)
    assert acf[1] == pytest.approx((1, 5, -0.756989, 0.876523), abs=1e-6)
    assert acf[2] == pytest.approx((2, 5, 0.496774, 1.284058), abs=1e-6)


def test_summary_truncates_total_and_rounds_mean_half_to_even(spark):
    predictions = {1: [0.0, 0.25], 2: [0.25, 0.5], 3: [-1.0, -0.75]}
    forecast_df = create_df(
        spark,
        "store_nbr long, date date, y_pred double",
        *[
            (store, CUTOFF, value)
            for store, values in predictions.items()
            for value in values
        ],
    )
    summary_df = forecasts.summarize_forecast_windows(forecast_df, ["store_nbr"])
    expected = [(1, 0, 0.12), (2, 0, 0.38), (3, -1, -0.88)]
    assert rows(summary_df, "store_nbr", "total_forecast", "mean_forecast") == expected


@pytest.mark.parametrize("horizon", [0, 31])
def test_rejects_out_of_range_horizon(sales, horizon):
    with pytest.raises(ValueError, match="horizon"):
        forecasts.select_forecast_window(sales, SERIES_KEYS, CUTOFF, horizon)
