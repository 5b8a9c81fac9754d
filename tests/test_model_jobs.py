"""End-to-end tests for the modelling jobs: exact output rows and accuracy on held-out days.

Ensembles are kept small because each tree triggers several Spark jobs regardless of data size.
"""

from datetime import date
from inspect import signature

import numpy as np
import pytest
from shelfcast.defaults import QUARTER_CUTOFF, QUARTER_END, QUARTER_START
from shelfcast.models.regression import TreeSettings, fit_boosted_trees
from shelfcast.plans import sequences
from shelfcast.plans.explore_sql import BUILD_LEVEL_SERIES
from shelfcast.plans.features_sql import ITEM_SEQUENCES
from shelfcast.plans.planning import ForecastRequest
from tests import made_up
from tests.compare import (
    rows,
)

SMALL_ENSEMBLE_SETTINGS = TreeSettings(
    n_trees=2, max_depth=5, column_share=1.0, min_leaf_rows=10
)
SINGLE_STUMP_SETTINGS = TreeSettings(n_trees=1, max_depth=1)

PLANNER_LEVELS = {
    "forecast_store_totals": "store",
    "forecast_store_families": "store_family",
    "forecast_store_items": "store_item",
}


def test_recurrent_network_learns_non_weekly_seasonality(spark, tmp_path):
    dates = made_up.days("2014-01-01", "2014-03-31")
    sales = [
        (n, day, 1, 10, 10.0 + 30 * (n % 3 == 0), None) for n, day in enumerate(dates)
    ]
    data_dir = made_up.write_tables(
        tmp_path, {"daily_sales": sales, "item_catalog": made_up.ITEMS}
    )
    trained = sequences.family_recurrent_forecast(spark, data_dir).first()
    untrained = sequences.family_recurrent_forecast(spark, data_dir, epochs=0).first()
    assert trained.mae < 0.25 * untrained.mae


def test_recursive_forecast_trains_on_all_gap_filled_days(spark, odd_dir, monkeypatch):
    series_lengths = []
    sentinel_settings = TreeSettings(n_trees=1, max_depth=1, seed=7)

    def fit_spy(train_df, features, trees):
        if trees == sentinel_settings:
            series_lengths.extend(
                rows(train_df.groupBy("store_nbr", "item_nbr").count(), "count")
            )
        return fit_boosted_trees(train_df, features, trees)

    monkeypatch.setattr(sequences, "fit_boosted_trees", fit_spy)
    sequences.recursive_week_forecast(spark, odd_dir, trees=sentinel_settings)
    assert set(series_lengths) == {(59,)}
