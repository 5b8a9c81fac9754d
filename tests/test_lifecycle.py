"""Tests for selecting, comparing and promoting model runs through the run store."""

from datetime import date

import pytest

from shelfcast.models.regression import TreeSettings
from shelfcast.operators.metrics import METRIC_NAMES, compute_mean_errors
from shelfcast.plans import lifecycle
from shelfcast.sources.published import read_published
from tests.compare import rows

SINGLE_STUMP_SETTINGS = TreeSettings(
    n_trees=1, max_depth=1, row_share=1.0, column_share=1.0
)


def test_selects_deeper_model_and_scores_holdout_days(spark, planted_dir):
    scores_df = lifecycle.score_with_best_run(
        spark, planted_dir, depths=(1, 5), trees=SINGLE_STUMP_SETTINGS
    )
    ((run_name, mae, runner_up_mae),) = set(
        rows(scores_df, "run_name", "run_mae", "runner_up_mae")
    )
    assert run_name == "depth_5" and mae < runner_up_mae
    assert tuple(compute_mean_errors(scores_df).first())[:2] == (
        24 * 31,
        pytest.approx(mae),
    )


def test_comparison_returns_null_metrics_for_empty_sales(spark, empty_dir):
    comparison = rows(lifecycle.compare_standard_and_tuned(spark, empty_dir))
    assert comparison == [
        (name, 0, None, None, None, None) for name in sorted(METRIC_NAMES)
    ]
