"""Tests that results do not depend on session configuration or size-based code path selection."""

import pytest

from shelfcast.catalog import JOBS
from tests.compare import assert_same_rows, get_reference_sql, run_sql

# Jobs that switch to a different code path for large inputs.
SIZE_DEPENDENT_JOBS = (
    "describe_store_units",
    "eligible_items",
    "forecast_metrics",
    "series_block_folds",
    "validate_baselines",
    "weekday_baseline_by_store",
)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_large_input_path_matches_reference_sql(spark, odd_dir, name):
    assert_same_rows(
        JOBS[name](spark, odd_dir), run_sql(odd_dir, get_reference_sql(name))
    )


@pytest.mark.parametrize(
    "name", ["clean_sales", "dense_family_totals", "weekly_promo_share"]
)
def test_results_do_not_depend_on_session_time_zone(spark, configure, odd_dir, name):
    configure("spark.sql.session.timeZone", "Pacific/Kiritimati")
    assert_same_rows(
        JOBS[name](spark, odd_dir), run_sql(odd_dir, get_reference_sql(name))
    )
