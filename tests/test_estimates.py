"""Approximate aggregations and sampling stay within their documented error bounds."""

import numpy as np
import pytest

from shelfcast.plans import evaluation, explore, prepare, quality
from shelfcast.plans.evaluation_sql import FORECAST_ROW_ERRORS
from shelfcast.plans.explore_sql import FAMILY_UNIT_SALES
from shelfcast.plans.quality_sql import EXACT_COVERAGE_COUNTS
from shelfcast.sources.tables import read_sales
from tests.compare import run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(values, estimate, probability):
    assert np.mean(values < estimate) <= probability + 0.01
    assert np.mean(values > estimate) <= 1 - probability + 0.01


def test_approx_coverage_counts_within_tolerance(spark, data_dir):
    exact = run_sql(data_dir, EXACT_COVERAGE_COUNTS).to_pandas()
    estimated = quality.approx_coverage_counts(spark, data_dir).toPandas()
    joined = exact.merge(estimated)
    assert len(joined) == len(exact) == len(estimated)
    for column in ("items", "item_days"):
        abs_error = (joined[f"approx_{column}"] - joined[column]).abs()
        assert (abs_error <= np.maximum(0.05 * joined[column], 2)).mean() >= 0.95
        assert (abs_error <= np.maximum(0.15 * joined[column], 5)).all()


def test_approx_family_quartiles_within_tolerance(spark, data_dir):
    sales = run_sql(data_dir, FAMILY_UNIT_SALES).to_pandas()
    groups = sales.groupby(["family", "onpromotion"]).unit_sales
    estimated = explore.approx_family_quartiles(spark, data_dir).collect()
    assert len(estimated) == groups.ngroups
    for row in estimated:
        values = groups.get_group((row.family, row.onpromotion))
        assert (row.n_values, row.units_min, row.units_max) == (
            len(values),
            min(values),
            max(values),
        )
        for percentile in (25, 50, 75):
            assert_near_quantile(values, row[f"units_p{percentile}"], percentile / 100)


def test_approx_median_errors_within_tolerance(spark, data_dir):
    errors_by_run = run_sql(data_dir, FORECAST_ROW_ERRORS).to_pandas().groupby("run_id")
    estimated = evaluation.approx_median_errors(spark, data_dir).collect()
    assert len(estimated) == errors_by_run.ngroups
    for row in estimated:
        exact = errors_by_run.get_group(row.run_id)
        assert (row.n_scored, row.mae) == (
            len(exact),
            pytest.approx(exact.abs_error.mean()),
        )
        assert_near_quantile(exact.abs_error, row.approx_mad, 0.5)
        assert_near_quantile(exact.y_true, row.approx_median_actual, 0.5)
        assert row.approx_rmad == pytest.approx(
            row.approx_mad / (row.approx_median_actual + 1e-9)
        )


def test_sample_preserves_store_and_year_distributions(spark, sample_dir):
    sample_df = prepare.sample_sales(spark, sample_dir, sample_size=80_000)
    sales_pdf, sample_pdf = (
        df.selectExpr("store_nbr", "year(date) AS year").toPandas()
        for df in (read_sales(spark, sample_dir), sample_df)
    )
    assert len(sample_pdf) == 80_000
    for column in sample_pdf:
        proportions = [
            pdf[column].value_counts(normalize=True) for pdf in (sales_pdf, sample_pdf)
        ]
        assert proportions[0].sub(proportions[1], fill_value=0).abs().max() <= 0.005
