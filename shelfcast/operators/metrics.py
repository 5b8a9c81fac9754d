"""Error metrics for scored DataFrames with ``y_true`` and ``y_pred`` columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, percentile_approx

from shelfcast.functions.errors import EPSILON, bias, error, mae, percentage_error, rmse
from shelfcast.operators.filters import union_batches
from shelfcast.operators.quantiles import SKETCH_ACCURACY, Quantile, exact_quantiles
from shelfcast.sources.storage import materialize

# Metric names used by the run store. The corresponding column names are lowercase.
METRIC_NAMES = ("MAE", "RMSE", "BIAS", "MAD", "rMAD", "MAPE")


def add_errors(scored: DataFrame, eps: float = EPSILON) -> DataFrame:
    """Add each row's signed, absolute, squared and percentage error."""
    return scored.withColumns(
        {
            "error": error(),
            "abs_error": F.abs(error()),
            "sq_error": error() * error(),
            "pct_error": percentage_error(eps),
        }
    )


def union_predictions(
    scored: Mapping[str, DataFrame],
    label_column: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Union the predictions of several methods, with the method name in ``label_column``."""
    return union_batches(
        df.select(*extra_columns, lit(name).alias(label_column), "y_true", "y_pred")
        for name, df in scored.items()
    )


def compute_mean_errors(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_scored``, ``mae`` and ``rmse`` per group."""
    return scored.groupBy(*by).agg(
        count(error()).alias("n_scored"), mae().alias("mae"), rmse().alias("rmse")
    )


def compute_daily_errors(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_scored``, ``mean_error`` (bias) and ``mae`` per group and date."""
    return scored.groupBy(*by, "date").agg(
        count(error()).alias("n_scored"), bias().alias("mean_error"), mae().alias("mae")
    )


def compute_regression_metrics(
    scored: DataFrame, by: Sequence[str] = (), eps: float = EPSILON
) -> DataFrame:
    """Compute ``n_scored``, ``mae``, ``rmse``, ``bias``, ``mad``, ``rmad`` and ``mape`` per group.

    ``mad`` is the exact median absolute error and ``rmad`` its ratio to the median absolute actual.
    The scored pairs are materialized first, so the upstream plan runs only once.
    """
    pairs = materialize(
        scored.select(*by, "y_true", "y_pred").filter(error().isNotNull())
    )
    abs_values = pairs.withColumns(
        {"abs_error": F.abs(error()), "abs_actual": F.abs("y_true")}
    )
    medians = {
        "mad": Quantile("abs_error", 0.5),
        "typical": Quantile("abs_actual", 0.5),
    }
    aggregations = [
        count("*").alias("n_scored"),
        mae().alias("mae"),
        rmse().alias("rmse"),
        bias().alias("bias"),
        avg(percentage_error(eps)).alias("mape"),
    ]
    rmad = (col("mad") / (col("typical") + eps)).alias("rmad")
    metrics = exact_quantiles(abs_values, by, medians, aggregations)
    return metrics.select(*by, "n_scored", "mae", "rmse", "bias", "mad", rmad, "mape")


def compute_approx_median_metrics(
    scored: DataFrame, by: Sequence[str] = (), eps: float = EPSILON
) -> DataFrame:
    """Approximate the median-based metrics with quantile sketches, in one pass without a sort."""
    mad = percentile_approx(F.abs(error()), 0.5, SKETCH_ACCURACY)
    median_actual = percentile_approx(F.abs("y_true"), 0.5, SKETCH_ACCURACY)
    return scored.groupBy(*by).agg(
        count(error()).alias("n_scored"),
        mae().alias("mae"),
        mad.alias("approx_mad"),
        median_actual.alias("approx_median_actual"),
        (mad / (median_actual + eps)).alias("approx_rmad"),
    )


def metrics_to_dict(row: Row | None) -> dict[str, float | None]:
    """Convert a `compute_regression_metrics` row to a dict keyed by the run store's metric names.

    All values are None if ``row`` is None.
    """
    return {name: row[name.lower()] if row else None for name in METRIC_NAMES}
