"""Global autoregressive models that predict each day from the preceding days."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    date_add,
    greatest,
    lit,
    posexplode_outer,
    sqrt,
)

from shelfcast.defaults import HORIZON, SEQUENCE_DAYS
from shelfcast.functions.dates import date_literal
from shelfcast.models.regression import DemandModel, fit_model
from shelfcast.operators.cleaning import with_calendar_columns
from shelfcast.operators.history import next_step_history_features, split_sequences

# L2 regularization strength of the global linear model, applied to standardized inputs.
RIDGE_PENALTY = 0.05


def sequence_forecast(
    sequences: DataFrame,
    keys: Sequence[str],
    cutoff: date,
    window_size: int = SEQUENCE_DAYS,
) -> DataFrame:
    """Fit one linear model on the sequences before ``cutoff`` and score the rest.

    Each sequence is centered on the mean of its inputs, so high- and low-volume series can share
    the model. Deviations are divided by ``sqrt(mean + 1)``, because noise in count data grows with
    the square root of the mean. ``sequences`` should be materialized.
    """
    level = aggregate("inputs", lit(0.0), lambda acc, x: acc + x) / window_size
    stats_df = sequences.withColumn("level", level).withColumn(
        "spread", sqrt(col("level") + 1)
    )
    deviations = {
        f"day_{day}": (col("inputs")[day] - col("level")) / col("spread")
        for day in range(window_size)
    }
    train, test = split_sequences(stats_df.withColumns(deviations), cutoff)
    label = (col("target") - col("level")) / col("spread")
    model = fit_model(
        LinearRegression(regParam=RIDGE_PENALTY), train, list(deviations), label
    )
    predicted_units = col("level") + col("deviation") * col("spread")
    return model.predict(test, "deviation").select(
        *keys,
        col("target_date").alias("date"),
        col("target").alias("y_true"),
        greatest(predicted_units, lit(0.0)).alias("y_pred"),
    )


def recursive_forecast(
    model: DemandModel,
    vectors: DataFrame,
    keys: Sequence[str],
    start: date,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast ``horizon`` days from ``start``, feeding each prediction back in as history.

    ``vectors`` is the output of `build_series_vectors`, ending the day before ``start``. Each
    series is one row with predictions appended to its array, so all steps run in a single pass
    without a shuffle.
    """
    series = vectors.select(*keys, "values")
    for step in range(horizon):
        day = date_literal(start + timedelta(days=step))
        features = series.withColumns(
            {"date": day, **next_step_history_features(col("values"))}
        )
        predictions = model.predict(with_calendar_columns(features))
        extended_values = concat("values", array(greatest("y_pred", lit(0.0))))
        series = predictions.select(*keys, extended_values.alias("values"))
    steps = posexplode_outer(F.slice("values", -horizon, horizon)).alias(
        "offset", "y_pred"
    )
    return series.select(*keys, steps).select(
        *keys,
        date_add(date_literal(start), "offset").alias("date"),
        (col("offset") + 1).alias("step"),
        "y_pred",
    )
