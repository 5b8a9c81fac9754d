"""Small models fitted independently for each series.

Spark builds one row per series, with a vector whose length is bounded by the date range, and
distributes these rows across the cluster. Each series is then fitted with NumPy inside its task.
"""

import sys
from collections.abc import Callable, Sequence
from datetime import date

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, datediff, get, pandas_udf, posexplode_outer

from shelfcast.defaults import SEED, SEQUENCE_DAYS
from shelfcast.functions.dates import date_literal
from shelfcast.models import lstm

# Pickle the fitting code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(lstm)

# Takes training inputs, training targets and test inputs, and returns the test predictions.
FitPredict = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def forecast_each_series(
    vectors_df: DataFrame,
    keys: Sequence[str],
    cutoff: date,
    fit_predict: FitPredict,
    window: int = SEQUENCE_DAYS,
    min_train: int = 1,
) -> DataFrame:
    """Fit one model per row of `build_series_vectors` and predict each day from ``cutoff`` on.

    Each example uses the previous ``window`` days of actuals to predict one day. Series with fewer
    than ``min_train`` examples before the cutoff, or no test days, are dropped. The result has the
    series' ``n_train`` and each test day's ``date``, ``y_true`` and ``y_pred``.
    """

    def predict_series(values: np.ndarray, n_train: int) -> np.ndarray:
        inputs = sliding_window_view(values[:-1], window)
        targets = values[window:]
        return fit_predict(inputs[:n_train], targets[:n_train], inputs[n_train:])

    @pandas_udf("array<double>")
    def predict(values: pd.Series, n_train: pd.Series) -> pd.Series:
        return pd.Series(list(map(predict_series, values, n_train)), dtype=object)

    first_test_day = date_literal(cutoff)
    n_train = datediff(first_test_day, "first_date") - window
    n_test = datediff("last_date", first_test_day) + 1
    scored_df = vectors_df.where((n_train >= max(min_train, 1)) & (n_test >= 1)).select(
        *keys,
        n_train.cast("bigint").alias("n_train"),
        F.slice("values", -n_test, n_test).alias("actuals"),
        predict("values", n_train).alias("predictions"),
    )
    return scored_df.select(
        "*", posexplode_outer("predictions").alias("offset", "y_pred")
    ).select(
        *keys,
        "n_train",
        date_add(first_test_day, "offset").alias("date"),
        get("actuals", "offset").alias("y_true"),
        "y_pred",
    )


def ridge_model(penalty: float = 1.0) -> FitPredict:
    """Return a ridge regression model with the given L2 penalty. The intercept is not penalised."""

    def fit_predict(
        inputs: np.ndarray, targets: np.ndarray, test: np.ndarray
    ) -> np.ndarray:
        x_mean = inputs.mean(axis=0)
        y_mean = targets.mean()
        centred = inputs - x_mean
        gram = centred.T @ centred + penalty * np.eye(inputs.shape[1])
        return y_mean + (test - x_mean) @ np.linalg.solve(
            gram, centred.T @ (targets - y_mean)
        )

    return fit_predict


def recurrent_model(epochs: int = lstm.EPOCHS, seed: int = SEED) -> FitPredict:
    """Return a small LSTM model that predicts the residual from a same-weekday mean baseline.

    A few dozen examples are too few for the network to learn weekly seasonality by itself. The
    seed keeps predictions deterministic across task retries.
    """

    def compute_weekday_mean(inputs: np.ndarray) -> np.ndarray:
        return (inputs[:, -7::-7] if inputs.shape[1] >= 7 else inputs).mean(axis=1)

    def fit_predict(
        inputs: np.ndarray, targets: np.ndarray, test: np.ndarray
    ) -> np.ndarray:
        baseline = compute_weekday_mean(inputs)
        test_baseline = compute_weekday_mean(test)
        return test_baseline + lstm.fit_predict(
            inputs - baseline[:, None],
            targets - baseline,
            test - test_baseline[:, None],
            epochs,
            seed,
        )

    return fit_predict
