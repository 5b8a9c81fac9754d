"""Error metrics comparing the prediction ``y_pred`` with the actual ``y_true``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt

# Avoids division by zero. Rows with a zero actual are retained and give huge but finite ratios.
EPSILON = 1e-9


def error() -> Column:
    """Return the signed error. Positive values indicate over-forecasting."""
    return col("y_pred") - col("y_true")


def percentage_error(eps: float = EPSILON) -> Column:
    """Return the absolute error as a percentage of the actual."""
    return 100 * F.abs(error()) / (F.abs("y_true") + eps)


def mae() -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return avg(F.abs(error()))


def rmse() -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg(error() * error()))


def bias() -> Column:
    """Return an aggregate expression for the mean signed error."""
    return avg(error())
