"""Row-level cleaning of sales data. These operators never drop rows or trigger a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import month, weekday, year

from shelfcast.functions.dates import is_weekend
from shelfcast.functions.sales import clipped_units, promoted


def clip_returns(sales: DataFrame, lower: float = 0.0) -> DataFrame:
    """Clip ``unit_sales`` at ``lower`` so that returns do not count as negative demand."""
    return sales.withColumn("unit_sales", clipped_units(lower))


def fill_missing_promotion(sales: DataFrame) -> DataFrame:
    """Fill null ``onpromotion`` flags with False."""
    return sales.withColumn("onpromotion", promoted())


def clean(sales: DataFrame) -> DataFrame:
    """Apply both `clip_returns` and `fill_missing_promotion`."""
    return fill_missing_promotion(clip_returns(sales))


def with_calendar_columns(df: DataFrame) -> DataFrame:
    """Add ``year``, ``month``, ``weekday`` (Monday is 0) and ``is_weekend`` based on ``date``."""
    return df.withColumns(
        {
            "year": year("date"),
            "month": month("date"),
            "weekday": weekday("date"),
            "is_weekend": is_weekend("date"),
        }
    )
