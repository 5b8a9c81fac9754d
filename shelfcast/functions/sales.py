"""Expressions that normalize raw unit sales and promotion flags."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, lit, when


def clipped_units(lower: float = 0.0) -> Column:
    """Clip ``unit_sales`` at ``lower`` to handle product returns. Nulls are preserved."""
    units = col("unit_sales")
    return when(units < lower, float(lower)).otherwise(units)


def demand() -> Column:
    """Return ``unit_sales`` for use in totals, treating product returns and nulls as 0."""
    return greatest("unit_sales", lit(0.0))


def promoted() -> Column:
    """Return ``onpromotion`` as a boolean, treating null as false."""
    return coalesce(col("onpromotion").cast("boolean"), lit(False))
