"""Date expressions that are independent of the session locale."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    date_sub,
    get,
    lit,
    sequence,
    to_date,
    trunc,
    when,
)

# Weekday abbreviations used in the planners' reports, starting with Monday.
WEEKDAY_NAMES = ("Mo", "Di", "Mi", "Do", "Fr", "Sa", "So")


def date_literal(day: date) -> Column:
    """Return ``day`` as a literal date column."""
    return lit(str(day)).cast("date")


def parse_date(column: Column | str) -> Column:
    """Convert a timestamp or ISO string to a date."""
    return to_date(column)


def is_weekend(day: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (F.weekday(day) >= 5).cast("int")


def weekday_label(weekday: Column, names: Sequence[str] = WEEKDAY_NAMES) -> Column:
    """Map a weekday number (Monday is 0) to its name."""
    return get(lit(list(names)), weekday)


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return date_sub(day, F.weekday(day))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def calendar_days(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive; empty if ``end < start``."""
    return when(start <= end, sequence(start, end)).otherwise(
        array().cast("array<date>")
    )
