"""Helpers for renaming, filling, encoding and selecting columns."""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit

# Maps the headers used by planners to canonical column names.
HEADER_ALIASES = {
    "Datum": "date",
    "Filialnr.": "store_nbr",
    "Artikelnr.": "item_nbr",
    "Stückzahlen": "unit_sales",
    "Aktion": "onpromotion",
    "Familie": "family",
    "Family": "family",
}

# Default values for missing optional columns.
UNKNOWN_FAMILY = "UNKNOWN"
COLUMN_DEFAULTS = {"onpromotion": False, "family": UNKNOWN_FAMILY, "perishable": 0}

# Date, label and string columns, which are never used as model features.
NON_FEATURE_COLUMNS = ("date", "units", "unit_sales", "family", "side")

FAMILY_PREFIX = "family_"


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def with_costly_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row, at this point in the query plan.

    Spark normally inlines a column's expression into every filter on it and pushes the filter down
    towards the scan. Exploding a single-element array blocks this predicate pushdown.
    """
    return df.withColumn(name, explode(array(value)))


def normalize_columns(
    df: DataFrame, aliases: Mapping[str, str] = HEADER_ALIASES
) -> DataFrame:
    """Trim column names and replace aliases with canonical names."""
    names = [aliases.get(name.strip(), name.strip()) for name in df.columns]
    duplicates = [
        name for name, occurrences in Counter(names).items() if occurrences > 1
    ]
    if duplicates:
        raise ValueError(f"Several columns mean the same: {', '.join(duplicates)}")
    return df.toDF(*names)


def ensure_columns(
    df: DataFrame, defaults: Mapping[str, object] = COLUMN_DEFAULTS
) -> DataFrame:
    """Add each missing column with its default value."""
    missing = [name for name in defaults if name not in df.columns]
    return df.select("*", *[lit(defaults[name]).alias(name) for name in missing])


def fill_missing(df: DataFrame, columns: Sequence[str], value: float = 0) -> DataFrame:
    """Fill nulls in the given columns only, preserving predicate pushdown on the key columns."""
    return df.fillna(value, subset=list(columns))


def select_features(
    df: DataFrame,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] = NON_FEATURE_COLUMNS,
) -> DataFrame:
    """Select the feature columns: those in ``include`` (all by default) and not in ``exclude``."""
    names = df.columns if include is None else include
    return df.select(*[named(name) for name in names if name not in exclude])


def category_indicator(column: str, category: str) -> Column:
    """Return 1 where ``column`` equals ``category`` exactly, otherwise 0."""
    return col(column).eqNullSafe(category).cast("int")


def column_names(features: Sequence[str | None]) -> list[str]:
    """Return a unique column name for each feature.

    Spark column names are case-insensitive, so names that collide when case is ignored get the
    suffix ``#2``, ``#3`` and so on. The feature list itself keeps the original names.
    """
    used_names: dict[str, str] = {}
    for feature in map(str, features):
        candidates = (
            feature if suffix == 1 else f"{feature}#{suffix}" for suffix in count(1)
        )
        name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names[name.lower()] = name
    return list(used_names.values())


def one_hot(df: DataFrame, column: str, categories: Sequence[str]) -> DataFrame:
    """One-hot encode ``column``, replacing it with one indicator per category in sorted order.

    Indicators are named ``<column>_<category>``, with collisions resolved by `column_names`.
    """
    ordered = sorted(categories)
    names = column_names([f"{column}_{category}" for category in ordered])
    indicators = [
        category_indicator(column, value).alias(name)
        for value, name in zip(ordered, names)
    ]
    return df.select("*", *indicators).drop(column)


def build_feature_columns(
    df: DataFrame, features: Sequence[str | None]
) -> list[Column]:
    """Build one numeric column expression per feature, in order.

    Names must match exactly. ``family_<name>`` is derived from the ``family`` column if present.
    Otherwise, like any other feature, it is read from the column given by `column_names`. Unknown
    features and nulls default to 0.
    """
    available = set(df.columns).difference(NON_FEATURE_COLUMNS)

    def resolve_feature(name: str | None, column_name: str) -> Column:
        if name and name.startswith(FAMILY_PREFIX) and "family" in df.columns:
            return category_indicator("family", name.removeprefix(FAMILY_PREFIX)).cast(
                "double"
            )
        for source in (column_name, name):
            if source in available:
                return coalesce(named(source).cast("double"), lit(0.0))
        return lit(0.0)

    return list(map(resolve_feature, features, column_names(features)))


def align_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` followed by ``features``, filling missing features with 0."""
    values = build_feature_columns(df, features)
    names = column_names(features)
    return df.select(*keep, *[value.alias(name) for name, value in zip(names, values)])
