"""DuckDB SQL reference queries for the training and scoring rows of the jobs in `planning`."""

from shelfcast.plans.shared_sql import (
    IN_QUARTER,
    LEVEL_SERIES,
    QUARTER_TARGET_AND_SPLIT,
)


def _build_train_test_sql(level: str, keys: str, min_days: int = 1) -> str:
    return f"""
        SELECT {keys}, date, {QUARTER_TARGET_AND_SPLIT} FROM ({LEVEL_SERIES})
        WHERE series_level = '{level}' AND {IN_QUARTER}
        QUALIFY side = 'train' OR (
            row_number() OVER (PARTITION BY {keys}, side ORDER BY date) <= 7
            AND count(*) OVER (PARTITION BY {keys}) >= {min_days})
    """


FORECAST_STORE_TOTALS_DAYS = _build_train_test_sql("store", "store_nbr, item_nbr")
FORECAST_STORE_FAMILIES_DAYS = _build_train_test_sql(
    "store_family", "store_nbr, family"
)
FORECAST_STORE_ITEMS_DAYS = _build_train_test_sql(
    "store_item", "store_nbr, item_nbr", min_days=20
)
