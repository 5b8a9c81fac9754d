"""DuckDB reference query for the `stages` job."""

from shelfcast.plans.shared_sql import DEMAND, IN_REGION, SERIES_WINDOW, TOP_FAMILIES

RUN_ALL_STAGES = f"""
    WITH region_rows AS (SELECT *, {DEMAND} AS units FROM daily_sales WHERE {IN_REGION}),
    snapshot_rows AS (
        SELECT * FROM region_rows JOIN item_catalog USING (item_nbr)
        WHERE family IN ({TOP_FAMILIES})),
    quarter_rows AS (SELECT * FROM snapshot_rows WHERE date BETWEEN '2014-01-01' AND '2014-03-31'),
    features_rows AS (
        SELECT store_nbr, item_nbr, date, sum(units) AS units FROM quarter_rows GROUP BY ALL),
    train_rows AS (SELECT * FROM features_rows WHERE date < '2014-03-01'),
    test_rows AS (SELECT * FROM features_rows WHERE date >= '2014-03-01'),
    forecast_rows AS (SELECT * FROM test_rows {SERIES_WINDOW} QUALIFY row_number() OVER w <= 7)
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS stage, count(*) AS n_rows, coalesce(sum(units), 0) AS units "
    f"FROM {name}_rows"
    for name in (
        "region",
        "snapshot",
        "quarter",
        "features",
        "train",
        "test",
        "forecast",
    )
)
