"""Schemas of the input tables, and schema enforcement."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

SALES_SCHEMA = """
    id bigint NOT NULL, date date NOT NULL, store_nbr bigint NOT NULL, item_nbr bigint NOT NULL,
    unit_sales double, onpromotion boolean
"""
SNAPSHOT_SCHEMA = """
    date date NOT NULL, store_nbr bigint NOT NULL, item_nbr bigint NOT NULL,
    unit_sales double, onpromotion boolean, family string
"""
UPDATES_SCHEMA = """
    update_id bigint NOT NULL, changed_at timestamp NOT NULL,
    date date NOT NULL, store_nbr bigint NOT NULL, item_nbr bigint NOT NULL,
    unit_sales double, onpromotion boolean, voided boolean NOT NULL
"""
RUNS_SCHEMA = """
    run_id string NOT NULL, experiment string, run_name string,
    status string NOT NULL, started_at timestamp NOT NULL,
    params array<struct<name: string, setting: string>>,
    metrics array<struct<name: string, amount: double>>,
    feature_cols array<string>, note string
"""

TABLE_SCHEMAS = {
    "daily_sales": SALES_SCHEMA,
    "sales_updates": UPDATES_SCHEMA,
    "model_runs": RUNS_SCHEMA,
    "store_master": "store_nbr bigint, city string, state string, type string, cluster int",
    "item_catalog": "item_nbr bigint, family string, class int, perishable int",
    "forecast_log": "run_id string, store_nbr bigint, item_nbr bigint, date date, y_pred double",
    "oil_prices": "date date, price double",
    "holiday_calendar": "date date, reach string, place string, title string, moved boolean",
    "store_traffic": "store_nbr bigint, week_start date, receipts bigint",
    "sales_csv_lines": "file_id bigint, line_no bigint, line string",
    "planner_sheets": "sheet_id bigint, csv_text string",
}

# Narrower types accepted in place of each declared type, because the upcast is lossless.
NARROWER_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "int": ("tinyint", "smallint"),
    "double": ("tinyint", "smallint", "int", "float"),
    "timestamp": ("timestamp_ntz",),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def enforce_schema(df: DataFrame, schema: str, table_name: str) -> DataFrame:
    """Select and cast the columns of ``schema``, or raise a `SchemaError` listing all mismatches."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    mismatches = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) not in (dtype, *NARROWER_TYPES.get(dtype, ()))
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
    if list(actual_types.items()) == list(expected_types.items()):
        return df
    return df.select(
        *[col(column).cast(dtype) for column, dtype in expected_types.items()]
    )
