"""Parse planner sheets: CSV extracts stored as text, each with its own header and column order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    create_map,
    get,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from shelfcast.functions.parsing import first_invalid_field, parse_record
from shelfcast.operators.columns import (
    HEADER_ALIASES,
    UNKNOWN_FAMILY,
    with_costly_column,
)
from shelfcast.sources.schemas import SNAPSHOT_SCHEMA

LINE_BREAK = r"\r?\n"
REQUIRED_COLUMNS = ("date", "store_nbr", "item_nbr", "unit_sales")


def validate_sheet_headers(sheets: DataFrame) -> DataFrame:
    """Add each sheet's normalized ``header`` and, if it is invalid, the rejection ``reason``."""
    schema = StructType.fromDDL(SNAPSHOT_SCHEMA)
    header = col("header")
    first_line = get(split("csv_text", LINE_BREAK, 2), 0)
    duplicate_errors = [
        when(size(header) - size(array_remove(header, name)) > 1, f"{name} named twice")
        for name in schema.names
    ]
    missing_errors = [
        when(~array_contains(header, name), f"no {name}") for name in REQUIRED_COLUMNS
    ]
    reason = coalesce(
        when(col("csv_text").isNull(), "no text"), *duplicate_errors, *missing_errors
    )
    column_names = transform(split(first_line, ","), _normalize_column_name)
    return with_costly_column(sheets, "header", column_names).withColumn(
        "reason", reason
    )


def validate_sheet_lines(sheets: DataFrame) -> DataFrame:
    """Parse and validate each data line of the sheets that passed `validate_sheet_headers`.

    Returns one row per line with ``sheet_id``, ``line_no`` (the header is 1), the raw ``line``, the
    canonical columns and a ``reason`` that is null for valid lines. Empty lines are dropped.
    """
    schema = StructType.fromDDL(SNAPSHOT_SCHEMA)
    positions = [
        array_position("header", name).cast("int").alias(name) for name in schema.names
    ]
    valid_sheets = sheets.filter(col("reason").isNull()).select(
        "sheet_id",
        "csv_text",
        size("header").alias("width"),
        struct(*positions).alias("place"),
    )
    lines = (
        valid_sheets.select(
            "*", posexplode(split("csv_text", LINE_BREAK)).alias("index", "line")
        )
        .filter((col("index") > 0) & (col("line") != ""))
        .drop("csv_text")
    )
    # Rebalance so that a very long sheet does not end up in a single skewed task.
    split_df = with_costly_column(lines.hint("rebalance"), "fields", split("line", ","))
    raw_values = {name: get("fields", col("place")[name] - 1) for name in schema.names}
    raw_values["onpromotion"] = coalesce(raw_values["onpromotion"], lit(""))
    raw_values["family"] = coalesce(raw_values["family"], lit(UNKNOWN_FAMILY))
    reason = when(size("fields") != col("width"), "wrong number of fields").otherwise(
        first_invalid_field(col("record"), raw_values, schema)
    )
    return with_costly_column(
        split_df, "record", parse_record(raw_values, schema)
    ).select(
        "sheet_id",
        (col("index").cast("bigint") + 1).alias("line_no"),
        "line",
        "record.*",
        reason.alias("reason"),
    )


def _normalize_column_name(name: Column) -> Column:
    aliases = create_map(
        *[lit(text) for pair in HEADER_ALIASES.items() for text in pair]
    )
    return coalesce(try_element_at(aliases, trim(name)), trim(name))
