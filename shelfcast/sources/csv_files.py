"""CSV readers and writers for sales deliveries, lookup files and forecast exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    nanvl,
    nullif,
    size,
    split,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfcast.functions.parsing import (
    TYPE_PATTERNS,
    first_invalid_field,
    parse_record,
    parse_strictly,
    split_fields,
)
from shelfcast.operators.columns import (
    ensure_columns,
    named,
    normalize_columns,
    with_costly_column,
)
from shelfcast.sources.published import publish
from shelfcast.sources.schemas import SALES_SCHEMA

# RFC 4180 with a header. By default Spark would trim whitespace and escape with a backslash.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Candidate types for lookup columns, narrowest first, with the regex their values must match.
TYPE_INFERENCE_PATTERNS = {
    "bigint": TYPE_PATTERNS["bigint"],
    "double": TYPE_PATTERNS["double"] + r"(?:[eE][+-]?[0-9]+)?",
    "date": TYPE_PATTERNS["date"],
}


def read_csv_with_schema(
    spark: SparkSession, paths: str | list[str], schema: str
) -> DataFrame:
    """Read well-formed CSV files with a common header, selecting the ``schema`` columns by name.

    Header aliases are resolved and extra columns are ignored. A value that cannot be cast to its
    type fails the job that reads it; use `validate_sales_csv` for untrusted files.
    """
    options = {
        **CSV_DIALECT,
        "multiLine": "false",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    raw_df = ensure_columns(normalize_columns(spark.read.options(**options).csv(paths)))

    def cast_field(field: StructField) -> Column:
        value = col(field.name).cast(field.dataType)
        return nanvl(value, lit(None)) if field.dataType == DoubleType() else value

    present_fields = [
        field for field in StructType.fromDDL(schema) if field.name in raw_df.columns
    ]
    return raw_df.select(
        *[cast_field(field).alias(field.name) for field in present_fields]
    )


def read_sales_csv(
    spark: SparkSession, paths: str | list[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Read sales files with `read_csv_with_schema`, parsing only the selected ``columns``."""
    sales = read_csv_with_schema(spark, paths, SALES_SCHEMA)
    return sales.select(*columns) if columns else sales


def write_compacted_lines(lines: DataFrame, output_dir: str) -> None:
    """Compact the lines of many small deliveries into a few large CSV files, without a shuffle.

    Each ``line`` is written unchanged, prefixed with its ``file_id`` and ``line_no`` fields.
    """
    line = coalesce("line", lit(""))
    lines.select(concat_ws(",", "file_id", "line_no", line)).write.text(output_dir)


def read_compacted_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the output of `write_compacted_lines` as ``delivery``, ``line_no`` and ``line``."""
    compacted_df = spark.read.schema("bundled string").text(input_dir, lineSep="\n")
    fields = split("bundled", ",", 3)
    parsed_df = compacted_df.select(fields[0], fields[1].cast("bigint"), fields[2])
    return parsed_df.toDF("delivery", "line_no", "line")


def validate_sales_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Run `validate_sales_lines` on untrusted files, using each file's path as its ``delivery``."""
    lines = spark.read.schema("line string").text(paths)
    delivery = col("_metadata.file_path")
    line_no = lit(None).cast("bigint")
    return validate_sales_lines(
        lines.withColumns({"delivery": delivery, "line_no": line_no})
    )


def validate_sales_lines(lines: DataFrame) -> DataFrame:
    """Validate each ``line`` against the sales schema.

    Adds the typed sales columns, a ``status`` (``good``, ``skipped`` for headers and empty lines,
    or ``quarantined``) and the rejection ``reason``. Valid fields never contain a comma or a line
    break, so an unbalanced quote cannot corrupt adjacent records and large files stay splittable.
    """
    schema = StructType.fromDDL(SALES_SCHEMA)
    line, fields = col("line"), col("fields")
    raw_values = {name: get(fields, index) for index, name in enumerate(schema.names)}
    reason = when(size(fields) != len(schema), "wrong number of fields").otherwise(
        first_invalid_field(col("record"), raw_values, schema)
    )
    status = (
        when(line.isin("", ",".join(schema.names)), "skipped")
        .when(col("reason").isNull(), "good")
        .otherwise("quarantined")
    )
    return (
        lines.transform(
            with_costly_column, "fields", split_fields(line, len(schema) + 1)
        )
        .transform(with_costly_column, "record", parse_record(raw_values, schema))
        .select(*lines.columns, "record.*", reason.alias("reason"))
        .withColumn("status", status)
    )


def read_table_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV table, inferring for each column the narrowest type that fits all of its values.

    Unlike Spark's schema inference, this never parses padded or suffixed text such as ``" 7"`` or
    ``"1D"`` as a number, so codes and names are preserved.
    """
    raw_df = spark.read.options(**CSV_DIALECT).csv(path)
    types = raw_df.agg(
        *[_infer_narrowest_type(named(name)) for name in raw_df.columns]
    ).first()
    return raw_df.select(
        *[
            nullif(named(name), lit("")).cast(type_name).alias(name)
            for name, type_name in zip(raw_df.columns, types)
        ]
    )


def write_table_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV table at ``path`` and read it back. Nulls are written as empty fields."""
    return publish(df, path, file_format="csv", options=CSV_DIALECT)


def export_forecast_csv(
    forecasts: DataFrame, keys: Sequence[str], path: str
) -> DataFrame:
    """Export forecasts to CSV, keeping each series contiguous and sorted by date."""
    return write_table_csv(
        forecasts.repartition(*keys).sortWithinPartitions(*keys, "date"), path
    )


def _infer_narrowest_type(column: Column) -> Column:
    def all_values_parse(type_name: str, pattern: str) -> Column:
        return bool_and(
            when(column != "", parse_strictly(column, type_name, pattern).isNotNull())
        )

    candidates = [
        when(all_values_parse(name, pattern), name)
        for name, pattern in TYPE_INFERENCE_PATTERNS.items()
    ]
    return coalesce(*candidates, lit("string"))
