"""Jobs that ingest raw CSV data into typed tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from shelfcast.operators.cleaning import clean, fill_missing_promotion
from shelfcast.operators.filters import filter_equals, union_batches
from shelfcast.operators.profiling import profile_columns
from shelfcast.session import map_concurrently
from shelfcast.sources.csv_files import (
    validate_sales_csv,
    validate_sales_lines,
    read_compacted_lines,
    read_table_csv,
    write_compacted_lines,
    write_table_csv,
)
from shelfcast.sources.published import (
    get_current_version,
    new_version,
    publish,
    publish_all,
)
from shelfcast.sources.sheets import validate_sheet_headers, validate_sheet_lines
from shelfcast.sources.storage import resolve_output_dir, scratch_table
from shelfcast.sources.tables import read_table, records_to_df

LOOKUP_TABLES = ("store_master", "item_catalog", "oil_prices")


def ingest_sales_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load sales CSV files, quarantine invalid lines, and clean and publish the valid ones.

    Reads the files in ``csv_dir`` if given. Otherwise, ``sales_csv_lines`` is first written as
    compacted files under ``deliveries`` and read from there. Each line is parsed only once.

    Publishes ``sales`` (returned), ``line_counts`` (good, quarantined and skipped counts, which sum
    to the input line count) and ``quarantine`` (each invalid line with its reason, ``delivery``
    and, for compacted files, ``line_no``).
    """
    job_dir = resolve_output_dir(spark, output_dir, "ingest_sales_csv")
    if csv_dir:
        lines = validate_sales_csv(spark, csv_dir)
    else:
        with new_version(spark, f"{job_dir}/deliveries") as deliveries_dir:
            write_compacted_lines(
                read_table(spark, data_dir, "sales_csv_lines"), deliveries_dir
            )
        lines = validate_sales_lines(read_compacted_lines(spark, deliveries_dir))
    metrics = Observation()
    is_invalid = col("status") == "quarantined"
    statuses = ("good", "quarantined", "skipped")
    error_cols = ("delivery", "line_no", "line", "reason")
    observed = lines.observe(
        metrics, *[count_if(col("status") == s).alias(s) for s in statuses]
    )
    pruned = observed.withColumns(
        {name: when(is_invalid, col(name)) for name in error_cols}
    )
    with scratch_table(pruned) as staged:
        counts = [
            {"status": status, "n_lines": n_lines}
            for status, n_lines in metrics.get.items()
        ]
        outputs = {
            "sales": clean(
                filter_equals(staged, status="good").drop("status", *error_cols)
            ),
            "quarantine": staged.filter(is_invalid).select(*error_cols),
            "line_counts": records_to_df(
                spark, counts, "status string, n_lines bigint"
            ),
        }
        return publish_all(outputs, job_dir)["sales"]


def load_lookup_csvs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load the store, item and oil CSV files with schema inference and profile their columns.

    Reads ``<table>.csv`` from ``csv_dir`` if given. Otherwise, the three lookup tables are first
    exported under ``csv``. Schemas are inferred from the CSV text alone, and the tables are
    published under ``tables``. The returned profile shows whether types, nulls and distinct values
    were preserved.
    """
    job_dir = resolve_output_dir(spark, output_dir, "load_lookup_csvs")

    def export_table(name: str) -> str:
        write_table_csv(read_table(spark, data_dir, name), f"{job_dir}/csv/{name}")
        return get_current_version(spark, f"{job_dir}/csv/{name}")

    def load_and_profile(name: str) -> DataFrame:
        df = read_table_csv(
            spark, f"{csv_dir}/{name}.csv" if csv_dir else export_table(name)
        )
        published = publish(df, f"{job_dir}/tables/{name}")
        return profile_columns(published).select(lit(name).alias("table_name"), "*")

    return union_batches(map_concurrently(spark, load_and_profile, LOOKUP_TABLES))


def import_planner_sheets(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Normalise planner extracts with varying headers and column orders into one table.

    Publishes ``sales`` (returned) and ``quarantine``, which holds the text and reason for each
    invalid line and each rejected sheet (with a null ``line_no``). Negative unit sales (product
    returns) are preserved.
    """
    job_dir = resolve_output_dir(spark, output_dir, "import_planner_sheets")
    sheets = validate_sheet_headers(read_table(spark, data_dir, "planner_sheets"))
    lines = validate_sheet_lines(sheets)
    is_invalid = col("reason").isNotNull()
    valid_lines = fill_missing_promotion(
        lines.filter(~is_invalid).drop("line", "reason")
    )
    invalid_lines = lines.filter(is_invalid).select(
        "sheet_id", "line_no", col("line").alias("text"), "reason"
    )
    invalid_sheets = sheets.filter(is_invalid).select(
        "sheet_id", col("csv_text").alias("text"), "reason"
    )
    quarantine = invalid_lines.unionByName(invalid_sheets, allowMissingColumns=True)
    return publish_all({"sales": valid_lines, "quarantine": quarantine}, job_dir)[
        "sales"
    ]
