"""Readers for input tables, stored as a ``<name>.parquet`` or ``<name>.csv`` file or directory."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.operators.columns import FAMILY_PREFIX
from shelfcast.operators.filters import filter_dates
from shelfcast.operators.lookups import join_items, join_stores
from shelfcast.sources.csv_files import read_csv_with_schema
from shelfcast.sources.schemas import SNAPSHOT_SCHEMA, TABLE_SCHEMAS, enforce_schema
from shelfcast.sources.snapshots import read_snapshot
from shelfcast.sources.storage import exists, path_fingerprint


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{name}.parquet"


def locate_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of an existing input table, preferring Parquet over CSV."""
    for path in (table_path(data_dir, name), f"{data_dir}/{name}.csv"):
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and enforce its declared schema."""
    path = locate_table(spark, data_dir, name)
    schema = TABLE_SCHEMAS[name]
    is_csv = path.endswith(".csv")
    df = (
        read_csv_with_schema(spark, path, schema)
        if is_csv
        else spark.read.parquet(path)
    )
    return enforce_schema(df, schema, name)


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes when an input table is rewritten or appended to."""
    return path_fingerprint(spark, locate_table(spark, data_dir, name))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales records."""
    return read_table(spark, data_dir, "daily_sales")


def read_period_sales(
    spark: SparkSession,
    data_dir: str,
    start: date,
    end: date,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Read sales from ``start`` to ``end`` inclusive, using a snapshot if given, else raw sales."""
    if snapshot_dir:
        return enforce_schema(
            read_snapshot(spark, snapshot_dir, start, end), SNAPSHOT_SCHEMA, "snapshot"
        )
    return filter_dates(read_sales(spark, data_dir), start, end)


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the item catalog."""
    return read_table(spark, data_dir, "item_catalog")


def read_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store master table."""
    return read_table(spark, data_dir, "store_master")


def join_feature_attributes(
    daily_df: DataFrame, data_dir: str, features: Sequence[str]
) -> DataFrame:
    """Join the item and store attributes that ``features`` needs. Unused lookups are not read."""
    item_cols = [name for name in ("perishable", "class") if name in features]
    if any(name.startswith(FAMILY_PREFIX) for name in features):
        item_cols.append("family")
    if item_cols:
        daily_df = join_items(
            daily_df, read_items(daily_df.sparkSession, data_dir), item_cols
        )
    if "cluster" in features:
        daily_df = join_stores(
            daily_df, read_stores(daily_df.sparkSession, data_dir), ["cluster"]
        )
    return daily_df


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forecast log, deduplicating rows that were exported more than once."""
    return read_table(spark, data_dir, "forecast_log").distinct()


def records_to_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model metrics, via Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
