"""Helpers for building small DataFrames and comparing results with DuckDB, ignoring row order."""

import math
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.catalog import JOBS
from shelfcast.sources.tables import records_to_df

TOLERANCE = 1e-9


def create_df(spark: SparkSession, schema: str, *values: tuple) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema."""
    names = StructType.fromDDL(schema).names
    return records_to_df(spark, [dict(zip(names, row)) for row in values], schema)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(sql))


def get_reference_sql(job: str, suffix: str = "") -> str | None:
    """Look up a reference query by job name and ``suffix`` in the job's ``_sql`` module, if any."""
    module = f"{JOBS[job].__module__}_sql"
    return (
        getattr(import_module(module), job.upper() + suffix, None)
        if find_spec(module)
        else None
    )


def get_expected_train_test(data_dir: str, job: str) -> tuple[pa.Table, pa.Table]:
    """Return the expected train and test sets for a modeling job."""
    dataset = run_sql(data_dir, get_reference_sql(job, "_DAYS"))
    train, test = (
        dataset.filter(pc.field("side") == split).drop("side")
        for split in ("train", "test")
    )
    return train, test


def assert_days_and_compute_mae(scored: pa.Table, expected: pa.Table) -> float:
    """Assert that exactly the expected days were scored, then return the mean absolute error."""
    assert_same_rows(scored.select(expected.column_names), expected)
    return np.abs(scored["y_pred"].to_numpy() - scored["y_true"].to_numpy()).mean()


def training_mean_mae(train: pa.Table, test: pa.Table) -> float:
    """Return the test MAE of a baseline that always predicts the training mean."""
    return np.abs(test["y_true"].to_numpy() - train["y_true"].to_numpy().mean()).mean()


def family_lag_mae(data_dir: str, lag: int) -> pd.Series:
    """Return each family's test MAE for a naive forecast of its total ``lag`` days earlier."""
    train, test = get_expected_train_test(data_dir, "family_sequence_forecast")
    totals = pa.concat_tables([train, test]).to_pandas()
    by_day = totals.pivot(index="date", columns="family", values="y_true")
    return by_day.diff(lag).abs().loc[pc.min(test["date"]).as_py() :].mean()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name, left, right in zip(
        actual.column_names, _sorted_columns(actual), _sorted_columns(expected)
    ):
        if pa.types.is_floating(left.type):
            assert left.null_count == right.null_count, name
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=TOLERANCE,
                atol=TOLERANCE,
                err_msg=name,
            )
        elif not left.equals(right):
            for actual_value, expected_value in zip(
                left.to_pylist(), right.to_pylist()
            ):
                assert _is_close(
                    actual_value, expected_value
                ), f"{name}: {actual_value!r} != {expected_value!r}"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted by all selected columns with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def _column_types(table: pa.Table) -> list[str]:
    return [field.simpleString() for field in from_arrow_schema(table.schema)]


def _sorted_columns(table: pa.Table) -> list[pa.ChunkedArray]:
    scalar_cols = [
        column for column in table.columns if not pa.types.is_nested(column.type)
    ]
    sort_keys = [
        column for column in scalar_cols if not pa.types.is_floating(column.type)
    ]
    sort_keys += [
        pc.round(column, 6)
        for column in scalar_cols
        if pa.types.is_floating(column.type)
    ]
    names = [str(index) for index in range(len(sort_keys))]
    order = pc.sort_indices(
        pa.table(sort_keys, names), [(name, "ascending") for name in names]
    )
    return table.take(order).columns


def _is_close(got: object, wanted: object) -> bool:
    if got == wanted:
        return True
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return both_floats and math.isclose(
        got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE
    )
