"""Tests for the number of table scans in a merge, and for parity of large and small merges."""

from datetime import date, datetime, timezone
from unittest.mock import patch

import pytest

from shelfcast.operators import partitioning
from shelfcast.plans.updates import merge_sales_updates
from shelfcast.plans.updates_sql import MERGE_SALES_UPDATES
from shelfcast.sources import storage
from shelfcast.sources.bookmark import unapplied_rows
from tests import made_up
from tests.compare import assert_same_rows, rows, run_sql, create_df

STOCK_SCHEMA = "date date, item_nbr long, amount long"
N_TASKS = 12


@pytest.fixture
def many_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "_task_count", lambda *_: N_TASKS)


def make_stock_df(spark, date_expr: str, n_items: int):
    columns = f"{date_expr} AS date", "id AS item_nbr", "xxhash64(id) AS amount"
    return spark.range(n_items).selectExpr(*columns)


@pytest.mark.usefixtures("as_if_large")
def test_merge_of_null_keys_and_duplicates_is_independent_of_task_count(
    spark, tmp_path, request
):
    tables = made_up.make_edge_case_tables()
    day = date(2014, 1, 10)
    changed_at = datetime(2017, 9, 2, tzinfo=timezone.utc)
    # Synthetic updates with a null store_nbr, changed_at or update_id.
    tables["sales_updates"] += 2 * [
        (301, changed_at, day, None, 10, 2.0, None, False),
        (302, None, day, 4, 10, 5.0, None, False),
        (None, changed_at, day, 4, 11, 4.0, None, False),
    ]
    data_dir = made_up.write_tables(tmp_path / "data", tables)
    expected = rows(merge_sales_updates(spark, data_dir))
    assert expected[0] == (None, 10, day, 2.0, False, "inserted")
    assert (4, 10, day, 5.0, False, "updated") in expected
    assert (4, 11) not in {row[:2] for row in expected}
    request.getfixturevalue("many_tasks")
    assert rows(merge_sales_updates(spark, data_dir)) == expected


def test_merge_aggregates_feed_once_and_does_not_materialize_batches(spark, odd_dir):
    def spy_on(target, name):
        return patch.object(
            target, name, autospec=True, side_effect=getattr(target, name)
        )

    dataframe_cls = type(spark.range(0))
    with (
        spy_on(dataframe_cls, "agg") as agg_spy,
        spy_on(dataframe_cls, "count") as count_spy,
        spy_on(storage, "_write_scratch") as write_spy,
    ):
        merged_df = merge_sales_updates(spark, odd_dir)
    assert (agg_spy.call_count, count_spy.call_count, write_spy.call_count) == (1, 0, 1)
    assert_same_rows(merged_df, run_sql(odd_dir, MERGE_SALES_UPDATES))


def test_unapplied_rows_reports_row_count_and_bounds(spark, tmp_path):
    def consume_batch(*ids):
        feed_df = create_df(spark, "id long", *zip(ids))
        with unapplied_rows(feed_df, "id", str(tmp_path)) as batch:
            assert batch is None or batch.rows.count() == batch.n_rows
            return batch and (batch.n_rows, *batch.bounds)

    assert consume_batch() is None
    assert consume_batch(3, 3, 5) == (3, 3, 5)
    assert consume_batch(3, 3, 5) is None
    assert consume_batch(3, 3, 5, 7, 9) == (2, 7, 9)
    assert consume_batch(3, 3, 5, 7, 9, None) == (0, None, None)
    assert consume_batch(-1, 2, 3, 3, 5, 7, 9, None) == (8, -1, 9)
