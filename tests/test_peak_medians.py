"""Tests for the rolling medians used to cap sales outliers."""

import random
import re
from datetime import date, timedelta
from itertools import cycle
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import sort_array

from shelfcast.catalog import JOBS
from shelfcast.operators.history import HISTORY_ROWS, cap_outliers
from tests.compare import assert_same_rows, get_reference_sql, rows, run_sql, create_df


def test_medians_use_ascending_sorts_and_are_exact(spark, odd_dir, monkeypatch):
    asc_flags = set()
    original_sort_array = sort_array

    def sort_array_spy(values, asc=True):
        asc_flags.add(asc)
        return original_sort_array(values, asc)

    monkeypatch.setattr(F, "sort_array", sort_array_spy)
    capped_df = JOBS["damp_sales_peaks"](spark, odd_dir)
    assert asc_flags == {True}
    assert_same_rows(capped_df, run_sql(odd_dir, get_reference_sql("damp_sales_peaks")))


def test_history_uses_one_window_frame_and_is_sorted_once(spark, odd_dir, capsys):
    JOBS["damp_sales_peaks"](spark, odd_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("windowspecdefinition") == 2
    assert "".join(re.findall("Generate .*", plan)).count("sort_array") == 1


def compute_reference_levels(history: list, n_rows: int) -> tuple:
    """Return the median units and the outlier cap. Nulls sort as infinity, and NaN above that."""
    if len(history) < HISTORY_ROWS:
        return None, None

    def median(values):
        sorted_values = np.sort(values + [inf] * (n_rows - len(values))).tolist()
        return (
            sorted_values[(len(history) - 1) // 2] + sorted_values[len(history) // 2]
        ) / 2

    non_null_units = [units for units in history if units is not None]
    median_units = median(non_null_units)
    return median_units, median_units + 5 * max(
        median([abs(units - median_units) for units in non_null_units]), 1.0
    )


@pytest.mark.parametrize("n_rows", [1, 7, 28, 33])
def test_caps_match_full_sort_reference_for_ties_and_edge_values(spark, n_rows):
    rng = random.Random(n_rows)
    records = []
    expected = []
    value_pools = [
        [rng.expovariate(0.05) for _ in range(500)],
        [float(units) for units in range(12)],
        [0.0, 50.0],
        [None, 1.0, 9.0, 30.5],
        [inf, 3.0, 20.0],
        [nan, 2.0, 40.0],
        [0.0, 1e308, 1.7e308],
        [-inf, inf, nan, None, -30.0, 5.0, 11.0, 80.0],
    ]
    for item, pool in zip([None, *range(159)], cycle(value_pools)):
        units_sold = rng.choices(pool, k=rng.randrange(1, 70))
        for n, units in enumerate(units_sold):
            day = date(2014, 1, 1) + timedelta(2 * n)
            records.append((item, day, units, False))
            expected.append(
                (item, day, *compute_reference_levels(units_sold[:n][-n_rows:], n_rows))
            )
    daily_df = create_df(
        spark, "item_nbr long, date date, units double, onpromotion boolean", *records
    )
    capped_df = cap_outliers(daily_df, ["item_nbr"], n_rows)
    actual = rows(capped_df, "item_nbr", "date", "usual_units", "peak_limit")
    assert list(map(repr, actual)) == list(map(repr, expected))
