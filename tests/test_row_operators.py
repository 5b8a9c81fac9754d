"""Tests for the column, cleaning, filter and lookup operators on small handwritten datasets."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from shelfcast.functions.dates import (
    calendar_days,
    date_literal,
    parse_date,
    week_start,
)
from shelfcast.operators import cleaning, columns, filters, lookups, profiling
from tests.compare import rows, create_df

JAN_1, JAN_2, JAN_3 = (date(2014, 1, day) for day in (1, 2, 3))


@pytest.fixture
def sales(spark):
    return create_df(
        spark,
        "date date, store_nbr long, item_nbr long, unit_sales double, onpromotion boolean",
        (JAN_1, 1, 10, -2.0, None),
        (JAN_2, 1, 11, None, True),
        (JAN_3, 2, 99, 1.5, False),
    )


@pytest.fixture
def items(spark):
    families = ["b", "B", "a", "a", None, None, None]
    return create_df(
        spark,
        "item_nbr long, family string, class int, perishable int",
        *[(10 + n, family, n, 0) for n, family in enumerate(families)],
    )


def test_clean_preserves_null_units_and_is_idempotent(sales):
    cleaned_df = cleaning.clean(sales)
    assert rows(cleaned_df, "unit_sales", "onpromotion") == [
        (None, True),
        (0.0, False),
        (1.5, False),
    ]
    assert rows(cleaning.clean(cleaned_df)) == rows(cleaned_df)


def test_date_functions(spark):
    start = date_literal(JAN_1)
    end = date_literal(JAN_3)
    result_df = spark.range(1).select(
        parse_date(lit("2014-01-02")),
        parse_date(lit(str(datetime(2014, 1, 2, 23, 59))).cast("timestamp")),
        week_start(start),
        calendar_days(start, end),
        calendar_days(end, start),
    )
    assert tuple(result_df.first()) == (
        JAN_2,
        JAN_2,
        date(2013, 12, 30),
        [JAN_1, JAN_2, JAN_3],
        [],
    )


def test_column_names_are_trimmed_and_translated(spark):
    raw_df = (
        spark.range(1)
        .select("id", "id", "id")
        .toDF(" Filialnr. ", "Stückzahlen", "note ")
    )
    assert columns.normalize_columns(raw_df).columns == [
        "store_nbr",
        "unit_sales",
        "note",
    ]
    with pytest.raises(ValueError, match="family"):
        columns.normalize_columns(raw_df.toDF("Familie", " Family", "note"))


def test_only_missing_columns_get_defaults(sales):
    result_df = columns.ensure_columns(sales)
    assert rows(result_df, "onpromotion", "family", "perishable") == [
        (flag, "UNKNOWN", 0) for flag in (None, False, True)
    ]


def test_features_are_selected_by_list_or_by_exclusion(sales):
    assert columns.select_features(sales).columns == [
        "store_nbr",
        "item_nbr",
        "onpromotion",
    ]
    assert columns.select_features(sales, ["item_nbr", "date"]).columns == ["item_nbr"]


def test_one_hot_keeps_all_categories_and_encodes_null_as_zeros(spark):
    families_df = create_df(spark, "family string", ("TEA",), ("A.B C",), (None,))
    encoded_df = columns.one_hot(families_df, "family", ["TEA", "A.B C"])
    assert encoded_df.columns == ["family_A.B C", "family_TEA"]
    assert rows(encoded_df) == [(0, 0), (0, 1), (1, 0)]


def test_align_features_matches_manifest_without_label_leakage(spark):
    df = create_df(
        spark,
        "units double, lag_1 double, extra int, family string",
        (9.0, 2.0, 5, "Tea"),
    )
    manifest = ["family_TEA", "lag_28", "lag_1", "units", "family_Tea"]
    aligned_df = columns.align_features(df, manifest)
    assert aligned_df.columns == [*manifest[:4], "family_Tea#2"]
    assert rows(aligned_df) == [(0.0, 0.0, 2.0, 0.0, 1.0)]


def test_filter_dates_supports_inclusive_and_exclusive_end(sales):
    assert rows(filters.filter_dates(sales, JAN_2, JAN_3), "date") == [
        (JAN_2,),
        (JAN_3,),
    ]
    assert rows(
        filters.filter_dates(sales, JAN_2, JAN_3, inclusive_end=False), "date"
    ) == [(JAN_2,)]


def test_split_by_time_assigns_cutoff_date_to_test_set(sales):
    train, test = filters.split_by_time(sales, JAN_2)
    assert rows(train, "date") == [(JAN_1,)]
    assert rows(filters.union_batches([train, test])) == rows(sales)


def test_filter_equals_requires_all_conditions(sales):
    assert rows(
        filters.filter_equals(sales, store_nbr=1, onpromotion=True), "item_nbr"
    ) == [(11,)]


@pytest.mark.parametrize("n_batches", [1, 2, 5])
def test_batches_contain_each_row_exactly_once(spark, n_batches):
    df = create_df(spark, "id long", (-(2**63),), (0,), (0,), (1,), (2**63 - 1,))
    assert rows(
        filters.union_batches(filters.split_into_batches(df, "id", n_batches))
    ) == rows(df)


def test_repeated_item_join_adds_only_missing_columns(sales, items):
    joined_df = lookups.join_items(lookups.join_items(sales, items, ["family"]), items)
    assert joined_df.columns == [*sales.columns, "family", "class", "perishable"]
    assert rows(joined_df, "item_nbr", "family") == [(10, "b"), (11, "B"), (99, None)]


def test_top_families_ignore_nulls_and_break_ties_by_code_point(items):
    assert lookups.get_top_families(items, 2) == ["B", "a"]


def test_get_family_names_handles_high_cardinality(spark):
    families_df = spark.range(100_001).selectExpr("format_string('%06d', id) AS family")
    assert lookups.get_family_names(families_df) == [f"{i:06d}" for i in range(100_001)]


def test_nan_counts_as_missing(spark):
    df = create_df(
        spark, "x double, `a.b` string", (float("nan"), "NaN"), (None, None), (1.0, "")
    )
    assert rows(profiling.null_counts(df)) == [("a.b", 1), ("x", 2)]


def test_value_counts_are_sorted_by_descending_frequency(items):
    counts = profiling.value_counts(items, "family").collect()
    assert list(map(tuple, counts)) == [("a", 2), ("B", 1), ("b", 1)]
