"""Operators for unbounded groups match brute-force results when forced onto many partitions."""

import hashlib
import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, count, desc, lit

from shelfcast.operators import ordering, sampling
from shelfcast.operators.quantiles import Quantile, exact_quantiles
from shelfcast.sources.tables import read_sales
from tests.compare import rows, create_df

pytestmark = pytest.mark.usefixtures("as_if_large")

# One hot key, a null key and groups too small for the lag offsets.
GROUP_SIZES = {"hot": 400, None: 30, "pair": 2, "single": 1}


@pytest.fixture
def records():
    rng = random.Random(3)
    return [
        (group, pos, rng.randrange(5), rng.choice([None, 0.0, 0.0, rng.gauss(0, 9)]))
        for group, size in GROUP_SIZES.items()
        for pos in range(size)
    ]


@pytest.fixture
def groups(records):
    return {
        group: list(group_rows)
        for group, group_rows in groupby(records, lambda row: row[0])
    }


@pytest.fixture
def df(spark, records):
    return create_df(
        spark, "grp string, pos long, n long, x double", *records
    ).repartition(3)


def test_hot_key_is_spread_across_partitions(df):
    partitioned_df = ordering.add_partition_offsets(df, ["grp"], ["pos"], lit(1))
    sizes = Counter(
        row[0]
        for row in rows(
            partitioned_df.filter("grp = 'hot'"), ordering.RANGE_PARTITION_COL
        )
    )
    assert max(sizes.values()) < GROUP_SIZES["hot"] / 4


def test_running_total(df, groups):
    result_df = ordering.add_running_total(df, ["grp"], ["pos"], col("n"))
    expected = {
        (group, row[1], prefix_sum, sum(group_row[2] for group_row in group_rows))
        for group, group_rows in groups.items()
        for row, prefix_sum in zip(
            group_rows, accumulate((row[2] for row in group_rows), initial=0)
        )
    }
    assert set(rows(result_df, "grp", "pos", "before", "total")) == expected


def test_row_numbers_respect_descending_order(df):
    numbered = rows(
        ordering.add_row_numbers(df, ["grp"], [desc("pos")]), "grp", "pos", "row_no"
    )
    assert len(numbered) == sum(GROUP_SIZES.values())
    assert all(row_no == GROUP_SIZES[group] - pos for group, pos, row_no in numbered)


@pytest.mark.parametrize("offset", [1, 7, 130])
def test_lag_crosses_partition_boundaries(df, groups, offset):
    lagged_df = ordering.add_distributed_lag(
        df, ["grp"], ["pos"], "x", offset, "earlier"
    )
    expected = [
        (group, pos, group_rows[pos - offset][3] if pos >= offset else None)
        for group, group_rows in groups.items()
        for pos in range(len(group_rows))
    ]
    assert Counter(rows(lagged_df, "grp", "pos", "earlier")) == Counter(expected)


def test_series_are_sorted_and_numbered_by_date(spark, odd_dir):
    sales_df = read_sales(spark, odd_dir).select("store_nbr", "date", "id")
    expected = [
        (*row, row_no)
        for _, group_rows in groupby(rows(sales_df), lambda row: row[0])
        for row_no, row in enumerate(group_rows, start=1)
    ]
    assert ordering.order_series(sales_df, ["store_nbr"], ["id"]).collect() == expected


def test_preview_returns_head_or_tail_in_ascending_order(df):
    hot_df = df.filter("grp = 'hot'")
    assert [row.pos for row in ordering.preview(hot_df, ["pos"], 2).collect()] == [0, 1]
    assert [
        row.pos for row in ordering.preview(hot_df, ["pos"], 2, tail=True).collect()
    ] == [398, 399]


def test_weighted_quantiles_interpolate_across_partitions(df, groups):
    probabilities = np.linspace(0, 1, 21).tolist()
    quantile_specs = {f"q{i}": Quantile("x", p) for i, p in enumerate(probabilities)}
    result_df = exact_quantiles(
        df, ["grp"], quantile_specs, [count("*").alias("n_rows")], col("n") + 1
    )
    actual = {group: values for group, *values in rows(result_df)}
    for group, group_rows in groups.items():
        values = [x for _, _, n, x in group_rows if x is not None for _ in range(n + 1)]
        quantiles = (
            np.quantile(values, probabilities)
            if values
            else [None] * len(probabilities)
        )
        assert actual[group] == pytest.approx([len(group_rows), *quantiles])


def test_median_interpolates_at_partition_boundary(spark):
    values_df = create_df(spark, "x long", *[(2**n,) for n in range(8)])
    assert rows(exact_quantiles(values_df, [], {"median": Quantile("x", 0.5)})) == [
        (12.0,)
    ]


@pytest.mark.parametrize("n", [0, 150, 1000])
def test_sample_by_key_selects_lowest_hashes(spark, odd_dir, n):
    sales_df = read_sales(spark, odd_dir)
    by_hash = sorted(
        rows(sales_df), key=lambda row: hashlib.md5(f"5:{row[0]}".encode()).hexdigest()
    )
    assert Counter(rows(sampling.sample_by_key(sales_df, n, seed=5))) == Counter(
        by_hash[:n]
    )


def test_sample_by_key_widens_search_when_duplicates_inflate_count(spark):
    max_hash_key = max(
        range(100), key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest()
    )
    keys_df = create_df(
        spark, "id long", *[(key,) for key in [*range(100), *[max_hash_key] * 700]]
    )
    sample = rows(sampling.sample_by_key(keys_df, 60))
    assert len(sample) == len(set(sample)) == 60


def test_sample_by_key_truncates_duplicates_at_sample_size(spark, monkeypatch):
    monkeypatch.setattr(sampling, "N_BANDS", 1)
    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 64)
    by_hash = sorted(
        range(5), key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest()
    )
    keys_df = create_df(spark, "id long", *[(key,) for key in range(5)] * 200)
    assert Counter(rows(sampling.sample_by_key(keys_df, 333))) == {
        (by_hash[0],): 200,
        (by_hash[1],): 133,
    }


def test_sample_rows_locates_sampled_positions_in_large_blocks(spark):
    ids_df = spark.range(-20_000, 20_000).union(
        spark.range(20_000).selectExpr("7L AS id")
    )
    sample_counts = Counter(key for (key,) in rows(sampling.sample_rows(ids_df, 900)))
    assert sample_counts.total() == 900
    assert sample_counts.pop(7) == pytest.approx(300, abs=50)
    assert set(sample_counts.values()) == {1}
    assert len({key % 8 for key in sample_counts}) == 8


def test_sample_rows_is_exact_deterministic_and_unbiased_for_duplicates(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 64)
    sales_df = read_sales(spark, odd_dir)
    population = Counter(rows(sales_df))
    sample = Counter(rows(sampling.sample_rows(sales_df, 600)))
    assert sample.total() == 600
    assert sample <= population
    ((hot_row, hot_count),) = population.most_common(1)
    assert sample[hot_row] / 600 == pytest.approx(
        hot_count / population.total(), abs=0.05
    )
    assert Counter(rows(sampling.sample_rows(sales_df.repartition(7), 600))) == sample
    assert Counter(rows(sampling.sample_rows(sales_df, 600, seed=1))) != sample


def test_sample_rows_returns_all_rows_of_small_table(spark, odd_dir):
    sales_df = read_sales(spark, odd_dir)
    assert rows(sampling.sample_rows(sales_df)) == rows(sales_df)
