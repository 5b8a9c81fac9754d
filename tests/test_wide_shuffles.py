"""Tests that input splits stay bounded for tasks that buffer rows for a wide shuffle."""

from inspect import signature

import pytest
from pyspark.sql.functions import spark_partition_id
from shelfcast.models.regression import TreeSettings
from shelfcast.operators import partitioning
from shelfcast.sources.storage import estimate_input_bytes

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ROWS_PER_FILE = 1000
N_SPLITS = 3
SINGLE_STUMP_SETTINGS = TreeSettings(n_trees=1, max_depth=1)


@pytest.fixture
def count_as_wide(spark, monkeypatch):
    def patch_thresholds(split_bytes):
        monkeypatch.setattr(partitioning, "INPUT_BYTES_PER_TASK", split_bytes / 4)
        monkeypatch.setattr(partitioning, "SPLIT_BYTES", int(split_bytes) + 1)
        monkeypatch.setattr(partitioning, "UNBUFFERED_TASKS", 8)

    yield patch_thresholds
    spark.conf.unset(MAX_PARTITION_BYTES_KEY)


def create_parquet_table(spark, base_dir, n_files):
    spark.range(0, n_files * ROWS_PER_FILE, 1, n_files).write.parquet(
        f"{base_dir}/rows"
    )
    return spark.read.parquet(f"{base_dir}/rows")


@pytest.mark.parametrize("n_files", [4, 16])
def test_input_partition_size_does_not_grow_with_table_size(
    spark, count_as_wide, configure, tmp_path, n_files
):
    configure("spark.sql.files.minPartitionNum", 1)
    df = create_parquet_table(spark, tmp_path, n_files)
    count_as_wide(estimate_input_bytes(df) / n_files)
    repartitioned_df = partitioning.spread(
        df.withColumn("reader", spark_partition_id()), ["id"]
    )
    assert [
        n_rows for _, n_rows in repartitioned_df.groupBy("reader").count().collect()
    ] == [ROWS_PER_FILE] * n_files


def test_preserves_explicit_max_partition_bytes(
    spark, count_as_wide, configure, tmp_path
):
    configure(MAX_PARTITION_BYTES_KEY, "64m")
    df = create_parquet_table(spark, tmp_path, 4)
    count_as_wide(estimate_input_bytes(df) / 4)
    partitioning.spread(df, ["id"])
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "64m"


def test_small_shuffle_leaves_max_partition_bytes_unset(
    spark, count_as_wide, monkeypatch, tmp_path
):
    df = create_parquet_table(spark, tmp_path, 4)
    count_as_wide(estimate_input_bytes(df) / 4)
    monkeypatch.setattr(partitioning, "UNBUFFERED_TASKS", 16)
    assert partitioning.spread(df, ["id"]).rdd.getNumPartitions() == 16
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
