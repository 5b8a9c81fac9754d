"""Tests for schema enforcement, published outputs, snapshots and keyed tables."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from shelfcast.sources import published, snapshots, storage
from shelfcast.sources.schemas import SchemaError, enforce_schema
from tests.compare import rows, create_df

JAN, FEB, MAR = (date(2014, month, 15) for month in (1, 2, 3))
STOCK_SCHEMA = "date date, amount long"


def inject_write_failure(df):
    """Return the DataFrame with a filter that raises an error during the write."""
    return df.filter(raise_error(lit("stopped")).isNull())


def test_enforce_schema_widens_types_and_drops_extra_columns(spark):
    df = create_df(spark, "extra string, b float, a int", ("x", 0.5, 1))
    assert enforce_schema(df, "a bigint, b double", "t").dtypes == [
        ("a", "bigint"),
        ("b", "double"),
    ]


def test_enforce_schema_reports_all_mismatches(spark):
    with pytest.raises(
        SchemaError, match="t: a should be bigint but is string; b .* is missing"
    ):
        enforce_schema(create_df(spark, "a string"), "a bigint, b double", "t")


def test_materialize_writes_to_configured_checkpoint_dir(spark, configure, tmp_path):
    storage.get_checkpoint_dir(spark)
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure("spark.checkpoint.dir", str(tmp_path))
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_publish_replaces_output_atomically(spark, tmp_path):
    path = str(tmp_path / "out")
    published.publish(spark.range(3), path)
    with pytest.raises(PySparkException, match="stopped"):
        published.publish(inject_write_failure(spark.range(5)), path)
    assert published.read_published(spark, path).count() == 3
    assert published.list_superseded_versions(spark, path) == []
    published.publish(spark.range(2), path)
    assert published.read_published(spark, path).count() == 2
    assert published.list_superseded_versions(spark, path) == [
        f"{path}/v00002",
        f"{path}/v00001",
    ]


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    published.publish(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_read_published_raises_when_no_version_exists(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="published"):
        published.read_published(spark, str(tmp_path))


def test_read_snapshot_prunes_month_partitions(spark, tmp_path):
    snapshots.write_snapshot(
        create_df(spark, STOCK_SCHEMA, (JAN, 1), (FEB, 2), (MAR, 3)), str(tmp_path)
    )
    for month in ("01", "03"):
        (file,) = tmp_path.glob(f"*/*=2014-{month}-01/*.parquet")
        # Corrupt the file so that the read fails unless its partition is pruned.
        file.write_bytes(b"not parquet")
    assert rows(snapshots.read_snapshot(spark, str(tmp_path), FEB, FEB)) == [(FEB, 2)]


def test_lists_current_version_of_each_output(spark, tmp_path):
    base_dir = tmp_path / "runs [a]"
    for version in ("a/v00001", "a/v00002", "b/v00001"):
        (base_dir / version).mkdir(parents=True)
        (base_dir / version / published.MARKER_FILE).touch()
    (base_dir / "b/v00002").mkdir()
    current_versions = published.list_current_versions(spark, str(base_dir))
    assert [path[-8:] for path in current_versions] == ["a/v00002", "b/v00001"]
