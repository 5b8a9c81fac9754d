"""Versioned outputs that are replaced atomically.

An output is a directory of numbered versions (``v00001``, ``v00002``, ...), each containing plain
Parquet or CSV files. A version is committed once its ``_PUBLISHED`` marker exists, and readers use
the latest committed version. Reruns therefore overwrite rather than append, partial writes are
never visible, and the previous version stays readable during a write. This module deletes nothing:
`list_superseded_versions` lists what a cleanup job may remove. Concurrent writers to the same
output are not supported.
"""

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.session import map_concurrently
from shelfcast.sources.storage import (
    exists,
    glob_paths,
    list_directory,
    read_text,
    write_text,
)

MARKER_FILE = "_PUBLISHED"
LAYOUT_FILE = "_layout.json"
VERSION_PATTERN = re.compile(r"v([0-9]+)")


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version directory to write to, and publish it if the block succeeds."""
    version_dir = _version_path(
        path, max(_list_version_numbers(spark, path), default=0) + 1
    )
    yield version_dir
    write_text(spark, f"{version_dir}/{MARKER_FILE}", "")


def get_current_version(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest committed version, or None if there is none."""
    version_dirs = (
        _version_path(path, number) for number in _list_version_numbers(spark, path)
    )
    return next(
        (
            version_dir
            for version_dir in version_dirs
            if exists(spark, f"{version_dir}/{MARKER_FILE}")
        ),
        None,
    )


def list_current_versions(spark: SparkSession, base_dir: str) -> list[str]:
    """List the current version directory of every output in ``base_dir``, using a single glob."""
    markers = glob_paths(spark, base_dir, f"*/v[0-9]*/{MARKER_FILE}")
    versions = sorted((marker.rpartition("/")[0] for marker in markers), key=len)
    return sorted(
        {version.rpartition("/")[0]: version for version in versions}.values()
    )


def list_superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """List the version directories older than the current version, committed or not."""
    version_dirs = [
        _version_path(path, number) for number in _list_version_numbers(spark, path)
    ]
    current = get_current_version(spark, path)
    return version_dirs[version_dirs.index(current) + 1 :] if current else []


def publish(
    df: DataFrame,
    path: str,
    *,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Atomically replace the table at ``path`` with ``df`` and read it back from storage."""
    spark = df.sparkSession
    layout = {
        "format": file_format,
        "options": dict(options or {}),
        **df.schema.jsonValue(),
    }
    with new_version(spark, path) as version_dir:
        df.write.partitionBy(*partition_by).save(
            version_dir, file_format, **layout["options"]
        )
        write_text(spark, f"{version_dir}/{LAYOUT_FILE}", json.dumps(layout))
    return _load_version(spark, version_dir, layout)


def publish_all(tables: Mapping[str, DataFrame], base_dir: str) -> dict[str, DataFrame]:
    """Publish independent tables concurrently, each under its name in ``base_dir``."""
    spark = next(iter(tables.values())).sparkSession
    published_dfs = map_concurrently(
        spark, lambda name: publish(tables[name], f"{base_dir}/{name}"), tables
    )
    return dict(zip(tables, published_dfs))


def publish_once(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at ``path``, building it first unless it has already been published."""
    return (
        read_published(spark, path)
        if get_current_version(spark, path)
        else publish(build(), path)
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a published table."""
    version_dir = get_current_version(spark, path)
    if version_dir is None:
        raise FileNotFoundError(f"No table has been published at {path}")
    return _load_version(
        spark, version_dir, json.loads(read_text(spark, f"{version_dir}/{LAYOUT_FILE}"))
    )


def register_job_settings(
    spark: SparkSession, job_dir: str, settings: Mapping[str, object]
) -> str:
    """Save a resumable job's settings in its directory, or raise if they differ from saved ones.

    Returns the settings serialized as JSON.
    """
    settings_json = json.dumps(settings, indent=2, default=str)
    existing_version = get_current_version(spark, f"{job_dir}/settings")
    if existing_version is None:
        with new_version(spark, f"{job_dir}/settings") as version_dir:
            write_text(spark, f"{version_dir}/settings.json", settings_json)
    elif read_text(spark, f"{existing_version}/settings.json") != settings_json:
        raise ValueError(
            f"{job_dir} holds a run with other inputs or settings; use a new folder"
        )
    return settings_json


def _load_version(spark: SparkSession, version_dir: str, layout: dict) -> DataFrame:
    schema = StructType.fromJson(layout)
    return spark.read.load(version_dir, layout["format"], schema, **layout["options"])


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    matches = map(VERSION_PATTERN.fullmatch, list_directory(spark, path))
    return sorted((int(match[1]) for match in matches if match), reverse=True)


def _version_path(path: str, number: int) -> str:
    return f"{path}/v{number:05d}"
