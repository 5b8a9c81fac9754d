"""Helpers for creating a Spark session and running actions on it concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long model fits checkpoint their data. Delete those files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes building wide plans slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``action`` to each item concurrently, so small jobs don't leave executors idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
