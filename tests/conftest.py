"""Shared fixtures for the Spark session and test data directories."""

import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from shelfcast.session import build_session
from shelfcast.sources.published import MARKER_FILE
from shelfcast.sources.storage import write_text
from tests import made_up

LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Small jobs finish before the JVM's optimizing JIT compiler pays off.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", LOCAL_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    """Force large-table code paths on small data: many partitions and no automatic broadcast."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("shelfcast.operators.quantiles.MOST_ROWS_IN_MEMORY", 0)


@pytest.fixture
def stopped_at(monkeypatch):
    """Inject a failure once a job has written the matching output, and assert that the job fails.

    The error is raised just before the output is published or, with ``published``, just after.
    """

    @contextmanager
    def inject_failure(
        output: str,
        occurrence: int = 1,
        published: bool = False,
        error=InterruptedError,
    ):
        match_counter = count(1)

        def write_or_fail(spark, path: str, text: str) -> None:
            should_fail = (
                re.search(f"/{output}/.*{MARKER_FILE}", path)
                and next(match_counter) == occurrence
            )
            if published or not should_fail:
                write_text(spark, path, text)
            if should_fail:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            error, match="stopped by the test"
        ):
            patch.setattr("shelfcast.sources.published.write_text", write_or_fail)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample dataset of about 120,000 sales records in 1,200 series, with all auxiliary tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def scant_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("scant"), made_up.make_minimal_tables()
    )


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("planted"), made_up.make_known_signal_tables()
    )
