"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shelfcast.plans import (
    baselines,
    evaluation,
    explore,
    features,
    ingest,
    lifecycle,
    planning,
    prepare,
    quality,
    sequences,
    stages,
    training,
    updates,
)
from shelfcast.streaming import jobs as streams

JOB_MODULES = (
    ingest,
    prepare,
    quality,
    explore,
    features,
    baselines,
    training,
    sequences,
    planning,
    lifecycle,
    evaluation,
    updates,
    stages,
    streams,
)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the modules' public functions whose first parameters are ``spark, data_dir``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*JOB_MODULES)
