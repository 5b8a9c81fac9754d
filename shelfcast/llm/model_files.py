"""Save and load fitted classifiers, so that later corpora are scored with the same model.

Each model is published as a versioned output containing one NumPy archive. Loading does not
execute stored code.
"""

import io
from dataclasses import fields
from typing import TypeVar, get_origin

import numpy as np
from pyspark.sql import SparkSession

from shelfcast.sources.published import get_current_version, new_version
from shelfcast.sources.storage import exists, read_bytes, write_bytes

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a language, toxicity or quality model to ``path``, replacing the current version."""
    arrays, buffer = {}, io.BytesIO()
    for name, value in vars(model).items():
        parts = value if isinstance(value, tuple) else [value]
        arrays |= {f"{name}.{index}": part for index, part in enumerate(parts)}
    np.savez_compressed(buffer, **arrays)
    with new_version(spark, path) as version_dir:
        write_bytes(
            spark, f"{version_dir}/{type(model).__name__}.npz", buffer.getvalue()
        )


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load the latest model saved to ``path`` by `save_model`, which must be a ``model_class``."""
    version_dir = get_current_version(spark, path)
    if version_dir is None or not exists(
        spark, f"{version_dir}/{model_class.__name__}.npz"
    ):
        raise FileNotFoundError(f"No {model_class.__name__} has been stored at {path}")
    with np.load(
        io.BytesIO(read_bytes(spark, f"{version_dir}/{model_class.__name__}.npz"))
    ) as archive:
        entries = {
            key: array if array.ndim else array.item() for key, array in archive.items()
        }
    field_values = {}
    for field in fields(model_class):
        parts = tuple(
            part for key, part in entries.items() if key.startswith(f"{field.name}.")
        )
        field_values[field.name] = (
            parts if get_origin(field.type) is tuple else parts[0]
        )
    return model_class(**field_values)
