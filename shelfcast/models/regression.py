"""Regression models of daily demand: one global MLlib model across all series."""

import logging
import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from itertools import takewhile

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    var_pop,
)

from shelfcast.defaults import SEED
from shelfcast.models.binned_trees import BinnedRows, binned_rows, can_fit, fit_binned
from shelfcast.models.blocks import N_BINS
from shelfcast.operators.columns import FAMILY_PREFIX, build_feature_columns
from shelfcast.sources.storage import get_checkpoint_dir
from shelfcast.sources.tables import records_to_df

log = logging.getLogger(__name__)

# Minimum rows per task. Training makes many short passes, so smaller tasks are mostly overhead.
ROWS_PER_TASK = 10_000

# Checkpoint the input when fitting at least this many trees, as every task carries its lineage.
LONG_FIT_TREES = 50

# Row count above which trees train on binned blocks. Also a reasonable size for one task.
BINNED_FIT_ROWS = 200_000

# Maximum rows per cached partition of binned blocks (about 300 MB).
MOST_BINNED_ROWS = 16_000_000


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of a squared-error GBT model. The defaults define the standard model."""

    n_trees: int = 400
    max_depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 0.8
    column_share: float = 0.8
    min_leaf_rows: int = 1
    seed: int = SEED

    def param_map(self, trees: GBTRegressor) -> dict[Param, object]:
        """Return these hyperparameters as an MLlib param map for ``trees``."""
        return {
            trees.maxIter: self.n_trees,
            trees.maxDepth: self.max_depth,
            trees.stepSize: self.learning_rate,
            trees.subsamplingRate: self.row_share,
            trees.featureSubsetStrategy: str(float(self.column_share)),
            trees.minInstancesPerNode: self.min_leaf_rows,
            trees.seed: self.seed,
        }

    def estimator(self) -> GBTRegressor:
        """Build an estimator with these hyperparameters."""
        gbt = GBTRegressor(lossType="squared")
        return gbt.copy(self.param_map(gbt))


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Trees train in parallel, so extra trees add no passes."""

    n_trees: int = 40
    max_depth: int = 7
    column_share: float = 0.5
    seed: int = SEED

    def estimator(self) -> RandomForestRegressor:
        """Build an estimator with these hyperparameters."""
        return RandomForestRegressor(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy=str(float(self.column_share)),
            seed=self.seed,
        )


# Hyperparameters for jobs that retrain regularly. The error on a validation month plateaus at this
# model size for store, family and item series alike.
ROUTINE_TREES = TreeSettings(
    n_trees=20,
    max_depth=5,
    learning_rate=0.25,
    row_share=1.0,
    column_share=1.0,
    min_leaf_rows=10,
)


@dataclass(frozen=True)
class DemandModel:
    """A fitted regressor with its feature list and the aggregation level it was trained at.

    If the training set was empty, ``regressor`` is None and every prediction is 0.
    ``error_drops`` holds each tree's error reduction on ``fitted_on``, if recorded during training.
    """

    regressor: Model | None
    features: tuple[str, ...]
    level: str = "store_item"
    fitted_on: DataFrame | None = field(default=None, compare=False, repr=False)
    error_drops: np.ndarray | None = field(default=None, compare=False, repr=False)

    def predict(self, df: DataFrame, output_col: str = "y_pred") -> DataFrame:
        """Align ``df`` to the feature list and add a prediction column, without a shuffle."""
        if self.regressor is None:
            return df.withColumn(output_col, lit(0.0))
        scored = self.regressor.transform(with_feature_vector(df, self.features))
        return scored.select(*df.columns, col("prediction").alias(output_col))

    def score(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the keys, date, actual units (``y_true``) and ``y_pred`` for each feature row."""
        return self.predict(df).select(
            *keys, "date", col("units").alias("y_true"), "y_pred"
        )

    def importances(self, train: DataFrame) -> DataFrame:
        """Return each feature's share of the boosted trees' squared-error reduction on ``train``.

        MLlib's built-in importances overweight later trees, whose corrections are only partly
        applied. Each tree's importances are therefore weighted by its actual error reduction.
        """
        gains = np.zeros(len(self.features))
        if self.regressor is not None:
            per_tree = [
                tree.featureImportances.toArray() for tree in self.regressor.trees
            ]
            gains = np.maximum(self._error_drops(train), 0) @ np.array(per_tree)
        importances = zip(self.features, (gains / (gains.sum() or 1)).tolist())
        ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
        records = [
            {"feature": feature, "importance": importance, "feature_rank": rank}
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ]
        schema = "feature string, importance double, feature_rank int"
        return records_to_df(train.sparkSession, records, schema)

    def _error_drops(self, train: DataFrame) -> np.ndarray:
        if train is self.fitted_on and self.error_drops is not None:
            return self.error_drops
        labeled_df = training_rows(train, self.features, col("units"))
        variance = labeled_df.agg(var_pop("label")).first()[0]
        return -np.diff(
            [variance, *self.regressor.evaluateEachIteration(labeled_df, "squared")]
        )


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the listed features into the MLlib vector column ``features``.

    Trailing one-hot family features form the sparse part of the vector. Each row needs a single
    family lookup, so neither the query plan nor the vector grows with the number of families.
    """
    families = _get_one_hot_families(df, features)
    if not families:
        return df.withColumn(
            "features", array_to_vector(array(*build_feature_columns(df, features)))
        )
    feature_cols = build_feature_columns(df, features[: -len(families)])
    numeric_cols = {f"input_{i}": column for i, column in enumerate(feature_cols)}
    encoder = CountVectorizerModel.from_vocabulary(families, "own_family", "indicators")
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "indicators"], outputCol="features"
    )
    input_df = df.withColumns(
        {**numeric_cols, "own_family": array_compact(array("family"))}
    )
    return assembler.transform(encoder.transform(input_df)).select(
        *df.columns, "features"
    )


def training_rows(
    train: DataFrame,
    features: Sequence[str],
    label: Column,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Return ``features`` and ``label`` for MLlib, with the partition count sized to the data.

    Feature rows compress so well that they may fit in just a few files. In that case they are
    repartitioned once, as every training pass would otherwise leave most cores idle.
    """
    labeled_df = with_feature_vector(train, features).select(
        "features", label.alias("label"), *keep
    )
    return _repartition_for_training(labeled_df, train, ROWS_PER_TASK)


def needs_binned_fit(estimators: Sequence[Estimator], train: DataFrame) -> bool:
    """Return whether the estimators should train on `training_blocks`, not `training_rows`."""
    return all(map(can_fit, estimators)) and train.count() > BINNED_FIT_ROWS


def training_blocks(
    train: DataFrame, features: Sequence[str], label: Column, n_fits: int = 1
) -> AbstractContextManager[BinnedRows]:
    """Convert all rows of ``train`` to `binned_rows`, including the ``fold`` column if present.

    ``n_fits`` is the number of concurrent fits. The higher it is, the fewer tasks each fit needs
    to saturate the cluster.
    """
    families = _get_one_hot_families(train, features)
    chunk_size = N_BINS - 1
    numeric_cols = build_feature_columns(
        train, features[: len(features) - len(families)]
    )
    family_cols = [
        coalesce(
            array_position(lit(families[i : i + chunk_size]), col("family")), lit(0)
        )
        for i in range(0, len(families), chunk_size)
    ]
    inputs = [
        column.alias(f"input_{i}")
        for i, column in enumerate([*numeric_cols, *family_cols])
    ]
    fold_cols = [col("fold").cast("smallint")] if "fold" in train.columns else []
    labeled_df = train.select(*inputs, label.cast("double").alias("label"), *fold_cols)
    repartitioned_df = _repartition_for_training(
        labeled_df, train, BINNED_FIT_ROWS * n_fits
    )
    n_rows = train.count()
    n_cores = train.sparkSession.sparkContext.defaultParallelism
    # A pass waits for its slowest core, so round the task count up to full waves.
    wave_size = min(
        math.ceil(2 * n_cores / n_fits), n_cores, math.ceil(n_rows / BINNED_FIT_ROWS)
    )
    n_tasks = wave_size * math.ceil(n_rows / (wave_size * MOST_BINNED_ROWS))
    return binned_rows(
        repartitioned_df, len(numeric_cols), len(families), n_rows, n_tasks
    )


def fit_model(
    estimator: Estimator,
    train: DataFrame,
    features: Sequence[str],
    label: Column | None = None,
    n_fits: int = 1,
) -> DemandModel:
    """Fit any MLlib regressor on all rows of ``train``; the default label is ``units``.

    Training scans its input several times, so ``train`` should be materialized. Boosting truncates
    its own lineage using the shared checkpoint directory. Tree models on large tables are trained
    by `fit_binned`, with the cores divided among ``n_fits`` concurrent fits.
    """
    if train.isEmpty():
        log.warning(
            "There are no training rows, so nothing is fitted and predictions are 0"
        )
        return DemandModel(None, tuple(features))
    get_checkpoint_dir(train.sparkSession)
    label, fitted_on = (col("units"), train) if label is None else (label, None)
    if needs_binned_fit([estimator], train):
        with training_blocks(train, features, label, n_fits) as binned:
            regressor, gains = fit_binned(train.sparkSession, binned, estimator)
        return DemandModel(
            regressor, tuple(features), fitted_on=fitted_on, error_drops=gains
        )
    labeled_df = training_rows(train, features, label)
    if isinstance(estimator, GBTRegressor) and estimator.getMaxIter() >= LONG_FIT_TREES:
        labeled_df = labeled_df.checkpoint()
    return DemandModel(estimator.fit(labeled_df), tuple(features))


def fit_boosted_trees(
    train: DataFrame,
    features: Sequence[str],
    settings: TreeSettings,
    label: Column | None = None,
    n_fits: int = 1,
) -> DemandModel:
    """Fit gradient-boosted trees with the given hyperparameters using `fit_model`."""
    return fit_model(settings.estimator(), train, features, label, n_fits)


def _get_one_hot_families(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the families of the trailing one-hot features, if ``df`` has a ``family`` column."""
    indicators = list(
        takewhile(lambda name: name.startswith(FAMILY_PREFIX), reversed(features))
    )
    families = [name.removeprefix(FAMILY_PREFIX) for name in reversed(indicators)]
    return families if "family" in df.columns else []


def _repartition_for_training(
    df: DataFrame, train: DataFrame, rows_per_task: int
) -> DataFrame:
    partition_ids = train.select(spark_partition_id().alias("part"))
    n_rows, n_partitions = partition_ids.agg(count("*"), F.max("part") + 1).first()
    n_tasks = max(math.ceil(n_rows / rows_per_task), 1)
    n_parallel = min(n_tasks, train.sparkSession.sparkContext.defaultParallelism)
    return (
        df.repartition(n_parallel)
        if n_rows and n_partitions < n_parallel
        else df.coalesce(n_tasks)
    )
