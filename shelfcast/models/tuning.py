"""Random search over GBT hyperparameters, scored by cross-validated mean absolute error."""

import itertools
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from statistics import fmean

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.defaults import SEED
from shelfcast.models.binned_trees import cross_validate
from shelfcast.models.regression import (
    TreeSettings,
    needs_binned_fit,
    training_blocks,
    training_rows,
)
from shelfcast.operators.features import assign_row_folds
from shelfcast.session import map_concurrently
from shelfcast.sources.storage import materialize

# Hyperparameter values to sample from. MLlib trees do not support L2 regularization of leaves.
SEARCH_SPACE = {
    "n_trees": (200, 400, 800),
    "max_depth": (3, 5, 7, 9),
    "learning_rate": (0.03, 0.05, 0.1),
    "row_share": (0.7, 0.85, 1.0),
    "column_share": (0.7, 0.85, 1.0),
    "min_leaf_rows": (1, 5, 10),
}

# Stop early once a new tree reduces the validation squared error by less than this fraction.
LEAST_IMPROVEMENT = 0.001


@dataclass(frozen=True)
class Trial:
    """Cross-validation result for one candidate: mean MAE and maximum tree count across folds."""

    settings: TreeSettings
    cv_mae: float | None
    useful_trees: int

    @property
    def refit_settings(self) -> TreeSettings:
        """Hyperparameters for refitting on all rows, with no validation set for early stopping."""
        return replace(self.settings, n_trees=self.useful_trees)


def sample_candidates(
    n: int, search_space: Mapping[str, Sequence] = SEARCH_SPACE, seed: int = SEED
) -> list[TreeSettings]:
    """Sample ``n`` distinct hyperparameter combinations, or the full grid if it is smaller."""
    grid = list(itertools.product(*search_space.values()))
    sampled = random.Random(seed).sample(grid, min(n, len(grid)))
    return [
        TreeSettings(**dict(zip(search_space, values)), seed=seed) for values in sampled
    ]


def random_search(
    train: DataFrame,
    features: Sequence[str],
    candidates: Sequence[TreeSettings],
    n_folds: int = 3,
    parallelism: int = 8,
) -> list[Trial]:
    """Cross-validate every candidate and return the trials, best first.

    Folds are contiguous blocks of the daily rows ordered by store, item and date. Each fit trains
    on all other folds and uses its validation fold for early stopping, so ``cv_mae`` is slightly
    optimistic. Every fit is distributed, and up to ``parallelism`` fits run concurrently on one
    materialized copy of the data.

    With fewer rows than folds, the trials have no ``cv_mae`` and keep their full tree count and
    input order.

    Large tables are binned once for all fits, so the bin edges are computed from the features of
    all folds. In that case a candidate's folds share their passes over the data and count as one
    fit towards ``parallelism``.
    """
    folds_df = materialize(assign_row_folds(train, n_folds))
    if folds_df.count() < n_folds:
        return [Trial(settings, None, settings.n_trees) for settings in candidates]

    spark = train.sparkSession
    estimators = [settings.estimator() for settings in candidates]
    if needs_binned_fit(estimators, folds_df):
        early_stop_gbts = [
            gbt.setParams(validationTol=LEAST_IMPROVEMENT) for gbt in estimators
        ]
        n_fits = min(parallelism, len(candidates)) or 1
        with training_blocks(folds_df, features, col("units"), n_fits) as binned:
            scores_by_candidate = map_concurrently(
                spark,
                lambda gbt: cross_validate(binned, gbt, n_folds),
                early_stop_gbts,
                n_fits,
            )
        scores = list(itertools.chain.from_iterable(scores_by_candidate))
    else:
        labeled_df = training_rows(
            folds_df, features, col("units"), keep=["fold"]
        ).checkpoint()
        fit_args = itertools.product(candidates, range(n_folds))
        scores = map_concurrently(
            spark, lambda args: _score_fold(labeled_df, *args), fit_args, parallelism
        )
    trials = []
    for i, settings in enumerate(candidates):
        fold_maes, tree_counts = zip(*scores[i * n_folds : (i + 1) * n_folds])
        trials.append(Trial(settings, fmean(fold_maes), max(tree_counts)))
    return sorted(trials, key=lambda trial: trial.cv_mae)


def _score_fold(df: DataFrame, settings: TreeSettings, fold: int) -> tuple[float, int]:
    flagged_df = df.withColumn("held_out", col("fold") == fold)
    gbt = settings.estimator()
    gbt.setParams(validationIndicatorCol="held_out", validationTol=LEAST_IMPROVEMENT)
    model = gbt.fit(flagged_df)
    predictions = model.transform(flagged_df.filter("held_out"))
    return (
        RegressionEvaluator(metricName="mae").evaluate(predictions),
        model.getNumTrees,
    )
