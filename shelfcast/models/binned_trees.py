"""Boosted trees and random forests for large tables, by MLlib's method and as MLlib's models.

MLlib keeps several objects per row, so a large table outgrows the cache and every pass reads it
back from disk. Here a row takes a byte per feature plus its target. One Spark job sums histograms
over all rows for one or two tree levels, and only these sums reach the driver.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import SEED
from shelfcast.models import blocks
from shelfcast.models.blocks import N_BINS
from shelfcast.sources.storage import scratch_folder, write_text
from shelfcast.sources.tables import records_to_df

# As in MLlib, bin edges are quantiles of about this many rows. The trees learn from all rows.
EDGE_SAMPLE_ROWS = 10_000

# Histograms double with every level. Deeper trees are left to MLlib, which grows them in parts.
MOST_LEVELS = 10

# A pass grows two levels while a core has at most this many additions to make for them. Beyond
# that, the extra counting takes longer than the Spark job that it saves.
MOST_PAIR_ADDITIONS = 40_000_000

# Boosting cuts the lineage of its residuals after this many trees.
CHECKPOINT_TREES = 25

# Blocks reach the cache as bytes. Serializing these once more would copy them on every pass.
CACHE = StorageLevel.MEMORY_AND_DISK_DESER

# Gains this close differ only by the order of summing. The first of such cuts is taken.
TIE_TOLERANCE = 1e-10

# A cut sends right the rows whose code in ``column`` is from ``first`` to before ``end``.
CUT = [
    ("feature", int),
    ("threshold", float),
    ("column", int),
    ("first", int),
    ("end", int),
]

TREES = "treeID int, metadata string, weights double"
NODES = """
    treeID int, nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: bigint, gain: double, leftChild: int, rightChild: int,
        split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


@dataclass(frozen=True)
class BinnedRows:
    """Cached blocks of training rows, the cuts to choose from, and the bins per column."""

    blocks: RDD
    cuts: np.ndarray
    widths: list[int]
    n_features: int
    rows_per_core: float


@contextmanager
def binned_rows(
    rows: DataFrame, n_numbers: int, n_indicators: int, n_rows: int, n_tasks: int
) -> Iterator[BinnedRows]:
    """Bin ``n_rows`` rows and cache them in ``n_tasks`` even parts for the duration of the block.

    Their columns are the numeric features, the indicators, ``label`` and perhaps ``fold``. Up to
    ``N_BINS - 1`` indicators share a column, which numbers the one that is set from 1, or is 0.
    """
    share = min(EDGE_SAMPLE_ROWS / n_rows, 1.0)
    sample = rows.select(rows.columns[:n_numbers]).sample(share, SEED).toArrow()
    edges = [_compute_bin_edges(column.to_numpy()) for column in sample.columns]
    cuts = [
        (feature, edge, feature, place + 1, N_BINS)
        for feature, limits in enumerate(edges)
        for place, edge in enumerate(limits)
    ]
    for number in range(n_indicators):
        column, place = divmod(number, N_BINS - 1)
        cuts.append((n_numbers + number, 0.5, n_numbers + column, place + 1, place + 2))
    edges += [
        np.arange(min(left, N_BINS - 1)) for left in range(n_indicators, 0, 1 - N_BINS)
    ]
    widths = [len(limits) + 1 for limits in edges]
    packed = rows.mapInArrow(partial(blocks.pack, edges=edges), blocks.PACKED)
    dealt = packed.repartitionById(n_tasks, packed["part"] + packed["number"])
    cached = dealt.rdd.mapPartitions(blocks.unpack).persist(CACHE)
    load = n_rows / min(n_tasks, cached.context.defaultParallelism)
    try:
        yield BinnedRows(
            cached, np.array(cuts, CUT), widths, n_numbers + n_indicators, load
        )
    finally:
        cached.unpersist()


class Tree:
    """A regression tree that grows a level at a time. Nodes are numbered as in `blocks`."""

    def __init__(
        self,
        rows: BinnedRows,
        settings: Estimator,
        number: int,
        held_out: int | None = None,
    ):
        self.held_out = held_out
        self.rows = rows
        self.min_leaf_rows = settings.getMinInstancesPerNode()
        self.n_drawn = math.ceil(
            float(settings.getFeatureSubsetStrategy()) * rows.n_features
        )
        self.seed = (settings.getSeed() % 2**32, number)
        self.chance = np.random.default_rng(self.seed).spawn(1)[0]
        self.routes, self.splits, self.totals = [], {}, []
        self.histograms = None
        self.pairs = None
        self.open_nodes = [0]

    def grow(self, counted: np.ndarray) -> None:
        """Split each open node where most squared error is removed, given `blocks.histograms`."""
        if self.routes:
            children = np.stack([self.histograms - counted, counted], axis=2)
            counted = children.reshape(2, -1, *counted.shape[2:])
        else:
            self.totals.append(counted[:, :, 0].sum(axis=-1))
        cuts, whole = self.rows.cuts, self.totals[-1]
        below = np.pad(counted.cumsum(axis=-1), [(0, 0)] * 3 + [(1, 0)])
        ends, starts = (
            below[:, :, cuts["column"], cuts[side]] for side in ("end", "first")
        )
        right = ends - starts
        left = whole[:, :, None] - right
        gains = self._gains(left, right)
        totals = np.zeros((2, 2 * whole.shape[1]))
        level = []
        totals[:, ::2] = whole
        for node in self.open_nodes:
            if not gains[node].any():
                continue
            best = (gains[node] >= gains[node].max() * (1 - TIE_TOLERANCE)).argmax()
            feature, threshold, column, first, end = cuts[best].item()
            if right[0, node, best] <= left[0, node, best]:
                sides = [2 * node, 2 * node + 1]
                start = first
                span = end - first - 1
            else:
                sides = [2 * node + 1, 2 * node]
                start = end
                span = 255 - (end - first)
            totals[:, sides] = np.column_stack(
                [left[:, node, best], right[:, node, best]]
            )
            self.splits[len(self.routes), node] = (
                feature,
                threshold,
                gains[node, best],
                sides,
            )
            level.append((node, column, start, span))
        self.routes.append(level)
        self.totals.append(totals)
        self.histograms = counted
        self.open_nodes = [2 * node + side for node, *_ in level for side in (0, 1)]

    def grow_twice(self, pairs: np.ndarray) -> None:
        """`grow` two levels, given `blocks.pair_histograms`. All levels above must have come so."""
        if self.routes:
            counted = pairs.reshape(len(pairs), -1, 3)
            pairs = np.dstack([self.pairs - counted.sum(axis=2), counted]).reshape(
                len(pairs), -1
            )
        self.pairs, widths = pairs, self.rows.widths
        smaller = pairs[:, 1::2] if self.routes else pairs
        all_rows = [(node, 0, 0, 255) for node in range(smaller.shape[1])]
        self.grow(blocks.child_histograms(smaller, widths, all_rows))
        if self.open_nodes:
            self.grow(blocks.child_histograms(pairs, widths, self.routes[-1]))

    def leaf_means(self) -> np.ndarray:
        """The prediction for each node that `blocks.descend` can end at."""
        counts, sums = self.totals[-1]
        return sums / np.maximum(counts, 1)

    def nodes(self, level: int = 0, node: int = 0, number: int = 0) -> list[dict]:
        """A subtree's nodes as MLlib stores them. Impurities are not measured, only their gains."""
        count, total = self.totals[level][:, node]
        feature, threshold, gain, sides = self.splits.get(
            (level, node), (-1, None, -1.0, [])
        )
        children, below = [], []
        for child in sides:
            children.append(number + 1 + len(below))
            below += self.nodes(level + 1, child, children[-1])
        record = {
            "id": number,
            "prediction": total / max(count, 1),
            "impurity": math.nan,
            "impurityStats": [count, total, math.nan],
            "rawCount": int(count),
            "gain": gain,
            **dict(zip(("leftChild", "rightChild"), children or (-1, -1))),
            "split": {
                "featureIndex": feature,
                "leftCategoriesOrThreshold": [threshold] if sides else [],
                "numCategories": -1,
            },
        }
        return [record, *below]

    def _gains(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        places = self.chance.random((left.shape[1], self.rows.n_features)).argsort()
        allowed = (places < self.n_drawn)[:, self.rows.cuts["feature"]]
        allowed &= np.minimum(left[0], right[0]) >= self.min_leaf_rows
        n_left = np.maximum(left[0], 1)
        n_right = np.maximum(right[0], 1)
        apart = left[1] / n_left - right[1] / n_right
        return allowed * n_left * n_right * np.square(apart / (n_left + n_right))


class Residuals:
    """The cached blocks of a boosting fit, which are replaced as its trees are applied."""

    def __init__(self, rows: BinnedRows):
        self.blocks, self.cached = rows.blocks, []

    def update(
        self, change: Callable[[blocks.Block], blocks.Block], n_trees: int
    ) -> None:
        """Apply ``change``, which leaves the residuals of the first ``n_trees`` trees."""
        while len(self.cached) > 1:
            self.cached.pop(0).unpersist()
        self.blocks = self.blocks.map(change).persist(CACHE)
        self.cached.append(self.blocks)
        if n_trees % CHECKPOINT_TREES == 0:
            self.blocks.checkpoint()

    def close(self) -> None:
        """Free the cache."""
        for stale in self.cached:
            stale.unpersist()


def boost(rows: BinnedRows, settings: GBTRegressor) -> list[Tree]:
    """Boost trees on the squared error."""
    trees = []
    with closing(Residuals(rows)) as residuals:
        for number in range(settings.getMaxIter()):
            trees.append(Tree(rows, settings, number))
            ((routes, amounts),) = _build_boosting_steps(
                trees[-1:], residuals.blocks, settings, number
            )
            residuals.update(
                partial(blocks.subtract, routes=routes, amounts=amounts), len(trees)
            )
    return trees


def cross_validate(
    rows: BinnedRows, settings: GBTRegressor, n_folds: int
) -> list[tuple[float, int]]:
    """For each fold, its MAE under trees boosted on the other folds, and how many were kept.

    The fits share their passes. Each stops early by its own fold and the ``validationTol``.
    """
    least_errors = dict.fromkeys(range(n_folds), math.inf)
    scores = {}
    with closing(Residuals(rows)) as residuals:
        for number in range(settings.getMaxIter()):
            if not (folds := list(least_errors)):
                break
            trees = [Tree(rows, settings, number, fold) for fold in folds]
            steps = dict(
                zip(
                    folds,
                    _build_boosting_steps(trees, residuals.blocks, settings, number),
                )
            )
            residuals.update(partial(blocks.subtract_by_fold, steps=steps), number + 1)
            for fold, sums in zip(
                folds, residuals.blocks.map(blocks.fold_errors).reduce(add)
            ):
                squared, absolute = (sums[1:] / sums[0]).tolist()
                if least_errors[fold] - squared < settings.getValidationTol() * max(
                    squared, 0.01
                ):
                    del least_errors[fold]
                else:
                    least_errors[fold], scores[fold] = squared, (absolute, number + 1)
    return list(scores.values())


def fit_binned(
    spark: SparkSession, rows: BinnedRows, settings: Estimator
) -> tuple[Model, np.ndarray | None]:
    """Fit the boosted trees or the random forest that an MLlib estimator describes.

    Boosted trees that each saw every row come with how much each lowered the mean squared error.
    """
    if isinstance(settings, RandomForestRegressor):
        rate = settings.getSubsamplingRate()
        poisson = [math.exp(-rate) * rate**k / math.factorial(k) for k in range(8)]
        trees = [
            Tree(rows, settings, number) for number in range(settings.getNumTrees())
        ]
        _grow(trees, rows.blocks, settings.getMaxDepth(), list(accumulate(poisson)))
        weights = [1.0] * len(trees)
        return (
            _to_mllib_model(
                spark, RandomForestRegressionModel, settings, trees, weights
            ),
            None,
        )
    trees = boost(rows, settings)
    weights = [_boosting_weight(settings, number) for number in range(len(trees))]
    drops = _error_drops(trees, weights) if settings.getSubsamplingRate() == 1 else None
    return _to_mllib_model(spark, GBTRegressionModel, settings, trees, weights), drops


def can_fit(estimator: Estimator) -> bool:
    """Whether `fit_binned` honours every setting in which ``estimator`` leaves its defaults."""
    if not isinstance(estimator, GBTRegressor | RandomForestRegressor):
        return False
    honoured = {
        "maxIter",
        "numTrees",
        "maxDepth",
        "stepSize",
        "subsamplingRate",
        "seed",
    }
    honoured |= {"featureSubsetStrategy", "minInstancesPerNode"}
    changed = _params(estimator).items() - _params(type(estimator)()).items()
    columns = estimator.getFeatureSubsetStrategy()
    is_share = columns == "1.0" or columns.startswith("0.")
    is_shallow = 0 < estimator.getMaxDepth() <= MOST_LEVELS
    return is_share and is_shallow and dict(changed).keys() <= honoured


def _build_boosting_steps(
    trees: Sequence[Tree], residuals: RDD, settings: GBTRegressor, number: int
) -> list[blocks.BoostingStep]:
    share = settings.getSubsamplingRate()
    _grow(trees, residuals, settings.getMaxDepth(), [1 - share] if share < 1 else [])
    return [
        (tree.routes, _boosting_weight(settings, number) * tree.leaf_means())
        for tree in trees
    ]


def _grow(trees: Sequence[Tree], data: RDD, depth: int, chances: list[float]) -> None:
    rows, level = trees[0].rows, 0
    n_paired = _count_paired_levels(rows, len(trees), depth)
    n_stages = 1 if data.getNumPartitions() <= 32 else 2
    while level < depth and (growing := [tree for tree in trees if tree.open_nodes]):
        if level < n_paired:
            count = blocks.pair_histograms
            grow = Tree.grow_twice
            level = level + 2
        else:
            count = blocks.histograms
            grow = Tree.grow
            level = level + 1
        so_far = [(tree.seed, tree.routes, tree.held_out) for tree in growing]
        sums = data.mapPartitions(
            partial(count, trees=so_far, widths=rows.widths, chances=chances)
        )
        for tree, counted in zip(growing, sums.treeReduce(add, n_stages)):
            grow(tree, counted)
    for tree in trees:
        tree.histograms = tree.pairs = None


def _count_paired_levels(rows: BinnedRows, n_trees: int, depth: int) -> int:
    """How many of the top levels are grown two to a pass."""
    _, sizes = blocks.paired_column_groups(rows.widths)
    tables = [first * second for first, second in combinations(sizes, 2)] * n_trees
    if not 0 < len(tables) * rows.rows_per_core <= MOST_PAIR_ADDITIONS:
        return 0
    n_cells = [
        blocks.count_paired_nodes(level) * sum(tables)
        for level in range(0, depth - 1, 2)
    ]
    return 2 * sum(n <= blocks.MOST_PAIR_CELLS for n in n_cells)


def _boosting_weight(settings: GBTRegressor, number: int) -> float:
    """MLlib applies the first tree fully, then steps along the gradient: twice the residual."""
    return 2 * settings.getStepSize() if number else 1.0


def _error_drops(trees: Sequence[Tree], weights: Sequence[float]) -> np.ndarray:
    """Taking w times their mean m from residuals lowers their mean square by w * (2 - w) * m * m.

    The first tree is measured against predicting the overall mean.
    """
    n_rows, total = trees[0].totals[0][:, 0]
    drops = []
    for tree, weight in zip(trees, weights):
        means = tree.leaf_means() - (0 if drops else total / n_rows)
        drops.append(
            weight * (2 - weight) * (tree.totals[-1][0] @ np.square(means)) / n_rows
        )
    return np.array(drops)


def _compute_bin_edges(sample: np.ndarray) -> np.ndarray:
    values, counts = np.unique(sample, return_counts=True)
    middles = (values[:-1] + values[1:]) / 2
    so_far = counts.cumsum()
    if len(values) <= N_BINS:
        return middles
    edges = []
    for middle, before, after in zip(middles, so_far, so_far[1:]):
        target = (len(edges) + 1) * len(sample) / N_BINS
        if abs(before - target) < abs(after - target):
            edges.append(middle)
    return np.array(edges)


def _params(estimator: Estimator) -> dict[str, object]:
    return {param.name: value for param, value in estimator.extractParamMap().items()}


def _to_mllib_model(
    spark: SparkSession,
    kind: type,
    settings: Estimator,
    trees: list[Tree],
    weights: list[float],
) -> Model:
    """Hand trees to MLlib through its format for saved models, which it keeps readable."""

    def metadata(name: str, params: dict[str, object]) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "uid": settings.uid,
        }
        sizes = {"numFeatures": trees[0].rows.n_features, "numTrees": len(trees)}
        origin = {"timestamp": 0, "sparkVersion": spark.version}
        return json.dumps(
            header | origin | sizes | {"paramMap": params, "defaultParamMap": {}}
        )

    of_tree = metadata("DecisionTreeRegressionModel", {})
    listed = [
        {"treeID": n, "metadata": of_tree, "weights": w} for n, w in enumerate(weights)
    ]
    nodes = [
        {"treeID": n, "nodeData": node}
        for n, t in enumerate(trees)
        for node in t.nodes()
    ]
    tables = {
        "treesMetadata": records_to_df(spark, listed, TREES),
        "data": records_to_df(spark, nodes, NODES),
    }
    of_model = metadata(kind.__name__, _params(settings))
    with scratch_folder(spark) as folder:
        write_text(spark, f"{folder}/metadata/part-00000", of_model)
        for name, table in tables.items():
            table.coalesce(1).write.parquet(f"{folder}/{name}")
        return kind.load(folder)
