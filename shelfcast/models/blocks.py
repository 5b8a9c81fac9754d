"""Executor-side operations on blocks of training rows with binned features.

A block is ``(key, codes, targets, folds)``: a key that seeds its sampling, a matrix of one-byte
bin codes with shape (columns, rows), and each row's target and fold. A tree is represented by its
``routes``: per level, a ``(node, column, start, span)`` for each split node. Rows where
``(code - start) % 256 <= span`` are routed to node ``2 * node + 1``, which is always the smaller
child. All other rows, including those in leaves, are routed to node ``2 * node``.

During cross-validation, targets become a mapping from each held-out fold to its fit's residuals.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_BINS = 32
BLOCK_ROWS = 100_000
PACKED = "part int, number int, codes binary, targets binary, folds binary"

# Maximum cells in the joint histogram of a column group, so that it fits in a core's CPU cache.
MOST_CELLS = 1 << 14

# A task's `pair_histograms` cells use 16-bit indices and take at most 1 MB.
MOST_PAIR_CELLS = 1 << 16

# Above this many splits per level, a per-row lookup is faster than testing each split on all rows.
MOST_TESTED_SPLITS = 24

Block = tuple[
    tuple[int, int], np.ndarray, np.ndarray | dict[int, np.ndarray], np.ndarray
]
Routes = Sequence[Sequence[tuple[int, int, int, int]]]

# A boosting step: a tree's routes and its leaf values.
BoostingStep = tuple[Routes, np.ndarray]

# A partially grown tree: its seed, its current routes and its held-out fold, if any.
GrowingTree = tuple[tuple[int, int], Routes, int | None]


def pack(
    batches: Iterable[pa.RecordBatch], edges: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin the leading columns by their ``edges`` and yield one `PACKED` row per block."""
    for block_id, table in enumerate(_coalesce_batches(batches)):
        codes = np.zeros((len(edges), table.num_rows), np.uint8)
        for column_codes, column, column_edges in zip(codes, table.columns, edges):
            values = column.to_numpy()
            for edge in column_edges:
                column_codes += values > edge
        folds = (
            table["fold"].to_numpy() if "fold" in table.column_names else np.empty(0)
        )
        arrays = {"codes": codes, "targets": table["label"].to_numpy(), "folds": folds}
        key = {
            "part": np.int32([TaskContext.get().partitionId()]),
            "number": np.int32([block_id]),
        }
        yield pa.record_batch(
            key | {name: [array.tobytes()] for name, array in arrays.items()}
        )


def unpack(packed: Iterable[tuple[int, int, bytes, bytes, bytes]]) -> Iterator[Block]:
    """Deserialize a partition of `PACKED` rows into blocks."""
    for partition_id, block_id, codes, targets, folds in packed:
        targets = np.frombuffer(targets)
        codes = np.frombuffer(codes, np.uint8).reshape(-1, len(targets))
        yield (partition_id, block_id), codes, targets, np.frombuffer(folds, np.int16)


def route_to_nodes(codes: np.ndarray, routes: Routes) -> np.ndarray:
    """Return each row's node index after applying every level of ``routes``."""
    nodes = np.zeros(codes.shape[1], np.min_scalar_type(2 ** len(routes) - 1))
    for level_routes in routes:
        if len(level_routes) > MOST_TESTED_SPLITS:
            branches = _lookup_branches(codes, nodes, level_routes, 2 ** len(routes))
        else:
            branches = np.zeros(len(nodes), bool)
            for node, column, start, span in level_routes:
                branches |= (nodes == node) & (codes[column] - start <= span)
        nodes += nodes
        nodes += branches
    return nodes


def histograms(
    blocks: Iterable[Block],
    trees: Sequence[GrowingTree],
    widths: Sequence[int],
    chances: Sequence[float],
) -> Iterator[np.ndarray]:
    """Aggregate row counts and target sums by tree, node, column and bin.

    All trees must have the same depth, and each excludes its held-out fold, if any. Below the
    root, only the smaller children are aggregated. ``chances[k]`` is the probability that a tree
    samples a row at most k times; if ``chances`` is empty, each row is used exactly once. Sampling
    is seeded, so it is identical on every pass.
    ``widths`` holds each column's bin count. A row is counted once per group in `column_groups`.
    """
    n_nodes = max(2 ** len(trees[0][1]) // 2, 1)
    groups = column_groups(widths, MOST_CELLS // n_nodes)
    sizes = [math.prod(group.values()) for group in groups]
    joint_tables = [[np.zeros((2, n_nodes * size)) for size in sizes] for _ in trees]
    bootstrap_table = _build_bootstrap_table(chances)
    for block in blocks:
        group_codes = [_combine_bin_codes(block[1], group) for group in groups]
        for tables, tree in zip(joint_tables, trees):
            row_idx, nodes, weights, targets = _select_histogram_rows(
                block, tree, bootstrap_table, 2
            )
            parents = (nodes >> 1).astype(np.uint16)
            for (counts, sums), codes, size in zip(tables, group_codes, sizes):
                cells = (parents * size + codes.take(row_idx)).astype(np.intp)
                counts += np.bincount(cells, weights, len(counts))
                sums += np.bincount(cells, targets, len(sums))
    yield np.stack(
        [_marginalise_histograms(tables, groups, n_nodes) for tables in joint_tables]
    )


def pair_histograms(
    blocks: Iterable[Block],
    trees: Sequence[GrowingTree],
    widths: Sequence[int],
    chances: Sequence[float],
) -> Iterator[np.ndarray]:
    """Like `histograms`, but concatenate a joint table for each pair of `paired_column_groups`.

    These tables determine the child histograms for any split of a node, so one pass covers two
    levels. Below the root, the first of every four nodes is skipped because it can be derived by
    subtraction from their grandparent. A cell's real part is its count, its imaginary part its sum.
    """
    n_nodes = count_paired_nodes(len(trees[0][1]))
    groups, sizes = paired_column_groups(widths)
    pairs = list(combinations(range(len(groups)), 2))
    end_offsets = np.cumsum([sizes[first] * sizes[second] for first, second in pairs])
    tables = np.zeros((len(trees), end_offsets[-1] * n_nodes), complex)
    bootstrap_table = _build_bootstrap_table(chances)
    for block in blocks:
        group_codes = [_combine_bin_codes(block[1], group) for group in groups]
        for table, tree in zip(tables, trees):
            row_idx, nodes, weights, targets = _select_histogram_rows(
                block, tree, bootstrap_table, 4
            )
            values = np.empty(len(row_idx), complex)
            values.real, values.imag = 1 if weights is None else weights, targets
            node_offsets = nodes - (nodes >> 2) - (nodes > 0)
            bin_offsets = [codes.take(row_idx) * n_nodes for codes in group_codes]
            for (first, second), pair_table in zip(
                pairs, np.split(table, end_offsets * n_nodes)
            ):
                cells = (
                    bin_offsets[first] * sizes[second]
                    + bin_offsets[second]
                    + node_offsets
                )
                np.add.at(pair_table, cells.astype(np.intp), values)
    yield tables.reshape(len(trees), -1, n_nodes)


def count_paired_nodes(level: int) -> int:
    """Return the number of nodes that `pair_histograms` aggregates at ``level``."""
    return max(2**level * 3 // 4, 1)


def paired_column_groups(
    widths: Sequence[int],
) -> tuple[list[dict[int, int]], list[int]]:
    """Return `column_groups` of at most ``N_BINS`` bin combinations each, and their sizes."""
    groups = column_groups(widths, N_BINS)
    return groups, [math.prod(group.values()) for group in groups]


def child_histograms(
    pairs: np.ndarray,
    widths: Sequence[int],
    level_routes: Sequence[tuple[int, int, int, int]],
) -> np.ndarray:
    """Derive `histograms` for the rows that match ``level_routes`` from `pair_histograms`."""
    (groups, sizes), n_nodes = paired_column_groups(widths), pairs.shape[1]
    masks = [np.zeros((size, n_nodes)) for size in sizes]
    for group, size, mask in zip(groups, sizes, masks):
        codes = dict(
            zip(group, np.unravel_index(np.arange(size), list(group.values())))
        )
        for node, column, start, span in level_routes:
            if column in group:
                mask[:, node] = (codes[column] - start) % 256 <= span
    totals = [np.zeros((size, n_nodes), complex) for size in sizes]
    offset = 0
    for first, second in combinations(range(len(groups)), 2):
        n_cells = sizes[first] * sizes[second]
        table = pairs[offset : offset + n_cells].reshape(
            sizes[first], sizes[second], n_nodes
        )
        offset += n_cells
        for current, other, cells in (
            (first, second, table),
            (second, first, table.swapaxes(0, 1)),
        ):
            if masks[current].any():
                masked = cells * masks[current][:, None]
                totals[other] += masked.sum(axis=0)
                # Any pair gives the split group's own histogram, so add it from only one.
                if other == (current + 1) % len(groups):
                    totals[current] += masked.sum(axis=1)
    return _marginalise_histograms(
        [np.stack([total.real.T, total.imag.T]) for total in totals], groups, n_nodes
    )


def column_groups(widths: Sequence[int], max_cells: int) -> list[dict[int, int]]:
    """Pack columns into ``{column: width}`` groups of at most ``max_cells`` bin combinations."""
    groups = []
    for column, width in sorted(enumerate(widths), key=lambda pair: -pair[1]):
        candidates = [
            group for group in groups if math.prod(group.values()) * width <= max_cells
        ]
        if candidates:
            candidates[0][column] = width
        else:
            groups.append({column: width})
    return groups


def subtract(block: Block, routes: Routes, amounts: np.ndarray) -> Block:
    """Subtract each row's leaf value from its target."""
    key, codes, targets, folds = block
    return key, codes, targets - amounts.take(route_to_nodes(codes, routes)), folds


def subtract_by_fold(block: Block, steps: Mapping[int, BoostingStep]) -> Block:
    """Apply `subtract` for each held-out fold in ``steps``, dropping other folds' residuals."""
    key, codes, _, folds = block
    residuals = {
        fold: _get_targets(block, fold)
        - leaf_values.take(route_to_nodes(codes, routes))
        for fold, (routes, leaf_values) in steps.items()
    }
    return key, codes, residuals, folds


def fold_errors(block: Block) -> np.ndarray:
    """Return each fold's held-out row count, sum of squared errors and sum of absolute errors."""
    _, _, residuals, folds = block
    errors = [values[folds == fold] for fold, values in residuals.items()]
    return np.array(
        [[len(err), np.square(err).sum(), np.abs(err).sum()] for err in errors]
    )


def _get_targets(block: Block, held_out: int | None) -> np.ndarray:
    _, _, targets, _ = block
    return targets[held_out] if isinstance(targets, dict) else targets


def _build_bootstrap_table(chances: Sequence[float]) -> np.ndarray:
    counts = np.diff(np.round(np.array([0, *chances, 1]) * 2**16)).astype(int)
    return (
        np.repeat(np.arange(len(counts), dtype=float), counts)
        if chances
        else np.empty(0)
    )


def _select_histogram_rows(
    block: Block, tree: GrowingTree, bootstrap_table: np.ndarray, node_group_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray]:
    """Return the indices, nodes, sample weights and weighted targets of a tree's sampled rows.

    The weights are None if each row counts once. Below the root, rows in the first of every
    ``node_group_size`` nodes are excluded.
    """
    (key, codes, _, folds), (seed, routes, held_out) = block, tree
    nodes = route_to_nodes(codes, routes)
    mask = nodes & (node_group_size - 1) >= bool(routes)
    if held_out is not None:
        mask &= folds != held_out
    if len(bootstrap_table):
        random_bits = np.random.PCG64([*seed, *key]).random_raw(len(nodes) // 4 + 1)
        draws = random_bits.view(np.uint16)[: len(nodes)]
        mask &= draws >= int(bootstrap_table.searchsorted(1))
    row_idx = np.flatnonzero(mask)
    weights = None
    targets = _get_targets(block, held_out).take(row_idx)
    if len(bootstrap_table) and bootstrap_table[-1] > 1:
        weights = bootstrap_table.take(draws.take(row_idx))
        targets *= weights
    return row_idx, nodes.take(row_idx), weights, targets


def _lookup_branches(
    codes: np.ndarray,
    nodes: np.ndarray,
    splits: Sequence[tuple[int, int, int, int]],
    n_nodes: int,
) -> np.ndarray:
    split_nodes, columns, starts, spans = np.array(splits).T
    offsets = np.zeros(n_nodes, np.intp)
    branches = np.zeros((n_nodes, N_BINS), bool)
    offsets[split_nodes] = columns * len(nodes)
    branches[split_nodes] = (np.arange(N_BINS) - starts[:, None]) % 256 <= spans[
        :, None
    ]
    nodes = nodes.astype(np.intp)
    return branches.take(
        nodes * N_BINS + codes.take(offsets.take(nodes) + np.arange(len(nodes)))
    )


def _combine_bin_codes(codes: np.ndarray, group: dict[int, int]) -> np.ndarray:
    combined = np.zeros(codes.shape[1], np.uint16)
    for column, width in group.items():
        combined *= width
        combined += codes[column]
    return combined


def _marginalise_histograms(
    tables: list[np.ndarray], groups: list[dict[int, int]], n_nodes: int
) -> np.ndarray:
    totals = np.zeros((2, n_nodes, sum(map(len, groups)), N_BINS))
    for table, group in zip(tables, groups):
        for column, width in group.items():
            table = table.reshape(2, n_nodes, width, -1)
            totals[:, :, column, :width] = table.sum(axis=3)
            table = table.sum(axis=2)
    return totals


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)
