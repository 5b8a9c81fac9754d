"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from shelfcast.llm.cluster import prepare_session, store, workspace


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Return ``node`` and ``component`` for a graph given as a two-column edge list.

    Each component is labeled with its smallest node, which is omitted from the output. Tasks first
    contract about ``links_per_task`` edges at a time into stars. Each iteration then sets every
    node's parent to its smallest neighbor, applies pointer jumping and relabels the other edges
    with their endpoints' parents, until only stars remain (Liu and Tarjan, 2019). The edge count
    never grows, and a path of n nodes takes about log n iterations. Each iteration is
    materialized, which lets Spark split joins skewed by high-degree nodes.
    """
    prepare_session(edges.sparkSession)
    with workspace() as store_temp:
        edges = store_temp(edges.toDF("high", "low"))
        n_tasks = max(1, -(-edges.count() // links_per_task))
        contract = partial(_contract_edges, limit=links_per_task)
        edges = store_temp(
            edges.coalesce(n_tasks).mapInArrow(contract, "high long, low long")
        )
        while True:
            parents = store(
                edges.groupBy("high").agg(F.min("low")).toDF("node", "component")
            )
            edges = store_temp(_relabel_edges(edges, parents))
            if edges.filter("moved").isEmpty():
                return parents


def _relabel_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    is_parent_edge = col("low") == col("below_high")
    src = when(is_parent_edge, col("high")).otherwise(col("below_high"))
    dst = coalesce("below_low", "low")
    return (
        edges.join(parents.toDF("high", "below_high"), "high")
        .join(parents.toDF("low", "below_low"), "low", "left")
        .filter(src != dst)
        .select(
            greatest(src, dst).alias("high"),
            least(src, dst).alias("low"),
            (~is_parent_edge | col("below_low").isNotNull()).alias("moved"),
        )
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer = np.zeros((0, 2), np.int64)
    for batch in batches:
        buffer = np.concatenate(
            [buffer, np.column_stack([batch["high"], batch["low"]])]
        )
        while len(buffer) >= limit:
            yield _to_star_edges(buffer[:limit])
            buffer = buffer[limit:]
    yield _to_star_edges(buffer)


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(-1, 2)
    while len(endpoints):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[roots[is_leaf]]})
