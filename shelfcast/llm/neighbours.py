"""Approximate nearest neighbour search along several shifted Hilbert curves.

Each distinct vector is a *point*. Spark range-partitions the points by their key on each curve and
assigns row numbers. A query is compared with the points in a window around its position on each
curve, and the top matches from all windows are merged and ranked by exact distance. Points are
partitioned into pages of consecutive positions, so dense clusters and duplicates cause no skew.

The window size is calibrated by answering a sample of probe queries by brute force and choosing the
smallest window that meets the target recall. It stays small for clustered vectors. For vectors
without structure it grows with the table, and the search becomes more expensive than brute force.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    some,
    struct,
    xxhash64,
)

from shelfcast.defaults import SEED
from shelfcast.llm.arrays import from_list_array, concat_ranges, to_list_array
from shelfcast.llm.cluster import prepare_session, iter_sorted_groups, store, workspace
from shelfcast.llm.hilbert import Curve
from shelfcast.llm.texts import TextBlock
from shelfcast.llm.vectors import Packing
from shelfcast.operators.filters import union_batches
from shelfcast.operators.ordering import top_n_per_group, add_row_numbers
from shelfcast.sources.tables import records_to_df

NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"
MATCHES_SCHEMA = "asker long, point long, vec_id long, score double"
SMALLEST_PAGE, LARGEST_PAGE = 64, 4096
MAX_VALUES_PER_BATCH = 1 << 18
# Error bound for a squared distance from a matrix product, relative to the squared norms.
ROUNDING_TOLERANCE = 1e-12
# Each curve shuffles a copy of the vectors. This limits how many copies are on disk at once.
CURVES_PER_PASS = 2


@dataclass(frozen=True)
class SearchResult:
    """Search results and window calibration metrics.

    ``window`` is the number of points searched on either side of a query on each curve.
    ``recall`` is the fraction of the probe queries' true neighbours within that window.
    """

    neighbours: DataFrame
    n_points: int
    window: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    n_curves: int = 6,
    target_recall: float = 0.95,
    max_probes: int = 200,
    max_sample: int = 5000,
    seed: int = SEED,
) -> SearchResult:
    """Find each query's ``k`` nearest vectors by Euclidean distance, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. ``neighbours`` has
    ``query_id``, ``rank`` (1-based, ties broken by the smaller id), ``vec_id`` and ``score`` (the
    exact distance in double precision).

    Rows with a null id are dropped, as are vectors that are null, all zero, contain a null or
    non-finite value, or differ from the most common dimension among distinct vectors. Duplicate
    rows count once. The curves are fitted on at most ``max_sample`` vectors and the window is
    calibrated on at most ``max_probes`` queries, but every vector is indexed and every query is
    answered. Empty input produces empty output.
    """
    if k < 1 or n_curves < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "k and n_curves must be positive and target_recall within (0, 1]"
        )
    spark = vectors.sparkSession
    prepare_session(spark)
    packing = Packing.of(vectors, queries)
    # Fetch one extra match because a query may match itself.
    n_best = k + 1
    ranker = _TopKRanker(packing, n_best)

    with workspace() as materialize:
        queries = materialize(packing.usable_rows(queries))
        with workspace() as materialize_temp:
            points = materialize_temp(
                _deduplicate_vectors(packing.usable_rows(vectors), queries, n_best)
            )
            points, n_points = _filter_to_common_dimension(points)
            if not n_points:
                return SearchResult(
                    records_to_df(spark, [], NEIGHBOURS_SCHEMA), 0, 0, 1.0
                )

            randomized = points.orderBy(xxhash64("embedding", lit(seed)))
            sample = packing.matrix(randomized.limit(max_sample).toArrow()["embedding"])
            rng = np.random.default_rng(seed)
            curves = [Curve.fit(sample, rng) for _ in range(n_curves)]
            positions = materialize_temp(_rank_along_curves(points, curves, packing))

            probes = randomized.filter("asks").limit(max_probes).toArrow()
            curve_distances = _min_curve_distances(
                materialize_temp(_brute_force_search(points, probes, ranker)), positions
            )
            position_list = collect_list(struct("curve", "place")).alias("places")
            indexed = materialize(
                points.join(positions.groupBy("point").agg(position_list), "point")
            )

        window = max(
            n_best, int(np.quantile(curve_distances, target_recall, method="higher"))
        )
        candidates = union_batches(
            materialize(_search_windows(curve_points, n_points, window, ranker))
            for curve_points in _iter_curve_batches(indexed, n_curves)
        )
        top_matches = materialize(_top_k_matches(candidates.distinct(), n_best))

        query_points = indexed.filter("asks").select(
            col("point").alias("asker"), "embedding"
        )
        query_matches = (
            queries.withColumnRenamed("vec_id", "query_id")
            .join(query_points, "embedding")
            .join(top_matches, "asker")
            .filter(col("vec_id") != col("query_id"))
            .groupBy("query_id", "vec_id")
            .agg(F.min("score").alias("score"))
        )
        ranked = top_n_per_group(
            query_matches, ["query_id"], ["score", "vec_id"], k, "rank"
        )
        neighbours = store(ranked.select("query_id", "rank", "vec_id", "score"))
    return SearchResult(
        neighbours, n_points, window, float((curve_distances <= window).mean())
    )


@dataclass(frozen=True)
class _TopKRanker:
    """Finds the ``n_best`` nearest points to each query within a single task."""

    packing: Packing
    n_best: int

    def matches(self, queries: pa.Table, points: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield the ids and exact distances of each query's nearest points, including ties."""
        if not len(queries):
            return
        query_vectors, vectors = (
            self.packing.matrix(table["embedding"]) for table in (queries, points)
        )
        ids, id_offsets = from_list_array(points["ids"])
        for query_idx, point_idx in self._shortlist(query_vectors, vectors):
            scores = np.sqrt(
                ((vectors[point_idx] - query_vectors[query_idx]) ** 2).cumsum(axis=1)[
                    :, -1
                ]
            )
            n_ids = np.diff(id_offsets)[point_idx]
            yield pa.record_batch(
                {
                    "asker": np.repeat(queries["point"].to_numpy()[query_idx], n_ids),
                    "point": np.repeat(points["point"].to_numpy()[point_idx], n_ids),
                    "vec_id": ids[concat_ranges(id_offsets[point_idx], n_ids)],
                    "score": np.repeat(scores, n_ids),
                }
            )

    def _shortlist(
        self, query_vectors: np.ndarray, vectors: np.ndarray
    ) -> Iterator[tuple]:
        """Yield candidate index pairs, pruned with a matrix product allowing for rounding error.

        The query's squared norm is omitted from the squared distances, as it is constant per query.
        """
        squared_norms = (vectors**2).sum(axis=1)
        kth = min(self.n_best, len(vectors)) - 1
        queries_per_batch, pairs_per_batch = (
            max(1, MAX_VALUES_PER_BATCH // size) for size in vectors.shape
        )
        for query_start in range(0, len(query_vectors), queries_per_batch):
            query_batch = query_vectors[query_start : query_start + queries_per_batch]
            lower_bounds = (-2 * query_batch) @ vectors.T
            upper_bounds = lower_bounds + (1 + ROUNDING_TOLERANCE) * squared_norms
            lower_bounds += (1 - ROUNDING_TOLERANCE) * squared_norms
            upper_bounds.partition(kth, axis=1)
            cutoffs = upper_bounds[:, kth] + 2 * ROUNDING_TOLERANCE * (
                query_batch**2
            ).sum(axis=1)
            pairs = np.flatnonzero(
                ~(lower_bounds > cutoffs[:, None])
            ) + query_start * len(vectors)
            for pair_start in range(0, len(pairs), pairs_per_batch):
                yield np.divmod(
                    pairs[pair_start : pair_start + pairs_per_batch], len(vectors)
                )


def _deduplicate_vectors(
    vectors: DataFrame, queries: DataFrame, n_best: int
) -> DataFrame:
    """Return one row per distinct vector, with a query flag and the ids that can win a tiebreak."""
    # Query marker rows have a null id and rank first, so one shuffle ranks and groups all rows.
    combined = vectors.unionByName(
        queries.select("embedding").distinct(), allowMissingColumns=True
    )
    id_rank = dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        combined.withColumn("by_id", id_rank)
        .filter(col("by_id") <= n_best + 1)
        .groupBy("embedding")
        .agg(collect_set("vec_id").alias("ids"), some(isnull("vec_id")).alias("asks"))
        .withColumn("point", monotonically_increasing_id())
    )


def _filter_to_common_dimension(points: DataFrame) -> tuple[DataFrame, int]:
    """Return the points with the most common dimension among candidates, and their count."""
    byte_length = octet_length("embedding")
    length_counts = points.groupBy(byte_length.alias("size")).agg(
        count_if(F.size("ids") > 0).alias("n_candidates"), count("*").alias("n_points")
    )
    most_common = length_counts.orderBy(desc("n_candidates"), "size").first()
    return (
        (points.filter(byte_length == most_common["size"]), most_common["n_points"])
        if most_common
        else (points, 0)
    )


def _rank_along_curves(
    points: DataFrame, curves: list[Curve], packing: Packing
) -> DataFrame:
    """Return each point's 1-based position (``place``) along each ``curve``."""

    @arrow_udf("array<binary>")
    def compute_curve_keys(embeddings: pa.Array) -> pa.Array:
        vectors = packing.matrix(embeddings)
        keys = np.stack([curve.keys(vectors) for curve in curves], axis=1)
        flat_keys = TextBlock(
            keys.ravel(), np.arange(0, keys.size + 1, keys.shape[2])
        ).to_arrow()
        return to_list_array(
            flat_keys.cast(pa.binary()), np.arange(len(vectors) + 1) * len(curves)
        )

    keyed = points.select(
        "point",
        xxhash64("embedding").alias("tie"),
        posexplode(compute_curve_keys("embedding")).alias("curve", "key"),
    )
    numbered = add_row_numbers(keyed, ["curve"], ["key", "tie", "point"], "place")
    return numbered.select("curve", "point", "place")


def _iter_curve_batches(indexed: DataFrame, n_curves: int) -> Iterator[DataFrame]:
    """Yield the points with their ``curve`` and ``place``, ``CURVES_PER_PASS`` curves at a time."""
    curve_points = indexed.select("*", inline("places")).drop("places")
    for first_curve in range(0, n_curves, CURVES_PER_PASS):
        yield curve_points.filter(
            col("curve").between(first_curve, first_curve + CURVES_PER_PASS - 1)
        )


def _brute_force_search(
    points: DataFrame, probes: pa.Table, ranker: _TopKRanker
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from ranker.matches(probes, pa.table(batch))

    return _top_k_matches(
        points.filter(F.size("ids") > 0).mapInArrow(search_partition, MATCHES_SCHEMA),
        ranker.n_best,
    )


def _min_curve_distances(ground_truth: DataFrame, positions: DataFrame) -> np.ndarray:
    """Return the minimum position gap across curves between each probe and each true neighbour."""
    pairs = ground_truth.filter(col("asker") != col("point"))
    probe_positions = positions.toDF("curve", "asker", "own_place").join(
        broadcast(pairs), "asker"
    )
    gaps = (
        positions.join(broadcast(probe_positions), ["curve", "point"])
        .groupBy("asker", "vec_id")
        .agg(F.min(F.abs(col("place") - col("own_place"))).alias("gap"))
    )
    return np.array([row.gap for row in gaps.collect()] or [0])


def _search_windows(
    curve_points: DataFrame, n_points: int, window: int, ranker: _TopKRanker
) -> DataFrame:
    """Compare each query with every page that overlaps its windows and keep the top matches."""
    page_size = min(max(window // 2, SMALLEST_PAGE), LARGEST_PAGE)
    position = col("place")
    first_page = floor(greatest(position - window, lit(0)) / page_size)
    last_page = floor(least(position + window, lit(n_points)) / page_size)
    candidates = curve_points.filter(F.size("ids") > 0).withColumns(
        {"page": floor(position / page_size), "asks": lit(False)}
    )
    queries = curve_points.filter("asks").withColumn(
        "page", explode(sequence(first_page, last_page))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_sorted_groups(batches, "curve", "page", "asks")
        for _, page_chunks in groupby(chunks, lambda item: item[0][:2]):
            candidate_chunks = []
            for (_, _, is_query), chunk in page_chunks:
                if not is_query:
                    candidate_chunks.append(chunk)
                elif candidate_chunks:
                    yield from ranker.matches(
                        pa.table(chunk), pa.Table.from_batches(candidate_chunks)
                    )

    partitioned = candidates.unionByName(queries).repartition("curve", "page")
    matches = partitioned.sortWithinPartitions("curve", "page", "asks").mapInArrow(
        search_partition, MATCHES_SCHEMA
    )
    return _top_k_matches(matches.distinct(), ranker.n_best)


def _top_k_matches(matches: DataFrame, n_best: int) -> DataFrame:
    return top_n_per_group(matches, ["asker"], ["score", "vec_id"], n_best).drop(
        "row_no"
    )
