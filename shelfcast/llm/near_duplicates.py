"""Near-duplicate detection with LSH over HyperMinHash sketches and exact Jaccard verification.

1. Exact duplicates are removed first, so each distinct text is processed once.
2. Documents that match on a band of registers share an LSH bucket. Buckets with the same minimum
   id (the leader) form a group, so a text is shuffled once per leader, not once per band or pair.
3. Each task filters a group's candidate pairs by band, then by estimated similarity, then by exact
   similarity. It emits only enough edges to connect the matching documents.
4. A group too large for one task is split into blocks, and each block is processed together with
   the leader. For near duplicates of a single text this is sufficient, and the cost is linear.
5. If an oversized group still has several components, cross-block edges may be missing. Similar
   sets share one of their rarest shingles (prefix filtering), so its members are regrouped by those
   shingles. Only members outside a new group's largest component are compared with other blocks.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from shelfcast.llm import hyperminhash
from shelfcast.llm.arrays import (
    from_list_array,
    matrix_to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_list_array,
)
from shelfcast.llm.cluster import (
    Materializer,
    select_unique_documents,
    iter_sorted_groups,
    store,
    with_text_columns,
    workspace,
)
from shelfcast.llm.components import connected_components
from shelfcast.llm.texts import WHITE_SPACE_DELIMITED_WORDS, TextBlock

# A pair is verified unless its estimate is this many standard errors below the threshold.
ESTIMATE_MARGIN = 5.5
TILE_KEYS = ("leader", "block", "other_block")


@dataclass(frozen=True)
class SimilaritySettings:
    """Jaccard threshold, shingle size and maximum LSH false-negative rate at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    max_miss: float = 5e-6

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be within (0, 1] and shingle_words positive"
            )

    def reached(self, intersections: np.ndarray, unions: np.ndarray) -> np.ndarray:
        """Check each ratio against the threshold, using integer arithmetic so exact ties pass."""
        ratio = Fraction(round(self.threshold * 10**6), 10**6)
        return intersections * ratio.denominator >= unions * ratio.numerator


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_shingles: int = 300_000,
) -> DataFrame:
    """Cluster documents into connected components of near duplicates.

    Texts are split on ASCII whitespace and A to Z are lowercased. Each document is represented by
    its set of shingles, or by its whole word sequence if it is shorter than one shingle. Two
    documents match if the Jaccard similarity of their sets meets the threshold. A null or blank
    text has an empty set and matches nothing, not even an identical text.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the component) and
    ``kept`` (true for that document). A task holds two blocks of about ``block_shingles`` shingles.

    Other columns and rows with a null id are ignored. Rows are deduplicated by id, keeping the
    maximum text. Empty input produces empty output.
    """
    docs = select_unique_documents(docs)
    with workspace() as materialize:
        hashed_docs = docs.withColumn("digest", unhex(sha2("text", 256)))
        sketches = materialize(sketch_documents(hashed_docs, similarity).drop("text"))
        non_empty = sketches.filter(col("n_shingles") > 0)
        exact_duplicates = materialize(
            _duplicates_with_min_id(non_empty, "digest", "original", materialize)
            .filter(col("doc_id") != col("original"))
            .select("doc_id", "original")
        )
        deduplicated = non_empty.join(exact_duplicates, "doc_id", "anti")
        component_maps = _find_components(
            deduplicated, docs, similarity, block_shingles, materialize
        )

        labelled = sketches.join(exact_duplicates, "doc_id", "left").select(
            "doc_id", "n_shingles", coalesce("original", "doc_id").alias("node")
        )
        for component_map in component_maps:
            labelled = _relabel_nodes(labelled, component_map)
        labelled = labelled.select(
            "doc_id", "n_shingles", col("node").alias("component_id")
        )
        return store(labelled.withColumn("kept", col("doc_id") == col("component_id")))


def sketch_documents(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Add ``n_shingles``, the 512-byte sketch ``registers`` and the LSH keys ``bands``."""
    band_width = hyperminhash.choose_band_width(
        similarity.threshold, similarity.max_miss
    )

    def sketch_block(block: TextBlock) -> tuple:
        rows, hashes = _hash_distinct_shingles(block, similarity.shingle_words)
        sizes = np.bincount(rows, minlength=len(block))

        registers = hyperminhash.build_sketches(rows, hashes, len(block))
        # Salt the band keys of sets so small that only an identical set can meet the threshold.
        exact_only = ~similarity.reached(sizes, sizes + 1)[rows]
        salts = np.zeros(len(block), np.uint64)
        np.add.at(salts, rows[exact_only], hashes[exact_only])
        bands = hyperminhash.band_keys(registers, band_width) + salts[:, None]
        return (
            sizes,
            [row.tobytes() for row in registers],
            matrix_to_list_array(bands.view(np.int64)),
        )

    return with_text_columns(
        docs, sketch_block, "n_shingles long, registers binary, bands array<long>"
    )


def _find_components(
    sketches: DataFrame,
    docs: DataFrame,
    similarity: SimilaritySettings,
    block_shingles: int,
    materialize: Materializer,
) -> list[DataFrame]:
    """Return `connected_components` mappings that, applied in order, label each document."""
    banded = sketches.select("doc_id", "n_shingles", explode("bands").alias("band"))
    members = materialize(
        _duplicates_with_min_id(banded, "band", "leader", materialize)
        .drop("band")
        .distinct()
    )
    candidate_docs = materialize(
        sketches.join(members, "doc_id", "semi")
        .drop("digest")
        .hint("shuffle_hash")
        .join(docs, "doc_id")
    )

    def cluster_tiles(tiles: DataFrame) -> DataFrame:
        tile_docs = tiles.select(*TILE_KEYS, "doc_id", "node").join(
            candidate_docs, "doc_id"
        )
        sorted_docs = tile_docs.repartition(*TILE_KEYS).sortWithinPartitions(
            *TILE_KEYS, "doc_id"
        )
        edges = sorted_docs.mapInArrow(
            partial(_find_tile_edges, similarity), "node long, root long"
        )
        return connected_components(edges)

    def count_blocks(total_weight: Column) -> Column:
        return ceil(total_weight / block_shingles)

    def filter_to_disconnected_groups(group_members: DataFrame) -> DataFrame:
        component_stats = group_members.groupBy("leader", "node").agg(
            F.sum(weight).alias("weight"), F.min("n_shingles").alias("smallest")
        )
        group_stats = component_stats.groupBy("leader").agg(
            F.min("smallest").alias("smallest"),
            max_by("node", struct("weight", "node")).alias("main_node"),
            count_blocks(F.max("weight")).alias("main_blocks"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("stray_blocks"),
        )
        return group_members.join(
            materialize(group_stats.filter(col("stray_blocks") > 0)), "leader"
        )

    weight = least(col("n_shingles") + hyperminhash.N_BUCKETS, lit(block_shingles))
    group_sizes = members.groupBy("leader").agg(
        count_blocks(F.sum(weight)).alias("n_blocks")
    )
    oversized_groups = materialize(group_sizes.filter(col("n_blocks") > 1))
    first_pass = cluster_tiles(
        _assign_leader_tiles(
            members.join(oversized_groups, "leader", "left").fillna(1, ["n_blocks"])
        )
    )
    if oversized_groups.isEmpty():
        return [first_pass]

    oversized_members = members.join(oversized_groups, "leader", "semi").withColumn(
        "node", col("doc_id")
    )
    unresolved = (
        filter_to_disconnected_groups(_relabel_nodes(oversized_members, first_pass))
        .groupBy("doc_id", "node")
        .agg(F.min("smallest").alias("smallest"))
        .join(candidate_docs, "doc_id")
    )
    prefix_shingles = materialize(
        _select_prefix_shingles(unresolved, similarity, materialize)
    )
    regrouped = (
        _duplicates_with_min_id(prefix_shingles, "shingle", "leader", materialize)
        .drop("shingle")
        .distinct()
    )
    return [
        first_pass,
        cluster_tiles(
            _assign_unmatched_tiles(filter_to_disconnected_groups(regrouped))
        ),
    ]


def _select_prefix_shingles(
    members: DataFrame, similarity: SimilaritySettings, materialize: Materializer
) -> DataFrame:
    """Apply prefix filtering: keep the shingles that could be the rarest one shared with a match.

    Matching sets of sizes a and b share at least t * (a + b) / (1 + t) shingles, where b is at
    least t * a and at least the group's minimum set size, ``smallest``. A shingle therefore
    qualifies only if that many of the document's shingles are at least as frequent.
    """

    def hash_shingles(block: TextBlock) -> list[pa.Array]:
        rows, hashes = _hash_distinct_shingles(block, similarity.shingle_words)
        return [
            to_list_array(
                hashes.view(np.int64), np.searchsorted(rows, np.arange(len(block) + 1))
            )
        ]

    t = similarity.threshold
    size = col("n_shingles")
    min_overlap = floor(t * (size + greatest("smallest", t * size)) / (1 + t)).alias(
        "needed"
    )
    shingle_sets = with_text_columns(members, hash_shingles, "shingles array<long>")
    shingles = shingle_sets.select(
        "doc_id", "node", size, min_overlap, explode("shingles").alias("shingle")
    )
    shingles = materialize(shingles)
    shared_shingles = materialize(
        shingles.groupBy("shingle").count().filter(col("count") > 1)
    )
    frequency_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    )
    ranked = shingles.join(shared_shingles, "shingle").withColumn(
        "no_rarer", frequency_rank
    )
    return ranked.filter("no_rarer >= needed").select("doc_id", "node", size, "shingle")


def _hash_distinct_shingles(
    block: TextBlock, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of each text's distinct shingles, ordered by row."""
    words = block.ascii_lower().words(WHITE_SPACE_DELIMITED_WORDS)
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    offsets = lengths_to_offsets(counts).tolist()
    rows = words.rows[starts]
    hashes = words.shingle_hashes(shingle_size)[starts]
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    is_first = run_start_mask(rows, hashes)
    return rows[is_first], hashes[is_first]


def _assign_leader_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one block of its group and replicate the leader to every block."""
    blocks = when(col("doc_id") == col("leader"), _index_sequence(col("n_blocks")))
    blocks = blocks.otherwise(array(_hash_to_block(col("n_blocks"))))
    assigned = members.withColumn("block", explode(blocks))
    return assigned.withColumns({"other_block": col("block"), "node": col("doc_id")})


def _assign_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Pair each block outside the largest component with every block in its group, itself too."""
    is_unmatched = col("node") != col("main_node")
    n_unmatched_blocks = col("stray_blocks")
    n_main_blocks = col("main_blocks")
    own_block = when(is_unmatched, _hash_to_block(n_unmatched_blocks)).otherwise(
        n_unmatched_blocks + _hash_to_block(n_main_blocks)
    )
    partner_blocks = _index_sequence(
        when(is_unmatched, n_unmatched_blocks + n_main_blocks).otherwise(
            n_unmatched_blocks
        )
    )
    paired = members.withColumn("partner", explode(partner_blocks))
    return paired.withColumns(
        {
            "block": least(own_block, "partner"),
            "other_block": greatest(own_block, "partner"),
        }
    )


def _find_tile_edges(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = {"node": [], "root": []}
    for _, chunks in groupby(iter_sorted_groups(batches, *TILE_KEYS), itemgetter(0)):
        tile = pa.concat_batches([chunk for _, chunk in chunks])
        for node, root in set(
            zip(tile["node"].to_pylist(), _find_tile_roots(similarity, tile).tolist())
        ):
            if node != root:
                edges["node"].append(node)
                edges["root"].append(root)
        if len(edges["node"]) >= 10_000:
            yield pa.record_batch(edges)
            edges = {"node": [], "root": []}
    if edges["node"]:
        yield pa.record_batch(edges)


def _find_tile_roots(
    similarity: SimilaritySettings, tile: pa.RecordBatch
) -> np.ndarray:
    """Return the minimum ``node`` reachable from each member via verified edges in the tile."""
    roots = tile["node"].to_numpy().copy()
    sizes = tile["n_shingles"].to_numpy()
    bands = from_list_array(tile["bands"])[0].reshape(len(tile), -1)
    registers = np.frombuffer(b"".join(tile["registers"].to_pylist()), np.uint16)
    registers = registers.reshape(len(tile), -1)
    shingle_to_id = defaultdict(count().__next__)
    variance = similarity.threshold * (1 - similarity.threshold)

    @cache
    def get_shingle_ids(member: int) -> np.ndarray:
        words = tile["text"][member].as_buffer().to_pybytes().lower().split()
        shingle_size = min(similarity.shingle_words, len(words))
        ids = set(
            map(
                shingle_to_id.__getitem__,
                zip(*(words[offset:] for offset in range(shingle_size))),
            )
        )
        return np.fromiter(ids, np.int32, len(ids))

    def verify_candidates(member: int, candidates: np.ndarray) -> np.ndarray:
        member_set = get_shingle_ids(member)
        candidate_sets = [
            get_shingle_ids(candidate) for candidate in candidates.tolist()
        ]
        offsets = lengths_to_offsets([len(ids) for ids in candidate_sets])
        in_member_set = np.zeros(len(shingle_to_id), bool)
        in_member_set[member_set] = True
        intersections = np.add.reduceat(
            in_member_set.take(np.concatenate(candidate_sets)),
            offsets[:-1],
            dtype=np.int64,
        )
        return candidates[
            similarity.reached(
                intersections, len(member_set) + np.diff(offsets) - intersections
            )
        ]

    for member in range(1, len(tile)):
        candidates = np.flatnonzero(roots[:member] != roots[member])
        candidates = candidates[(bands[candidates] == bands[member]).any(axis=1)]
        if not len(candidates):
            continue
        estimates, n_used_registers = hyperminhash.estimate_jaccard(
            registers[member], sizes[member], registers[candidates], sizes[candidates]
        )
        margins = (
            ESTIMATE_MARGIN * np.sqrt(variance / n_used_registers)
            + 1 / n_used_registers
        )
        may_match = estimates + margins >= similarity.threshold
        candidates = candidates[may_match][np.argsort(-estimates[may_match])]
        # Verify the best candidate first: if it matches, the rest of its component can be skipped.
        for batch in (candidates[:1], candidates[1:]):
            if len(batch := batch[roots[batch] != roots[member]]):
                roots_to_merge = np.append(
                    roots[verify_candidates(member, batch)], roots[member]
                )
                roots[(roots[:, None] == roots_to_merge).any(axis=1)] = (
                    roots_to_merge.min()
                )
    return roots


def _duplicates_with_min_id(
    df: DataFrame, key: str, output_col: str, materialize: Materializer
) -> DataFrame:
    """Return rows with a duplicated ``key``, adding the key's minimum id as ``output_col``.

    The ids are aggregated map-side and materialized so that Spark can split skewed join keys.
    """
    min_ids = df.groupBy(key).agg(
        F.min("doc_id").alias(output_col), F.count("*").alias("n_rows")
    )
    return df.join(materialize(min_ids.filter(col("n_rows") > 1).drop("n_rows")), key)


def _relabel_nodes(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("node", coalesce("component", "node")).drop("component")


def _hash_to_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("leader", "doc_id"), n_blocks)


def _index_sequence(end: Column) -> Column:
    return sequence(lit(0).cast("long"), end - 1)
