"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np


def shingle_set(text: str | None, size: int = 5) -> set[tuple]:
    """Return the distinct word shingles of a text."""
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups.update(dict.fromkeys(merged := groups[src] | groups[dst], merged))
    return {node: min(group) for node, group in groups.items()}


def near_duplicates(texts: dict[int, str | None], min_jaccard_pct: int) -> list[tuple]:
    """Return each document's id, shingle count, near-duplicate component and whether it is kept."""
    shingle_sets = {i: shingle_set(text) for i, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    intersection_sizes = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in intersection_sizes.items()
        if 100 * n
        >= min_jaccard_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return [
        (i, len(shingle_sets[i]), c, i == c)
        for i, c in sorted(components(shingle_sets, edges).items())
    ]


def find_repeated_spans(texts: dict[int, str | None], min_length: int) -> list[tuple]:
    """Return each document's id, start and end offsets of removed spans, and remaining bytes."""
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [data[i : i + min_length] for i in range(len(data) - min_length + 1)]
        removed_mask = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window in seen:
                removed_mask[start : start + min_length] = True
        seen.update(windows)
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        remaining_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append(
            (
                doc_id,
                [span[0] for span in spans],
                [span[-1] + 1 for span in spans],
                remaining_bytes,
            )
        )
    return results


def overlap(
    texts: dict, items: list[tuple], ngram_size: int, containment: float = 1.0
) -> list[tuple]:
    """Return each document's id, token count, matched token positions and matched item ids."""

    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def is_match(span, ngram):
        trigram_matches = [
            span[i : i + 3] == ngram[i : i + 3] for i in range(max(len(ngram) - 2, 1))
        ]
        return len(span) == len(ngram) and sum(trigram_matches) >= containment * len(
            trigram_matches
        )

    item_ngrams = [
        (item_id, item_tokens[start : start + ngram_size])
        for item_id, item_tokens in (
            (item_id, tokenize(text)) for item_id, text in items
        )
        for start in range(max(len(item_tokens) - ngram_size + 1, bool(item_tokens)))
    ]
    results = []
    for doc_id, doc_tokens in sorted(
        (doc_id, tokenize(text)) for doc_id, text in texts.items()
    ):
        matched_positions, matched_item_ids = set(), set()
        for item_id, ngram in item_ngrams:
            for start in range(len(doc_tokens)):
                if is_match(doc_tokens[start : start + len(ngram)], ngram):
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_item_ids.add(item_id)
        results.append(
            (
                doc_id,
                len(doc_tokens),
                sorted(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return results


def neighbours(
    vectors: dict[int, list], query_ids, k: int = 10
) -> dict[tuple[int, int], float]:
    """Return Euclidean distances from each query to its ``k`` nearest neighbors, nearest first."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    neighbor_distances = {}
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - vectors[query_id], axis=1)
        top_k = [
            index for index in np.lexsort((ids, distances)) if ids[index] != query_id
        ][:k]
        neighbor_distances |= {
            (query_id, int(ids[index])): distances[index] for index in top_k
        }
    return neighbor_distances
