"""A SentencePiece model compiled into a cascade of weighted finite-state transducers.

    text -> Normaliser -> Lexicon (pieces and byte fallback) -> weights

Composing a text with the normaliser and lexicon gives a lattice whose states are byte positions
and whose arcs are pieces. The encoding is the shortest path in the tropical semiring, that is,
the path with the minimum total weight. In a unigram model, an arc's weight is its negated score.

BPE scores are merge priorities, so summing them is meaningless. However, a sequence of pieces is
the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of its own text
(Berglund and van der Merwe, 2023). BPE weights therefore come from an acceptor whose state is the
previous piece: the next piece has weight 1 if the pair is valid, and infinite weight otherwise.

A user-defined piece, such as a tag or a line break, has near-zero weight in a unigram model. In
a BPE model it is the only arc covering its bytes and is never merged.

Every step is vectorised over all texts in a block. The lattice is composed in chunks to limit
memory use, since a long run of spaces or dashes has more than a dozen arcs per byte.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    from_list_array,
    lengths_to_offsets,
    to_list_array,
)
from shelfcast.llm.normaliser import SPACE, Normaliser
from shelfcast.llm.piece_model import BYTE_PIECES, SPACE_MARK, PieceType, PieceModel
from shelfcast.llm.shortest_path import ShortestPaths
from shelfcast.llm.texts import TextBlock
from shelfcast.llm.trie import NO_ARCS, Arcs, Trie

PAIR_CACHE_BITS = 21
STRETCH_BYTES = 1 << 17
# In a unigram model, an unknown character costs this much more than the rarest piece.
UNKNOWN_PENALTY = 10.0
# A user-defined piece's cost starts at zero and drops by this much per byte after the first.
USER_PIECE_BONUS = 0.1


class Lexicon:
    """The Kleene closure of a byte trie of pieces, with byte fallback for unknown characters."""

    def __init__(self, model: PieceModel, pieces: dict[bytes, int]):
        self.trie = Trie(pieces)
        self.fixed = Trie(model.ids_of(PieceType.USER_DEFINED) if model.is_bpe else {})
        # Upper bound on the byte length of any piece or UTF-8 character.
        self.reach = max(4, *map(len, pieces))
        self.is_character = np.zeros(len(model.pieces), bool)
        self.is_character[
            [i for piece, i in pieces.items() if len(piece.decode()) == 1]
        ] = True
        fallback = model.ids_of(PieceType.BYTE)
        self.byte_ids = np.array([fallback[piece] for piece in BYTE_PIECES], np.int32)

    def compose(self, block: TextBlock, fixed: Arcs = NO_ARCS) -> Arcs:
        """Build the lattice of all segmentations of the block that include the ``fixed`` arcs."""
        pieces = self.trie.matches(block)
        characters = pieces.select(self.is_character[pieces.ids])
        deltas = np.zeros(len(block.data) + 1, np.int8)
        deltas[characters.starts] = 1
        deltas[characters.ends] -= 1
        unknown = np.flatnonzero(np.cumsum(deltas[:-1], dtype=np.int8) == 0)
        arcs = Arcs.union(
            Arcs(unknown, unknown + 1, self.byte_ids[block.data[unknown]]), pieces
        )
        if not len(fixed.ids):
            return arcs
        n_started = np.searchsorted(fixed.starts, arcs.ends)
        n_ended = np.searchsorted(fixed.ends, arcs.starts, "right")
        in_bounds = (fixed.starts >= 0) & (fixed.ends <= len(block.data))
        return Arcs.union(arcs.select(n_started == n_ended), fixed.select(in_bounds))

    def stretches(self, block: TextBlock) -> Iterator[tuple[Arcs, np.ndarray]]:
        """Yield the arcs ending in each chunk of bytes and the cut points that no arc spans."""
        fixed = self.fixed.matches(block).leftmost_longest()
        n_bytes = len(block.data)
        for start in range(0, n_bytes, STRETCH_BYTES):
            end = start + STRETCH_BYTES
            low = max(start - self.reach, 0)
            high = min(end + self.reach, n_bytes)
            lattice = self.compose(block.between(low, high), fixed.shifted(-low))
            arcs, cuts = lattice.shifted(low), lattice.unbridged(high - low) + low
            arc_mask, cut_mask = (
                (start < ends) & (ends <= end) for ends in (arcs.ends, cuts)
            )
            yield arcs.select(arc_mask), cuts[cut_mask]


class UnigramWeights:
    """A single-state acceptor that weights each piece by its negative log probability."""

    def __init__(self, model: PieceModel):
        self.pieces = model.ids_of(PieceType.NORMAL)
        self.costs = -np.array(model.scores)
        unknown_cost = self.costs[list(self.pieces.values())].max() + UNKNOWN_PENALTY
        fallback = model.ids_of(PieceType.BYTE)
        for byte, piece in enumerate(BYTE_PIECES):
            is_continuation_byte = byte >> 6 == 2
            self.costs[fallback[piece]] = 0 if is_continuation_byte else unknown_cost
        for piece, piece_id in model.ids_of(PieceType.USER_DEFINED).items():
            self.costs[piece_id] = -USER_PIECE_BONUS * (
                len(piece.replace(b" ", SPACE_MARK)) - 1
            )

    def weigh(self, _: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the weight of each piece, independent of the previous piece."""
        return self.costs[ids]


class MergeWeights:
    """An acceptor of valid BPE encodings, with one lazily expanded arc per pair of pieces.

    For each step of a piece's merge sequence, it records the priority of the next merge and the
    leftmost and rightmost symbols. A pair is invalid if the two symbols at its boundary would
    merge before both pieces are complete.
    """

    def __init__(self, model: PieceModel):
        vocabulary = model.ids_of(PieceType.NORMAL)
        self.size = len(model.pieces)
        self.n_steps = max(len(piece.decode()) for piece in vocabulary)
        self.priorities = np.full((self.size, self.n_steps), -np.inf, np.float32)
        self.left_edges = np.repeat(
            np.arange(self.size, dtype=np.int32)[:, None], self.n_steps, 1
        )
        self.right_edges = self.left_edges.copy()
        self.pieces, merges = {}, {}
        user_defined = {
            piece.decode() for piece in model.ids_of(PieceType.USER_DEFINED)
        }
        for piece, piece_id in vocabulary.items():
            can_merge = user_defined.isdisjoint(piece.decode())
            if can_merge and self._record_merges(piece, vocabulary, model.scores):
                self.pieces[piece] = piece_id
            for split in range(1, len(piece)):
                if piece[:split] in vocabulary and piece[split:] in vocabulary:
                    pair_key = (
                        vocabulary[piece[:split]] * self.size
                        + vocabulary[piece[split:]]
                    )
                    merges[pair_key] = model.scores[piece_id]
        self.merges = pd.Index(merges, np.int64)
        self.merge_priorities = np.array([*merges.values(), -np.inf], np.float32)
        self.expanded = np.full(
            1 << PAIR_CACHE_BITS, -1, np.min_scalar_type(-2 * self.size**2)
        )

    def weigh(self, previous_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the weight of each piece given the previous piece."""
        keys = previous_ids.astype(np.int64) * self.size + ids
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> (64 - PAIR_CACHE_BITS)).view(
            np.int64
        )
        # Each cache entry packs the pair's key with a low bit that is set if the pair is valid.
        entries = self.expanded[slots]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            codes, unique_keys = pd.factorize(keys[misses])
            new_entries = unique_keys << 1 | self._may_follow(
                *np.divmod(unique_keys, self.size)
            )
            self.expanded[slots[misses]] = entries[misses] = new_entries[codes]
        return np.where(entries & 1, 1.0, np.inf)

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_valid = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        left = left * self.n_steps
        right = right * self.n_steps
        while len(pairs):
            keys = self.right_edges.take(left) * np.int64(
                self.size
            ) + self.left_edges.take(right)
            boundary_priority = self.merge_priorities[self.merges.get_indexer(keys)]
            left_priority = self.priorities.take(left)
            right_priority = self.priorities.take(right)
            # Ties in priority are broken in favour of the leftmost merge.
            merged = (boundary_priority > left_priority) & (
                boundary_priority >= right_priority
            )
            is_valid[pairs[merged]] = False
            active = ~merged & (np.maximum(left_priority, right_priority) > -np.inf)
            left = left + (left_priority >= right_priority)
            right = right + (left_priority < right_priority)
            pairs = pairs[active]
            left = left[active]
            right = right[active]
        return is_valid

    def _record_merges(
        self, piece: bytes, vocabulary: dict[bytes, int], scores: tuple
    ) -> bool:
        """Record the BPE merges of a piece's characters and return whether they produce it."""
        symbols = [character.encode() for character in piece.decode()]
        piece_id = vocabulary[piece]
        if not all(symbol in vocabulary for symbol in symbols):
            raise ValueError(
                f"The piece {piece!r} has a character that is no piece itself"
            )
        for step in range(len(symbols) - 1):
            self.left_edges[piece_id, step] = vocabulary[symbols[0]]
            self.right_edges[piece_id, step] = vocabulary[symbols[-1]]
            merged_ids = [
                vocabulary.get(left + right)
                for left, right in zip(symbols, symbols[1:])
            ]
            priorities = [-np.inf if i is None else scores[i] for i in merged_ids]
            if (best := max(priorities)) == -np.inf:
                return False
            self.priorities[piece_id, step], index = best, priorities.index(best)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return True


class Transducer:
    """The compiled transducer cascade that maps text to piece ids."""

    def __init__(self, model: PieceModel):
        self.n_pieces = len(model.pieces)
        self.unknown_id = model.kinds.index(PieceType.UNKNOWN)
        model = model.with_byte_pieces()
        self.normaliser = Normaliser(model)
        self.weights = MergeWeights(model) if model.is_bpe else UnigramWeights(model)
        pieces = self.weights.pieces | model.ids_of(PieceType.USER_DEFINED)
        self.lexicon = Lexicon(model, pieces)
        self.spans_words = any(b" " in piece.lstrip(b" ") for piece in pieces)

    def word_starts(self, normalised: TextBlock) -> np.ndarray:
        """Return a mask of word starts that every path visits, where the lattice can be split."""
        is_space = (normalised.data == SPACE) & (not self.spans_words)
        return is_space & ~np.roll(is_space, 1)

    def shortest_paths(self, normalised: TextBlock) -> pa.ListArray:
        """Return the piece ids on the shortest path through each normalised text's lattice."""
        # Any piece may follow a byte, so a byte id serves as the acceptor's start state. Storing
        # one last id per position is enough, because every prefix has a unique BPE encoding.
        paths = ShortestPaths(
            len(normalised.data), self.weights.weigh, self.lexicon.byte_ids[0]
        )
        for arcs, cuts in self.lexicon.stretches(normalised):
            paths.extend(arcs, cuts)
        ends = paths.piece_ends()
        return to_list_array(
            paths.last_ids[ends], np.searchsorted(ends, normalised.offsets, "right")
        )

    def fold_unknown(self, paths: pa.ListArray) -> pa.ListArray:
        """Collapse each run of byte ids into one unknown id if the model has no byte fallback."""
        ids, offsets = from_list_array(paths)
        is_unknown = ids >= self.n_pieces
        if not is_unknown.any():
            return paths
        follows_unknown = np.append(False, is_unknown)
        follows_unknown[offsets] = False
        keep = ~(is_unknown & follows_unknown[:-1])
        return to_list_array(
            np.where(is_unknown, self.unknown_id, ids)[keep],
            lengths_to_offsets(keep)[offsets],
        )


class PieceDecoder:
    """The inverse transducer, which decodes piece ids to text."""

    def __init__(self, model: PieceModel):
        decoders = {
            PieceType.NORMAL: lambda piece: piece,
            PieceType.USER_DEFINED: lambda piece: piece,
            PieceType.BYTE: lambda piece: bytes([int(piece[3:5], 16)]),
            PieceType.CONTROL: lambda _: b"",
            PieceType.UNKNOWN: lambda _: model.unknown_text,
        }
        entries = list(zip(model.pieces, model.kinds))
        texts = [decoders[piece_type](piece) for piece, piece_type in entries]
        self.texts = pa.array(texts, pa.large_binary())
        strip_space = model.adds_leading_space or model.squeezes_spaces
        self.has_added_space = np.array(
            [strip_space and piece[:1] == b" " for piece, _ in entries]
        )
        self.unknown_id = model.kinds.index(PieceType.UNKNOWN)

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> TextBlock:
        """Decode each row of ids to bytes, stripping the leading space added during encoding."""
        ids = np.where(
            (ids >= 0) & (ids < len(self.texts)), ids, self.unknown_id
        ).astype(np.int32)
        pieces = TextBlock.of(self.texts.take(ids))
        bounds = pieces.offsets[offsets]
        starts = bounds[:-1][np.diff(bounds) > 0]
        first_ids = ids[np.searchsorted(pieces.offsets, starts, "right") - 1]
        spaces = starts[self.has_added_space[first_ids]]
        return TextBlock(
            np.delete(pieces.data, spaces), bounds - np.searchsorted(spaces, bounds)
        )
