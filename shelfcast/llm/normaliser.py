"""SentencePiece text normalisation, implemented as two chained deterministic transducers.

The first applies the model's character map, such as Unicode NFKC with case folding. The second
adds the leading space and collapses consecutive spaces.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import lengths_to_offsets, concat_ranges
from shelfcast.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from shelfcast.llm.texts import TextBlock
from shelfcast.llm.trie import Arcs, Trie

SPACE = ord(" ")

# Bit masks for a unit of the model file's double-array trie.
_LABEL_BITS = 0x800000FF
_VALUE_BITS = 0x7FFFFFFF
_HAS_LEAF = 1 << 8
_FAR_OFFSET = 1 << 9
# Sentinel replacement offset: the matched bytes are left unchanged.
_NO_REPLACEMENT = _VALUE_BITS


class CharacterMap:
    """Applies replacement rules by leftmost-longest match and copies unmatched bytes unchanged.

    The model file stores the rules as a double-array trie (Aoe, 1989) whose leaves point into a
    list of null-terminated replacements. The trie is used directly as the transition table. A
    user-defined piece takes precedence over any rule starting at the same byte and is copied as is.
    """

    def __init__(self, model: PieceModel):
        content = model.character_map
        user_pieces = model.ids_of(PieceType.USER_DEFINED)
        self.protected = Trie(
            {piece.replace(b" ", SPACE_MARK): _NO_REPLACEMENT for piece in user_pieces}
        )
        trie_size = int.from_bytes(content[:4], "little")
        self.units = np.frombuffer(content, "<u4", trie_size // 4, 4).astype(np.int64)
        unit_offsets = self.units >> 10 << np.where(self.units & _FAR_OFFSET, 8, 0)
        self.next_states = np.arange(len(self.units)) ^ unit_offsets
        self.replacements = np.frombuffer(content, np.uint8, offset=4 + trie_size)
        self.terminators = np.flatnonzero(self.replacements == 0)

    def apply(self, block: TextBlock) -> TextBlock:
        """Apply the character map to each text in the block."""
        rule_matches = self._longest_matches(block)
        protected_matches = self.protected.matches(block)
        rule_matches = rule_matches.select(
            ~np.isin(rule_matches.starts, protected_matches.starts)
        )
        selected = Arcs.union(rule_matches, protected_matches).leftmost_longest()
        starts, ends, replacement_offsets = selected.select(
            selected.ids != _NO_REPLACEMENT
        )
        match_lengths = ends - starts
        replacement_lengths = (
            self.terminators[np.searchsorted(self.terminators, replacement_offsets)]
            - replacement_offsets
        )
        data = np.insert(
            np.delete(block.data, concat_ranges(starts, match_lengths)),
            np.repeat(
                starts - lengths_to_offsets(match_lengths)[:-1], replacement_lengths
            ),
            self.replacements[concat_ranges(replacement_offsets, replacement_lengths)],
        )
        offset_shifts = lengths_to_offsets(replacement_lengths - match_lengths)[
            np.searchsorted(starts, block.offsets)
        ]
        return TextBlock(data, block.offsets + offset_shifts)

    def _longest_matches(self, block: TextBlock) -> Arcs:
        """Return the start, end and replacement offset of the longest match at each position."""
        text_ends = np.repeat(block.offsets[1:], block.lengths)
        ends, replacement_offsets = np.zeros((2, len(block.data)), np.int64)
        starts = np.arange(len(block.data))
        states = self.next_states[0]
        depth = 0
        while len(starts):
            input_bytes = block.data[starts + depth]
            depth = depth + 1
            arcs = states ^ input_bytes
            has_arc = self.units[arcs] & _LABEL_BITS == input_bytes
            starts, arcs = starts[has_arc], arcs[has_arc]
            states = self.next_states[arcs]
            is_final = self.units[arcs] & _HAS_LEAF > 0
            ends[starts[is_final]] = starts[is_final] + depth
            replacement_offsets[starts[is_final]] = (
                self.units[states[is_final]] & _VALUE_BITS
            )
            in_bounds = starts + depth < text_ends[starts]
            starts = starts[in_bounds]
            states = states[in_bounds]
        match_starts = np.flatnonzero(ends)
        return Arcs(match_starts, ends[match_starts], replacement_offsets[match_starts])


class Normaliser:
    """Applies the model's character map, if any, followed by the whitespace transducer.

    The transducer's tables are indexed by state and by whether the input byte is a space. They
    specify whether to emit a space first and whether to copy the byte.
    """

    AT_START, IN_TEXT, AFTER_SPACE = range(3)

    def __init__(self, model: PieceModel):
        self.characters = CharacterMap(model) if model.character_map else None
        self.leads = model.adds_leading_space
        self.squeezes = model.squeezes_spaces
        self.writes_space = np.zeros((3, 2), bool)
        self.writes_space[self.AT_START] = self.leads, self.leads and not self.squeezes
        self.writes_space[self.AFTER_SPACE] = self.squeezes, False
        self.copies = np.tile([True, not self.squeezes], (3, 1))

    def apply(self, block: TextBlock) -> TextBlock:
        """Normalise each text in the block.

        A literal space marker in the input becomes a space, which is removed only when trailing.
        """
        normalised = self._respaced(
            self.characters.apply(block) if self.characters else block
        )
        texts = normalised.to_arrow()
        if SPACE_MARK in normalised.data.tobytes():
            texts = pc.replace_substring(texts, SPACE_MARK, b" ")
            if self.squeezes:
                texts = pc.ascii_rtrim(texts.view(pa.large_string()), " ")
        # Keep the leading space even if the character map deleted the entire text.
        if self.characters and self.leads and not self.squeezes:
            became_empty = (block.lengths > 0) & (normalised.lengths == 0)
            texts = pc.if_else(became_empty, pa.scalar(b" ", texts.type), texts)
        return TextBlock.of(texts)

    def _respaced(self, block: TextBlock) -> TextBlock:
        is_space = block.data == SPACE
        arcs = (2 * self._states(block, is_space) + is_space).tobytes()
        insert_positions = np.flatnonzero(_lookup_flags(self.writes_space, arcs))
        delete_positions = np.flatnonzero(_lookup_flags(~self.copies, arcs))
        data = np.delete(block.data, delete_positions)
        data = np.insert(
            data,
            insert_positions - np.searchsorted(delete_positions, insert_positions),
            SPACE,
        )
        offset_shifts = np.searchsorted(
            insert_positions, block.offsets
        ) - np.searchsorted(delete_positions, block.offsets)
        return TextBlock(data, block.offsets + offset_shifts)

    def _states(self, block: TextBlock, is_space: np.ndarray) -> np.ndarray:
        """Return the state before each byte. Stripped leading spaces stay in the start state."""
        states = np.roll(is_space, 1) + np.uint8(self.IN_TEXT)
        starts, prefix_lengths = block.offsets[:-1], 1
        if self.squeezes:
            non_space_positions = np.flatnonzero(np.append(~is_space, True))
            prefix_lengths = (
                non_space_positions[np.searchsorted(non_space_positions, starts)]
                - starts
                + 1
            )
        states[concat_ranges(starts, np.minimum(block.lengths, prefix_lengths))] = (
            self.AT_START
        )
        return states


def _lookup_flags(table: np.ndarray, keys: bytes) -> np.ndarray:
    return np.frombuffer(keys.translate(table.tobytes().ljust(256, b"\0")), bool)
