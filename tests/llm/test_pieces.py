"""Tests that the transducer's encoding and decoding exactly match the SentencePiece library."""

import random
import struct
import tracemalloc
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from shelfcast.llm.arrays import from_list_array
from shelfcast.llm.inputs import PIECE_MODEL_FILE, tokenizer_path
from shelfcast.llm.piece_model import PieceType, PieceModel
from shelfcast.llm.pieces import decode_pieces, encode_block, encode_pieces
from shelfcast.llm.transducer import PieceDecoder, Transducer
from tests.compare import rows, create_df
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    block,
    documents,
    make_dirty_documents,
)

FRAGMENTS = [
    " ",
    " " * 7,
    "a",
    "aa",
    "the",
    "ing",
    "\n",
    "=",
    "--",
    "▁",
    "é",
    "語",
    "🫠",
    "<s>",
    "0",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
)


@cache
def library() -> tuple[bytes, SentencePieceProcessor]:
    model_proto = Path(tokenizer_path(PIECE_MODEL_FILE)).read_bytes()
    return model_proto, SentencePieceProcessor(model_proto=model_proto)


def encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the Protocol Buffers wire format."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


@cache
def standard_rules(name: str) -> bytes:
    """Return the serialised spec of a built-in SentencePiece normaliser, including its character map."""
    return SentencePieceNormalizer(rule_name=name).serialized_model_proto()


def build_unigram_model(
    add_dummy_prefix: bool, remove_extra_whitespaces: bool, n_bytes: int = 256
) -> bytes:
    """Build a serialised unigram model with a synthetic vocabulary."""
    scores = {
        "▁": -2.1,
        "a": -3.2,
        "b": -3.45,
        "ab": -4.07,
        "▁a": -3.9,
        "abb": -9.5,
        "bab": -4.6,
    }
    scores["語a"] = -8.3
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("</s>", 0.0, PieceType.CONTROL),
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(n_bytes)]
    pieces += [(piece, score, PieceType.NORMAL) for piece, score in scores.items()]
    entries = (
        encode_protobuf_field(1, p.encode())
        + encode_protobuf_field(2, score)
        + encode_protobuf_field(3, piece_type)
        for p, score, piece_type in pieces
    )
    trainer_spec = encode_protobuf_field(3, 1) + encode_protobuf_field(35, n_bytes > 0)
    normaliser_spec = (
        encode_protobuf_field(3, add_dummy_prefix)
        + encode_protobuf_field(4, remove_extra_whitespaces)
        + encode_protobuf_field(5, True)
    )
    return (
        b"".join(encode_protobuf_field(1, entry) for entry in entries)
        + encode_protobuf_field(2, trainer_spec)
        + encode_protobuf_field(3, normaliser_spec)
    )


@given(st.lists(TEXTS, min_size=1, max_size=10))
@settings(max_examples=200, deadline=None)
def test_bpe_ids_match_sentencepiece(texts):
    model_proto, reference = library()
    assert encode_block(model_proto, block(texts)).to_pylist() == reference.encode(
        texts
    )


def test_concatenated_piece_pairs_match_sentencepiece():
    model_proto, reference = library()
    pieces = [
        piece.decode()
        for piece in PieceModel.parse(model_proto).ids_of(PieceType.NORMAL)
    ]
    texts = [
        piece + pieces[i * 7919 % len(pieces)].lstrip()
        for i, piece in enumerate(pieces)
    ]
    assert encode_block(model_proto, block(texts)).to_pylist() == reference.encode(
        texts
    )


def test_long_text_without_spaces_splits_into_short_lattice_segments():
    model_proto, reference = library()
    text = "".join(chr(0x4E00 + i * 7919 % 3000) for i in range(20_000))
    lattice = Transducer(PieceModel.parse(model_proto)).lexicon.compose(block([text]))
    assert np.diff(lattice.unbridged(len(text.encode()))).max() <= 12
    assert encode_block(model_proto, block([text])).to_pylist() == reference.encode(
        [text]
    )


@pytest.mark.parametrize("stretch_bytes", [97, 1000, 1 << 17])
def test_long_runs_match_sentencepiece_across_chunk_boundaries(
    monkeypatch, stretch_bytes
):
    monkeypatch.setattr("shelfcast.llm.transducer.STRETCH_BYTES", stretch_bytes)
    model_proto = library()[0] + encode_protobuf_field(
        1,
        encode_protobuf_field(1, b"\n\n\n")
        + encode_protobuf_field(3, PieceType.USER_DEFINED),
    )
    texts = [pattern * 1201 for pattern in ("a", " ", "=", "ha", "\n", "é", "🫠")]
    rng = random.Random(0)
    texts += [
        "",
        *("".join(rng.choices(fragments, k=2000)) for fragments in ("acgt", FRAGMENTS)),
    ]
    transducer = Transducer(PieceModel.parse(model_proto))
    actual = transducer.shortest_paths(transducer.normaliser.apply(block(texts)))
    assert actual.to_pylist() == SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )


def test_long_run_does_not_hold_all_lattice_arcs_in_memory(monkeypatch):
    monkeypatch.setattr("shelfcast.llm.transducer.STRETCH_BYTES", 500)
    transducer = Transducer(PieceModel.parse(library()[0]))
    whitespace_block = block([" " * 20_000])
    # Warm up before measuring, because the model's hash tables are built lazily.
    transducer.shortest_paths(block(["a b"]))
    tracemalloc.start()
    try:
        transducer.shortest_paths(whitespace_block)
        assert tracemalloc.get_traced_memory()[1] < 150 * len(whitespace_block.data)
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("leading_space", [True, False])
@pytest.mark.parametrize("squeeze", [True, False])
def test_unigram_ids_match_sentencepiece(leading_space, squeeze):
    model_proto = build_unigram_model(leading_space, squeeze)
    texts = ["abab", "", "abb  babb", "   ", "  a é b ", "aabbab", " "]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert encode_block(model_proto, block(texts)).to_pylist() == expected


@pytest.mark.parametrize("rules", ["identity", "nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("n_bytes", [0, 256])
@pytest.mark.parametrize("leading_space", [True, False])
@pytest.mark.parametrize("squeeze", [True, False])
def test_normalised_and_unknown_characters_match_sentencepiece(
    rules, n_bytes, leading_space, squeeze
):
    model_proto = standard_rules(rules) + build_unigram_model(
        leading_space, squeeze, n_bytes
    )
    alphabet = list("aab  ▁語\t\0\x01\xa0\u0301\u0323¨ＡﬁｶﾞΩ\u1100\u1161\u11a8")
    rng = random.Random(0)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(3000)]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert encode_block(model_proto, block(texts)).to_pylist() == expected


def test_unicode_normalisation_matches_sentencepiece():
    model_proto = (
        library()[0]
        + standard_rules("nmt_nfkc_cf")
        + encode_protobuf_field(3, encode_protobuf_field(5, True))
    )
    characters = [
        chr(code_point)
        for code_point in range(0x30000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(characters[start : start + 64])
        for start in range(0, len(characters), 64)
    ]
    reference = SentencePieceProcessor(model_proto=model_proto)
    assert reference.encode("Ｔhe") == reference.encode("the")
    assert encode_block(model_proto, block(texts)).to_pylist() == reference.encode(
        texts
    )


@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc_cf"])
@pytest.mark.parametrize("is_bpe", [True, False])
def test_user_defined_pieces_match_sentencepiece(rules, is_bpe):
    # Synthetic pieces that overlap, contain the whitespace marker, or would be changed by normalisation.
    user_pieces = ["<Tag>", "<Tag>>", "g>ba", "\n", "\n\n\n", "Ａb", "b▁<", "ｶ"]
    entries = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, piece.encode())
            + encode_protobuf_field(3, PieceType.USER_DEFINED),
        )
        for piece in user_pieces
    )
    base_proto = library()[0] if is_bpe else build_unigram_model(True, True)
    model_proto = (
        base_proto
        + b"".join(entries)
        + standard_rules(rules)
        + encode_protobuf_field(3, encode_protobuf_field(5, True))
    )
    fragments = [*user_pieces[:3], *"aab  <>ＡｶﾞT語", "Tag", "a\n", "b\n\n\n"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)]
    reference = SentencePieceProcessor(model_proto=model_proto)
    encoded = encode_block(model_proto, block(texts))
    assert encoded.to_pylist() == reference.encode(texts)
    decoded = PieceDecoder(PieceModel.parse(model_proto)).spell(
        *from_list_array(encoded)
    )
    assert decoded.strings() == [reference.decode(ids) for ids in encoded.to_pylist()]


def test_rejects_model_with_incomplete_byte_fallback():
    with pytest.raises(ValueError, match="incomplete byte fallback"):
        PieceModel.parse(build_unigram_model(True, True, n_bytes=100))


def test_encode_decode_round_trip_on_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "a▁b"]
    model_path = tokenizer_path(PIECE_MODEL_FILE)
    decoded_df = decode_pieces(
        encode_pieces(make_dirty_documents(documents(spark, texts)), model_path),
        model_path,
    )
    actual = rows(decoded_df, "doc_id", "piece_ids", "n_pieces", "text", "round_trips")
    assert len(actual) == 3 * len(texts)
    for doc_id, ids, n_pieces, text, round_trips in actual[len(texts) :]:
        original = texts[doc_id] or ""
        assert ids == library()[1].encode(original) and n_pieces == len(ids)
        assert text == original.replace("▁", " ") and round_trips == (text == original)


def test_decoding_edge_case_ids_matches_sentencepiece(spark):
    id_lists = [[1, 272, 2], [0, 272], [200, 272], [35, 272], []]
    ids_df = create_df(
        spark,
        "doc_id long, piece_ids array<int>",
        *enumerate([*id_lists, None, [None, -1]]),
    )
    actual = rows(
        decode_pieces(ids_df, tokenizer_path(PIECE_MODEL_FILE)), "doc_id", "text"
    )
    assert [text for _, text in actual] == [
        *map(library()[1].decode, [*id_lists, [], [0, 0]])
    ]
