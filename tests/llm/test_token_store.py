"""Token stores round-trip the output of the tokenizers library using a compact index."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm.arrays import to_list_array
from shelfcast.llm.elias_fano import EliasFano
from shelfcast.llm.inputs import BYTE_TOKENIZER_FILE, tokenizer_path
from shelfcast.llm.token_store import (
    TokenShard,
    read_token_store,
    text_encoder,
    write_token_store,
)
from shelfcast.llm.word_cache import WordCache
from tests.compare import rows
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    block,
    documents,
    generate_text,
    make_dirty_documents,
)

WHITESPACE = [
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    *map(chr, (0x1680, 0x2003, 0x205F, 0x3000)),
]
FRAGMENTS = [*WHITESPACE, "a", "the", "'s", "'", "à", "12", "!", "語", "<|endoftext|>"]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


@pytest.fixture(scope="module")
def byte_level() -> tuple[str, Tokenizer]:
    tokenizer_json = Path(tokenizer_path(BYTE_TOKENIZER_FILE)).read_text(
        encoding="utf-8"
    )
    return tokenizer_json, Tokenizer.from_str(tokenizer_json)


@given(
    st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9), min_size=1).map(
        sorted
    )
)
@settings(deadline=None)
def test_elias_fano_round_trips_sorted_sequences(values):
    encoded, remainder = EliasFano.from_bytes(
        EliasFano.encode(values).to_bytes() + b"rest"
    )
    assert (
        encoded.select(np.arange(len(values))).tolist() == values
        and remainder == b"rest"
    )


def test_elias_fano_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 50_000))
    encoded = EliasFano.encode(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < np.log2(1000) + 2.25
    assert np.array_equal(encoded.select(np.arange(len(encoded))[::-1]), offsets[::-1])
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode([2, 1])


@given(texts=st.lists(TEXTS, min_size=1, max_size=10))
@settings(max_examples=300, deadline=None)
def test_per_word_encoding_matches_reference_tokenizer(byte_level, texts):
    tokenizer_json, tokenizer = byte_level
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert text_encoder(tokenizer_json)(block(texts)).to_pylist() == expected


def test_word_cache_stays_bounded_and_correct_at_capacity():
    cache = WordCache(
        lambda words: to_list_array(words.data.astype("i4"), words.offsets),
        max_words=20,
    )
    for seed in range(5):
        texts = block([generate_text(seed, 100), "", generate_text(seed + 1, 3)])
        ids = cache.encode(texts, texts.data == ord(" ")).to_pylist()
        assert [bytes(row).decode() for row in ids] == texts.strings() and len(
            cache.words
        ) <= 20


@pytest.mark.parametrize(
    ("name", "end_id"), [(BYTE_TOKENIZER_FILE, 0), ("word_bpe_49k.json", 70_000)]
)
def test_token_store_round_trips_documents_in_id_order(
    spark, as_if_large, tmp_path, name, end_id
):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *(generate_text(i, i) for i in range(30))]
    texts_by_id = {(-3) ** i: text for i, text in enumerate(texts)}
    store_dir = str(tmp_path / "a store")
    path = tokenizer_path(name)
    write_token_store(
        make_dirty_documents(documents(spark, texts_by_id)), store_dir, path, end_id
    )

    tokenizer = Tokenizer.from_file(path)
    expected = []
    start = 0
    for doc_id, text in sorted(texts_by_id.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    # Simulate an orphaned file left by a failed task.
    Path(store_dir, "abandoned.ids").write_bytes(b"\1\2")
    assert rows(read_token_store(spark, store_dir)) == expected

    manifest = spark.read.parquet(f"{store_dir}/manifest").orderBy("start").collect()
    shard = TokenShard(store_dir, manifest[-1].shard)
    shard_tokens = [
        np.fromfile(f"{store_dir}/{entry.shard}.ids", shard.id_type)
        for entry in manifest
    ]
    assert len(shard_tokens) > 1
    assert np.concatenate(shard_tokens).tolist() == [
        i for *_, ids in expected for i in ids
    ]
    assert shard.document(expected[-1][0]).tolist() == expected[-1][-1]
    with pytest.raises(KeyError):
        shard.document(2)
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, ["again"]), store_dir, path)
