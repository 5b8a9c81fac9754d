"""SentencePiece encoding and decoding of a corpus using the model's compiled transducer."""

from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shelfcast.llm.arrays import from_list_array
from shelfcast.llm.cluster import prepare_session, with_text_columns
from shelfcast.llm.piece_model import PieceModel
from shelfcast.llm.texts import TextBlock
from shelfcast.llm.transducer import PieceDecoder, Transducer
from shelfcast.llm.word_cache import CACHED_BLOCK_BYTES, WordCache


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenize each text, adding ``piece_ids``, their count ``n_pieces`` and ``round_trips``.

    The ids match those of the sentencepiece library, without BOS and EOS tokens; a null or empty
    text has no ids. ``round_trips`` is true if decoding the ids reproduces the text. It is false
    when encoding is lossy: a literal space marker, collapsed spaces, a character rewritten by the
    character map, or an unknown character in a model without byte fallback. No shuffle is needed.

    Duplicate rows are preserved and existing columns with an output name are overwritten. Empty
    input produces empty output.
    """
    content = _read_model(model_file)

    def encode(block: TextBlock) -> tuple[pa.Array, ...]:
        ids = encode_block(content, block)
        decoded = _build_decoder(content).spell(*from_list_array(ids))
        return ids, ids.value_lengths(), pc.equal(decoded.to_arrow(), block.to_arrow())

    schema = "piece_ids array<int>, n_pieces long, round_trips boolean"
    return with_text_columns(docs, encode, schema, CACHED_BLOCK_BYTES)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode ``piece_ids`` into the ``text`` column.

    A null list decodes to an empty string and control ids are skipped. Null or out-of-vocabulary
    ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    prepare_session(encoded.sparkSession)
    content = _read_model(model_file)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(
            _build_decoder(content).spell(*from_list_array(ids)).strings(), pa.string()
        )

    return encoded.withColumn("text", decode("piece_ids"))


def encode_block(content: bytes, block: TextBlock) -> pa.ListArray:
    """Encode each text into piece ids using the serialized model in ``content``."""
    transducer, cache = _compile_encoder(content)
    normalised = transducer.normaliser.apply(block)
    return transducer.fold_unknown(
        cache.encode(normalised, transducer.word_starts(normalised))
    )


def _read_model(model_file: str) -> bytes:
    """Read and validate a model file, so an unusable model fails before any job starts."""
    content = Path(model_file).read_bytes()
    _build_decoder(content)
    return content


@lru_cache(maxsize=1)
def _compile_encoder(content: bytes) -> tuple[Transducer, WordCache]:
    transducer = Transducer(PieceModel.parse(content))
    return transducer, WordCache(transducer.shortest_paths)


@lru_cache(maxsize=1)
def _build_decoder(content: bytes) -> PieceDecoder:
    return PieceDecoder(PieceModel.parse(content))
