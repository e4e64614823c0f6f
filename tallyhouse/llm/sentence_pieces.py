"""SentencePiece encoding and decoding of documents with a finite-state transducer.

These are narrow transformations, so no shuffle is needed. Each function replaces existing columns
that share a name with its outputs; all other columns and all rows are preserved.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.batches import with_batch_columns, broadcast_per_worker
from tallyhouse.llm.piece_model import PieceModel
from tallyhouse.llm.piece_transducer import PieceTransducer
from tallyhouse.llm.word_cache import read_vocabulary


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode the full ``text`` to ``ids``, without control tokens. Null or empty text gives []."""
    get_transducer = _broadcast_transducer(documents.sparkSession, model_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [get_transducer().encode(texts).to_lists()]

    return with_batch_columns(documents, ["text"], encode_batch, "ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` to a ``text`` column. A null array decodes to an empty string.

    Control, null and out-of-vocabulary ids are skipped, and invalid UTF-8 bytes are replaced with
    U+FFFD.
    """
    get_transducer = _broadcast_transducer(encoded.sparkSession, model_path)
    return with_batch_columns(
        encoded, ["ids"], lambda ids: [get_transducer().decode(ids)], "text string"
    )


def encode_and_verify(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode like `encode_pieces` and add ``round_trip``: whether the ids decode back to the text.

    Null text is treated as empty. The round trip fails only if normalization changes the text, the
    vocabulary cannot represent it, or it contains the space marker U+2581, which decodes to a space.
    """
    get_transducer = _broadcast_transducer(documents.sparkSession, model_path)

    def encode_batch(texts: pa.Array) -> list:
        ids = get_transducer().encode(texts).to_lists()
        pairs = zip(get_transducer().decode(ids), texts.fill_null("").to_pylist())
        return [ids, [decoded == text for decoded, text in pairs]]

    return with_batch_columns(
        documents, ["text"], encode_batch, "ids array<int>, round_trip boolean"
    )


def _broadcast_transducer(
    spark: SparkSession, model_path: str
) -> Callable[[], PieceTransducer]:
    model = PieceModel.parse(read_vocabulary(spark, model_path))
    return broadcast_per_worker(
        spark, vars(model), lambda fields: PieceTransducer(PieceModel(**fields))
    )
