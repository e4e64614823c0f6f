import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from tallyhouse.llm.tokenizing import tokenize
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    query_documents,
    generate_text,
    add_conflicting_columns,
)

VOCABULARY = queries.tokenizer_file(queries.PACKING_VOCABULARY)


def encode_with_reference_tokenizer(
    rows, tokenizer_path: str = VOCABULARY
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for _, text in rows
    )
    return [
        (row[0], np.array([*encoding.ids, 2], "<u4"))
        for row, encoding in zip(rows, encodings)
    ]


def brute_force_chunks(rows, max_length: int) -> list[tuple]:
    return [
        (
            doc_id,
            start,
            len(chunk := ids[start : start + max_length]),
            chunk.tobytes(),
            len(ids),
        )
        for doc_id, ids in encode_with_reference_tokenizer(rows)
        for start in range(0, len(ids), max_length)
    ]


def validate_and_get_sequence_lengths(chunks, max_length: int) -> dict[int, int]:
    """Assert that sequences have no gaps and fit within max_length, and return their lengths."""
    sequence_lengths = defaultdict(int)
    placements = to_tuples(chunks.select(["sequence_id", "offset", "length"]))
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= max_length
    return sequence_lengths


def test_packing_query_packs_sample_with_minimal_padding(spark, sample_dir):
    rows = to_tuples(query_documents(sample_dir, "SELECT doc_id, text FROM documents"))
    chunks = queries.packed_pieces(spark, sample_dir).toArrow()
    expected = [
        (*row[:3], zlib.crc32(row[3]), row[4]) for row in brute_force_chunks(rows, 4096)
    ]
    assert_same_rows(chunks.drop_columns(["sequence_id", "offset"]), expected)
    lengths = validate_and_get_sequence_lengths(chunks, 4096)
    assert sum(lengths.values()) > 0.99 * 4096 * len(lengths)


def test_packs_each_token_of_edge_case_rows_exactly_once(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(60)) for _ in range(200)),
        "a " * 47,
    ]
    rows = [*enumerate(texts), *[(None, "a repeated row")] * 3]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows), "ids", "pool", "length", "offset"
    )
    packed = pack_documents(
        documents_df, VOCABULARY, 2, 48, pool_bytes=50_000
    ).toArrow()
    chunks = packed.drop_columns(["sequence_id", "offset"])
    assert_same_rows(chunks, brute_force_chunks(rows, 48))
    assert_same_rows(
        pack_documents(
            create_documents_df(spark, rows[::-1], 1), VOCABULARY, 2, 48, 50_000
        ),
        packed,
    )

    expected = defaultdict(bytes)
    for sequence_id, _, ids in sorted(
        to_tuples(packed.select(["sequence_id", "offset", "ids"]))
    ):
        expected[sequence_id] += ids
    padded = [
        (
            sequence_id,
            length,
            expected[sequence_id]
            + b"\x09\0\0\0" * (0 if length.bit_count() == 1 else 48 - length),
        )
        for sequence_id, length in validate_and_get_sequence_lengths(packed, 48).items()
    ]
    assert_same_rows(
        assemble_sequences(spark.createDataFrame(packed), 48, pad_id=9), padded
    )


@pytest.mark.parametrize("name", [queries.PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(2)
    fragments = [*"abJ'sé1., \n\r ́̌क़İΣ!<|", "'ll", "<|endoftext|>", "\U0001f600"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    rows = list(enumerate(texts))
    tokenizer_path = queries.tokenizer_file(name)
    expected = [
        (doc_id, ids.tobytes())
        for doc_id, ids in encode_with_reference_tokenizer(rows, tokenizer_path)
    ]
    assert_same_rows(
        tokenize(create_documents_df(spark, rows, 1), tokenizer_path, 2).drop("text"),
        expected,
    )


def test_handles_empty_input(spark):
    assert (
        pack_documents(create_documents_df(spark, []), VOCABULARY, 2, 16).collect()
        == []
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=60), st.sampled_from([16, 17, 21]))
def test_best_fit_decreasing_matches_linear_scan(lengths, max_length):
    sequence_ids, offsets = best_fit_decreasing(lengths, max_length)
    free_space = {}
    for chunk_idx in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        best_fit = min(
            (space for space in free_space.values() if space >= lengths[chunk_idx]),
            default=max_length,
        )
        assert (
            free_space.get(sequence_ids[chunk_idx], max_length)
            == best_fit
            == max_length - offsets[chunk_idx]
        )
        free_space[sequence_ids[chunk_idx]] = best_fit - lengths[chunk_idx]
