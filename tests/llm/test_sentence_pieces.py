import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tallyhouse.llm import queries
from tallyhouse.llm.piece_model import (
    BYTE,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from tallyhouse.llm.piece_transducer import PieceTransducer
from tallyhouse.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    query_documents,
    add_conflicting_columns,
)

MODEL_FILE = queries.tokenizer_file(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_FILE)
PIECES = st.integers(259, 31_999).map(REFERENCE_TOKENIZER.id_to_piece)


@pytest.fixture(scope="module")
def transducer():
    return PieceTransducer(PieceModel.parse(Path(MODEL_FILE).read_bytes()))


def test_query_token_ids_match_reference_tokenizer(spark, sample_dir):
    rows = to_tuples(
        query_documents(sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1")
    )
    expected = [
        (doc_id, len(ids := REFERENCE_TOKENIZER.encode(text)), ids, True)
        for doc_id, text in rows
    ]
    assert sorted(to_tuples(queries.document_pieces(spark, sample_dir))) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(PIECES | st.text(max_size=3) | st.text(" \r\n▁a=", max_size=40)).map(
        "".join
    )
)
def test_shortest_path_encoding_matches_bpe_merges(transducer, text):
    ids = transducer.encode(pa.array([text])).to_lists()
    assert ids.to_pylist() == [REFERENCE_TOKENIZER.encode(text)]
    assert transducer.decode(ids) == [text.replace("▁", " ")]


def test_edge_case_rows_round_trip(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    encoded_df = encode_pieces(
        add_conflicting_columns(create_documents_df(spark, rows, 1), "ids"), MODEL_FILE
    )
    decoded_df = decode_pieces(encoded_df.drop("text"), MODEL_FILE).select(
        "doc_id", "text", "ids"
    )
    assert_same_rows(
        decoded_df,
        [
            (doc_id, text or "", REFERENCE_TOKENIZER.encode(text or ""))
            for doc_id, text in rows
        ],
    )
    assert encode_pieces(create_documents_df(spark, []), MODEL_FILE).collect() == []


def test_decode_handles_null_special_and_invalid_ids(transducer):
    word_ids = REFERENCE_TOKENIZER.encode("word")
    ids = pa.array([None, [1, *word_ids, 2], [None, -1, 99_999, *word_ids], [3 + 0xFF]])
    assert transducer.decode(ids) == ["", "word", "word", "�"]


def test_unigram_model_selects_most_likely_segmentation():
    scores = {"▁": -1, "a": -3, "b": -3, "c": -3, "ab": -2, "bc": -1, "▁ab": -6}
    pieces = [(text, score, NORMAL) for text, score in scores.items()]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)]
    transducer = PieceTransducer(PieceModel(pieces, UNIGRAM, collapses_spaces=True))
    actual = [
        pieces[piece_id][0]
        for piece_id in transducer.encode(pa.array(["  abc   abé "])).values
    ]
    assert actual == ["▁", "a", "bc", "▁", "ab", "<0xC3>", "<0xA9>"]


def serialize_piece(text: str, piece_type: int, score: float = 0) -> bytes:
    """Serialize a piece in the protobuf format used by SentencePiece model files."""
    text_bytes = text.encode()
    piece = b"\x0a%c%s\x15%s\x18%c" % (
        len(text_bytes),
        text_bytes,
        struct.pack("<f", score),
        piece_type,
    )
    return b"\x0a%c%s" % (len(piece), piece)


@pytest.mark.parametrize("collapses", [False, True])
@pytest.mark.parametrize("small, rules", [(False, "nmt_nfkc"), (True, "nfkc_cf")])
def test_normalization_and_special_tokens_match_reference_tokenizer(
    small, rules, collapses
):
    special_tokens = ["<sep>", "<sep>Ａ", "▁<mask>"]
    scores = {"▁": -1.1, "a": -3.2, "f": -3.4, "i": -3.8, "fi": -2.6, "▁a": -6.3}
    unigram_pieces = [
        serialize_piece("<unk>", UNKNOWN),
        *(serialize_piece(t, NORMAL, scores[t]) for t in scores),
    ]
    normalizer = SentencePieceNormalizer(
        rule_name=rules,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=collapses,
    )
    model_proto = b"".join(unigram_pieces) if small else Path(MODEL_FILE).read_bytes()
    model_proto += b"".join(
        serialize_piece(text, USER_DEFINED) for text in special_tokens
    )
    model_proto += normalizer.serialized_model_proto()
    reference = SentencePieceProcessor(model_proto=model_proto)
    tokenizer = PieceTransducer(PieceModel.parse(model_proto))
    edge_cases = st.sampled_from(
        [*special_tokens, *"ﬁＡae\u0301\u0323¨½ｶﾞ가\u200b\u3000\t\x00\x01 ▁"]
    )

    @settings(deadline=None, database=None, max_examples=60)
    @given(
        st.lists(st.lists(edge_cases | st.text(max_size=3)).map("".join), min_size=1)
    )
    def assert_matches_reference(texts):
        assert tokenizer.encode(
            pa.array(texts)
        ).to_lists().to_pylist() == reference.encode(texts)

    assert_matches_reference()
    texts = ["", "ﬁ <mask><sep>Ａ  Ａ<sep> ", "".join(map(chr, range(0x4000)))]
    ids = tokenizer.encode(pa.array(texts)).to_lists()
    assert ids.to_pylist() == reference.encode(texts)
    assert tokenizer.decode(ids) == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_unsupported_or_missing_model_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="no byte fallback"):
        PieceModel.parse(b"\x0a\x03\x0a\x01a")
    with pytest.raises(FileNotFoundError):
        encode_pieces(create_documents_df(spark, []), str(tmp_path / "absent.model"))
