"""Tests for Viterbi token counting against the SentencePiece and Hugging Face unigram tokenizers."""

import struct
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, read_texts_by_id
from tests.support.results import sort_rows, rows
from tillhouse.llm import queries
from tillhouse.llm.token_counts import UnigramCounter, token_count
from tillhouse.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="module")
def library_count():
    processor = SentencePieceProcessor(
        model_file=str(get_tokenizer_path(queries.SENTENCEPIECE_MODEL))
    )
    pieces = [
        (processor.id_to_piece(i), processor.get_score(i))
        for i in range(processor.get_piece_size())
    ]
    model = Unigram(pieces, unk_id=0, byte_fallback=True)
    return lambda text: len(model.tokenize(processor.normalize(text or "")))


def build_unigram_model(scores):
    """Build a serialized SentencePiece unigram model from a mapping of pieces to scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    return b"".join(pieces) + encode_field(3, encode_field(1, b"identity"))


def test_query_matches_library_token_counts(spark, sample, library_count):
    expected = [
        (doc_id, library_count(text))
        for doc_id, text in sorted(read_texts_by_id(sample).items())
    ]
    assert rows(queries.token_counts(spark, sample)) == expected


def test_token_count_handles_edge_case_rows(spark, library_count):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(Random(0), 30_000),
        "ab" * 50_000,
        " " * 70 + "x   y ▁▁z",
        "𐍈𐍈 a𐍈",
    ]
    records = [*enumerate(texts), (3, "a"), (None, "no id")]
    count_col = token_count("text", get_tokenizer_path(queries.SENTENCEPIECE_MODEL))
    expected = sort_rows((doc_id, library_count(text)) for doc_id, text in records)
    assert rows(documents(spark, records).select("doc_id", count_col)) == expected
    assert rows(documents(spark, []).select(count_col)) == []


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"▁": -1, "a": -1, "b": -1, "c": -5, "d": -1, "cd": -2, "abc": -3}
    assert UnigramCounter(build_unigram_model(scores)).count("abcd") == 3


@pytest.mark.parametrize("seed", range(20))
def test_counts_match_sentencepiece_with_ties_and_unknown_tokens(seed):
    rng = Random(seed)
    alphabet = "abc▁" if seed % 2 else "abc"
    pieces = [
        "▁",
        *("".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(14)),
    ]
    model = build_unigram_model({piece: -rng.randint(1, 3) for piece in pieces})
    texts = ["".join(rng.choices("aabbcc é", k=rng.randint(0, 30))) for _ in range(200)]
    expected = [
        len(ids) for ids in SentencePieceProcessor(model_proto=model).encode(texts)
    ]
    assert UnigramCounter(model).count_texts(pa.array(texts)).to_pylist() == expected
