"""Round-trip tests for Simple-8b encoding and token files."""

import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, read_texts_by_id
from tests.support.results import rows
from tillhouse.llm import queries, simple8b
from tillhouse.llm.batches import lengths_to_offsets
from tillhouse.llm.token_files import read_tokens, write_tokens
from tillhouse.llm.tokenizing import WORD_BPE, Encoder, get_tokenizer_path

runs = st.integers(0, 64).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits - 1), max_size=130)
)
blocks = st.lists(
    st.lists(runs, max_size=3).map(lambda parts: sum(parts, [])), max_size=4
)
text_fragments = st.sampled_from(
    [" ", "\n", "\x0b", "\x1c", " ", "́", "'s", "ΑΣ", "İ", "<|endoftext|>", "it", "7"]
)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(WORD_BPE)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


@pytest.fixture(scope="module")
def encoder():
    return Encoder.from_file(get_tokenizer_path(WORD_BPE), end_id=2, by_word=True)


@settings(deadline=None, derandomize=True)
@given(blocks)
def test_blocks_round_trip_in_batch_and_individually(input_blocks):
    values = np.array(sum(input_blocks, []), np.uint64)
    offsets = lengths_to_offsets(np.array([len(block) for block in input_blocks], int))
    words, word_offsets = simple8b.encode(values, offsets)
    decoded, decoded_offsets = simple8b.decode(words, word_offsets)
    assert (decoded.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )
    for block, start, end in zip(
        input_blocks, word_offsets[:-1], word_offsets[1:], strict=True
    ):
        assert simple8b.decode(words[start:end], np.array([0]))[0].tolist() == block


@pytest.mark.parametrize("selector", range(1, 16))
def test_each_selector_fills_one_word(selector):
    count = simple8b.COUNTS[selector]
    width = int(simple8b.WIDTHS[selector])
    words, _ = simple8b.encode(
        np.full(count, 2**width - 1, np.uint64), np.array([0, count])
    )
    assert words.tolist() == [selector << 60 | 2 ** (int(count) * width) - 1]


def test_value_wider_than_60_bits_uses_escape_word():
    words, _ = simple8b.encode(np.array([5 << 60 | 9], np.uint64), np.array([0, 1]))
    assert words.tolist() == [5, 1 << 60 | 9]


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    texts=st.lists(
        st.lists(text_fragments | st.text(max_size=4), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        plain_ids(text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = get_tokenizer_path("byte_bpe_50k.json")
    text = "two  words\n"
    with pytest.raises(ValueError, match="white space"):
        Encoder.from_file(path, end_id=7, by_word=True)
    ids, _ = Encoder.from_file(path, end_id=7).encode(pa.array([text, ""]))
    assert ids.tolist() == Tokenizer.from_file(str(path)).encode(text).ids + [7, 7]


def test_query_matches_tokenizer_output(spark, sample, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(read_texts_by_id(sample).items()):
        ids = np.array(plain_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows(queries.stored_token_ids(spark, sample)) == expected


def test_edge_case_rows_and_token_ranges_round_trip(
    spark, tmp_path, encoder, plain_ids
):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(Random(0), 40_000),
                "! " * 255,
                "! " * 256,
                "x" * 5000,
            ],
            -3,
        )
    )
    docs = documents(spark, [*texts.items(), (0, "a"), (1, None), (None, "no id")])
    write_tokens(docs, str(tmp_path), encoder)
    ids = [plain_ids(text) for text in texts.values()]
    starts = [0, *accumulate(map(len, ids))]
    packed = [np.array(token_ids, "<u4").tobytes() for token_ids in ids]
    assert rows(read_tokens(spark, str(tmp_path))) == list(
        zip(texts, starts, map(len, ids), packed, strict=False)
    )
    for start, end in [
        (2, 700),
        (1000, 1001),
        (starts[-4] - 300, starts[-1] + 5),
        (9, 9),
    ]:
        range_rows = rows(read_tokens(spark, str(tmp_path), start, end), "start", "ids")
        assert (
            b"".join(part for _, part in range_rows)
            == b"".join(packed)[4 * start : 4 * end]
        )


def test_empty_input_round_trips(spark, tmp_path, encoder):
    write_tokens(documents(spark, []), str(tmp_path), encoder)
    assert rows(read_tokens(spark, str(tmp_path))) == []
