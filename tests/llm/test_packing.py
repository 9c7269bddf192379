"""Tests that sequence packing keeps pieces intact, leaves no gaps and uses fewer sequences than best fit alone."""

import zlib
from itertools import combinations, groupby, permutations, product
from math import ceil
from operator import itemgetter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts_by_id,
    table,
    with_conflicting_columns,
)
from tests.support.results import sort_rows, rows
from tillhouse.llm import packing, queries
from tillhouse.llm.bin_search import best_fit_decreasing, improve_packing
from tillhouse.llm.tokenizing import WORD_BPE, Encoder, get_tokenizer_path


def reference_pieces(texts, capacity):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(WORD_BPE)))
    for doc_id, text in texts:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def get_validated_fill_sizes(packed, capacity):
    fill_sizes = []
    for _, pieces in groupby(
        rows(packed, "sequence_id", "offset", "length"), itemgetter(0)
    ):
        fill_sizes.append(0)
        for _, offset, length in pieces:
            assert offset == fill_sizes[-1]
            fill_sizes[-1] += length
    assert max(fill_sizes) <= capacity
    return fill_sizes


def test_query_packs_all_pieces_near_optimally(spark, sample):
    packed = queries.packed_sequences(spark, sample).toArrow()
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_pieces(read_texts_by_id(sample).items(), 4096)
    ]
    assert rows(packed, "doc_id", "piece", "start", "length", "ids_crc32") == sorted(
        expected
    )
    fill_sizes = get_validated_fill_sizes(packed, 4096)
    assert len(fill_sizes) <= ceil(sum(fill_sizes) / 4096) + 1


def test_edge_case_rows_round_trip_through_sequences(spark):
    records = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(Random(0), 9000), "a " * 63, "a " * 64]
        ),
        (3, "a"),
        (None, "no id"),
    ]
    encoder = Encoder.from_file(get_tokenizer_path(WORD_BPE), end_id=1, by_word=True)
    packed = packing.pack_pieces(
        packing.tokenize_into_pieces(documents(spark, records), encoder, 64),
        64,
        shard_pieces=100,
    )
    pieces = packed.toArrow()
    assert rows(pieces, "doc_id", "piece", "start", "length", "ids") == sort_rows(
        reference_pieces(records, 64)
    )
    sequences = dict(rows(packing.assemble_sequences(packed), "sequence_id", "ids"))
    assert [len(ids) // 4 for ids in sequences.values()] == get_validated_fill_sizes(
        pieces, 64
    )
    for sequence_id, offset, ids in rows(pieces, "sequence_id", "offset", "ids"):
        assert sequences[sequence_id].startswith(ids, 4 * offset)
    assert (
        rows(
            packing.pack_pieces(
                packing.tokenize_into_pieces(documents(spark, []), encoder)
            )
        )
        == []
    )


def test_identical_rows_are_distributed_across_shards_and_keep_extra_columns(spark):
    pieces = with_conflicting_columns(spark.range(1000).drop("id")).withColumn(
        "length", F.lit(25)
    )
    packed = packing.pack_pieces(pieces, 100, shard_pieces=250).toArrow()
    assert rows(packed, "number", "piece", "shard") == [("extra",) * 3] * 1000
    assert 250 <= len(get_validated_fill_sizes(packed, 100)) <= 254
    assert {sequence_id >> 32 for sequence_id in packed["sequence_id"].to_pylist()} == {
        0,
        1,
        2,
        3,
    }


def test_ordered_pieces_are_sharded_by_range_with_nulls_and_ties(spark):
    rng = Random(3)
    sort_keys = [None] * 100 + [0] * 400 + list(range(1, 501))
    records = [
        (key, rng.randint(1, 70)) for key in rng.sample(sort_keys, len(sort_keys))
    ]
    pieces = table(spark, records, place=pa.int64(), length=pa.int64())
    packed = packing.pack_pieces(
        pieces, 100, shard_pieces=250, order_by="place"
    ).toArrow()
    assert rows(packed, "place", "length") == sort_rows(records)
    fill_sizes = get_validated_fill_sizes(packed, 100)
    assert len(fill_sizes) <= 1.02 * sum(fill_sizes) / 100
    shard_assignments = sort_rows(
        (sequence_id >> 32, key)
        for sequence_id, key in rows(packed, "sequence_id", "place")
    )
    assert shard_assignments == [(i // 250, key) for i, key in enumerate(sort_keys)]


def test_single_piece_sequences_preserve_exact_order(spark):
    pieces = spark.range(90).withColumns(
        {"length": 60 + F.col("id") % 7, "position": -F.col("id")}
    )
    packed = packing.pack_pieces(pieces, 100, shard_pieces=40, order_by="position")
    assert [
        position for _, position in rows(packed, "sequence_id", "position")
    ] == list(range(-89, 1))


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(PythonException, match="length from 1 to 10"):
        packing.pack_pieces(
            table(spark, [(11,), (None,)], length=pa.int64()), 10
        ).collect()


def test_local_search_uses_fewer_bins_than_best_fit():
    sizes = np.random.default_rng(0).integers(200, 500, 600)
    initial_bins = best_fit_decreasing(sizes, 1000)
    fill_sizes = np.bincount(improve_packing(sizes, initial_bins, 1000), sizes)
    assert fill_sizes.max() <= 1000
    lower_bound = ceil(sizes.sum() / 1000)
    assert len(fill_sizes) - lower_bound <= (initial_bins.max() + 1 - lower_bound) / 2


@pytest.mark.parametrize("seed", range(30))
def test_local_search_converges_to_local_optimum(seed):
    sizes = np.random.default_rng(seed).integers(20, 70, 25)
    bins = improve_packing(sizes, np.arange(len(sizes)), 100)
    bin_contents = [sizes[bins == bin_id].tolist() for bin_id in range(bins.max() + 1)]
    assert all(0 < sum(items) <= 100 for items in bin_contents)
    if len(bin_contents) > ceil(sizes.sum() / 100):
        for src, dst in permutations(bin_contents, 2):
            for moved_size, returned_size in product(
                [*src, *map(sum, combinations(src, 2))], [0, *dst]
            ):
                src_load = sum(src) - moved_size + returned_size
                dst_load = sum(dst) + moved_size - returned_size
                assert (
                    max(src_load, dst_load) > 100
                    or src_load**2 + dst_load**2 <= sum(src) ** 2 + sum(dst) ** 2
                )
