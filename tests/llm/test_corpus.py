"""Tests for the helpers shared by all corpus operators."""

import operator
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.texts import documents, table
from tests.support.failures import simulate_executor_loss
from tests.support.results import column, rows
from tests.support.sessions import get_executed_plan
from tillhouse.llm.batches import SLICE_BYTES, WordCache, split_words, map_text_column
from tillhouse.llm.components import connected_components
from tillhouse.llm.corpus import deduplicate_by_key, scratch, stored, write_order_key
from tillhouse.llm.expressions import prefix_scan


def test_deduplicate_keeps_max_row_per_key(spark):
    docs = documents(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    assert rows(deduplicate_by_key(docs, "doc_id", "text")) == [(1, "b"), (2, None)]


def test_deduplicate_skips_shuffle_for_unique_keys(spark, tiny_sample):
    docs = spark.read.parquet(f"{tiny_sample}/documents.parquet")
    assert "Exchange" not in get_executed_plan(
        deduplicate_by_key(docs, "doc_id", "text")
    )


def test_write_order_key_restores_order_when_larger_files_are_read_first(
    spark, tmp_path
):
    for part_number, ids in {
        "00002": range(3),
        "99999": range(3, 90),
        "100000": range(90, 2000),
    }.items():
        pq.write_table(
            pa.table({"id": ids, "_metadata": ids}),
            tmp_path / f"part-{part_number}.parquet",
        )
    for df in (spark.read.parquet(str(tmp_path)), spark.range(2000)):
        keyed_df = df.select("id", write_order_key(df).alias("key"))
        assert [row.id for row in keyed_df.orderBy("key").collect()] == list(
            range(2000)
        )


def test_scratch_tables_are_deleted_on_exit_and_stored_tables_survive_executor_loss(
    spark,
):
    with scratch(spark) as materialize:
        scratch_df = materialize(spark.range(5))
        files = [Path(urlparse(file).path) for file in scratch_df.inputFiles()]
        assert files and all(file.exists() for file in files)
        result = stored(scratch_df.repartition(2))
    simulate_executor_loss(spark)
    assert not any(file.exists() for file in files)
    assert column(result, "id") == [0, 1, 2, 3, 4]


def test_prefix_scan_computes_running_totals_for_any_array_length(spark):
    arrays = [list(range(1, length + 1)) for length in (0, 1, 2, 3, 8, 9, 1000)]
    df = table(spark, [(values,) for values in arrays], values=pa.list_(pa.int64()))
    totals = df.select(prefix_scan(F.col("values"), operator.add).alias("totals"))
    assert column(totals, "totals") == [list(accumulate(values)) for values in arrays]


def test_map_text_column_limits_batch_size(spark):
    docs = spark.range(12, numPartitions=1).select(
        F.repeat(F.lit("x"), SLICE_BYTES // 4).alias("text")
    )
    batch_size = map_text_column(
        "text", lambda texts: pa.array([len(texts)] * len(texts)), "long"
    )
    assert column(docs.select(batch_size.alias("together")), "together") == [4] * 12


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int64())

    cache = WordCache(compute_lengths, max_bytes=100)
    for text in ("a bb a", "bb ccc", "a " + "d" * 200, "bb a"):
        assert cache.results(split_words(pa.array([text]))[0]).to_pylist() == [
            len(word) for word in text.split()
        ]
    assert cache_misses == ["a", "bb", "ccc", "d" * 200, "bb", "a"]


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = [(37 * i) % 23 for i in range(23)]
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)]
    edges += [(500, leaf) for leaf in range(100, 200)]
    with scratch(spark) as materialize:
        actual = rows(
            connected_components(
                table(spark, edges, doc_id=pa.int64(), linked_id=pa.int64()),
                materialize,
            )
        )
    assert actual == [(node, 0) for node in range(1, 23)] + [
        (node, 100) for node in (*range(101, 200), 500)
    ]
