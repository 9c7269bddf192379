"""Exact top-k search by inner product, with a KD-tree per shard.

Each query searches one shard first, then the rest in waves that grow eightfold. Its current kth-best score is passed on
as a lower bound, which the trees use to prune nodes and discard hits. Since the bound rises with each wave, the number
of hits per query is only logarithmic in the number of shards. Each task processes one shard and one block of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.llm.batches import prepare_workers
from tillhouse.llm.corpus import bucket, deduplicate_by_key, scratch, stored
from tillhouse.llm.kd_tree import KDTree

SHARD_ROWS = 8192
BLOCK_QUERIES = 8192

_WAVE_GROWTH = 8
# Below these squared norms, no inner product overflows its type.
_MAX_SQUARED_LENGTH = {"long": 9e18, "double": 1e300}


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` for each query's top k vectors, or all if there are fewer.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Ties go to the smaller `vec_id`. Scores are
    exact bigints if both hold integers, and doubles otherwise. Shorter vectors are zero-padded. A vector is excluded
    if it or its id is null, if a component is null or not finite, or if its squared norm would overflow.
    Valid rows are deduplicated by id, keeping the greatest vector. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    element_type = "long" if is_integral else "double"
    prepare_workers(vectors.sparkSession)
    with scratch(vectors.sparkSession) as checkpoint:
        queries, vectors = checkpoint(
            _filter_valid_vectors(queries, element_type)
        ), checkpoint(_filter_valid_vectors(vectors, element_type))
        num_shards = max(1, ceil(vectors.count() / shard_rows))
        num_blocks = max(1, ceil(queries.count() / block_queries))
        shard_id = bucket(num_shards, "vec_id")

        def search_wave(bounded_queries: DataFrame, wave: range) -> DataFrame:
            blocks_per_shard = ceil(num_blocks * len(wave) / num_shards)
            routed = bounded_queries.withColumn(
                "shard", _explode_range(wave)
            ).withColumn("shard", (shard_id + F.col("shard")) % num_shards)
            query_blocks = routed.withColumn(
                "block", bucket(blocks_per_shard, F.lit("block"), "vec_id")
            )
            sharded_vectors = vectors.select(
                F.col("vec_id").alias("point_id"),
                F.col("embedding").alias("point"),
                shard_id.alias("shard"),
                _explode_range(range(blocks_per_shard)).alias("block"),
            )
            cogrouped = query_blocks.groupBy("shard", "block").cogroup(
                sharded_vectors.groupBy("shard", "block")
            )
            schema = f"query_id long, vec_id long, score {element_type}"
            return cogrouped.applyInArrow(
                lambda block, shard: _search_shard(block, shard, k, skip_own_id), schema
            )

        first_wave, *later_waves = _plan_search_waves(num_shards)
        top_hits = _rank_hits(
            search_wave(
                queries.withColumn("floor", F.lit(None).cast("double")), first_wave
            ),
            k,
        )
        for wave in later_waves:
            top_hits = checkpoint(top_hits)
            kth_hits = top_hits.filter(F.col("rank") == k)
            lower_bounds = kth_hits.select(
                F.col("query_id").alias("vec_id"),
                F.col("score").cast("double").alias("floor"),
            )
            top_hits = _rank_hits(
                top_hits.drop("rank").unionByName(
                    search_wave(queries.join(lower_bounds, "vec_id", "left"), wave)
                ),
                k,
            )
        return stored(top_hits)


def _plan_search_waves(num_shards: int) -> Iterator[range]:
    """Yield the shards to search in each wave, as offsets from the query's own shard."""
    wave = range(1)
    while wave:
        yield wave
        wave = range(wave.stop, min(wave.stop * _WAVE_GROWTH, num_shards))


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    # The norm filter also drops invalid vectors: a null component makes the sum null, and Spark orders NaN above every number.
    squared_norm = F.aggregate(
        F.col("embedding").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    typed = vectors.select(
        "vec_id", F.col("embedding").cast(f"array<{element_type}>").alias("embedding")
    )
    return deduplicate_by_key(
        typed.filter(squared_norm < _MAX_SQUARED_LENGTH[element_type]),
        "vec_id",
        "embedding",
    )


def _explode_range(numbers: range) -> Column:
    return F.explode(F.sequence(F.lit(numbers[0]).cast("long"), F.lit(numbers[-1])))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    score_type = block.schema.field("embedding").type.value_type
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    if not len(block) or not len(shard):
        return schema.empty_table()
    queries, points = _to_padded_matrices(block["embedding"], shard["point"])
    query_ids = block["vec_id"].to_numpy()
    lower_bounds = block["floor"].fill_null(-np.inf).to_numpy()
    tree = KDTree(shard["point_id"].to_numpy(), points)
    query_indices, vec_ids, scores = tree.search(
        queries, k, lower_bounds, query_ids if skip_own_id else None
    )
    return pa.table(
        [query_ids[query_indices], vec_ids, pa.array(scores).cast(score_type)],
        schema=schema,
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad the vectors to a common width. Cast to double for speed, unless that could round an integer score."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(int(row_lengths.max()) for row_lengths in lengths))
    matrices = []
    for column, row_lengths in zip(columns, lengths, strict=True):
        values = pc.list_flatten(column).to_numpy()
        matrices.append(np.zeros((len(column), width), values.dtype))
        matrices[-1][np.arange(width) < row_lengths[:, None]] = values
    max_abs = max(float(np.abs(matrix).max()) for matrix in matrices)
    return (
        [matrix.astype(float) for matrix in matrices]
        if width * max_abs * max_abs < 2**53
        else matrices
    )
