"""Tests for top-k vector search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import table, with_conflicting_columns
from tests.support.results import assert_same_table, query_duckdb, from_spark, rows
from tillhouse.llm import queries
from tillhouse.llm.kd_tree import KDTree
from tillhouse.llm.vector_search import top_k


def vectors(spark, records, element_type=pa.int64()):
    return with_conflicting_columns(
        table(spark, records, vec_id=pa.int64(), embedding=pa.list_(element_type))
    )


def brute_force_top_k(query_vectors, points, k):
    results = []
    for query_id, query in sorted(query_vectors.items()):
        scores = {
            vec_id: sum(map(int.__mul__, query, point))
            for vec_id, point in points.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def test_nearest_vectors_matches_reference_sql(spark, sample):
    actual = from_spark(queries.nearest_vectors(spark, sample))
    assert_same_table(actual, query_duckdb(sample, queries.NEAREST_VECTORS_SQL))


def test_nearest_vectors_excludes_invalid_vectors(spark, tmp_path):
    embeddings = [
        [1.0, -0.01],
        None,
        [None, 1.0],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [0.5, 0.5],
        [-np.inf, 0.0],
    ]
    columns = {
        "vec_id": [0, 1, 2, 3, 4, 5, 20],
        "embedding": pa.array(embeddings, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    assert rows(queries.nearest_vectors(spark, str(tmp_path))) == [
        (0, 1, 5, 64 * 32 - 32)
    ]


def test_top_k_handles_ties_and_skew_across_shards_and_blocks(spark):
    rng = np.random.default_rng(0)
    points = {
        vec_id: [2, 1, 0] if vec_id % 3 == 0 else rng.integers(-3, 4, 3).tolist()
        for vec_id in range(900)
    }
    query_vectors = {
        vec_id: point for vec_id, point in points.items() if vec_id % 10 == 0
    }
    actual = top_k(
        vectors(spark, query_vectors.items()),
        vectors(spark, points.items()),
        7,
        shard_rows=200,
        block_queries=16,
    )
    assert rows(actual) == brute_force_top_k(query_vectors, points, 7)


def test_top_k_is_exact_when_kth_score_propagates_across_rounds(spark):
    rng = np.random.default_rng(2)
    points = dict(enumerate(rng.integers(-4, 5, (700, 4)).tolist()))
    query_vectors = {
        vec_id: point for vec_id, point in points.items() if vec_id % 20 == 0
    }
    actual = top_k(
        vectors(spark, query_vectors.items()),
        vectors(spark, points.items()),
        12,
        shard_rows=10,
    )
    assert rows(actual) == brute_force_top_k(query_vectors, points, 12)


def test_top_k_handles_edge_case_rows_and_shards_smaller_than_k(spark):
    points = {
        1: [],
        2: [5],
        3: [1, 2, 3],
        4: [-1, -1],
        5: [2**30 + 1, 1],
        6: [2**30 + 1, 2],
    }
    df = vectors(
        spark,
        [
            *points.items(),
            (3, [1, 2, 3]),
            (2, [4]),
            (None, [9]),
            (7, None),
            (8, [None]),
            (9, [2**40]),
        ],
    )
    assert rows(top_k(df, df, 20, shard_rows=2)) == brute_force_top_k(
        points, points, 20
    )
    assert rows(top_k(df, df.limit(0), 3)) == rows(top_k(df.limit(0), df, 3)) == []


def test_float_vectors_can_self_match_when_skip_own_id_is_false(spark):
    points = vectors(spark, [(1, [1.0, 0.0]), (2, [0.5, 0.5])], pa.float32())
    assert rows(top_k(points, points, 1, skip_own_id=False)) == [
        (1, 1, 1, 1.0),
        (2, 1, 1, 0.5),
    ]


def test_bounding_boxes_and_score_thresholds_prune_most_inner_products():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20_000, 3))
    query_vectors = rng.normal(size=(600, 3))
    top_scores = np.sort(query_vectors @ points.T, axis=1)[:, -5:]
    scored_fractions = []
    for thresholds in (np.full(len(query_vectors), -np.inf), top_scores[:, 0]):
        tree = KDTree(np.arange(len(points)), points)
        query_indices, _, scores = tree.search(query_vectors, 5, thresholds)
        assert scores[np.lexsort((scores, query_indices))] == pytest.approx(
            top_scores.ravel()
        )
        scored_fractions.append(tree.scored / (len(points) * len(query_vectors)))
    assert scored_fractions[1] < scored_fractions[0] < 0.3
