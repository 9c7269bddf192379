"""Tests for near-duplicate grouping against brute-force pairwise comparison of shingle sets."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_texts_by_id,
    words,
)
from tests.support.results import rows
from tillhouse.llm import queries
from tillhouse.llm.minhash import CollisionIndex, MinHash
from tillhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def reference_shingles(text, size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, min(len(tokens), 1)))
    }


def brute_force_duplicate_groups(texts, shingle_size):
    shingle_sets = {
        doc_id: reference_shingles(text, shingle_size)
        for doc_id, text in sorted(texts.items())
    }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if 100 * min(len(left), len(right)) < 80 * max(len(left), len(right), 1):
            continue
        intersection_size = len(left & right)
        if 100 * intersection_size >= 80 * (len(left) + len(right) - intersection_size):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in components.items()
    ]


def test_query_matches_brute_force(spark, sample):
    expected = brute_force_duplicate_groups(read_texts_by_id(sample), 4)
    assert rows(queries.near_duplicates(spark, sample)) == expected
    assert sum(not is_canonical for *_, is_canonical in expected) > 73


def test_group_larger_than_block_stays_connected(spark):
    rng = Random(1)
    base_text = generate_text(rng, 150)
    texts = [
        base_text,
        *(replace_random_words(rng, base_text, rng.randint(1, 5)) for _ in range(90)),
    ]
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 2))
    rng.shuffle(texts)
    expected = brute_force_duplicate_groups(dict(enumerate(texts)), 5)
    assert 5 < len({component for _, _, component, _ in expected}) < 60
    assert (
        rows(
            near_duplicate_groups(documents(spark, enumerate(texts)), block_documents=8)
        )
        == expected
    )


def test_handles_edge_case_rows_and_similarity_threshold_boundary(spark):
    rng = Random(2)
    long_text = generate_text(rng, 60_000)
    at_threshold = words(rng, 14)
    below_threshold = words(rng, 104)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  B",
        "a b",
        "b a",
        "É b",
        "é b",
        long_text,
        replace_random_words(rng, long_text, 500),
    ]
    texts += [
        " ".join(tokens)
        for tokens in (
            at_threshold,
            at_threshold[:12],
            below_threshold,
            below_threshold[:83],
        )
    ]
    texts = {doc_id - 5: text for doc_id, text in enumerate(texts)} | {2**63 - 1: "a"}
    docs = documents(
        spark, [*texts.items(), *list(texts.items())[:9], (None, "a b"), (9, None)]
    )
    expected = brute_force_duplicate_groups(texts, 5)
    assert [is_canonical for *_, is_canonical in expected[-7:]] == [
        True,
        False,
        True,
        False,
        True,
        True,
        False,
    ]
    assert rows(near_duplicate_groups(docs)) == expected


def test_deduplication_preserves_columns_and_handles_empty_input(spark):
    docs = documents(spark, [(2, "x y"), (1, "X y"), (1, "X y"), (3, None), (4, None)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "kept") == [
        (1, "extra"),
        (3, "extra"),
        (4, "extra"),
    ]
    assert rows(near_duplicate_groups(documents(spark, []))) == []


def test_collision_index_matches_direct_signature_comparison():
    rng, minhash = Random(3), MinHash()
    base_text = generate_text(rng, 200)
    shingle_sets = list(
        minhash.shingle_sets(
            pa.array(
                [
                    replace_random_words(rng, base_text, rng.randint(0, 12))
                    for _ in range(80)
                ]
            )
        )
    )
    signatures = np.stack([minhash.signature(shingles) for shingles in shingle_sets])
    index = CollisionIndex(shingle_sets, minhash)
    num_candidates = 0
    for probe in range(1, len(shingle_sets)):
        collisions = (signatures[:probe] == signatures[probe]).sum(axis=1)
        candidates = index.colliding(probe, np.ones(probe, bool))
        assert (
            sorted(candidates)
            == np.flatnonzero(collisions >= minhash.min_collisions).tolist()
        )
        num_candidates += len(candidates)
    assert 200 < num_candidates < 3000


@pytest.mark.parametrize("size", [100, 9000])
def test_collision_counts_follow_binomial_distribution(size):
    rng, minhash = np.random.default_rng(4), MinHash()
    pools = [rng.integers(2**64, size=size, dtype=np.uint64) for _ in range(200)]
    counts = [
        (
            minhash.signature(pool[size // 10 :])
            == minhash.signature(pool[: -size // 10])
        ).sum()
        for pool in pools
    ]
    assert np.mean(counts) == pytest.approx(128 * 0.8, abs=1.2)
    assert np.std(counts) == pytest.approx((128 * 0.8 * 0.2) ** 0.5, rel=0.2)


def test_rejects_too_few_coordinates_for_threshold():
    with pytest.raises(ValueError, match="enough coordinates"):
        MinHash(percent=10, coordinates=16)
