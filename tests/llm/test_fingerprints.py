"""Tests for Order MinHash against a reference implementation and edit distance."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support.results import sort_rows, rows
from tillhouse.llm.batches import permutation_multipliers, splitmix64
from tillhouse.llm.fingerprints import OrderMinHash, fingerprint, likeness


def hash_int(value):
    return int(splitmix64(np.array([value % 2**64], np.uint64))[0])


def reference_fingerprint(text, method):
    padded = text + b"\xff" * 16
    occurrences = Counter()
    kmers = []
    for i in range(max(len(text), method.tuple_size)):
        kmer = hash_int(int.from_bytes(padded[i : i + method.kmer_bytes], "little"))
        kmers.append(hash_int(kmer + occurrences[kmer]) if occurrences[kmer] else kmer)
        occurrences[kmer] += 1
    slots = []
    for multiplier in permutation_multipliers(method.slots).ravel().tolist():
        ranks = [kmer * multiplier % 2**32 for kmer in kmers]
        slot = 0
        for i in sorted(np.argsort(ranks)[: method.tuple_size]):
            slot = hash_int(slot + kmers[i])
        slots.append(slot % 2**32)
    return np.array(slots, "<u4").tobytes()


def fingerprint_similarity(left, right, method=OrderMinHash(slots=512)):
    left_slots, right_slots = (
        np.frombuffer(method.of_bytes(text.encode()), "<u4") for text in (left, right)
    )
    return (left_slots == right_slots).mean()


@pytest.mark.parametrize(
    "method", [OrderMinHash(slots=8), OrderMinHash(kmer_bytes=3, tuple_size=4, slots=8)]
)
def test_fingerprints_match_reference(method):
    for text in (
        "",
        "a",
        "abc",
        "ab" * 40,
        generate_text(Random(0), 50),
        generate_text(Random(1), 1000) * 3,
    ):
        assert method.of_bytes(text.encode()) == reference_fingerprint(
            text.encode(), method
        )


def test_similarity_decreases_with_edit_count():
    rng = Random(2)
    text = generate_text(rng, 1000)
    scores = [
        fingerprint_similarity(text, replace_random_words(rng, text, num_edits))
        for num_edits in (0, 10, 60, 200, 1000)
    ]
    assert scores == sorted(set(scores), reverse=True) and (scores[0], scores[-1]) == (
        1,
        0,
    )


def test_similarity_is_sensitive_to_order_and_repetition_unlike_plain_minhash():
    rng = Random(3)
    paragraphs = [generate_text(rng, 200) for _ in range(8)]
    text = " ".join(paragraphs)
    reordered = " ".join(reversed(paragraphs))
    assert (
        fingerprint_similarity(text, reordered)
        < 0.25
        < 0.9
        < fingerprint_similarity(text, reordered, OrderMinHash(tuple_size=1))
    )
    assert fingerprint_similarity(text, text * 3) < 0.25


def test_fingerprint_handles_edge_case_rows(spark):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(Random(4), 100_000)]),
        (3, "a"),
        (None, "a"),
    ]
    expected = [
        (doc_id, OrderMinHash().of_bytes((text or "").encode()))
        for doc_id, text in records
    ]
    assert rows(
        documents(spark, records).select("doc_id", fingerprint("text"))
    ) == sort_rows(expected)
    assert rows(documents(spark, []).select(fingerprint("text"))) == []


def test_similarity_is_fraction_of_matching_slots(spark):
    first = F.lit(b"aaaabbbbccccdddd")
    second = F.lit(b"aaaabbbXccccaaaa")
    null = F.lit(None).cast("binary")
    pairs = [(first, first), (first, second), (first, null), (null, first)]
    assert tuple(
        spark.range(1).select(*[likeness(*pair) for pair in pairs]).first()
    ) == (1.0, 0.5, None, None)
