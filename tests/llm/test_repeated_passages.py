"""Tests for suffix-array deduplication against a brute-force reference that stores every window in a set."""

from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_texts_by_id,
)
from tests.support.results import rows
from tillhouse.llm import queries
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.suffix_arrays import (
    compute_lcp_array,
    argsort_runs,
    build_suffix_array,
)

byte_fragments = st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 11])
repetitive_bytes = st.lists(byte_fragments, min_size=1, max_size=40).map(b"".join)


def brute_force_repeated_passages(texts, window):
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [data[i : i + window] for i in range(len(data) - window + 1)]
        duplicate_mask = np.zeros(len(data), bool)
        for i in (i for i, window_bytes in enumerate(windows) if window_bytes in seen):
            duplicate_mask[i : i + window] = True
        seen.update(windows)
        boundaries = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in boundaries]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
            )
        )
    return results


@settings(deadline=None, derandomize=True, max_examples=300)
@given(repetitive_bytes, st.integers(1, 70))
def test_suffix_and_lcp_arrays_match_reference(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[i : i + depth] for i in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    assert compute_lcp_array(data, suffix_array, depth).tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(prefixes)),
    ]


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.binary(min_size=3, max_size=3)).map(sorted), min_size=1, max_size=7
    )
)
def test_argsort_runs_merges_sorted_runs(runs):
    values = sum(runs, [])
    assert [
        values[i] for i in argsort_runs([np.array(run, "S3") for run in runs])
    ] == sorted(values)


def test_query_matches_brute_force(spark, sample):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeated_passages(
            read_texts_by_id(sample), 50
        )
    ]
    assert rows(queries.repeated_passages(spark, sample)) == expected


@pytest.mark.parametrize("window", [8, 50])
def test_removes_passages_repeated_across_shards(spark, window):
    rng = Random(window)
    shared_passage = generate_text(rng, 15)
    base_text = generate_text(rng, 120)
    texts = [
        f"{generate_text(rng, 3)} {shared_passage} {rng.choice('ab')} {generate_text(rng, 3)}"
        for _ in range(150)
    ]
    texts += [
        replace_random_words(rng, base_text, rng.randint(0, 3)) for _ in range(40)
    ]
    texts += ["".join(rng.choices(["a\0", "é", "a\0" * 20], k=12)) for _ in range(40)]
    rng.shuffle(texts)
    result = remove_repeated_passages(
        documents(spark, enumerate(texts)), window, shard_bytes=700
    )
    assert rows(result) == brute_force_repeated_passages(dict(enumerate(texts)), window)


def test_handles_edge_case_rows_and_window_length_boundary(spark):
    rng = Random(0)
    long_text = generate_text(rng, 50_000)
    line = "".join(rng.choices("abcdefgh", k=200))
    phrase = generate_text(rng, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[1000:] + "tail",
        "z" * 100_000,
        "z" * 70_000,
        f"{phrase} {phrase}",
    ]
    texts += [
        line[:100],
        line[100:],
        line[:49],
        line[:50],
        line[75:125],
        f"é{line[:49]}",
        f"©{line[:49]}",
    ]
    texts = dict(enumerate(texts, -4))
    docs = documents(spark, [*texts.items(), (7, texts[7]), (8, None), (None, line)])
    assert rows(remove_repeated_passages(docs)) == brute_force_repeated_passages(
        texts, 50
    )


def test_handles_empty_input_and_rejects_invalid_window(spark):
    assert rows(remove_repeated_passages(documents(spark, []))) == []
    with pytest.raises(ValueError, match="window"):
        remove_repeated_passages(documents(spark, []), window=3)
