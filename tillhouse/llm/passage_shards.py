"""Find candidate passages that may contain duplicate byte windows, to avoid shuffling unique text.

A window's anchor is its minimizer, the smallest hash of its half-length substrings, so identical windows have the same
anchor. A segment is a run of consecutive windows with the same anchor. If an anchor occurs in only one document, its
windows cannot occur in any other. Every other anchor is assigned a `family`, a grouping key derived from the location
of its first occurrence. The windows of a duplicated passage then share a family, so it is shuffled as a unit.

Only an anchor's first segment in each batch (the leader) is sent to the task that aggregates the anchor. The remaining
segments (followers) get their family from a later join. This avoids task skew even when a passage occurs in a third
of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    sliding_uint64_view,
    map_text_slices,
    is_run_start,
    get_bytes_and_offsets,
    run_offsets,
    splitmix64,
)
from tillhouse.llm.corpus import CheckpointFunction
from tillhouse.operators.joins import join_dimension
from tillhouse.session import get_shuffle_partitions

MIN_WINDOW, MAX_WINDOW = 8, 1024

# Text bytes per anchor bucket, windows hashed per batch, and the byte spans of a family and of a passage.
_BUCKET_BYTES = 8 * 2**20
_HASH_BATCH_SIZE = 2**15
_FAMILY_BYTES = 2**12
_PASSAGE_BYTES = 2**15

_SEGMENT_DTYPE = np.dtype(
    [
        ("anchor", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("windows", "<u2"),
        ("role", "u1"),
    ]
)
# Segment roles within a batch: only occurrence of its anchor, single-document leader, cross-document leader, follower.
_ALONE, _LEADS_OWN, _LEADS_OTHERS, _FOLLOWS = range(4)


def find_shared_passages(
    texts: DataFrame, window: int, checkpoint: CheckpointFunction
) -> DataFrame:
    """Return `family`, `doc_id`, `start` and `bytes` for passages covering every window found in multiple documents.

    Each window is fully contained in only one passage, and identical windows fall in passages of the same family.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        get_shuffle_partitions(texts.sparkSession), ceil(total_bytes / _BUCKET_BYTES)
    )
    payloads = map_text_slices(
        texts,
        partial(_partition_segments, window=window, buckets=buckets),
        "bucket long, stretches binary",
    )
    schema = "doc_id long, start int, windows int, family long, anchor long"
    segments = checkpoint(
        payloads.groupBy("bucket").applyInArrow(_find_shared_segments, schema)
    )

    leaders = segments.filter(F.col("family").isNotNull())
    followers = segments.filter(F.col("family").isNull())
    families = (
        leaders.filter(F.col("anchor").isNotNull())
        .select("anchor", "family")
        .distinct()
    )
    shared_segments = leaders.unionByName(
        join_dimension(followers.drop("family"), families, "anchor")
    )
    bounds = {
        "end": F.col("start") + F.col("windows"),
        "section": F.floor(F.col("start") / _PASSAGE_BYTES),
    }
    passages = checkpoint(
        merge_ranges(shared_segments.withColumns(bounds), "family", "section")
    )

    content = texts.select("doc_id", F.col("text").cast("binary").alias("bytes"))
    passage_bytes = F.substring(
        "bytes", F.col("start") + 1, F.col("end") - F.col("start") + window - 1
    )
    return content.join(passages, "doc_id").select(
        "family", "doc_id", "start", passage_bytes.alias("bytes")
    )


def merge_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `end`) ranges that share the same `doc_id` and `keys`."""
    window_spec = Window.partitionBy("doc_id", *keys).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_range_start = F.when(
        F.coalesce(F.col("reached") < F.col("start"), F.lit(True)), F.col("start")
    )
    return (
        ranges.select("doc_id", *keys, "start", "end")
        .repartition("doc_id")
        .withColumn("reached", prev_max_end)
        .withColumn("start", F.max(new_range_start).over(window_spec))
        .groupBy("doc_id", *keys, "start")
        .agg(F.max("end").alias("end"))
    )


def _compute_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum n-gram hash for each window in `data`, using n-grams of about half the window length."""
    ngram_length = max(8, window // 16 * 8)
    uint64_view = sliding_uint64_view(data)
    num_ngrams = len(data) - ngram_length + 1
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(0, ngram_length, 8):
        hashes += uint64_view[offset : offset + num_ngrams]
        hashes ^= hashes >> 29
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    span = 1
    ngrams_per_window = window - ngram_length + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _extract_segments(batch: pa.RecordBatch, window: int, buckets: int) -> np.ndarray:
    """Extract segments from texts, which must be at least `window` bytes. An anchor's upper 32 bits are its bucket id."""
    data, offsets = get_bytes_and_offsets(batch["text"])
    window_ends = offsets[1:] - window + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[window_ends] = True
    hashes = []
    for start in range(0, window_ends[-1], _HASH_BATCH_SIZE):
        minimizers = _compute_minimizers(
            data[start : start + _HASH_BATCH_SIZE + window - 1], window
        )
        is_boundary[start : start + len(minimizers)] |= is_run_start(minimizers)
        hashes.append(minimizers[is_boundary[start : start + len(minimizers)]])
    bounds = np.flatnonzero(is_boundary[: window_ends[-1] + 1])
    doc_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    within_text = bounds[:-1] < window_ends[doc_indices]
    doc_indices = doc_indices[within_text]
    anchors = splitmix64(np.concatenate(hashes)[within_text])

    segments = np.zeros(len(doc_indices), _SEGMENT_DTYPE)
    segments["anchor"] = anchors % (buckets << 32)
    segments["doc_id"] = batch["doc_id"].to_numpy()[doc_indices]
    segments["start"] = bounds[:-1][within_text] - offsets[doc_indices]
    segments["windows"] = np.diff(bounds)[within_text]
    return segments


def _group_by_anchor(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segments sorted by anchor, the group offsets, and the index of each group's earliest segment."""
    segments = segments.take(np.argsort(segments["anchor"]))
    offsets = run_offsets(segments["anchor"])
    is_earliest = np.ones(len(segments), bool)
    for field in ("doc_id", "start"):
        values = np.where(
            is_earliest, segments[field], np.iinfo(_SEGMENT_DTYPE[field]).max
        )
        is_earliest &= values == np.repeat(
            np.minimum.reduceat(values, offsets[:-1]), np.diff(offsets)
        )
    return segments, offsets, np.flatnonzero(is_earliest)


def _partition_segments(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Serialize each batch's segments into one row per bucket, partitioning leaders by anchor and followers by `doc_id`."""
    for batch in batches:
        batch = batch.filter(np.diff(get_bytes_and_offsets(batch["text"])[1]) >= window)
        if not len(batch):
            continue
        segments, offsets, leader_indices = _group_by_anchor(
            _extract_segments(batch, window, buckets)
        )
        doc_ids = segments["doc_id"]
        in_multiple_docs = (
            np.maximum.reduceat(doc_ids, offsets[:-1]) > doc_ids[leader_indices]
        )
        segments["role"] = _FOLLOWS
        segments["role"][leader_indices] = np.select(
            [in_multiple_docs, np.diff(offsets) > 1],
            [_LEADS_OTHERS, _LEADS_OWN],
            _ALONE,
        )
        doc_buckets = (splitmix64(doc_ids.astype(np.uint64)) % buckets).astype(np.int64)
        bucket_ids = np.where(
            segments["role"] == _FOLLOWS, doc_buckets, segments["anchor"] >> 32
        )
        order = np.argsort(bucket_ids, kind="stable")
        bucket_offsets = run_offsets(bucket_ids[order])
        payloads = [
            _serialize_segments(chunk)
            for chunk in np.split(segments.take(order), bucket_offsets[1:-1])
        ]
        yield pa.record_batch(
            {"bucket": bucket_ids[order[bucket_offsets[:-1]]], "stretches": payloads}
        )


def _serialize_segments(segments: np.ndarray) -> bytes:
    """Compress segments with Zstandard, first transposing them into byte planes to improve the compression ratio."""
    return zstandard.compress(
        segments.view(np.uint8).reshape(-1, _SEGMENT_DTYPE.itemsize).T.tobytes(), -1
    )


def _deserialize_segments(payload: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        _SEGMENT_DTYPE.itemsize, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), _SEGMENT_DTYPE)


def _find_shared_segments(bucket: pa.Table) -> pa.Table:
    """Return leaders whose anchor occurs in multiple documents, with `family` set, and all followers, with it null."""
    segments = np.concatenate(
        [_deserialize_segments(payload) for payload in bucket["stretches"].to_pylist()]
    )
    is_follower = segments["role"] == _FOLLOWS
    leaders, offsets, earliest_indices = _group_by_anchor(segments[~is_follower])
    first_occurrences = leaders[earliest_indices]
    group_sizes = np.diff(offsets)
    is_shared = (
        np.maximum.reduceat(leaders["doc_id"], offsets[:-1])
        > first_occurrences["doc_id"]
    )
    is_shared |= np.maximum.reduceat(leaders["role"], offsets[:-1]) == _LEADS_OTHERS
    sections = (first_occurrences["start"] // _FAMILY_BYTES).astype(np.uint64)
    families = splitmix64(
        splitmix64(first_occurrences["doc_id"].astype(np.uint64)) + sections
    ).view(np.int64)

    candidates = np.concatenate(
        [leaders[np.repeat(is_shared, group_sizes)], segments[is_follower]]
    )
    leader_families = pa.array(np.repeat(families[is_shared], group_sizes[is_shared]))
    return pa.table(
        {
            "doc_id": candidates["doc_id"].astype(np.int64),
            "start": candidates["start"].astype(np.int32),
            "windows": candidates["windows"].astype(np.int32),
            "family": pa.concat_arrays(
                [
                    leader_families,
                    pa.nulls(len(candidates) - len(leader_families), pa.int64()),
                ]
            ),
            "anchor": pa.array(
                candidates["anchor"].astype(np.int64), mask=candidates["role"] == _ALONE
            ),
        }
    )
