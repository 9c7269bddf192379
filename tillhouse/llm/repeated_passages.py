"""Exact substring deduplication across documents using suffix arrays (based on Lee et al., 2022).

Candidate passages are range-partitioned, sorted by family and split into equal-sized shards regardless of family size.
Duplicate windows within a shard are found with its suffix array and longest common prefix (LCP) array. Only a shard's
first and last families can span other shards, so their remaining windows are emitted as sorted runs and merged by
binary search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    map_arrow_slices,
    is_run_start,
    permutation_multipliers,
    get_bytes_and_offsets,
    run_offsets,
    slices,
)
from tillhouse.llm.corpus import deduplicate_by_key, scratch, stored
from tillhouse.llm.expressions import gaps_between, let
from tillhouse.llm.passage_shards import (
    MAX_WINDOW,
    MIN_WINDOW,
    merge_ranges,
    find_shared_passages,
)
from tillhouse.llm.suffix_arrays import (
    compute_lcp_array,
    argsort_runs,
    build_suffix_array,
)
from tillhouse.operators.joins import join_dimension
from tillhouse.session import get_shuffle_partitions

WINDOW_BYTES = 50
SHARD_BYTES = 2**19

_RANGE_SCHEMA = "doc_id long, start int, end int"
_RUN_ARROW_SCHEMA = pa.schema(
    {
        "family": pa.int64(),
        "windows": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "starts": pa.list_(pa.int32()),
    }
)
_RUN_SCHEMA = "family long, windows binary, doc_ids array<long>, starts array<int>"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the maximal `removed` spans (`start`, `end`) and the `kept` bytes per document.

    A UTF-8 byte is removed if it is part of a `window`-byte substring that also occurs in a document with a smaller
    `doc_id`. Repeats within a single document are kept. `kept` is binary because a span may end mid-character.

    Texts are not truncated, and null texts are treated as empty. Rows with a null `doc_id` are dropped, duplicate ids
    keep the greatest text, and other columns are ignored. `shard_bytes` limits memory use without affecting results.
    """
    if not MIN_WINDOW <= window <= MAX_WINDOW:
        raise ValueError(f"The window must have {MIN_WINDOW} to {MAX_WINDOW} bytes")
    spark = docs.sparkSession
    texts = deduplicate_by_key(docs, "doc_id", "text")
    with scratch(spark) as checkpoint:
        sort_keys = ("family", "doc_id", "start")
        passages = checkpoint(find_shared_passages(texts, window, checkpoint))
        sorted_passages = passages.repartitionByRange(
            get_shuffle_partitions(spark), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        search_fn = partial(_search_shards, window=window, shard_bytes=shard_bytes)
        schema = (
            f"repeats array<struct<{_RANGE_SCHEMA}>>, runs array<struct<{_RUN_SCHEMA}>>"
        )
        shards = checkpoint(
            map_arrow_slices(sorted_passages, "bytes", search_fn, schema)
        )
        cross_shard_ranges = _merge_runs(
            shards.select(F.inline("runs")), window, shard_bytes
        )
        duplicate_ranges = merge_ranges(
            shards.select(F.inline("repeats")).unionByName(cross_shard_ranges)
        )
        spans = F.sort_array(F.collect_list(F.struct("start", "end")))
        removed_spans = stored(
            duplicate_ranges.groupBy("doc_id").agg(spans.alias("removed"))
        )

    content = texts.select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("bytes")
    )
    with_spans = content.join(removed_spans, "doc_id", "left")
    with_spans = with_spans.withColumn(
        "removed",
        F.coalesce("removed", F.array().cast(removed_spans.schema["removed"].dataType)),
    )
    remaining_bytes = let(
        F.col("bytes"), lambda data: _remove_spans(data, F.col("removed"))
    )
    return with_spans.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "removed",
        remaining_bytes.alias("kept"),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    # Only strings can be concatenated in one pass. Casting between binary and string preserves the bytes.
    segments = F.transform(
        gaps_between(spans, F.length(data)),
        lambda gap: F.substring(data, gap["start"] + 1, gap["end"] - gap["start"]).cast(
            "string"
        ),
    )
    return F.array_join(segments, "").cast("binary")


def _search_shards(
    batches: Iterable[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            _search_shard(batch[rows], window)
            for rows in slices(get_bytes_and_offsets(batch["bytes"])[1], shard_bytes)
        )


def _search_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return one row with the shard's duplicate ranges and a sorted run for each of its first and last families."""
    data, offsets = get_bytes_and_offsets(shard["bytes"])
    families = shard["family"].to_numpy()
    doc_ids = shard["doc_id"].to_numpy()
    offset_deltas = shard["start"].to_numpy() - offsets[:-1]
    byte_to_row = np.repeat(np.arange(len(shard), dtype=np.int32), np.diff(offsets))

    suffix_array = build_suffix_array(data, window)
    window_ids = np.cumsum(compute_lcp_array(data, suffix_array, window) < window)
    rows = byte_to_row[suffix_array]
    in_bounds = np.flatnonzero(suffix_array + window <= offsets[1:][rows])
    suffix_array = suffix_array[in_bounds]
    rows = rows[in_bounds]
    is_duplicate = _has_earlier_duplicate(window_ids[in_bounds], doc_ids[rows])

    positions = np.sort(suffix_array[is_duplicate])
    duplicate_ranges = _windows_to_ranges(
        doc_ids[byte_to_row[positions]],
        positions + offset_deltas[byte_to_row[positions]],
        window,
    )
    runs = []
    for family in {families[0], families[-1]}:
        indices = np.flatnonzero((families == family)[rows] & ~is_duplicate)
        positions = suffix_array[indices]
        run_rows = rows[indices]
        runs.append(
            _build_run(
                family,
                sliding_window_view(data, window)[positions],
                doc_ids[run_rows],
                positions + offset_deltas[run_rows],
            )
        )
    outputs = {
        "repeats": duplicate_ranges,
        "runs": pa.RecordBatch.from_pylist(runs, _RUN_ARROW_SCHEMA),
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(batch)], batch.to_struct_array())
            for name, batch in outputs.items()
        }
    )


def _build_run(
    family: int, windows: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> dict[str, object]:
    return {
        "family": family,
        "windows": windows.tobytes(),
        "doc_ids": doc_ids,
        "starts": starts.astype(np.int32),
    }


def _has_earlier_duplicate(windows: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the windows that also occur in a document with a smaller id. `windows` must be sorted."""
    offsets = run_offsets(windows)
    return doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, offsets[:-1]), np.diff(offsets)
    )


def _windows_to_ranges(
    doc_ids: np.ndarray, starts: np.ndarray, window: int
) -> pa.RecordBatch:
    """Merge each run of consecutive windows in a document into a single byte range."""
    bounds = np.append(
        np.flatnonzero(
            is_run_start(doc_ids) | is_run_start(starts - np.arange(len(starts)))
        ),
        len(starts),
    )
    first = bounds[:-1]
    last = bounds[1:] - 1
    starts = starts.astype(np.int32)
    return pa.record_batch(
        {"doc_id": doc_ids[first], "start": starts[first], "end": starts[last] + window}
    )


def _merge_runs(runs: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return the ranges duplicated across runs. Large families are partitioned across tasks by window hash."""
    num_partitions = F.ceil(F.sum(F.size("starts")) * window / shard_bytes).alias(
        "parts"
    )
    cross_shard_families = (
        runs.groupBy("family")
        .agg(num_partitions, F.count("*").alias("shards"))
        .filter(F.col("shards") > 1)
    )
    partition_fn = partial(_partition_runs, window=window)
    partitioned = map_arrow_slices(
        join_dimension(runs, cross_shard_families, "family"),
        "windows",
        partition_fn,
        f"{_RUN_SCHEMA}, part long",
    )
    return partitioned.groupBy("family", "part").applyInArrow(
        lambda group: _find_cross_run_duplicates(group, window), _RANGE_SCHEMA
    )


def _partition_runs(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    hash_weights = permutation_multipliers(window).ravel()
    for batch in batches:
        for run in batch.to_struct_array():
            windows = np.frombuffer(run["windows"].as_buffer(), np.uint8).reshape(
                -1, window
            )
            doc_ids, starts = (
                run["doc_ids"].values.to_numpy(),
                run["starts"].values.to_numpy(),
            )
            partition_ids = (windows @ hash_weights).astype(np.int64) * run[
                "parts"
            ].as_py() >> 32
            order = np.argsort(partition_ids, kind="stable")
            partitions = np.split(order, run_offsets(partition_ids[order])[1:-1])
            rows = [
                _build_run(
                    run["family"].as_py(),
                    windows[indices],
                    doc_ids[indices],
                    starts[indices],
                )
                for indices in partitions
            ]
            yield pa.RecordBatch.from_pylist(rows, _RUN_ARROW_SCHEMA).append_column(
                "part", pa.array(np.unique(partition_ids))
            )


def _find_cross_run_duplicates(runs: pa.Table, window: int) -> pa.Table:
    windows = [np.frombuffer(run, f"S{window}") for run in runs["windows"].to_pylist()]
    order = argsort_runs(windows)
    doc_ids, starts = (
        pc.list_flatten(runs[name]).to_numpy() for name in ("doc_ids", "starts")
    )
    duplicates = order[
        _has_earlier_duplicate(np.concatenate(windows)[order], doc_ids[order])
    ]
    duplicates = duplicates[np.lexsort((starts[duplicates], doc_ids[duplicates]))]
    return pa.Table.from_batches(
        [_windows_to_ranges(doc_ids[duplicates], starts[duplicates], window)]
    )
