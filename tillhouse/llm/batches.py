"""Utilities for running NumPy and Arrow code in Spark tasks on batches of a few megabytes of text."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 4 * 2**20

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_PARENT = str(Path(__file__).resolve().parents[2])


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size if unset, and append the driver's package path to the workers' `PYTHONPATH`."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _PACKAGE_PARENT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _PACKAGE_PARENT])


def map_text_column(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to slices of a text column as an Arrow UDF. Nulls are passed as empty strings."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[rows].cast(pa.string()))
                for rows in slices(get_bytes_and_offsets(texts)[1])
            ]
        )

    prepare_workers(SparkSession.active())
    return F.arrow_udf(apply_to_slices, return_type)(F.coalesce(text, F.lit("")))


def map_arrow_slices(
    df: DataFrame, payload_col: str, func: BatchFunction, schema: str
) -> DataFrame:
    """Run `mapInArrow` on batches holding about `SLICE_BYTES` of `payload_col`. Larger values are never split."""

    def apply_to_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[rows]
            for batch in batches
            for rows in slices(get_bytes_and_offsets(batch[payload_col])[1])
        )

    prepare_workers(df.sparkSession)
    return df.mapInArrow(apply_to_slices, schema)


def map_text_slices(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Run `map_arrow_slices` with batches sized by the `text` column. Null texts are passed as empty strings."""
    return map_arrow_slices(
        df.withColumn("text", F.coalesce("text", F.lit(""))), "text", func, schema
    )


def slices(offsets: np.ndarray, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about `target_bytes` each, given the values' byte offsets. Values are never split.

    Releases unused Arrow memory afterwards, which the worker would otherwise retain across all later tasks.
    """
    yield from (
        slice(start, end)
        for start, end in pairwise(run_offsets(offsets[:-1] // target_bytes))
    )
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace. Return the flattened words and the offsets delimiting each text's words."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    offsets = lengths_to_offsets(non_empty.to_numpy(zero_copy_only=False))[
        word_lists.offsets.to_numpy()
    ]
    return words.filter(non_empty).dictionary_encode(), offsets


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and each value's offsets into it."""
    _, offset_buffer, data = values.buffers()
    offset_dtype = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(
        offset_buffer, offset_dtype, values.offset + len(values) + 1
    )[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of `values`. `offsets` are in elements, not bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of every 8-byte sliding window of `data` as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges `[start, end)` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by `len(values)`."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def permutation_multipliers(count: int) -> np.ndarray:
    """Return a column vector of odd 32-bit multipliers, each defining a pseudorandom permutation of hash values."""
    return (splitmix64(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32) | 1)[
        :, None
    ]


class WordCache:
    """Cache the result of `compute` for each distinct word, clearing the cache when it exceeds `max_bytes`.

    Words and results are stored in Arrow arrays, which use a tenth of the memory of a Python dict.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 48 * 2**20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def results(self, words: pa.DictionaryArray) -> pa.Array:
        """Return one result per word, computing only the cache misses."""
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            self._forget()
        distinct_words = words.dictionary
        matches = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            self._results = pa.concat_arrays(
                [self._results, self._compute(new_words.to_pylist())]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        return self._results.take(cache_indices).take(words.indices)

    def _forget(self) -> None:
        self._words, self._results = pa.array([], pa.string()), self._compute([])
