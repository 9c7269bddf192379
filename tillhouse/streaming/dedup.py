"""Deduplication across micro-batches, tracking seen keys in a narrow table instead of a state store."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedup import keep_first_arrivals
from tillhouse.operators.quality import with_audit_timestamp
from tillhouse.schemas import ARRIVAL_ORDER_COLUMNS
from tillhouse.session import cached
from tillhouse.sources.folders import HadoopPath
from tillhouse.sources.tables import BaseTable, VersionedTable

MAX_FILES_PER_RANGE = 16

# A range spans about a million consecutive keys. Range IDs wrap around to cap the partition count for sparse keys.
_RANGE_BITS = 20
_NUM_RANGES = 4096


@dataclass(frozen=True)
class SeenKeyStore(BaseTable):
    """A Parquet table of seen keys, partitioned as `key_range=<r>/merges=<n>`. The first column is the integer key.

    A batch reads only the ranges its keys fall in, which are few when keys increase over time. A range that reaches
    `MAX_FILES_PER_RANGE` files is compacted into one file in its next `merges` directory, so the cost per batch
    does not grow over time.
    """

    @property
    def key(self) -> str:
        """The name of the deduplication key column."""
        return self.schema.names[0]

    def matching(self, batch: DataFrame) -> DataFrame | None:
        """Return the stored rows whose key is in the cached `batch`, or None if its key ranges have no files yet."""
        files = [
            file
            for range_files in self._files(self._ranges_of(batch)).values()
            for file in range_files
        ]
        return (
            self._read(files).join(
                batch.dropna(subset=[self.key]), self.key, "left_semi"
            )
            if files
            else None
        )

    def add(self, batch: DataFrame) -> None:
        """Record the keys of a cached batch. Safe to retry after a complete or partial write."""
        if not (key_ranges := self._ranges_of(batch)):
            return
        keys_df = self._conformed(batch).dropna(subset=[self.key])
        merge_counts = [0] * (max(key_ranges) + 1)
        files_to_compact = []
        for key_range, files in self._files(key_ranges).items():
            needs_compaction = len(files) >= MAX_FILES_PER_RANGE
            merge_counts[key_range] = _number(files[0].parent) + needs_compaction
            files_to_compact += files if needs_compaction else []
        keys_df = (
            keys_df.unionByName(self._read(files_to_compact))
            if files_to_compact
            else keys_df
        )
        partition_columns = {
            "key_range": self._range(),
            "merges": F.expr(f"array({', '.join(map(str, merge_counts))})")[
                self._range()
            ],
        }
        # Write one file per range, so that a compacted range becomes visible atomically.
        keys_df.withColumns(partition_columns).repartition("key_range").write.parquet(
            self.folder.path, "append", list(partition_columns)
        )

    def _range(self) -> Column:
        return F.pmod(F.shiftright(self.key, _RANGE_BITS), F.lit(_NUM_RANGES)).cast(
            "int"
        )

    def _ranges_of(self, batch: DataFrame) -> list[int]:
        return batch.agg(F.collect_set(self._range())).first()[0]

    def _files(self, key_ranges: Collection[int]) -> dict[int, list[HadoopPath]]:
        """Map each key range to the files in its latest non-empty `merges` directory."""
        stored_ranges = [
            str(range_id)
            for range_id in map(_number, self.folder.glob("key_range=*"))
            if range_id in key_ranges
        ]
        dirs_by_range = defaultdict(list)
        files_by_range = {}
        for merge_dir in (
            self.folder.glob(f"key_range={{{','.join(stored_ranges)}}}/merges=*")
            if stored_ranges
            else []
        ):
            dirs_by_range[_number(merge_dir.parent)].append(merge_dir)
        for key_range, merge_dirs in dirs_by_range.items():
            file_listings = (
                merge_dir.glob("*.parquet")
                for merge_dir in sorted(merge_dirs, key=_number, reverse=True)
            )
            if latest_files := next(filter(None, file_listings), None):
                files_by_range[key_range] = latest_files
        return files_by_range

    def _read(self, files: Collection[HadoopPath]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[file.path for file in files]
        )


@dataclass(frozen=True)
class MessageDeduplicator:
    """A batch handler that writes each key's first message, unless the key was seen within `horizon` of broker time.

    A key's first occurrence is kept no matter how far its partition lags. Messages with a null key are always kept.
    """

    passed: VersionedTable
    seen: SeenKeyStore
    horizon: timedelta

    def __call__(self, batch: DataFrame, label: str) -> None:
        with cached(
            keep_first_arrivals(batch, self.seen.key, ARRIVAL_ORDER_COLUMNS)
        ) as deduped_df, cached(self._fresh(deduped_df)) as new_df:
            if new_df.count():
                self.passed.append(
                    with_audit_timestamp(new_df).hint("rebalance"), label
                )
                self.seen.add(new_df)

    def _fresh(self, deduped_df: DataFrame) -> DataFrame:
        if (seen_df := self.seen.matching(deduped_df)) is None:
            return deduped_df
        key = F.col(self.seen.key)
        timestamp = F.col("msg_timestamp")
        seen_df = seen_df.select(key.alias("_key"), timestamp.alias("_time"))
        is_duplicate = (key == F.col("_key")) & (
            F.abs(timestamp - F.col("_time")) <= F.lit(self.horizon)
        )
        return deduped_df.filter(key.isNull()).union(
            deduped_df.filter(key.isNotNull()).join(seen_df, is_duplicate, "left_anti")
        )


def _number(partition: HadoopPath) -> int:
    return int(partition.name.partition("=")[2])
