"""Replay archived rows to streams, either as a single backlog or in increments that simulate scheduled runs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import run_concurrently
from tillhouse.sources.folders import HadoopPath
from tillhouse.sources.tables import ParquetTable

_INCREMENT_COLUMN = "instalment"


def stage_backlog(
    dfs: Mapping[str, DataFrame], base_dir: HadoopPath
) -> dict[str, ParquetTable]:
    """Write each DataFrame to a new table under `base_dir` for a stream to consume as a backlog."""
    run_concurrently(
        base_dir.spark,
        [partial(df.write.parquet, (base_dir / name).path) for name, df in dfs.items()],
    )
    return {name: ParquetTable(base_dir / name, df.schema) for name, df in dfs.items()}


def replay_increments(
    dfs: Mapping[str, DataFrame],
    base_dir: HadoopPath,
    cutoffs: Sequence[datetime],
    time: str = "msg_timestamp",
) -> Iterator[dict[str, ParquetTable]]:
    """Append one increment at a time to new tables under `base_dir`, yielding the same tables after each.

    Rows are split in one pass by comparing the `time` column to `cutoffs`; a row exactly on a cutoff belongs to the
    later increment. This reproduces results that depend on batch boundaries, such as dropped late rows.
    """
    staging_dir = base_dir / "_held"
    increment_index = sum(
        (F.when(F.col(time) >= cutoff, 1).otherwise(0) for cutoff in cutoffs), F.lit(0)
    )

    def stage_increments(name: str) -> None:
        dfs[name].withColumn(_INCREMENT_COLUMN, increment_index).write.parquet(
            (staging_dir / name).path, partitionBy=_INCREMENT_COLUMN
        )

    run_concurrently(base_dir.spark, [partial(stage_increments, name) for name in dfs])
    source_tables = {
        name: ParquetTable(base_dir / name / "*", df.schema) for name, df in dfs.items()
    }
    for index in range(len(cutoffs) + 1):
        for name, df in dfs.items():
            partition_dir = staging_dir / name / f"{_INCREMENT_COLUMN}={index}"
            target_dir = base_dir / name / str(index)
            if partition_dir.glob("*"):
                partition_dir.rename(target_dir)
            else:
                # Write an empty file to trigger a micro-batch, so that batch IDs do not depend on the data.
                df.limit(0).write.parquet(target_dir.path)
        yield source_tables
