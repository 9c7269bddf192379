"""Fault injection helpers that simulate write failures and executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tillhouse.sources.folders import HadoopPath
from tillhouse.sources.tables import VersionedTable


@contextmanager
def crash_on_writing(table: VersionedTable) -> Iterator[None]:
    """Inject a failure when a write to `table` is about to commit, and assert that the block raises it."""
    original_rename = HadoopPath.rename

    def failing_rename(staging_path: HadoopPath, target: HadoopPath) -> None:
        if target.path.startswith(f"{table.folder.path}/"):
            raise OSError("staged crash")
        original_rename(staging_path, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (OSError, StreamingQueryException), match="staged crash"
    ):
        patch.setattr(HadoopPath, "rename", failing_rename)
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and shuffle output to simulate losing every executor."""
    spark_env = spark._jsc.sc().env()
    block_manager = spark_env.blockManager()
    for rdd_id in spark._jsc.getPersistentRDDs():
        block_manager.removeRdd(rdd_id)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(
        block_manager.blockManagerId().executorId()
    )
