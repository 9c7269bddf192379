"""Spark session configuration and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

REQUIRED_SETTINGS = {
    # Daily windows are aligned to the epoch, so they match calendar dates only in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Parquet stores no statistics for the default INT96, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Performance defaults. They do not affect results, and values already set on the session take precedence.
TUNING_SETTINGS = {
    # One seller or sale id can account for a third of the rows. Split skewed partitions early, even if it adds a shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Tuned for small datasets in local mode; these would slow down a cluster.
LOCAL_TUNING_SETTINGS = {
    # With an isolated class loader, each stream would recompile and warm up the same generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Compressed JSON takes far longer to parse than to open, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # Listing a few months of date partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # A small batch can still span many date partitions, which a single task would write sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # On a local disk, the default manager spawns several shell commands for every state store file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# These can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Long-running streams would otherwise accumulate checkpoints from completed batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A flow generates more classes than the default cache size of 100, and every batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SETTINGS_OVERRIDE_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings and tuning defaults to an existing session."""
    tuning = TUNING_SETTINGS
    if _is_local(spark):
        tuning = (
            TUNING_SETTINGS
            | LOCAL_TUNING_SETTINGS
            | {SHUFFLE_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism)}
        )
    missing_settings = {
        name: value
        for name, value in tuning.items()
        if spark.conf.get(name, None) is None
    }
    _apply_settings(spark, missing_settings | REQUIRED_SETTINGS)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A lock serializes overrides across threads, so keep the block short."""
    with _SETTINGS_OVERRIDE_LOCK:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            _apply_settings(spark, settings)
            yield
        finally:
            _apply_settings(spark, previous_settings)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by `spark.checkpoint.dir`.

    Only a local session may leave it unset, in which case a temporary directory is created.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if shared_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for the tables of a one-off run."""
    return f"{get_shared_dir(spark).rstrip('/')}/tillhouse-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the block. Lost partitions are recomputed from their lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns the results in input order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
