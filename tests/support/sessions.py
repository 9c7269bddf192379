"""Helpers for creating the test SparkSession and inspecting executed plans."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import CHECKPOINT_DIR_SETTING, build_session


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local session with logging disabled that stores intermediate results in `checkpoint_dir`."""
    settings = {
        CHECKPOINT_DIR_SETTING: str(checkpoint_dir),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # The tests write thousands of tiny files, and checksums would double the file count.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
