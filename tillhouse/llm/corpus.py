"""Read and deduplicate a corpus, and checkpoint intermediate results so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import configure_session, new_run_dir, overridden
from tillhouse.sources.folders import scratch_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

CheckpointFunction = Callable[[DataFrame], DataFrame]

# Shuffle files are never reused once a step is written, and they can be larger than the corpus.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_UNORDERABLE_TYPES = ("map<", "variant")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table at `<folder>/<name>.parquet`."""
    return configure_session(spark).read.parquet(f"{folder}/{name}.parquet")


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select `key` and `columns`, keeping one row per key.

    Rows with a null key are dropped. Among duplicates, the greatest row is kept, ordered by `columns` with nulls
    lowest. Keys are checked for uniqueness first to avoid shuffling a table that has no duplicates.
    """
    return deduplicate_rows_by_key(df.select(key, *columns), key, *columns)


def deduplicate_rows_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Like `deduplicate_by_key`, but keep all columns, of any name or type. The remaining columns break ties."""
    keyed_df = df.withColumn(key, F.col(key).cast("long")).filter(
        F.col(key).isNotNull()
    )
    if (
        keyed_df.groupBy(key)
        .count()
        .filter(F.col("count") > 1)
        .agg(F.count("*"))
        .first()[0]
        == 0
    ):
        return keyed_df
    # Column names may be duplicated or contain dots, so rename the columns by position.
    names = [name.lower() for name in keyed_df.columns]
    renamed_df = keyed_df.toDF(*(f"c{index}" for index in range(len(names))))
    sort_cols = [
        renamed_df.columns[names.index(name.lower())] for name in (key, *columns)
    ]
    row = F.struct(*sort_cols, *renamed_df.drop(*sort_cols).columns)
    by_key = renamed_df.groupBy(sort_cols[0])
    if any(
        type_name in renamed_df.schema.simpleString()
        for type_name in _UNORDERABLE_TYPES
    ):
        max_row = F.max_by(row, F.struct(*sort_cols, F.sha2(F.to_json(row), 256)))
    else:
        max_row = F.max(row)
    return (
        by_key.agg(max_row.alias("row"))
        .select("row.*")
        .select(*renamed_df.columns)
        .toDF(*keyed_df.columns)
    )


def write_order_key(df: DataFrame) -> Column:
    """Return a sort key that restores a Parquet table's write order, since Spark reads the largest files first.

    For other sources, the key preserves the current row order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        # Sort by file name length first, since part numbers can exceed five digits.
        file_keys = [
            F.length(metadata["file_name"]).alias("width"),
            metadata["file_name"].alias("file"),
        ]
        key = F.struct(*file_keys, metadata["row_index"].alias("row"))
        df.select(key)
    except AnalysisException:
        return F.monotonically_increasing_id()
    return key


def bucket(buckets: Column | int, *columns: Column | str) -> Column:
    """Hash `columns` to a deterministic bucket in `[0, buckets)`, so retried tasks partition rows identically."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets))


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` as a table in shared storage. The files are retained for downstream results to read."""
    return _materialize_to_parquet(df, new_run_dir(df.sparkSession))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[CheckpointFunction]:
    """Yield a checkpoint function like `stored`, whose tables are deleted when the context exits."""
    with scratch_folder(spark) as folder:
        step_ids = count()
        yield lambda df: _materialize_to_parquet(
            df, (folder / f"step-{next(step_ids)}").path
        )


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
