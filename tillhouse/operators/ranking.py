"""Top-N ranking. Each task shuffles only its local top rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, with a 1-based row number in `rank_col`.

    Spark also applies the limit before the shuffle, so a large group is not sent in full to one task.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def top_n(
    df: DataFrame, order_by: Sequence[str], n: int, rank_col: str = "row_no"
) -> DataFrame:
    """Return the top `n` rows by `order_by` descending, with a 1-based row number in `rank_col`."""
    top_df = df.orderBy(*[F.desc(name) for name in order_by]).limit(n)
    entry = F.struct(
        F.struct(*order_by).alias("order"), F.struct(*df.columns).alias("row")
    )
    sorted_entries = top_df.agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("entries")
    )
    return sorted_entries.select(F.posexplode("entries")).select(
        (F.col("pos") + 1).alias(rank_col), "col.row.*"
    )
