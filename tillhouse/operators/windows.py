"""Tumbling event-time windows that mean the same on a batch and on a stream."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import materialize

# The metric in which a stream batch counts its rows by the end of their window, in milliseconds since the epoch.
ROWS_BY_WINDOW = "rows_by_window"

# The counts are exact as long as one batch spans fewer windows than this: eleven years of hours.
_COUNTED_WINDOWS = 98_000


@dataclass(frozen=True)
class TumblingWindow:
    """Windows `[window_start, window_end)` of one `size`, aligned to the epoch.

    A window closes once an event has been seen that lies `delay` or more past its end.
    """

    size: timedelta
    delay: timedelta
    time: str = "event_time"

    def watermarked(self, df: DataFrame) -> DataFrame:
        """The rows that have a time. On a stream, they also drive the watermark."""
        return df.filter(F.col(self.time).isNotNull()).withWatermark(
            self.time, format_interval(self.delay)
        )

    def aggregate(
        self,
        watermarked: DataFrame,
        keys: Sequence[str],
        measures: Mapping[str, Column],
    ) -> DataFrame:
        """The measures of each closed window and key, over rows from `watermarked`.

        A stream in append mode emits each window once, as it closes, and drops its later rows. A batch
        gives what that stream would emit if all rows came at once.
        """
        if watermarked.isStreaming:
            watermarked = watermarked.observe(ROWS_BY_WINDOW, self._rows_by_window())
        groups = watermarked.groupBy(
            F.window(self.time, format_interval(self.size)), *keys
        )
        columns = [measure.alias(name) for name, measure in measures.items()]
        if watermarked.isStreaming:
            closed = groups.agg(*columns)
        else:
            windows = materialize(
                groups.agg(*columns, F.max(self.time).alias("_newest"))
            )
            newest = windows.agg(F.max("_newest")).scalar()
            closed = windows.filter(F.col("window.end") + F.lit(self.delay) <= newest)
        bounds = [
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
        ]
        return closed.select(*bounds, *keys, *measures)

    def _rows_by_window(self) -> Column:
        size = self.size // timedelta(milliseconds=1)
        time = f"unix_millis({self.time})"
        end = f"{time} - pmod({time}, {size}) + {size}"
        return F.expr(
            f"approx_top_k({end}, {_COUNTED_WINDOWS}, {_COUNTED_WINDOWS})"
        ).alias("counts")


def format_interval(length: timedelta) -> str:
    """A duration in the form that windows, watermarks and triggers take."""
    return f"{length // timedelta(milliseconds=1)} milliseconds"
