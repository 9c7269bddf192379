"""Exactly-once routing of a stream to a clean table and a quarantine table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.operators.dedup import keep_first_arrivals, exclude_keys
from tillhouse.operators.quality import RuleSet, with_audit_timestamp
from tillhouse.schemas import ARRIVAL_ORDER_COLUMNS
from tillhouse.session import cached
from tillhouse.sources.tables import VersionedTable
from tillhouse.streaming.dedup import SeenKeyStore

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BatchRouter:
    """A batch handler that parses each batch once and splits it by `rules`. Empty outputs are not written.

    If `seen` is set, rows are deduplicated across batches with no time limit, keeping each key's first arrival.

    Each write carries the batch's label, and the keys are recorded last. If the job crashes in between, the replay
    therefore skips the committed writes and runs the remaining ones with the same rows as before.
    """

    rules: RuleSet
    clean: VersionedTable
    quarantine: VersionedTable
    finish_clean: Transform
    finish_quarantined: Transform
    seen: SeenKeyStore | None = None

    def __call__(self, batch: DataFrame, label: str) -> None:
        with cached(
            batch
            if self.seen is None
            else keep_first_arrivals(batch, self.seen.key, ARRIVAL_ORDER_COLUMNS)
        ) as df:
            if (
                self.seen is not None
                and (seen_df := self.seen.matching(df)) is not None
            ):
                with cached(exclude_keys(df, seen_df, self.seen.key)) as new_df:
                    self._write(new_df, label)
            else:
                self._write(df, label)

    def _write(self, df: DataFrame, label: str) -> None:
        valid_df = self.rules.valid(df)
        rejected_df = self.rules.quarantined(df)
        if not valid_df.isEmpty():
            self.clean.append(with_audit_timestamp(self.finish_clean(valid_df)), label)
        if not rejected_df.isEmpty():
            write_to_quarantine(
                self.quarantine, self.finish_quarantined(rejected_df), label
            )
        if self.seen is not None:
            self.seen.add(df)


def write_to_quarantine(
    quarantine: VersionedTable, rejected_df: DataFrame, label: str
) -> None:
    """Append rejected rows with an audit timestamp, rebalancing to avoid one small file per task."""
    quarantine.append(with_audit_timestamp(rejected_df).hint("rebalance"), label)
