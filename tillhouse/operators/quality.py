"""Data quality rules and audit timestamps."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RuleSet:
    """Named SQL conditions that a valid row must satisfy. A condition that evaluates to null fails.

    `valid` and `quarantined` are complements, so every row appears in exactly one of them.
    """

    def __init__(self, **conditions: str) -> None:
        self.conditions = conditions

    def without(self, *names: str) -> RuleSet:
        """Return a new rule set excluding the named rules."""
        return RuleSet(
            **{name: sql for name, sql in self.conditions.items() if name not in names}
        )

    def passes(self) -> Column:
        """Return true if the row passes every rule and false otherwise; never null."""
        return reduce(and_, self._outcomes().values(), F.lit(True))

    def reasons(self) -> Column:
        """Return the names of the rules the row fails, in declaration order."""
        return F.array_compact(
            F.array(
                *[F.when(~passed, name) for name, passed in self._outcomes().items()]
            )
        )

    def valid(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every rule."""
        return df.filter(self.passes())

    def quarantined(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail any rule, with a `reasons` column."""
        return df.filter(~self.passes()).withColumn("reasons", self.reasons())

    def _outcomes(self) -> dict[str, Column]:
        return {
            name: F.coalesce(F.expr(sql), F.lit(False))
            for name, sql in self.conditions.items()
        }


def with_audit_timestamp(
    df: DataFrame, output_col: str = "processed_time", now: datetime | None = None
) -> DataFrame:
    """Add or overwrite an audit column with `now`, which defaults to the processing time."""
    return df.withColumn(
        output_col, F.current_timestamp() if now is None else F.lit(now)
    )
