"""Normalization of free-text fields sent by producers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case_columns(columns: Iterable[str]) -> dict[str, Column]:
    """Return the columns with each space-separated word capitalized, for `DataFrame.withColumns`."""
    return {name: F.initcap(name) for name in columns}


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a label so that its variants group together."""
    return F.lower(F.trim(text))
