"""Helpers for collecting Spark and DuckDB results as Arrow tables and comparing them."""

from __future__ import annotations

from collections.abc import Iterable
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def from_spark(df: DataFrame) -> pa.Table:
    """Collect a DataFrame as an Arrow table with timezone-naive UTC timestamps."""
    return _normalize_types(df.toArrow())


def query_duckdb(folder: str | Path, statement: str) -> pa.Table:
    """Run SQL on the Parquet tables in `folder` and return the result with timezone-naive UTC timestamps."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return _normalize_types(connection.sql(statement).to_arrow_table())


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the given columns (default: all) as row tuples, sorted ascending with nulls first."""
    if isinstance(result, DataFrame):
        result = from_spark(result)
    selected = result.select(columns) if columns else result
    return sort_rows(
        zip(*[values.to_pylist() for values in selected.columns], strict=True)
    )


def column(result: DataFrame | pa.Table, name: str) -> list:
    """Return a column's values, sorted ascending with nulls first."""
    return [value for (value,) in rows(result, name)]


def get_scanned_files(df: DataFrame) -> set[str]:
    """Return the rows' source files. Unlike `inputFiles`, this excludes files skipped by partition pruning."""
    return set(column(df.selectExpr("input_file_name() AS file"), "file"))


def sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    """Sort tuples ascending with nulls first, matching the order of `rows`."""
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.schema.names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for found, wanted in zip(
        rows(actual, *sort_columns), rows(expected, *sort_columns), strict=True
    ):
        assert all(
            map(_values_match, found, wanted)
        ), f"{sort_columns}: found {found}, expected {wanted}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return found == wanted


def _normalize_types(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
