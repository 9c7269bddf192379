"""Register warehouse tables and views in the Spark catalog so that any session can query them with SQL."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.folders import HadoopPath

# The directory name that Spark uses for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def register_external_table(
    name: str,
    location: HadoopPath,
    schema: StructType,
    partition_by: Sequence[str],
    new_partitions: Iterable[HadoopPath] | None = None,
) -> str:
    """Register a Parquet directory as an external table and return the table name.

    If the table exists and `new_partitions` is given, only those are added; otherwise all partitions are recovered.
    The name includes a hash of the location and schema, as other sessions would otherwise use stale cached metadata.
    """
    spark = location.spark
    table = f"{name}_files_{sha256(f'{location.path} {schema.simpleString()}'.encode()).hexdigest()[:12]}"
    if not spark.catalog.tableExists(table):
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        storage_clause = f"USING parquet PARTITIONED BY ({', '.join(partition_by)}) LOCATION {quote_sql_literal(location.path)}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) {storage_clause}")
        new_partitions = None
    if new_partitions is None:
        spark.catalog.recoverPartitions(table)
    elif partition_clauses := [
        _partition_clause(partition.path.removeprefix(location.path))
        for partition in new_partitions
    ]:
        spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
        )
    return table


def create_or_replace_view(
    spark: SparkSession, name: str, columns: Sequence[str], source: str
) -> None:
    """Create or replace a view over the given columns of `source`. The change is atomic for readers."""
    query = f"SELECT {', '.join(f'`{column}`' for column in columns)} FROM {source}"
    command = (
        "ALTER VIEW" if spark.catalog.tableExists(name) else "CREATE VIEW IF NOT EXISTS"
    )
    spark.sql(f"{command} {name} AS {query}")


def quote_sql_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(path: str) -> str:
    pairs = [part.split("=", 1) for part in path.strip("/").split("/")]
    values = [
        f"{column} = {'NULL' if value == NULL_PARTITION else quote_sql_literal(value)}"
        for column, value in pairs
    ]
    return f"PARTITION ({', '.join(values)})"
