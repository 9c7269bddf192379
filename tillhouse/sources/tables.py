"""Parquet tables with a declared schema.

`ParquetTable` is a plain file or directory: an input, or the output of Spark's exactly-once file sink.
`VersionedTable` is for batch writes, which on plain Parquet are neither atomic nor idempotent.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.folders import HadoopPath
from tillhouse.sources.names import (
    NULL_PARTITION,
    register_external_table,
    create_or_replace_view,
    quote_sql_literal,
)

PartitionValue = date | int | str | None

_APPEND = "append"
_OVERWRITE = "overwrite"
_REPLACE = "replace"
_WRITE_PARTITION_COLUMNS = ("mode", "edition", "write")
_FIRST_EDITION = "00000000"

# Hashing dates into only a few partitions causes skew. AQE can coalesce this many partitions into balanced tasks.
_FINE_SHUFFLE_PARTITIONS = 256

# By default a file stream silently skips files that are a week older than the newest it has seen.
_STREAM_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class BaseTable:
    """A table's location and schema, with an optional partition column and an optional Spark catalog `name`.

    Partition values are dates, integers or strings without special characters.
    """

    folder: HadoopPath
    schema: StructType
    partition_by: str | None = None
    name: str | None = None

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the table."""
        return self.folder.spark

    def as_stored(self) -> Self:
        """Return the table with its current schema."""
        return self

    def publish(self) -> None:
        """Register the table in the catalog. A no-op unless overridden by a subclass."""

    def _file_schema(self, *outer_partition_columns: str) -> StructType:
        """Return the schema with partition columns last, in directory order, as streams and catalogs require."""
        data_fields = [
            field for field in self.schema if field.name != self.partition_by
        ]
        outer_fields = [
            StructField(name, StringType()) for name in outer_partition_columns
        ]
        return StructType(
            data_fields
            + outer_fields
            + [field for field in self.schema if field.name == self.partition_by]
        )

    def _stream_files(self, path: str, *outer_partition_columns: str) -> DataFrame:
        reader = self.spark.readStream.schema(
            self._file_schema(*outer_partition_columns)
        ).options(**_STREAM_OPTIONS)
        return reader.parquet(path).select(*self.schema.names)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)


@dataclass(frozen=True)
class ParquetTable(BaseTable):
    """A Parquet file or directory."""

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder.path)
            .select(*self.schema.names)
        )

    def read_stream(self) -> DataFrame:
        """Stream all existing rows in one micro-batch, since files are unordered, then new rows as they arrive."""
        # A file stream requires a directory or a glob, so a single file is passed as a glob.
        source = (
            self.folder.parent / f"{{{self.folder.name}}}"
            if self.folder.is_file()
            else self.folder
        )
        return self._stream_files(source.path)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the streaming `df` to this table."""
        writer = (
            self._conformed(df)
            .writeStream.format("parquet")
            .option("path", self.folder.path)
        )
        return (
            writer
            if self.partition_by is None
            else writer.partitionBy(self.partition_by)
        )

    def publish(self) -> None:
        """Create a view under the table's name, once there is a file to infer the schema from."""
        if self.name and self.read().inputFiles():
            create_or_replace_view(
                self.spark,
                self.name,
                self.schema.names,
                f"parquet.`{self.folder.path}`",
            )


@dataclass(frozen=True)
class VersionedTable(BaseTable):
    """A Parquet table that stores each write as a partition: `mode=<mode>/edition=<n>/write=<label>`.

    Each write goes to a staging directory and is committed with a single rename, so it is atomic and a job can read
    the table it is overwriting. A write whose `label` is already committed is skipped, which makes retries idempotent.
    Each rewrite creates a new version (`edition`), and a partition filter excludes the rows it superseded.

    Requires a single writer at a time and a file system with atomic directory renames.
    """

    added_columns: tuple[str, ...] = ()

    def as_stored(self) -> Self:
        """Return the table with the latest schema persisted by `with_layout`, if any."""
        if not (schema_dirs := self.folder.glob("_layout/*")):
            return self
        stored_schema = self.spark.read.parquet(schema_dirs[-1].path).schema
        new_columns = tuple(
            name for name in stored_schema.names if name not in self.schema.names
        )
        return replace(
            self, schema=stored_schema, added_columns=self.added_columns + new_columns
        )

    def with_layout(self, schema: StructType) -> Self:
        """Persist `schema` as an empty Parquet file, to be used whenever the table is opened from now on."""
        staging_dir = self._staging_folder()
        _create_empty_df(self.spark, schema).write.parquet(staging_dir.path)
        staging_dir.rename(
            self.folder / "_layout" / f"{len(self.folder.glob('_layout/*')):08d}"
        )
        table = self.as_stored()
        table.publish()
        return table

    def with_column(self, column_ddl: str, after: str | None = None) -> Self:
        """Add a column to the persisted schema, at the end by default. It reads as null for existing rows."""
        schema, (new_field,) = self.as_stored().schema, StructType.fromDDL(column_ddl)
        if new_field.name.lower() in (
            name.lower() for name in (*schema.names, *_WRITE_PARTITION_COLUMNS)
        ):
            raise ValueError(
                f"{self.folder.path} already has a column {new_field.name}"
            )
        position = len(schema) if after is None else schema.names.index(after) + 1
        return self.with_layout(
            StructType([*schema[:position], new_field, *schema[position:]])
        )

    def publish(self, new_partitions: Sequence[HadoopPath] | None = None) -> None:
        """Point the table's catalog view at its current rows. Pass `new_partitions` to skip partition discovery."""
        if self.name:
            partition_columns = [
                *_WRITE_PARTITION_COLUMNS,
                *filter(None, [self.partition_by]),
            ]
            external_table = register_external_table(
                self.name,
                self.folder,
                self._file_schema(*_WRITE_PARTITION_COLUMNS),
                partition_columns,
                new_partitions,
            )
            create_or_replace_view(
                self.spark,
                self.name,
                self.schema.names,
                f"{external_table} WHERE {self._current()[1]}",
            )

    def writes(self, label: str = "*") -> list[HadoopPath]:
        """List the directories of committed writes, optionally filtered by `label`."""
        return self.folder.glob(f"mode=*/edition=*/write={label}")

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(self.writes(label))

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to `partitions`. Later writes do not affect the result."""
        df = self._read_folders(*self._current())
        return (
            df
            if partitions is None
            else df.filter(
                F.expr(self._partition_text).isin(
                    list(_format_partition_values(partitions))
                )
            )
        )

    def read_write(self, label: str) -> DataFrame:
        """Read the rows committed by the write with this label."""
        return self._read_folders(self.writes(label))

    def read_stream(self) -> DataFrame:
        """Stream appended rows from the beginning. Rewrites such as compaction are not re-emitted."""
        return self._stream_files(
            (self.folder / f"mode={_APPEND}").create().path,
            *_WRITE_PARTITION_COLUMNS[1:],
        )

    def partitions_of(self, df: DataFrame) -> set[PartitionValue]:
        """Return the distinct partition values in `df` as strings, since Python cannot represent every Spark date."""
        return set(df.agg(F.collect_set(F.expr(self._partition_text))).first()[0])

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows that have every declared column."""
        self._write(
            self._arranged(_add_missing_columns(df, self.added_columns)), _APPEND, label
        )

    def append_partition(self, df: DataFrame, label: str = "") -> None:
        """Append rows from a single partition, such as one version of a feed, without a shuffle."""
        self._write(
            self._conformed(_add_missing_columns(df, self.added_columns)),
            _APPEND,
            label,
        )

    def insert(self, df: DataFrame, label: str = "") -> None:
        """Append rows with a subset of the declared columns, matched by name. Missing columns are set to null."""
        if unknown_columns := set(df.columns) - set(self.schema.names):
            raise ValueError(
                f"{self.folder.path} has no columns {sorted(unknown_columns)}"
            )
        self.append(_add_missing_columns(df, self.schema.names), label)

    def overwrite(
        self, df: DataFrame, label: str = "", cluster_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the whole table. With `cluster_by`, each file holds a narrow range of those columns."""
        self._write(self._arranged(df, cluster_by), _OVERWRITE, label)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[PartitionValue],
        label: str = "",
        cluster_by: Sequence[str] = (),
    ) -> None:
        """Overwrite only the given partitions, clearing any that have no rows in `df`.

        Raises `ValueError` and leaves the table unchanged if `df` has rows in any other partition.
        """
        self._write(self._arranged(df, cluster_by), _REPLACE, label, partitions)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        label: str,
        partitions: Collection[PartitionValue] = (),
    ) -> None:
        label = label or f"once-{uuid.uuid4().hex}"
        if not self.has(label):
            if mode != _APPEND and (
                dropped_columns := set(self.as_stored().schema.names)
                - set(self.schema.names)
            ):
                raise ValueError(
                    f"Rewriting {self.folder.path} would drop {sorted(dropped_columns)}; open the table anew"
                )
            # Commit a rewrite together with its edition directory, so readers never see an empty edition.
            staging_dir = self._staging_folder()
            write_dir = (
                staging_dir if mode == _APPEND else staging_dir / f"write={label}"
            )
            df.write.parquet(write_dir.path, partitionBy=self.partition_by)
            if mode == _REPLACE:
                self._claim_partitions(write_dir, partitions)
            latest_edition = max(
                map(_parse_partition_value, self.folder.glob("mode=*/edition=*")),
                default=_FIRST_EDITION,
            )
            target_path = (
                f"edition={latest_edition}/write={label}"
                if mode == _APPEND
                else f"edition={int(latest_edition) + 1:08d}"
            )
            staging_dir.rename(self.folder / f"mode={mode}" / target_path)
        if self.name:
            self.publish(
                self.writes(
                    f"{label}/{self.partition_by}=*" if self.partition_by else label
                )
            )

    def _staging_folder(self) -> HadoopPath:
        return self.folder / "_staging" / uuid.uuid4().hex

    def _arranged(self, df: DataFrame, cluster_by: Sequence[str] = ()) -> DataFrame:
        """Repartition `df` to avoid small files while still spreading large partitions across tasks."""
        df = self._conformed(df)
        partition_columns = [] if self.partition_by is None else [self.partition_by]
        # Spark ignores the rebalance hint when AQE is disabled, as in the micro-batches of a stateful stream.
        aqe_enabled = (
            df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
        )
        if cluster_by or (partition_columns and not aqe_enabled):
            sort_columns = [*partition_columns, *cluster_by]
            return df.repartitionByRange(
                *sort_columns, F.hash(*df.columns)
            ).sortWithinPartitions(*sort_columns)
        if partition_columns:
            return df.hint(
                "rebalance",
                max(get_shuffle_partitions(self.spark), _FINE_SHUFFLE_PARTITIONS),
                *partition_columns,
            )
        return df

    def _claim_partitions(
        self, write_dir: HadoopPath, partitions: Collection[PartitionValue]
    ) -> None:
        """Ensure `write_dir` has one subdirectory, possibly empty, per replaced partition. Raise if it has others."""
        expected = _format_partition_values(partitions)
        written = set(
            map(_parse_partition_value, write_dir.glob(f"{self.partition_by}=*"))
        )
        if unexpected := written - expected:
            raise ValueError(
                f"Rows lie outside the partitions being replaced: {sorted(unexpected)}"
            )
        for value in expected - written:
            (write_dir / f"{self.partition_by}={value}").create()

    @property
    def _partition_text(self) -> str:
        return f"coalesce(CAST({self.partition_by} AS string), {quote_sql_literal(NULL_PARTITION)})"

    def _current(self) -> tuple[list[HadoopPath], str]:
        """Return the editions that may hold current rows, and a predicate that excludes rows superseded by rewrites."""
        edition_dirs = self.folder.glob("mode=*/edition=*")
        base_edition = max(
            (
                _parse_partition_value(path)
                for path in edition_dirs
                if _parse_partition_value(path.parent) == _OVERWRITE
            ),
            default=_FIRST_EDITION,
        )
        condition = f"edition >= '{base_edition}' AND edition <= '{max(map(_parse_partition_value, edition_dirs), default=base_edition)}'"
        replaced_partitions = (
            self.folder.glob(f"mode={_REPLACE}/*/*/{self.partition_by}=*")
            if self.partition_by
            else []
        )
        min_edition_by_partition = {
            _parse_partition_value(partition): _parse_partition_value(
                partition.parent.parent
            )
            for partition in replaced_partitions
        }
        if min_edition_by_partition:
            map_entries = ", ".join(
                f"{quote_sql_literal(value)}, '{edition}'"
                for value, edition in min_edition_by_partition.items()
            )
            condition += f" AND edition >= coalesce(map({map_entries})[{self._partition_text}], '')"
        candidate_dirs = [
            path
            for path in edition_dirs
            if _parse_partition_value(path.parent) != _REPLACE
            or _parse_partition_value(path) in min_edition_by_partition.values()
        ]
        return [
            path
            for path in candidate_dirs
            if _parse_partition_value(path) >= base_edition
        ], condition

    def _read_folders(
        self, folders: Sequence[HadoopPath], condition: str = "true"
    ) -> DataFrame:
        if not folders:
            return _create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(
            self._file_schema(*_WRITE_PARTITION_COLUMNS)
        ).option("basePath", self.folder.path)
        return (
            reader.parquet(*[folder.path for folder in folders])
            .filter(condition)
            .select(*self.schema.names)
        )


Table = ParquetTable | VersionedTable


def create_literal_df(
    spark: SparkSession, schema: str, *rows: Sequence[object]
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so reading it needs no Python worker."""
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    # WHERE false tells the optimizer that the relation is empty, so it can eliminate joins against it.
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def _add_missing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {name: F.lit(None) for name in columns if name not in df.columns}
    )


def _format_partition_values(partitions: Collection[PartitionValue]) -> set[str]:
    return {NULL_PARTITION if value is None else str(value) for value in partitions}


def _parse_partition_value(partition: HadoopPath) -> str:
    return partition.name.partition("=")[2]
