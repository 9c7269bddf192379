"""The warehouse directory, which holds all tables and the checkpoints of the streams that write them."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.session import configure_session, new_run_dir
from tillhouse.sources.folders import HadoopPath
from tillhouse.sources.names import quote_sql_literal
from tillhouse.sources.tables import BaseTable, VersionedTable

Kind = TypeVar("Kind", bound=BaseTable)


@dataclass(frozen=True)
class TableSpec(Generic[Kind]):
    """A table definition. `home` is the `<layer>/<job>` path shared by all tables that one job writes."""

    kind: type[Kind]
    home: str
    name: str
    schema: str
    partition_by: str | None = None

    @property
    def view_name(self) -> str:
        """The table's name in SQL: `<layer>_<name>`."""
        return f"{self.home.partition('/')[0]}_{self.name}"


class Warehouse:
    """Manages tables at `<root>/<layer>/<job>/generation-<n>/<name>`, stored alongside each job's checkpoint.

    If `database` is set, opening a table registers it in Spark's catalog as `<database>.<layer>_<name>`. The view
    reflects every later write, in all sessions that share the catalog.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = configure_session(spark)
        self.root = HadoopPath(spark, root).absolute()
        self.database = database
        self._published: set[str] = set()
        if database is not None:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {quote_sql_literal((self.root / '_catalog').path)}"
            )

    @classmethod
    def for_one_run(cls, spark: SparkSession, database: str | None = None) -> Warehouse:
        """Create an empty warehouse in a new run directory on the cluster's shared storage."""
        return cls(spark, new_run_dir(spark), database)

    def locate(self, spec: TableSpec[Kind]) -> Kind:
        """Resolve `spec` to a table, including any columns added later. Its directory need not exist yet."""
        name = self.database and f"`{self.database}`.{spec.view_name}"
        folder = self._home(spec) / spec.name
        schema = StructType.fromDDL(spec.schema)
        return spec.kind(folder, schema, spec.partition_by, name).as_stored()

    def table(self, spec: TableSpec[Kind]) -> Kind:
        """Return the table for `spec`, creating an empty one if it does not exist."""
        table = self.locate(spec)
        if table.folder.create().path not in self._published:
            self._published.add(table.folder.path)
            table.publish()
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table's current rows."""
        return self.table(spec).read()

    def by_name(self, spec: TableSpec) -> DataFrame:
        """Read the table through the catalog if it is registered, so pruned date partitions are never listed."""
        table = self.table(spec)
        return self.spark.table(table.name) if table.name else table.read()

    def create(self, *specs: TableSpec) -> None:
        """Create any missing layers and tables, and refresh their catalog entries."""
        for spec in specs:
            self._published.discard(self.locate(spec).folder.path)
            self.table(spec)

    def seed(self, spec: TableSpec[VersionedTable], df: DataFrame) -> None:
        """Seed a table with initial rows. Does nothing if the table has ever been written to."""
        table = self.table(spec)
        if not table.writes():
            table.append(df)

    def progress_folder(self, spec: TableSpec) -> str:
        """Return the checkpoint location of the stream that writes the table."""
        return (self._home(spec) / "progress").path

    def reset(self, *specs: TableSpec) -> None:
        """Reset the jobs that write these tables, clearing all of their tables and checkpoints.

        Both are cleared atomically by creating the job's next generation; earlier generations stay on disk.
        Downstream streams that read a reset table must be reset with it.
        """
        for job_path in dict.fromkeys(spec.home for spec in specs):
            (
                self.root / job_path / f"generation-{self._generation(job_path) + 1}"
            ).create()
        self.create(*specs)

    def has_streamed(self, spec: TableSpec) -> bool:
        """Return whether the table's stream has ever run in this warehouse, including before a reset."""
        return bool((self.root / spec.home).glob("generation-*/progress"))

    def _home(self, spec: TableSpec) -> HadoopPath:
        return self.root / spec.home / f"generation-{self._generation(spec.home)}"

    def _generation(self, job_path: str) -> int:
        generation_dirs = (self.root / job_path).glob("generation-*")
        return max(
            (
                int(folder.name.removeprefix("generation-"))
                for folder in generation_dirs
            ),
            default=1,
        )
