"""Input tables for the four archived topics, the bookings and the control data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.plans import cleaning, staff
from tillhouse.plans.records import PARSERS, TOPICS
from tillhouse.session import configure_session
from tillhouse.sources.folders import HadoopPath
from tillhouse.sources.tables import ParquetTable

_TOPIC_TABLES = {
    "sales": "sale_messages",
    "expenses": "expense_messages",
    "employees": "employee_messages",
    "regions": "region_messages",
}
INPUT_SCHEMAS = {
    **dict.fromkeys(_TOPIC_TABLES.values(), schemas.ENVELOPE_SCHEMA),
    "incoming_sales": schemas.BOOKING_SCHEMA,
    "booked_sales": schemas.BOOKING_SCHEMA,
    "sale_change_feed": schemas.BOOKING_CHANGE_FEED_SCHEMA,
    "staff_profiles": schemas.STAFF_PROFILE_SCHEMA,
    "region_pay_rates": schemas.PAY_RATES_SCHEMA,
    "load_cursors": schemas.LOAD_CURSORS_SCHEMA,
    "feed_cursors": schemas.FEED_CURSORS_SCHEMA,
    "id_counters": schemas.ID_COUNTERS_SCHEMA,
}


class Inputs:
    """Read-only access to the tables at `<folder>/<name>.parquet`, each a single file or a directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = HadoopPath(configure_session(spark), str(folder))

    def table(self, name: str) -> ParquetTable:
        """Return an input table with its declared schema."""
        return ParquetTable(
            self.folder / f"{name}.parquet", StructType.fromDDL(INPUT_SCHEMAS[name])
        )

    def read(self, name: str) -> DataFrame:
        """Read an input table as a DataFrame."""
        return self.table(name).read()

    def topic(self, name: str) -> ParquetTable:
        """Return the message table for `sales`, `expenses`, `employees` or `regions`."""
        return self.table(_TOPIC_TABLES[name])

    def topics(self, *names: str) -> dict[str, ParquetTable]:
        """Return the message tables for the given topics (all four by default)."""
        return {name: self.topic(name) for name in names or TOPICS}

    def messages(self, *names: str) -> dict[str, DataFrame]:
        """Read the raw messages for the given topics (all four by default)."""
        return {name: topic.read() for name, topic in self.topics(*names).items()}

    def records(self, topic: str) -> DataFrame:
        """Parse each message in a topic into a record, including invalid ones."""
        return PARSERS[topic](self.topic(topic).read())

    def clean_sales(self) -> DataFrame:
        """Return the deduplicated, valid sales."""
        return cleaning.clean_sales(self.records("sales"))

    def clean_expenses(self) -> DataFrame:
        """Return the valid expenses."""
        return cleaning.clean_expenses(self.records("expenses"))

    def regions(self) -> DataFrame:
        """Return one row per region with its latest name."""
        return cleaning.get_current_regions(self.records("regions"))

    def employee_history(self) -> DataFrame:
        """Build the SCD Type 2 history from all employee changes, numbered for as-of joins."""
        return staff.employee_history(self.records("employees"), numbered=True)
