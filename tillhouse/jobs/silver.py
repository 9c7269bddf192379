"""Silver-layer streams that parse raw messages into typed, validated tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame

from tillhouse import catalog
from tillhouse.operators.quality import RuleSet, with_audit_timestamp
from tillhouse.plans import cleaning, records
from tillhouse.sources.tables import Table
from tillhouse.sources.topics import Topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.dedup import MessageDeduplicator
from tillhouse.streaming.routing import BatchRouter
from tillhouse.streaming.runner import StreamSpec, build_batch_writer

DEDUPLICATION_WINDOW = timedelta(minutes=10)


def sales_stream(
    warehouse: Warehouse, raw: Topic, rules: RuleSet = cleaning.SALE_RULES
) -> StreamSpec:
    """Route the first message for each sale to the clean table, or to quarantine if it fails validation."""
    router = BatchRouter(
        rules,
        clean=warehouse.table(catalog.SALES),
        quarantine=warehouse.table(catalog.SALES_QUARANTINE),
        finish_clean=cleaning.with_sale_calendar,
        finish_quarantined=cleaning.with_sale_calendar,
        seen=warehouse.table(catalog.SEEN_SALES_KEYS),
    )
    sales = _drop_ingestion_timestamps(records.parse_sales(raw.read_stream()))
    return StreamSpec(warehouse, catalog.SALES, build_batch_writer(sales, router))


def expenses_stream(
    warehouse: Warehouse, raw: Topic, rules: RuleSet = cleaning.EXPENSE_RULES
) -> StreamSpec:
    """Route every expense message to the clean table or quarantine. Quarantined rows keep their raw expense type."""
    router = BatchRouter(
        rules,
        clean=warehouse.table(catalog.EXPENSES),
        quarantine=warehouse.table(catalog.EXPENSES_QUARANTINE),
        finish_clean=cleaning.normalised_expenses,
        finish_quarantined=cleaning.with_expense_calendar,
    )
    expenses = _drop_ingestion_timestamps(records.parse_expenses(raw.read_stream()))
    return StreamSpec(warehouse, catalog.EXPENSES, build_batch_writer(expenses, router))


def regions_stream(warehouse: Warehouse, raw: Topic) -> StreamSpec:
    """Upsert one row per region, using the name from its latest message."""
    table = warehouse.table(catalog.REGIONS)

    def upsert_regions(batch_df: DataFrame, label: str) -> None:
        existing_df = table.read()
        table.overwrite(
            cleaning.get_current_regions(
                existing_df.unionByName(batch_df.select(*existing_df.columns))
            ),
            label,
        )

    return StreamSpec(
        warehouse,
        catalog.REGIONS,
        build_batch_writer(records.parse_regions(raw.read_stream()), upsert_regions),
    )


def employee_changes_stream(warehouse: Warehouse, raw: Topic) -> StreamSpec:
    """Append one flattened, typed row per employee message to the change log."""
    changes = with_audit_timestamp(records.parse_employee_changes(raw.read_stream()))
    return StreamSpec(
        warehouse,
        catalog.EMPLOYEE_CHANGES,
        warehouse.table(catalog.EMPLOYEE_CHANGES).stream_writer(changes),
    )


def cleaning_streams(
    warehouse: Warehouse, raw: Mapping[str, Topic]
) -> list[StreamSpec]:
    """Build the cleaning stream for each topic in `raw`."""
    stream_factories = {
        "sales": sales_stream,
        "expenses": expenses_stream,
        "employees": employee_changes_stream,
        "regions": regions_stream,
    }
    return [stream_factories[topic](warehouse, table) for topic, table in raw.items()]


def get_clean_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return the output table of each cleaning stream, keyed by topic."""
    return {
        topic: warehouse.table(spec) for topic, spec in catalog.CLEAN_TABLES.items()
    }


def deduplicated_sales_stream(
    warehouse: Warehouse, raw: Topic, horizon: timedelta = DEDUPLICATION_WINDOW
) -> StreamSpec:
    """Append sales without validation, dropping duplicates that arrive within `horizon` of the first delivery."""
    target = warehouse.table(catalog.DEDUPLICATED_SALES)
    seen_keys = warehouse.table(catalog.DEDUPLICATED_SALES_KEYS)
    sales = _drop_ingestion_timestamps(records.parse_sales(raw.read_stream()))
    return StreamSpec(
        warehouse,
        catalog.DEDUPLICATED_SALES,
        build_batch_writer(sales, MessageDeduplicator(target, seen_keys, horizon)),
    )


def _drop_ingestion_timestamps(df: DataFrame) -> DataFrame:
    """Drop the producer and loader timestamps explicitly, since Spark cannot prune columns for a batch handler."""
    return df.drop("ingestion_time", "ingestion_ts", "landing_date")
