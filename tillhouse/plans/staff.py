"""SCD Type 2 employee history and related datasets: roster, headcount and transfers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_label, title_case_columns
from tillhouse.operators import history as type2
from tillhouse.operators.dedup import earliest, keep_latest
from tillhouse.operators.history import DELETE, INSERT, UPDATE, is_operation
from tillhouse.operators.ordered import (
    previous_row,
    row_number,
    with_running_aggregates,
)
from tillhouse.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    EMPLOYEE_COLUMNS,
    MESSAGE_POSITION_COLUMNS,
)

KEY = "employee_id"
TEXT_FIELDS = ("employee_name", "role", "department")

_MICROSECONDS_PER_DAY = timedelta(days=1) // timedelta(microseconds=1)


def employee_history(changes: DataFrame, numbered: bool = False) -> DataFrame:
    """Build the full SCD Type 2 employee history, handling out-of-order changes."""
    return type2.build_versions(
        changes, KEY, EMPLOYEE_COLUMNS, numbered
    ).withColumnRenamed("surrogate_key", "employee_sk")


def employee_history_since(
    history: DataFrame, changes: DataFrame, start_time: Column
) -> DataFrame:
    """Rebuild the versions that are open or end at or after `start_time`, applying changes from that time on."""
    existing_history = history.withColumnRenamed("employee_sk", "surrogate_key")
    rebuilt_versions = type2.rebuild_versions_since(
        existing_history, changes, KEY, EMPLOYEE_COLUMNS, start_time
    )
    return rebuilt_versions.withColumnRenamed("surrogate_key", "employee_sk")


def get_change_images(changes: DataFrame) -> DataFrame:
    """Return each insert, update and delete with its corresponding CDC row image."""
    change_images = type2.with_change_image(changes, EMPLOYEE_COLUMNS)
    return change_images.select(
        *MESSAGE_POSITION_COLUMNS, KEY, "operation", "event_time", *EMPLOYEE_COLUMNS
    )


def build_roster(changes: DataFrame) -> DataFrame:
    """Return the current record for each active employee without building the full history."""
    valid_changes = type2.filter_valid_events(changes, KEY)
    after_images = valid_changes.select(
        KEY,
        *type2.image("after", EMPLOYEE_COLUMNS),
        "operation",
        "event_time",
        *ARRIVAL_ORDER_COLUMNS,
    )
    latest_changes = keep_latest(
        after_images, [KEY], ["event_time", *ARRIVAL_ORDER_COLUMNS]
    )
    return latest_changes.filter(~is_operation(DELETE)).select(KEY, *EMPLOYEE_COLUMNS)


def build_initial_history(changes: DataFrame) -> DataFrame:
    """Create one current version per inserted employee from the insert with the earliest joining date."""
    inserts = changes.filter(is_operation(INSERT)).dropna(subset=[KEY])
    joining_date = F.col("after_joining_date")
    return _open_employee_versions(
        earliest(
            inserts,
            [KEY],
            [joining_date.isNull(), joining_date, *ARRIVAL_ORDER_COLUMNS],
        )
    ).withColumns(title_case_columns(TEXT_FIELDS))


def apply_latest_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply only each employee's latest change, adding at most one version per employee per batch."""
    latest_changes = keep_latest(
        changes.dropna(subset=[KEY, "event_time"]),
        [KEY],
        ["event_time", *ARRIVAL_ORDER_COLUMNS],
    )
    updated_history = type2.close_versions(
        history, latest_changes.filter(is_operation(UPDATE, DELETE)), KEY
    )
    return updated_history.unionByName(
        _open_employee_versions(latest_changes.filter(is_operation(INSERT, UPDATE)))
    )


def apply_changes_by_operation(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each employee's latest insert, update and delete in that order, regardless of event time."""
    latest_changes = keep_latest(
        changes.dropna(subset=[KEY, "event_time"]),
        [KEY, "operation"],
        ["event_time", *ARRIVAL_ORDER_COLUMNS],
    )
    for operation in (INSERT, UPDATE, DELETE):
        events = latest_changes.filter(is_operation(operation))
        if operation != INSERT:
            history = type2.close_versions(history, events, KEY)
        if operation != DELETE:
            history = history.unionByName(
                _open_employee_versions(events).withColumns(
                    title_case_columns(TEXT_FIELDS)
                )
            )
    return history


def build_history_listing(history: DataFrame) -> DataFrame:
    """Number all history rows in employee and `valid_from` order, with each employee's current row last."""
    output_columns = [
        KEY,
        "role",
        "region_id",
        "salary",
        "valid_from",
        "valid_to",
        "is_current",
    ]
    numbered = with_running_aggregates(
        history.select(*output_columns),
        [],
        [KEY, "is_current", "valid_from"],
        row_no=row_number(),
    )
    return numbered.select("row_no", *output_columns)


def daily_headcount(history: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute end-of-day headcount and total annual salary per region and department.

    Each version contributes +1 on its start date and -1 on its end date. Only the running totals of these
    deltas are expanded to daily rows, which avoids exploding every version across its date range.
    """
    group_keys = ["region_id", "department"]
    end_exclusive = F.lit(last_day + timedelta(days=1))
    clipped_start = F.greatest("start_date", F.lit(first_day))
    clipped_end = F.least("end_date", end_exclusive)
    deltas = F.array(
        *[
            F.struct(day.alias("day"), F.lit(delta).alias("step"))
            for day, delta in [(clipped_start, 1), (clipped_end, -1)]
        ]
    )
    daily_deltas = (
        history.filter(clipped_start < clipped_end)
        .select(
            "region_id",
            normalize_label("department").alias("department"),
            "salary",
            F.inline(deltas),
        )
        .groupBy(*group_keys, "day")
        .agg(
            F.sum("step").alias("heads"),
            F.sum(F.col("step") * F.zeroifnull("salary")).alias("salaries"),
        )
    )
    window_spec = Window.partitionBy(*group_keys).orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "headcount": F.sum("heads").over(window_spec),
            "salary_total": F.sum("salaries").over(window_spec),
            "through": F.date_sub(
                F.coalesce(F.lead("day").over(window_spec), end_exclusive), 1
            ),
        }
    )
    as_of_date = F.explode(F.sequence("day", "through")).alias("as_of_date")
    return running_totals.filter(F.col("headcount") > 0).select(
        as_of_date, *group_keys, "headcount", "salary_total"
    )


def transfer_flows(changes: DataFrame) -> DataFrame:
    """Count direct transfers between regions, with the average number of days spent in the origin region."""
    # Deletes map to a null region, so they end a region assignment just as a missing region does.
    region_events = type2.get_effective_changes(changes, KEY).select(
        KEY,
        "event_time",
        F.when(~is_operation(DELETE), F.col("after_region_id")).alias("region_id"),
    )
    region_changes = (
        with_running_aggregates(
            region_events, [KEY], ["event_time"], before=previous_row("region_id")
        )
        .filter(~F.col("region_id").eqNullSafe(F.col("before.region_id")))
        .drop("before")
    )
    days_in_region = (
        F.unix_micros("event_time") - F.unix_micros("stay.event_time")
    ) / _MICROSECONDS_PER_DAY
    return (
        with_running_aggregates(
            region_changes,
            [KEY],
            ["event_time"],
            stay=previous_row("region_id", "event_time"),
        )
        .filter(F.col("stay.region_id").isNotNull() & F.col("region_id").isNotNull())
        .groupBy(
            F.col("stay.region_id").alias("from_region_id"),
            F.col("region_id").alias("to_region_id"),
        )
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct(KEY).alias("employees"),
            F.avg(days_in_region).alias("avg_stay_days"),
        )
    )


def find_inconsistent_changes(changes: DataFrame) -> DataFrame:
    """Find CDC events inconsistent with the previous event, which suggests missing or duplicate messages."""
    before_image, after_image = (
        F.struct(*type2.image(prefix, EMPLOYEE_COLUMNS)).alias(prefix)
        for prefix in ("before", "after")
    )
    events = type2.get_effective_changes(changes, KEY).select(
        KEY, "event_time", "operation", before_image, after_image
    )
    events_with_previous = with_running_aggregates(
        events,
        [KEY],
        ["event_time"],
        previous=previous_row("event_time", "operation", "after"),
    )
    was_active = F.coalesce(F.col("previous.operation") != DELETE, F.lit(False))
    problem = (
        F.when(is_operation(INSERT), F.when(was_active, "repeated_insert"))
        .when(~was_active, "missing_insert")
        .when(F.col("before") != F.col("previous.after"), "broken_chain")
        .when(is_operation(UPDATE) & (F.col("before") == F.col("after")), "no_change")
    )
    return events_with_previous.select(
        KEY,
        "event_time",
        "operation",
        problem.alias("problem"),
        F.col("previous.event_time").alias("previous_time"),
    ).dropna(subset=["problem"])


def _open_employee_versions(changes: DataFrame) -> DataFrame:
    return type2.open_versions(changes, KEY, EMPLOYEE_COLUMNS).withColumnRenamed(
        "surrogate_key", "employee_sk"
    )
