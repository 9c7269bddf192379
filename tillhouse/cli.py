"""The command line: one subcommand per flow, for a scheduler or a person to call."""

from __future__ import annotations

import logging
import signal
import threading
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import catalog
from tillhouse.inputs import Inputs
from tillhouse.jobs import bookings, flows, maintenance
from tillhouse.jobs.dashboard import build_panels
from tillhouse.jobs.rebuild import rebuild as rebuild_tables
from tillhouse.operators.ranking import top_per_group
from tillhouse.plans.cleaning import BATCH_EXPENSE_RULES, EXPENSE_RULES
from tillhouse.plans.records import TOPICS
from tillhouse.session import build_session
from tillhouse.sources.tables import VersionedTable
from tillhouse.sources.topics import KafkaTopic, Topic
from tillhouse.sources.warehouse import TableSpec, Warehouse

Command = Callable[[Warehouse, Namespace], None]

_EXPENSE_RULE_SETS = {"stream": EXPENSE_RULES, "batch": BATCH_EXPENSE_RULES}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one subcommand. A failed job raises, so that the process ends with an error status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options.run(
        Warehouse(build_session(), options.warehouse, options.database), options
    )


def stream_flow(warehouse: Warehouse, options: Namespace) -> None:
    """Take new messages through the raw and clean tables to the employee history and every report."""
    topics = _get_input_topics(warehouse, options, *TOPICS)
    flows.run_stream_flow(
        warehouse, topics, options.as_of, options.past_weeks, options.wait_limit
    )


def batch_flow(warehouse: Warehouse, options: Namespace) -> None:
    """Land new messages, load what lies past the time cursors, and refresh the recent sales summary."""
    if options.input:
        warehouse.seed(
            catalog.LOAD_CURSORS,
            Inputs(warehouse.spark, options.input).read("load_cursors"),
        )
    flows.run_batch_flow(
        warehouse, _get_input_topics(warehouse, options, *TOPICS), options.as_of
    )


def hourly_reports(warehouse: Warehouse, options: Namespace) -> None:
    """Keep the hourly reports current on a timer, until SIGINT or SIGTERM stops them between batches."""
    stopping = threading.Event()
    for signal_number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signal_number, lambda *_: stopping.set())
    topics = _get_input_topics(warehouse, options, "sales", "expenses", "regions")
    flows.run_hourly_reports(
        warehouse, topics, timedelta(seconds=options.interval), stopping
    )


def merge_bookings(warehouse: Warehouse, options: Namespace) -> None:
    """Merge new submissions into the booked sales, record the row changes, and update the daily totals."""
    inputs = Inputs(warehouse.spark, options.input)
    warehouse.seed(catalog.BOOKED_SALES, inputs.read("booked_sales"))
    warehouse.seed(catalog.FEED_CURSORS, inputs.read("feed_cursors"))
    bookings.merge_and_update_totals(warehouse, inputs.read("incoming_sales"))


def compact_sales(warehouse: Warehouse, options: Namespace) -> None:
    """Rewrite the clean sales into few files per date, clustered by region."""
    maintenance.compact(warehouse.table(catalog.SALES), ["region_id"], options.dates)


def add_column(warehouse: Warehouse, options: Namespace) -> None:
    """Add a column to a stored table. Its rows so far read it as null."""
    warehouse.table(options.table).with_column(options.column, options.after)


def backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Set a column of every stored row to the value of a SQL expression."""
    maintenance.backfill(
        warehouse.table(options.table), {options.column: F.expr(options.expression)}
    )


def rebuild(warehouse: Warehouse, options: Namespace) -> None:
    """Reset tables, and fill them and every table derived from them again from the raw tables."""
    print(*sorted(rebuild_tables(warehouse, *options.tables)), sep="\n")


def replay_expenses(warehouse: Warehouse, options: Namespace) -> None:
    """Clean the raw expenses again under a set of rules. Their reports refill on the next run."""
    maintenance.replay_expenses(
        warehouse,
        warehouse.table(catalog.RAW_TABLES["expenses"]),
        _EXPENSE_RULE_SETS[options.rules],
    )


def repair_sales(warehouse: Warehouse, options: Namespace) -> None:
    """Win sales back from quarantine by their seller's region or a valid resend, or correct the week numbers."""
    match options.repair:
        case "regions":
            tried = maintenance.repair_missing_regions(
                warehouse, warehouse.read(catalog.EMPLOYEE_HISTORY)
            )
            print(tried.filter("repaired").count(), "won back")
        case "resends":
            print(
                maintenance.repair_from_resends(
                    warehouse, warehouse.read(catalog.RAW_TABLES["sales"])
                ).count(),
                "won back",
            )
        case "weeks":
            maintenance.repair_week_of_month(warehouse.table(catalog.SALES))


def dashboard(warehouse: Warehouse, options: Namespace) -> None:
    """Show the newest rows of each dashboard panel, from the stored reports alone."""
    order = [F.desc("period_start"), "city"]
    newest = top_per_group(
        build_panels(warehouse, options.as_of), ["panel"], order, options.rows, "no"
    )
    newest.orderBy("panel", "no").drop("no").show(3 * options.rows, truncate=False)


def sql(warehouse: Warehouse, options: Namespace) -> None:
    """Show the result of a Spark SQL statement over the tables, each named <layer>_<table>."""
    named = [
        spec
        for name, spec in catalog.TABLES_BY_VIEW_NAME.items()
        if name in options.statement.lower()
    ]
    warehouse.create(*named)
    warehouse.spark.catalog.setCurrentDatabase(warehouse.database)
    warehouse.spark.sql(options.statement).show(options.rows, truncate=False)


def query(warehouse: Warehouse, options: Namespace) -> None:
    """Run a ready-made query, such as an audit, and store its result under <warehouse>/results."""
    result = options.query(warehouse.spark, options.input)
    folder = (
        warehouse.root
        / "results"
        / options.query.__name__
        / f"{datetime.now(UTC):%Y%m%dT%H%M%S}"
    )
    result.write.parquet(folder.path)
    print(folder.path)


def _ready_made_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(import_module(f"tillhouse.queries.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise ArgumentTypeError(f"there is no query {name}") from None


def _table(name: str) -> TableSpec:
    if name not in catalog.TABLES_BY_VIEW_NAME:
        raise ArgumentTypeError(f"there is no table {name}")
    return catalog.TABLES_BY_VIEW_NAME[name]


def _changeable_table(name: str) -> TableSpec[VersionedTable]:
    if _table(name).kind is not VersionedTable:
        raise ArgumentTypeError(f"{name} is kept as it arrived")
    return _table(name)


def _get_input_topics(
    warehouse: Warehouse, options: Namespace, *names: str
) -> dict[str, Topic]:
    if options.kafka:
        return {
            name: KafkaTopic(warehouse.spark, options.kafka, name) for name in names
        }
    return Inputs(warehouse.spark, options.input).topics(*names)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse",
        description="Retail events, from broker topics to profit reports.",
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Command, *shared: ArgumentParser) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = subcommands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared
        )
        command.add_argument(
            "--warehouse",
            required=True,
            metavar="FOLDER",
            help="where the tables are kept",
        )
        command.add_argument(
            "--database",
            default="tillhouse",
            help="of the table names (default: tillhouse)",
        )
        command.set_defaults(run=run)
        return command

    topics = ArgumentParser(add_help=False)
    source = topics.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--input", metavar="FOLDER", help="read the topics from their Parquet archives"
    )
    source.add_argument(
        "--kafka", metavar="SERVERS", help="read the topics from these brokers"
    )

    dated = ArgumentParser(add_help=False)
    today = datetime.now(UTC).date()
    dated.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=today,
        metavar="DATE",
        help="default: today, in UTC",
    )

    command = add(stream_flow, topics, dated)
    command.add_argument(
        "--past-weeks",
        type=int,
        default=1,
        metavar="N",
        help="full weeks to summarise (default: 1)",
    )
    command.add_argument(
        "--wait-limit",
        type=float,
        metavar="SECONDS",
        help="per report (default: 200; profit: 250)",
    )
    add(batch_flow, topics, dated)
    command = add(hourly_reports, topics)
    command.add_argument(
        "--interval",
        type=float,
        default=60,
        metavar="SECONDS",
        help="between batches (default: 60)",
    )
    command = add(merge_bookings)
    command.add_argument(
        "--input", required=True, metavar="FOLDER", help="where the booking tables lie"
    )
    command = add(compact_sales)
    command.add_argument(
        "--dates",
        type=date.fromisoformat,
        nargs="+",
        metavar="DATE",
        help="default: all",
    )
    command = add(add_column)
    command.add_argument(
        "table", type=_changeable_table, help="<layer>_<table>, such as silver_sales"
    )
    command.add_argument("column", help='name and type, such as "quarter int"')
    command.add_argument("--after", metavar="COLUMN", help="default: at the end")
    command = add(backfill)
    command.add_argument(
        "table", type=_changeable_table, help="<layer>_<table>, such as silver_sales"
    )
    command.add_argument("column")
    command.add_argument("expression", help='such as "quarter(event_date)"')
    add(rebuild).add_argument(
        "tables", type=_table, nargs="+", metavar="table", help="such as silver_sales"
    )
    add(replay_expenses).add_argument(
        "--rules", choices=_EXPENSE_RULE_SETS, default="stream"
    )
    add(repair_sales).add_argument("repair", choices=["regions", "resends", "weeks"])
    add(dashboard, dated).add_argument(
        "--rows", type=int, default=20, metavar="N", help="per panel (default: 20)"
    )
    command = add(sql)
    command.add_argument("statement")
    command.add_argument(
        "--rows",
        type=int,
        default=20,
        metavar="N",
        help="how many to show (default: 20)",
    )
    command = add(query)
    command.add_argument(
        "query",
        type=_ready_made_query,
        help="<module>.<name>, such as audits.offset_gap_audit",
    )
    command.add_argument(
        "--input", required=True, metavar="FOLDER", help="where the input tables lie"
    )
    return parser
