"""Run the warehouse's jobs from the command line."""

import argparse
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokehouse.model.staging import UNREADABLE_ARCHIVE
from spokehouse.model.star import FACT_TRIP, LAST_LOAD_NO
from spokehouse.model.table import Table
from spokehouse.operators import kpis, reports
from spokehouse.operators.constraints import ConstraintViolation, enforce_constraints
from spokehouse.operators.star import StarSchema, to_keyed_trips, filter_by_start_range
from spokehouse.plans import audit, elt, export, refresh, setup
from spokehouse.plans.profiles import PROFILES
from spokehouse.plans.verify import check_star
from spokehouse.runtime.filesystem import Folder
from spokehouse.runtime.session import build_session
from spokehouse.sources.inputs import input_star
from spokehouse.sources.store import TableStore

Arguments = argparse.Namespace

TABLES = {table.name: table for table in setup.ALL_TABLES}

# Maps each report name to its source summary and report function.
REPORTS: dict[str, tuple[refresh.Summary, Callable[[DataFrame], DataFrame]]] = {
    "trips_per_year": (refresh.TIME_TRIP, reports.trips_per_year),
    "yearly_analysis": (
        refresh.TEMPORAL_SUMMARY,
        partial(reports.period_analysis, grain="year"),
    ),
    "monthly_analysis": (
        refresh.TEMPORAL_SUMMARY,
        partial(reports.period_analysis, grain="month"),
    ),
    "hourly_analysis": (
        refresh.TEMPORAL_SUMMARY,
        partial(reports.period_analysis, grain="hour"),
    ),
    "station_analysis": (refresh.STATION_SUMMARY, reports.station_analysis),
    "top_routes": (refresh.STATION_ROUTE, reports.top_route_lists),
    "top_bikes": (refresh.BIKE_TRIP_DURATION, reports.top_bikes),
    "user_segments": (refresh.USER_SEGMENTATION, reports.user_segments),
    "user_type_distribution": (refresh.USER_SEGMENTATION, kpis.user_type_distribution),
}


class UsageError(Exception):
    """Raised when a command cannot run with the given arguments."""


def _read_stored_table(store: TableStore, table: Table) -> DataFrame:
    if not store.has(table):
        raise UsageError(
            f"{store.root.location} has no table {table.name}; load or refresh it first"
        )
    return store.read(table)


def _show(rows: DataFrame, args: Arguments) -> None:
    rows.show(args.rows, truncate=False)


def _setup(store: TableStore, args: Arguments) -> None:
    """Create a warehouse, either empty or from a folder of star schema tables."""
    if not args.replace and any(store.has(table) for table in setup.ALL_TABLES):
        raise UsageError(
            f"{store.root.location} holds a warehouse; pass --replace to drop it"
        )
    if args.star and not Folder(store.spark, args.star).exists():
        raise UsageError(f"no folder {args.star}")
    star = input_star(store.spark, args.star) if args.star else None
    setup.create_warehouse(store, star, args.database)


def _show_loads_after(load_no: int, store: TableStore, args: Arguments) -> None:
    loads_df = audit.get_load_history(store).filter(col("load_no") > load_no)
    _show(loads_df.orderBy("load_no", "table_name"), args)


def _run_years(
    job: Callable[..., TableStore], store: TableStore, args: Arguments
) -> None:
    profile = PROFILES[args.profile]
    updated_store = job(
        store.spark, args.source, args.years, store.root.location, profile
    )
    _show_loads_after(store.marks.get(LAST_LOAD_NO, 0), updated_store, args)
    if args.reclaim:
        setup.reclaim_storage(updated_store)


def _load(store: TableStore, args: Arguments) -> None:
    """Load yearly folders of CSV files into the star schema."""
    _run_years(elt.run_elt, store, args)


def _backfill(store: TableStore, args: Arguments) -> None:
    """Load yearly folders, rebuilding the totals summaries after each."""
    _run_years(elt.backfill, store, args)


def _load_archives(store: TableStore, args: Arguments) -> None:
    """Load yearly folders of ZIP archives and list any unreadable archives."""
    _run_years(elt.load_archives, store, args)
    _show(store.reopen().read(UNREADABLE_ARCHIVE), args)


def _refresh(store: TableStore, args: Arguments) -> None:
    """Refresh all summary tables."""
    _read_stored_table(store, FACT_TRIP)
    incremental = () if args.complete else refresh.INCREMENTAL_SUMMARIES
    refresh.refresh_summaries(store, refresh.ALL_SUMMARIES, incremental)


def _report(store: TableStore, args: Arguments) -> None:
    """Print a report from its stored summary."""
    summary, report_fn = REPORTS[args.name]
    _show(report_fn(_read_stored_table(store, summary.table)), args)


def _show_table(store: TableStore, args: Arguments) -> None:
    """Print rows of a stored table."""
    _show(_read_stored_table(store, TABLES[args.table]), args)


def _month(store: TableStore, args: Arguments) -> None:
    """List a month's trips by start time, with names from the dimension tables."""
    _read_stored_table(store, FACT_TRIP)
    _show(reports.trip_detail(StarSchema(store.read), args.year, args.month), args)


def _trips(store: TableStore, args: Arguments) -> None:
    """List trips starting between first (inclusive) and end (exclusive), both given as yyyyMMddHHmm."""
    trips_df = filter_by_start_range(
        to_keyed_trips(_read_stored_table(store, FACT_TRIP)), args.first, args.end
    )
    _show(trips_df.orderBy("start_time_id", "fact_trip_id"), args)


def _sql(store: TableStore, args: Arguments) -> None:
    """Run a SQL statement against the warehouse's registered tables."""
    if not store.database:
        raise UsageError(
            f"{store.root.location} has no catalog database; run register once"
        )
    store.show(store.database, filter(store.has, setup.ALL_TABLES))
    store.spark.catalog.setCurrentDatabase(store.database)
    _show(store.spark.sql(args.statement), args)


def _export(store: TableStore, args: Arguments) -> None:
    """Export the star schema as CSV files with fixed names, overwriting any previous export."""
    _read_stored_table(store, FACT_TRIP)
    location, years = store.root.location, args.years
    export.export_warehouse(
        store.spark, location, years, args.target, args.legacy_bounds
    )


def _check(store: TableStore, args: Arguments) -> None:
    """Validate all star schema constraints and fail on any violation."""
    _read_stored_table(store, FACT_TRIP)
    enforce_constraints(check_star(store))
    print("all constraints hold")


def _usage(store: TableStore, args: Arguments) -> None:
    """Print live rows, rows on disk and megabytes per table and partition."""
    _show(
        audit.get_disk_usage(store, setup.ALL_TABLES).orderBy(
            "table_name", "partition_name"
        ),
        args,
    )


def _register(store: TableStore, args: Arguments) -> None:
    """Register the tables in a catalog database, which later loads keep in sync."""
    setup.register_warehouse(store, args.database)


def _superseded(store: TableStore, args: Arguments) -> None:
    """Print the folders that are no longer referenced by any table."""
    for table in setup.ALL_TABLES:
        for folder in store.superseded(table):
            print(folder)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("spokehouse", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[TableStore, Arguments], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("warehouse", help="folder of the warehouse")
        subparser.add_argument(
            "--rows", type=int, default=100, help="most rows to print"
        )
        subparser.set_defaults(run=handler)
        return subparser

    setup_parser = add_command("setup", _setup)
    setup_parser.add_argument(
        "--star",
        help="folder with fact_trip.parquet and the dimension tables to import",
    )
    setup_parser.add_argument(
        "--database", help="catalog database in which to register the tables"
    )
    setup_parser.add_argument(
        "--replace", action="store_true", help="drop an existing warehouse"
    )

    load_commands = (
        ("load", _load, "repair"),
        ("backfill", _backfill, "strict"),
        ("load-archives", _load_archives, "repair"),
    )
    for name, handler, profile in load_commands:
        load_parser = add_command(name, handler)
        load_parser.add_argument("source", help="folder with one subfolder per year")
        load_parser.add_argument("years", type=int, nargs="+")
        load_parser.add_argument("--profile", choices=PROFILES, default=profile)
        load_parser.add_argument(
            "--reclaim",
            action="store_true",
            help="then free what this run wrote and replaced",
        )

    month_parser = add_command("month", _month)
    month_parser.add_argument("year", type=int)
    month_parser.add_argument("month", type=int, choices=range(1, 13), metavar="month")

    trips_parser = add_command("trips", _trips)
    trips_parser.add_argument("first", type=int)
    trips_parser.add_argument("end", type=int)

    export_parser = add_command("export", _export)
    export_parser.add_argument("target", help="folder for the exported files")
    export_parser.add_argument("years", type=int, nargs="+")
    export_parser.add_argument(
        "--legacy-bounds",
        action="store_true",
        help="leave out each month's first minute and last day",
    )

    add_command("refresh", _refresh).add_argument(
        "--complete", action="store_true", help="ignore the change log"
    )
    add_command("report", _report).add_argument("name", choices=REPORTS)
    add_command("show", _show_table).add_argument(
        "table", choices=TABLES, metavar="table"
    )
    add_command("register", _register).add_argument("database")
    add_command("sql", _sql).add_argument("statement")
    add_command("check", _check)
    add_command("usage", _usage)
    add_command("superseded", _superseded)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    try:
        args.run(TableStore(build_session(args.master), args.warehouse), args)
    except (ConstraintViolation, FileNotFoundError, UsageError) as error:
        print(f"spokehouse: {error}", file=sys.stderr)
        return 1
    return 0
