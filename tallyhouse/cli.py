"""Command-line interface: ``python -m tallyhouse --warehouse <folder> <command>``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date

from tallyhouse.operators import quality
from tallyhouse.plans import (
    build,
    calendar,
    full_load,
    landing,
    marts,
    refresh,
    repair,
    views,
)
from tallyhouse.plans.backlog import quarantine_backlog
from tallyhouse.plans.corrections import FACT_VERSIONS
from tallyhouse.plans.reporting import log
from tallyhouse.plans.tables import FILE_LOG, LANDING, QUARANTINE
from tallyhouse.schema import DIM_DATE, Calendar
from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.audits import REPEATED_IDS
from tallyhouse.streaming.landing import start_landing_stream
from tallyhouse.streaming.totals import CUSTOMER_TOTALS, MONTHLY_TOTALS


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with status 1 if a strict load is rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    options.run(_open_warehouse(options), options)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    """Open the warehouse with its stored or default calendar, applying any CLI overrides."""
    warehouse_args = build_session(), options.warehouse, options.prefix
    read_only = options.run in (_audit, _backlog, _sql)
    warehouse = Warehouse(*warehouse_args, read_only=read_only)
    settings = {field.name: getattr(options, field.name) for field in fields(Calendar)}
    if overrides := {
        name: value for name, value in settings.items() if value is not None
    }:
        return Warehouse(
            *warehouse_args, replace(warehouse.calendar, **overrides), read_only
        )
    return warehouse


def _build(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Land a folder of CSV exports, rebuild the warehouse and show the monthly KPIs."""
    monthly_kpis = build.build_warehouse(warehouse, options.folder, options.encoding)
    monthly_kpis.orderBy("start_of_month").show(options.rows, truncate=False)


def _land(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Replace the landing table with a folder of CSV exports, and profile it."""
    landing.land_exports(warehouse, options.folder, options.encoding)
    landing.report_landing(warehouse).refused_files.show(options.rows, truncate=False)


def _watch(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Add CSV exports to the landing table as they arrive in a folder."""
    start_landing_stream(
        warehouse, options.folder, options.encoding, options.every
    ).awaitTermination()


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild the star schema from the landing table."""
    if options.strict:
        _exit_if_rejected(
            full_load.full_load_all_or_nothing(warehouse, warehouse.read(LANDING))
        )
    else:
        full_load.full_load(warehouse, warehouse.read(LANDING))


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Append what is new in a folder of CSV exports, or in the landing table, and check it."""
    if options.strict:
        if options.folder:
            landing.land_exports(warehouse, options.folder, options.encoding)
        raw = warehouse.read(LANDING)
        _exit_if_rejected(refresh.incremental_load_all_or_nothing(warehouse, raw))
        views.publish_views(warehouse)
        checks = views.audit(warehouse)
    elif options.folder:
        checks = build.refresh_warehouse(warehouse, options.folder, options.encoding)
    else:
        checks = refresh.incremental_load(warehouse, warehouse.read(LANDING))
    checks.show(vertical=True, truncate=False)


def _extend(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Extend the calendar so that it covers a day."""
    calendar.extend_calendar(warehouse, options.through)


def _repair(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Add the members that orphaned facts lack, described from the landing table."""
    repair.repair_orphan_facts(warehouse, warehouse.read(LANDING)).show(options.rows)


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Fold the batches of the running totals, the repeated ids and the fact versions."""
    for table in (MONTHLY_TOTALS, CUSTOMER_TOTALS, REPEATED_IDS, FACT_VERSIONS):
        warehouse.compact(table)


def _backlog(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Count the quarantined lines by reason, and by whether they have been made good."""
    quarantine_backlog(warehouse).groupBy("reason", "status").count().show(
        truncate=False
    )


def _audit(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Validate the warehouse against the landing table, and reconcile the views."""
    views.publish_views(warehouse)
    raw = warehouse.read(LANDING)
    dates = warehouse.read(DIM_DATE)
    quality.warehouse_validation(raw, warehouse.star(), dates).show(
        vertical=True, truncate=False
    )
    views.audit(warehouse).show(vertical=True, truncate=False)


def _export(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write the star schema as one wide table, by year."""
    marts.export_flat_sales(warehouse, warehouse.star())


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a SQL query on the tables and views."""
    views.publish_views(warehouse)
    for table in (DIM_DATE, FILE_LOG, QUARANTINE, marts.FLAT_SALES):
        warehouse.open(table)
    warehouse.spark.sql(options.query).show(options.rows, truncate=False)


def _exit_if_rejected(violation_counts: dict[str, int]) -> None:
    if any(violation_counts.values()):
        raise SystemExit(
            f"The delivery was refused, and nothing was written: {violation_counts}"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="A retail sales warehouse."
    )
    add_option = parser.add_argument
    parse_date = date.fromisoformat
    add_option("--warehouse", required=True, help="the folder that holds the warehouse")
    add_option(
        "--prefix", default="", help="put before the database names stg, dw and sem"
    )
    add_option(
        "--first-day", type=parse_date, help="of the calendar; the first load stores it"
    )
    add_option(
        "--last-day", type=parse_date, help="of the calendar; the first load stores it"
    )
    add_option(
        "--shift-years",
        type=int,
        help="added to delivered dates; the first load fixes it",
    )
    add_option(
        "--date-order", help="of delivered dates, such as DMY; the first load fixes it"
    )
    add_option(
        "--rows", type=int, default=100, help="how many rows of a result to print"
    )

    subparsers = parser.add_subparsers(required=True, metavar="command")
    write_handlers = (
        _build,
        _land,
        _watch,
        _load,
        _refresh,
        _extend,
        _repair,
        _compact,
        _export,
    )
    for handler in (*write_handlers, _audit, _backlog, _sql):
        command = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        command.set_defaults(run=handler)
        if handler in (_build, _land, _watch, _refresh):
            folder_nargs = "?" if handler is _refresh else None
            command.add_argument(
                "folder", nargs=folder_nargs, help="where the CSV exports lie"
            )
            command.add_argument(
                "--encoding", default="UTF-8", choices=["UTF-8", "ISO-8859-1"]
            )
        if handler in (_load, _refresh):
            command.add_argument(
                "--strict", action="store_true", help="load all lines or none"
            )
        if handler is _watch:
            command.add_argument(
                "--every", help="keep looking this often, such as '1 minute'"
            )
        if handler is _extend:
            command.add_argument(
                "through", type=parse_date, help="a day, such as 2025-12-31"
            )
        if handler is _sql:
            command.add_argument("query")
    return parser
