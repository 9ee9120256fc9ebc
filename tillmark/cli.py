"""Command-line interface: ``python -m tillmark <command>`` or ``spark-submit tillmark/__main__.py``."""

import argparse
import logging
import tomllib
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillmark import sql_api
from tillmark.functions.fields import TAB
from tillmark.jobs import backup, erasure, loading, maintenance, marts, offers, refresh
from tillmark.queries.catalog import QUERIES
from tillmark.queries.standard import CAMPAIGN, RUN_FOLDER_CONF
from tillmark.schemas import BASE_TABLES, RAW_INPUTS
from tillmark.session import STARTUP_SETTINGS, apply_default_settings
from tillmark.sources.delimited import read_inbox
from tillmark.sources.tables import Tables
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming.catalog import STREAMS, start_stream
from tillmark.streaming.customers import set_visit_goals
from tillmark.streaming.runner import await_all
from tillmark.terms import Campaign, MarginWindow

# Maps each command name to its handler and argument names. Handlers return an exit status or None.
_COMMANDS: dict[str, tuple[Callable[[Namespace], int | None], Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillmark").setLevel(logging.INFO)
    return options.command(options) or 0


def read_campaign(path: str) -> Campaign:
    """Return the default campaign with overrides from a TOML file, one section per group of terms."""
    try:
        sections = tomllib.loads(
            Path(path).read_text(encoding="utf-8"), parse_float=Decimal
        )
        terms = {
            name: replace(getattr(CAMPAIGN, name), **overrides)
            for name, overrides in sections.items()
        }
    except (AttributeError, OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from None
    return replace(CAMPAIGN, **terms)


def _register_command(usage: str) -> Callable:
    """Register a command handler; ``usage`` is the command name followed by its ``_ARGUMENTS``."""
    name, *arg_names = usage.split()

    def register(handler: Callable) -> Callable:
        _COMMANDS[name] = handler, arg_names
        return handler

    return register


@_register_command("init warehouse --tables --link")
def _init(options: Namespace) -> None:
    """Create the base tables, empty or from a folder of Parquet tables."""
    warehouse = _open_warehouse(options)
    if not options.tables:
        loading.create_tables(warehouse)
    elif options.link:
        loading.create_external_tables(warehouse, options.tables)
    else:
        loading.create_tables(
            warehouse, Tables.from_folder(warehouse.spark, options.tables)
        )


@_register_command("import warehouse path --table --format --separator")
def _import(options: Namespace) -> int:
    """Atomically append a single file or a folder of <table>.<format> files."""
    file_args = options.path, options.format, options.separator
    if options.table:
        return (
            0
            if loading.import_file(_open_warehouse(options), options.table, *file_args)
            else 1
        )
    return 0 if loading.import_folder(_open_warehouse(options), *file_args) else 1


@_register_command("export warehouse path --table --format --separator")
def _export(options: Namespace) -> None:
    """Export one or all base tables as delimited text."""
    tables = _open_warehouse(options).snapshot().base_tables()
    file_args = options.path, options.format, options.separator
    if options.table:
        backup.export_table(tables, options.table, *file_args)
    else:
        backup.export_tables(tables, *file_args)


@_register_command("enrol warehouse rows")
def _enrol(options: Namespace) -> None:
    """Enrol customers from signup forms and issue a card to each."""
    maintenance.enrol_customers(
        _open_warehouse(options), _read_raw_input(options, "signups")
    )


@_register_command("correct warehouse inbox --separator")
def _upsert(options: Namespace) -> None:
    """Upsert customers and prices from the inbox."""
    warehouse = _open_warehouse(options)
    records = _read_inbox(warehouse, options)
    maintenance.upsert_customers(warehouse, records, options.separator)
    maintenance.upsert_prices(warehouse, records, options.separator)


@_register_command("edit-cards warehouse rows")
def _apply_card_edits(options: Namespace) -> None:
    """Merge a change log of inserts, updates and deletes into the cards table."""
    maintenance.merge_card_edits(
        _open_warehouse(options), _read_raw_input(options, "card_edits")
    )


@_register_command("update warehouse table condition assignments")
def _update(options: Namespace) -> None:
    """Update rows matching a condition, unless the update violates a constraint."""
    assignments = dict(assignment.split("=", 1) for assignment in options.assignments)
    update_args = _open_warehouse(options), options.table, options.condition
    print(f"Updated {maintenance.update_rows(*update_args, **assignments)} row(s)")


@_register_command("delete warehouse table condition")
def _delete(options: Namespace) -> None:
    """Delete rows matching a condition, unless another table references them."""
    deleted_count = maintenance.delete_rows(
        _open_warehouse(options), options.table, options.condition
    )
    print(f"Deleted {deleted_count} row(s)")


@_register_command("stamp warehouse --time")
def _set_analysis_time(options: Namespace) -> None:
    """Set the analysis time."""
    maintenance.set_analysis_time(_open_warehouse(options), options.time)


@_register_command("marts warehouse --margin --margin-size")
def _rebuild_marts(options: Namespace) -> None:
    """Rebuild the four marts."""
    margin = MarginWindow(options.margin, options.margin_size)
    marts.build_mart_report(
        marts.rebuild_marts(_open_warehouse(options), margin=margin)
    ).show()


@_register_command("refresh warehouse inbox --separator --batches")
def _refresh(options: Namespace) -> None:
    """Load new deliveries from the inbox and merge them into the marts."""
    warehouse = _open_warehouse(options)
    records = _read_inbox(warehouse, options)
    refresh.refresh_marts(
        warehouse, records, options.separator, batches=options.batches
    )


@_register_command(
    "offers warehouse --inbox --separator --campaign --corrected --output"
)
def _publish_offers(options: Namespace) -> None:
    """Load any new deliveries, rebuild stale marts and publish the three offers."""
    warehouse = _open_warehouse(options)
    records = _read_inbox(warehouse, options) if options.inbox else None
    published = offers.run_offer_pipeline(
        warehouse,
        options.campaign,
        records,
        options.separator,
        corrected=options.corrected,
    )
    _write_or_show(published, options.output)


@_register_command("goals warehouse --campaign")
def _set_visit_goals(options: Namespace) -> None:
    """Set the visit goals tracked by the visit_goal_progress stream."""
    warehouse = _open_warehouse(options)
    set_visit_goals(
        warehouse, warehouse.snapshot().base_tables(), options.campaign.visits
    )


@_register_command("stream warehouse job arrivals --every --separator")
def _stream(options: Namespace) -> None:
    """Run a streaming job on incoming files, using the warehouse's base tables as the static side."""
    warehouse = _open_warehouse(options)
    stream_args = (
        options.job,
        warehouse,
        options.arrivals,
        warehouse.snapshot().base_tables(),
    )
    await_all(start_stream(*stream_args, options.every, options.separator))


@_register_command("settle warehouse rows --output")
def _settle(options: Namespace) -> None:
    """Settle campaigns from a log of issued offers and write the rewards to the ledger."""
    issued_offers = _read_raw_input(options, "campaign_offers")
    _write_or_show(
        offers.settle_campaigns(_open_warehouse(options), issued_offers), options.output
    )


@_register_command("erase warehouse days")
def _erase(options: Namespace) -> None:
    """Erase lapsed customers and print the obsolete paths that still contain their data."""
    print(*erasure.erase_lapsed(_open_warehouse(options), options.days), sep="\n")


@_register_command("unused warehouse")
def _list_unused_paths(options: Namespace) -> None:
    """Print the paths that are no longer in use."""
    print(*_open_warehouse(options).unused_paths(), sep="\n")


@_register_command("sql warehouse statement --output")
def _run_sql(options: Namespace) -> None:
    """Run a SQL statement on the stored tables; offer functions are available once all marts exist."""
    snapshot = _open_warehouse(options).snapshot()
    sql_api.register_other_tables(snapshot)
    if all(mart in snapshot for mart in marts.MARTS):
        sql_api.register_sql_api(snapshot)
    _write_or_show(snapshot.spark.sql(options.statement), options.output)


@_register_command("run name tables --keep --output")
def _run(options: Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables."""
    spark = _get_session(options).newSession()
    if options.keep:
        spark.conf.set(RUN_FOLDER_CONF, options.keep)
    _write_or_show(QUERIES[options.name](spark, options.tables), options.output)


@_register_command("list")
def _list_runs(_: Namespace) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _get_session(options: Namespace) -> SparkSession:
    settings = STARTUP_SETTINGS | {"spark.ui.enabled": options.spark_ui}
    return apply_default_settings(
        SparkSession.builder.appName("tillmark").config(map=settings).getOrCreate()
    )


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_get_session(options), options.warehouse)


def _read_inbox(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return read_inbox(warehouse.spark, options.inbox, options.separator)


def _read_raw_input(options: Namespace, table: str) -> DataFrame:
    return (
        _get_session(options).read.schema(RAW_INPUTS[table].ddl).parquet(options.rows)
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


_ARGUMENTS = {
    "warehouse": {"help": "the warehouse's root folder"},
    "tables": {"help": "a folder with a <table>.parquet per table"},
    "link": {
        "action": "store_true",
        "help": "read the tables where they are instead of copying",
    },
    "path": {"help": "a folder for all tables, or one table's file or folder"},
    "inbox": {"help": "a folder of deliveries, each in a numbered subfolder"},
    "rows": {"help": "a Parquet file or folder"},
    "table": {"choices": list(BASE_TABLES)},
    "format": {"default": "TSV", "choices": ["CSV", "TSV"]},
    "separator": {
        "default": TAB,
        "help": "the separator of CSV files; a tab by default",
    },
    "batches": {
        "type": int,
        "default": 1,
        "help": "the commits to spread the deliveries over",
    },
    "condition": {"help": "a SQL condition"},
    "assignments": {"nargs": "+", "metavar": "column=expression"},
    "time": {"type": datetime.fromisoformat, "help": "by default the current time"},
    "margin": {"default": "all", "choices": ["all", "last_days", "last_n"]},
    "margin-size": {
        "type": int,
        "help": "the days or purchases that the margin covers",
    },
    "campaign": {
        "type": read_campaign,
        "default": CAMPAIGN,
        "help": "a TOML file of offer terms",
    },
    "corrected": {"action": "store_true", "help": "use the corrected formulas"},
    "job": {"choices": STREAMS, "metavar": "job", "help": "one of %(choices)s"},
    "arrivals": {
        "help": "a folder with a <table>.parquet subfolder per streamed table"
    },
    "every": {
        "help": "an interval such as '1 minute'; without it, stop once caught up"
    },
    "days": {
        "type": int,
        "help": "the longest absence after which a customer is still kept",
    },
    "statement": {},
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "see the command list",
    },
    "keep": {
        "help": "a folder for what the run stores, from which it resumes if started again"
    },
    "output": {
        "help": "a new folder for the result as Parquet; without it, show the first rows"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillmark")
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name.lstrip("-")])
    return parser
