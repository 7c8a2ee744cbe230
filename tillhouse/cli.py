"""CLI with one subcommand per job. Spark settings come from the standard configuration sources."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tillhouse.customers import queries as customer_queries
from tillhouse.forecasting import queries as forecast_queries
from tillhouse.plans import queries as job_queries
from tillhouse.plans.analysis import analyse_saved_warehouse
from tillhouse.plans.flat_export import export_flat_sales
from tillhouse.plans.forecast import run_forecast
from tillhouse.plans.load import RejectedInputError, incremental_load, run_load
from tillhouse.plans.refresh import RefreshSettings, run_refresh
from tillhouse.quality import queries as quality_queries
from tillhouse.quality.validation import Screened, screen
from tillhouse.reports import queries as report_queries
from tillhouse.schemas import RAW_SALES_SCHEMA
from tillhouse.sources.csv_extracts import Dialect, read_csv_extracts
from tillhouse.sources.csv_reports import write_csv
from tillhouse.streaming import customers, loads, revenue
from tillhouse.streaming.feeds import csv_feed, extract_feed
from tillhouse.warehouse import queries as warehouse_queries
from tillhouse.warehouse import views
from tillhouse.warehouse.saved import SavedWarehouse, table_summary

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        customer_queries,
        forecast_queries,
        job_queries,
        quality_queries,
        report_queries,
        warehouse_queries,
    )
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

STREAMING_LOADS = {
    "warehouse": loads.WarehouseLoad,
    "csv": loads.CsvLanding,
    "deduplicate": loads.DeduplicatedLines,
    "cumulative": revenue.CumulativeRevenue,
    "region-category": revenue.RegionCategoryRevenue,
    "top-products": revenue.TopProducts,
    "weekly-close": revenue.WeeklyClose,
    "rfm": customers.RfmMetrics,
    "spells": customers.ActivitySpells,
}

_OPTIONS = {
    "extract": {"help": "a CSV file, or a folder of them"},
    "warehouse": {"help": "the folder of the saved star schema"},
    "out": {"help": "the folder for the output"},
    "job": {"choices": STREAMING_LOADS},
    "landing": {"help": "the folder in which files arrive"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "data": {
        "help": "a saved warehouse, or a folder of input tables, each as <name>.parquet"
    },
    "--parquet": {
        "action": "store_true",
        "help": "the extract is a Parquet table like raw_sales",
    },
    "--multiline": {
        "action": "store_true",
        "help": "quoted cells may hold line breaks",
    },
    "--strict": {
        "action": "store_true",
        "help": "load nothing if anything is rejected",
    },
    "--allow-empty": {"action": "store_true", "help": "load even if no line is valid"},
    "--null-token": {
        "action": "append",
        "default": [],
        "help": "a cell text that means null",
    },
    "--date-pattern": {
        "help": "how dates are written, such as yyyy-MM-dd (default: d/M/yyyy)"
    },
    "--batch": {
        "required": True,
        "help": "a name for this extract; each name is loaded once",
    },
    "--database": {"default": "warehouse", "help": "the catalog database of the views"},
    "--start-year": {"type": int, "help": "the first year of the growth view"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day of recency (default: today)",
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "help": "the first day of the first forecast month",
    },
    "--run-id": {
        "required": True,
        "help": "give a stopped run's id again to resume it",
    },
    "--interval": {
        "help": "keep running with a batch every interval, such as '5 minutes'"
    },
    "--standing": {
        "help": "the saved star schema that region-category looks lines up in"
    },
    "--out": {
        "help": "write the result as CSV to a folder of its name here, and do not show it"
    },
}


def load(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Rebuild the warehouse from an extract and export the five load reports."""
    store = SavedWarehouse(spark, args.warehouse)
    run_load(_read_extract(spark, args), store, args.out, args.strict, args.allow_empty)
    return _get_row_counts(store)


def append(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Incrementally load an extract into the warehouse, exactly once per batch name."""
    store = SavedWarehouse(spark, args.warehouse)
    incremental_load(_read_extract(spark, args), store, args.batch)
    return _get_row_counts(store)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the four tables and the three analysis views in the catalog."""
    store = SavedWarehouse(spark, args.warehouse)
    store.create()
    views.publish_tables(spark, args.database, store.paths)
    views.publish_views(spark, args.database, store.paths, args.start_year)


def analyse(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Publish the analysis views and export the six analysis reports and the chart data."""
    store = SavedWarehouse.existing(spark, args.warehouse)
    return analyse_saved_warehouse(
        store, args.database, args.out, args.start_year, args.as_of
    )


def forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a 12-month forecast by region and category."""
    run_forecast(
        SavedWarehouse.existing(spark, args.warehouse).read(), args.out, args.cutoff
    )


def export(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Export the denormalised sales facts as CSV, partitioned by year."""
    store = SavedWarehouse.existing(spark, args.warehouse)
    return {"flat_sales": export_flat_sales(store.read(), args.out)}


def refresh(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run the load, view publishing, both exports and the forecast as one restartable job."""
    as_of = args.as_of or date.today()
    settings = RefreshSettings(
        args.out, args.database, as_of, args.start_year, args.allow_empty
    )
    return run_refresh(spark, lambda: _read_extract(spark, args), settings, args.run_id)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job on a landing directory."""
    if args.job == "csv":
        source = csv_feed(spark, args.landing, dialect=_build_dialect(args))
        job_args = [_build_dialect(args)]
    else:
        source = extract_feed(spark, args.landing)
        job_args = (
            [SavedWarehouse.existing(spark, args.standing).read]
            if args.standing
            else []
        )
    STREAMING_LOADS[args.job](spark, args.out, *job_args).start(
        source, args.interval
    ).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> dict | None:
    """Run a named query against a saved warehouse or a directory of input tables."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.out:
        return {args.name: write_csv(result_df, f"{args.out}/{args.name}")}
    result_df.show(truncate=40)
    return None


_DIALECT = "--multiline --null-token --date-pattern"
_EXTRACT = f"extract --parquet {_DIALECT}"
_COMMANDS = {
    load: f"{_EXTRACT} warehouse out --strict --allow-empty",
    append: f"{_EXTRACT} warehouse --batch",
    publish: "warehouse --database --start-year",
    analyse: "warehouse out --database --start-year --as-of",
    forecast: "warehouse out --cutoff",
    export: "warehouse out",
    refresh: f"{_EXTRACT} out --run-id --database --start-year --as-of --allow-empty",
    stream: f"job landing out --interval --standing {_DIALECT}",
    query: "name data --out",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print any row counts it returns as JSON."""
    parser = argparse.ArgumentParser(prog="tillhouse")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    if args.command is stream and (args.job == "region-category") != bool(
        args.standing
    ):
        parser.error("--standing is needed for region-category, and only for that")

    try:
        row_counts = args.command(SparkSession.builder.getOrCreate(), args)
    except (RejectedInputError, FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"{error}\n")
    if row_counts is not None:
        print(json.dumps(row_counts))


def _read_extract(spark: SparkSession, args: argparse.Namespace) -> Screened:
    if args.parquet:
        return screen(spark.read.schema(RAW_SALES_SCHEMA).parquet(args.extract))
    return read_csv_extracts(spark, args.extract, _build_dialect(args))


def _build_dialect(args: argparse.Namespace) -> Dialect:
    return Dialect(
        multiline=args.multiline,
        null_tokens=tuple(args.null_token),
        date_pattern=args.date_pattern,
    )


def _get_row_counts(store: SavedWarehouse) -> dict[str, int]:
    return dict(table_summary(store.read()).select("table_name", "row_count").collect())
