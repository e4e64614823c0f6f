"""Run batch jobs, incremental jobs, named queries or ad hoc SQL."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.scoring import score_table
from tallyhouse.plans.activity import queries as activity_queries
from tallyhouse.plans.activity.job import run_activity_job
from tallyhouse.plans.ads import queries as ad_queries
from tallyhouse.plans.ads.ingest import ingest_totals
from tallyhouse.plans.ads.job import AdSources, run_ad_job
from tallyhouse.plans.ads.reports import REPORT_WEEK
from tallyhouse.plans.flights import queries as flight_queries
from tallyhouse.plans.flights.ingest import reload_airport
from tallyhouse.plans.flights.job import (
    read_flight_tables,
    run_delay_reports,
    run_flight_job,
)
from tallyhouse.plans.flights.records import DIRECTIONS, EXPORT_HEADERS
from tallyhouse.plans.flights.routes import DEFAULT_ROUTE, Route
from tallyhouse.plans.sessions import queries as session_queries
from tallyhouse.plans.sessions.job import run_session_job
from tallyhouse.plans.sessions.transforms import PROTECTED_COUNTRY, SESSION_THRESHOLD
from tallyhouse.plans.trips import queries as trip_queries
from tallyhouse.plans.trips.job import run_fare_job
from tallyhouse.plans.trips.models import FARE_FEATURES, FARE_MODEL
from tallyhouse.session import build_session
from tallyhouse.sources.datasets import register_raw_views, read_dataset
from tallyhouse.sources.delimited import Dialect, write_csv
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import activity, ads, flights, sessions, trips
from tallyhouse.streaming.runner import StreamOptions

Query = Callable[[SparkSession, str], DataFrame]
Action = Callable[[SparkSession, argparse.Namespace], DataFrame]
Job = Callable[[Warehouse, argparse.Namespace], DataFrame]
AddJob = Callable[[str, str, Job], argparse.ArgumentParser]

_QUERY_MODULES = (
    session_queries,
    activity_queries,
    trip_queries,
    ad_queries,
    flight_queries,
)
_DIRECTIONS = {direction.table: direction for direction in DIRECTIONS}
_SCORING_COMMANDS = {
    "score": "store a table's rows with the predictions of a saved model, and report its errors",
    "evaluate": "report the errors of a saved model on a table, and store nothing",
}
# Option parsers by query parameter type. Other types are passed through as strings.
_OPTION_TYPES = {int: int, float: float, date: date.fromisoformat, Route: Route.parse}


def named_queries() -> dict[str, Query]:
    """Return all public queries that run on a data directory, keyed by name."""
    return {
        name: query_fn
        for module in _QUERY_MODULES
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in named_queries().items():
            print(f"{name:30} {inspect.getdoc(query_fn).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    result_df = args.run(spark, args)
    if args.output and args.csv:
        write_csv(result_df, args.output)
    elif args.output:
        result_df.write.parquet(args.output)
        result_df = spark.read.parquet(args.output)
    result_df.show(args.rows, truncate=40)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the single results")

    query_parser = subparsers.add_parser(
        "query", help="show a single result over a folder of raw tables"
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query_fn in named_queries().items():
        _configure_query_command(
            query_subparsers.add_parser(name, description=inspect.getdoc(query_fn)),
            query_fn,
        )
    _configure_sql_command(
        subparsers.add_parser("sql", help="run Spark SQL over stored or raw tables")
    )
    for name, summary in _SCORING_COMMANDS.items():
        _configure_scoring_command(
            subparsers.add_parser(name, help=summary, description=summary),
            name == "score",
        )
    _configure_tables_command(
        subparsers.add_parser("tables", help="list the tables of a warehouse")
    )

    def add_job(name: str, summary: str, job: Job) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        _configure_command(
            command,
            lambda spark, args: job(
                Warehouse(spark, args.namespace, args.folder), args
            ),
        )
        command.add_argument(
            "--warehouse", dest="folder", required=True, help="holds the tables"
        )
        command.add_argument(
            "--namespace", default="tallyhouse", help="their catalog namespace"
        )
        command.set_defaults(separator=",", multiline=False)
        return command

    _add_batch_jobs(add_job)
    _add_incremental_jobs(add_job)
    return parser


def _configure_command(command: argparse.ArgumentParser, handler: Action) -> None:
    """Set the command's handler and add the common options."""
    command.set_defaults(run=handler)
    command.add_argument("--master", help="Spark master, unless spark-submit sets it")
    command.add_argument(
        "--rows", type=int, default=20, help="rows of the result to print"
    )
    command.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    command.add_argument("--csv", action="store_true", help="write it as CSV instead")


def _configure_query_command(command: argparse.ArgumentParser, query_fn: Query) -> None:
    """Expose each query parameter after the SparkSession and data directory as a CLI option."""
    command.add_argument("data_dir", help="the folder of raw Parquet tables")
    _, _, *params = inspect.signature(query_fn).parameters.values()
    type_hints = get_type_hints(query_fn)
    for param in params:
        command.add_argument(
            f"--{param.name.replace('_', '-')}",
            type=_OPTION_TYPES.get(type_hints[param.name], str),
            default=param.default,
            help="default: %(default)s",
        )

    def run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        return query_fn(
            spark, args.data_dir, *(getattr(args, param.name) for param in params)
        )

    _configure_command(command, run_query)


def _configure_sql_command(command: argparse.ArgumentParser) -> None:
    queries = named_queries()
    command.add_argument("data_dir", nargs="?", help="the folder of raw Parquet tables")
    command.add_argument("statement")
    command.add_argument(
        "--warehouse", help="read the tables that jobs have stored there"
    )
    command.add_argument(
        "--namespace", default="tallyhouse", help="their catalog namespace"
    )
    command.add_argument(
        "--using",
        nargs="+",
        default=[],
        choices=queries,
        metavar="NAME",
        help="results it reads",
    )

    def run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        if bool(args.warehouse) == bool(args.data_dir):
            command.error("give either a data folder or --warehouse")
        if args.warehouse:
            return Warehouse.open(spark, args.warehouse, args.namespace).sql(
                args.statement
            )
        register_raw_views(spark, args.data_dir)
        for name in args.using:
            queries[name](spark, args.data_dir).createOrReplaceTempView(name)
        return spark.sql(args.statement)

    _configure_command(command, run_sql)


def _configure_scoring_command(
    command: argparse.ArgumentParser, save_predictions: bool
) -> None:
    command.add_argument(
        "model", help="its name, such as 'fare', 'simple' or 'complex'"
    )
    command.add_argument(
        "table", help="such as 'trip_features_test' or 'conversion_rows_test'"
    )
    command.add_argument("--warehouse", required=True, help="holds both")
    _configure_command(
        command,
        lambda spark, args: score_table(
            spark, args.warehouse, args.model, args.table, save_predictions
        ),
    )


def _configure_tables_command(command: argparse.ArgumentParser) -> None:
    command.add_argument("--warehouse", required=True)
    command.add_argument(
        "--namespace", default="tallyhouse", help="its catalog namespace"
    )

    def list_tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        tables = Warehouse.open(spark, args.warehouse, args.namespace).tables()
        rows = [
            (warehouse.namespace, name, warehouse.superseded_folders(name))
            for warehouse, name in tables
        ]
        schema = "namespace string, name string, superseded_folders array<string>"
        return spark.createDataFrame(rows, schema)

    _configure_command(command, list_tables)


def _add_batch_jobs(add_job: AddJob) -> None:
    command = add_job(
        "sessions",
        "store the session snapshot and its reports",
        lambda warehouse, args: run_session_job(
            warehouse, args.source, args.threshold, args.protected_country
        ),
    )
    command.add_argument("source", help="Parquet sessions")
    command.add_argument("--threshold", type=int, default=SESSION_THRESHOLD)
    command.add_argument("--protected-country", default=PROTECTED_COUNTRY)

    command = add_job(
        "activity",
        "merge user records into the cell table and report on logins",
        lambda warehouse, args: run_activity_job(
            warehouse, args.records, args.log, args.cells, _dialect_from_args(args)
        ),
    )
    command.add_argument("records", help="Parquet user records")
    command.add_argument("log", help="CSV activity log")
    command.add_argument("--cells", help="Parquet cells to start a new cell table with")
    _add_dialect_options(command)

    command = add_job(
        "fares",
        "train, save and measure a taxi fare model",
        lambda warehouse, args: run_fare_job(
            warehouse, args.source, args.model, args.features
        ),
    )
    command.add_argument("source", help="Parquet trips")
    command.add_argument(
        "--model", default=FARE_MODEL, help="the name to save it under"
    )
    command.add_argument("--features", nargs="+", default=FARE_FEATURES)

    command = add_job(
        "ads",
        "build the ad analysis table, its reports and the conversion models",
        lambda warehouse, args: run_ad_job(
            warehouse,
            _ad_sources_from_args(args),
            args.week,
            _dialect_from_args(args),
            args.dashboard,
        ),
    )
    for source in fields(AdSources):
        command.add_argument(
            f"--{source.name.replace('_', '-')}", required=True, metavar="PATH"
        )
    command.add_argument("--week", type=date.fromisoformat, default=REPORT_WEEK)
    command.add_argument(
        "--dashboard", action="store_true", help="also store dashboard tables"
    )
    _add_dialect_options(command)

    command = add_job(
        "flights",
        "load all flight files and store one route's delays",
        lambda warehouse, args: run_flight_job(
            warehouse,
            args.source,
            args.route,
            _dialect_from_args(args),
            _headers_from_args(args),
        ),
    )
    command.add_argument(
        "source", help="the folder that holds 'arrivals' and 'departures'"
    )
    _add_route_option(command)
    _add_dialect_options(command)
    _add_header_options(command)

    add_job(
        "delay-reports",
        "store the reports on all routes of the flights that the warehouse holds",
        lambda warehouse, _: run_delay_reports(
            warehouse, *read_flight_tables(warehouse)
        ),
    )

    command = add_job(
        "reload-airport",
        "replace one airport's stored flights by a new delivery",
        lambda warehouse, args: reload_airport(
            warehouse,
            args.source,
            _DIRECTIONS[args.direction],
            args.airport,
            _dialect_from_args(args),
            _headers_from_args(args),
        ),
    )
    command.add_argument("source", help="the folder that holds the airport's folder")
    command.add_argument("direction", choices=_DIRECTIONS)
    command.add_argument("airport")
    _add_dialect_options(command)
    _add_header_options(command)


def _add_incremental_jobs(add_job: AddJob) -> None:
    def add_streaming_job(name: str, summary: str, job: Job) -> argparse.ArgumentParser:
        command = add_job(f"follow-{name}", summary, job)
        command.add_argument("source", help="the folder in which files arrive")
        command.add_argument("--files-per-batch", type=int)
        command.add_argument(
            "--interval", help="keep running and look this often: '1 minute'"
        )
        return command

    command = add_job(
        "merge-traffic",
        "add one delivery of sessions to the traffic totals",
        lambda warehouse, args: sessions.merge_traffic(
            warehouse,
            args.delivery,
            read_dataset(warehouse.spark, args.source, "web_sessions"),
        ),
    )
    command.add_argument("source", help="Parquet sessions")
    command.add_argument(
        "delivery", help="a name by which a repeated delivery is recognized"
    )

    add_streaming_job(
        "sessions",
        "keep the sessions per country current",
        lambda warehouse, args: sessions.stream_country_sessions(
            warehouse, args.source, _stream_options_from_args(args)
        ),
    )
    add_streaming_job(
        "accounts",
        "keep each account's row current",
        lambda warehouse, args: activity.stream_latest_activity(
            warehouse, args.source, _stream_options_from_args(args)
        ),
    )
    command = add_streaming_job(
        "logins",
        "keep the distinct logins per user current",
        lambda warehouse, args: activity.stream_login_counts(
            warehouse,
            args.source,
            read_dataset(warehouse.spark, args.cells, "activity_cells"),
            _stream_options_from_args(args),
        ),
    )
    command.add_argument("cells", help="Parquet cells")
    _add_dialect_options(command)

    command = add_streaming_job(
        "ads",
        "keep each ad's action counts current",
        lambda warehouse, args: ads.stream_ad_info(
            warehouse,
            args.source,
            ingest_totals(warehouse, args.totals, _dialect_from_args(args)),
            _stream_options_from_args(args),
        ),
    )
    command.add_argument("totals", help="CSV ad totals")
    _add_dialect_options(command)

    command = add_streaming_job(
        "daily-actions",
        "keep the actions per ad and day current",
        lambda warehouse, args: ads.stream_daily_actions(
            warehouse, args.source, _stream_options_from_args(args)
        ),
    )
    _add_dialect_options(command)

    command = add_streaming_job(
        "fares",
        "score trips as they arrive",
        lambda warehouse, args: trips.stream_fare_predictions(
            warehouse, args.source, args.model, _stream_options_from_args(args)
        ),
    )
    command.add_argument(
        "model", help="the name of a saved model that does not use row_num"
    )

    command = add_streaming_job(
        "flights",
        "load flight files as they land",
        lambda warehouse, args: flights.follow_flight_files(
            warehouse,
            args.source,
            _DIRECTIONS[args.direction],
            _stream_options_from_args(args),
        ),
    )
    command.add_argument("direction", choices=_DIRECTIONS)
    _add_dialect_options(command)

    command = add_streaming_job(
        "route",
        "keep one route's delays current",
        lambda warehouse, args: flights.stream_route_delays(
            warehouse, args.source, args.route, _stream_options_from_args(args)
        ),
    )
    _add_route_option(command)
    _add_dialect_options(command)


def _add_dialect_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--separator", help="the CSV field separator, a comma by default"
    )
    command.add_argument(
        "--multiline", action="store_true", help="CSV fields may span lines"
    )


def _add_header_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--by-header",
        action="store_true",
        help="line columns up by each file's own header",
    )
    command.add_argument(
        "--header",
        action="append",
        default=[],
        metavar="HEADER=FIELD",
        help="a further header that a field goes by; implies --by-header",
    )


def _add_route_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--route", type=Route.parse, default=DEFAULT_ROUTE, metavar="FROM-TO"
    )


def _dialect_from_args(args: argparse.Namespace) -> Dialect:
    return Dialect(args.separator, args.multiline)


def _headers_from_args(args: argparse.Namespace) -> dict[str, str] | None:
    header_aliases = dict(pair.rsplit("=", 1) for pair in args.header)
    return EXPORT_HEADERS | header_aliases if args.by_header or header_aliases else None


def _stream_options_from_args(args: argparse.Namespace) -> StreamOptions:
    return StreamOptions(args.files_per_batch, args.interval, _dialect_from_args(args))


def _ad_sources_from_args(args: argparse.Namespace) -> AdSources:
    return AdSources(*(getattr(args, source.name) for source in fields(AdSources)))
