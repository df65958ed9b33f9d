"""Command-line interface for listing and running built-in queries and for running scheduled jobs."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial
from urllib.parse import urlencode

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from batchwell.errors import JobError
from batchwell.functions.times import HOUR
from batchwell.plans.fires.landing import land_api_sample, land_pages
from batchwell.plans.inferred import land_with_inferred_schema
from batchwell.plans.movies import snapshots
from batchwell.plans.transfer import copy_table
from batchwell.plans.uploads import loads, versions
from batchwell.plans.uploads.store import UploadLog
from batchwell.plans.weather.enrichment import publish_weather
from batchwell.registry import discover_queries
from batchwell.scratch import materialize
from batchwell.session import build_session
from batchwell.sources.catalog import read_table, stream_table
from batchwell.sources.http import Credentials, HttpService
from batchwell.sources.jdbc import Database, DatabaseTable
from batchwell.sources.objects import read_splits
from batchwell.sources.paged import (
    ApiPages,
    TablePages,
    fetch_row_count,
    fetch_pages,
    fetch_sample,
)
from batchwell.sources.services import RequestPolicy
from batchwell.sources.tables import open_table
from batchwell.streaming import changes, polls, ratings, uploads, weather

log = logging.getLogger("batchwell")

_LOAD_JOBS = {
    "movies": loads.load_movies,
    "ratings": loads.load_ratings,
    "matches": loads.load_matches,
    "wildfires": loads.load_fires,
}

# Maps each streaming job name to its function and source table.
_STREAM_JOBS = {
    "rating-windows": (partial(ratings.keep_movie_windows, length=HOUR), "ratings"),
    "rating-totals": (ratings.keep_movie_totals, "ratings"),
    "wait-outcomes": (polls.keep_wait_outcomes, "status_polls"),
    "latest-weather": (weather.keep_latest_weather, "weather_responses"),
    "weather-ingest": (weather.ingest_weather, "weather_responses"),
    "consumed-objects": (uploads.keep_consumed_objects, "landed_files"),
    "object-changes": (changes.keep_object_changes, "landed_files"),
    "run-signals": (uploads.signal_complete_runs, "landed_files"),
    "consumer-runs": (uploads.coalesce_updates, "landed_files"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if the job raised a ``JobError``, otherwise 0."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(
            spark or build_session(f"batchwell {options.command}", options.master),
            options,
        )
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query and either show its first rows or write the full result to Parquet."""
    result_df = discover_queries()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _run_snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the movies table and overwrite the rating snapshot for one hour, or for every hour from --since."""
    tables = _get_snapshot_tables(spark, options)
    if options.since:
        log.info(
            "stored %d snapshots",
            len(snapshots.catch_up(tables, options.since, options.date)),
        )
    else:
        log.info(
            "stored a snapshot of %d rows",
            snapshots.replace_snapshot(tables, options.date).count(),
        )


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the hourly rating snapshots missing from the history table."""
    backfilled = snapshots.backfill(
        _get_snapshot_tables(spark, options), options.since, options.date
    )
    log.info("filled %d missing snapshots", len(backfilled))


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a directory of CSV files into a typed table, quarantining invalid records."""
    result = _LOAD_JOBS[options.dataset](
        read_splits(spark, options.data, "*.csv"), options.output, options.strict
    )
    log.info(
        "accepted %d records and rejected %d",
        result.accepted.count(),
        result.rejected.count(),
    )


def _run_land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land a Parquet table as paginated CSV files for a run."""
    source = TablePages(spark.read.parquet(options.data), options.order_key)
    land_pages(source, options.page_size, options.date, options.output, options.columns)
    log.info("landed %d rows", source.count())


def _run_land_api(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land all pages of a JSON API, or a server-side sample, as CSV files for a run."""
    service = _build_http_service(options, options.url)
    policy = _build_request_policy(options)
    api = ApiPages(
        spark,
        service,
        StructType.fromDDL(options.schema),
        _get_expected_row_count(options),
        policy,
    )
    if options.sample is None:
        pages = land_pages(
            api, options.page_size, options.date, options.output, options.columns
        )
    else:
        pages = land_api_sample(
            api, options.sample, options.date, options.output, options.seed
        )
    log.info("landed %d rows", api.count())
    if options.log:
        log_dir, dataset, feed = options.log
        UploadLog(spark, log_dir).record_run(pages, options.date, dataset, feed)


def _run_infer_api(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land all pages of a JSON API, or a server-side sample, as a single table with an inferred schema."""
    service = _build_http_service(options, options.url)
    policy = _build_request_policy(options)
    expected_count = _get_expected_row_count(options)
    if options.sample is None:
        responses_df = fetch_pages(
            spark, service, range(0, expected_count, options.page_size), policy
        )
    else:
        responses_df = fetch_sample(
            spark, service, options.sample, options.seed, policy
        )
    accepted_df, rejected_df = land_with_inferred_schema(
        materialize(responses_df.drop("page_limit")), options.output
    )
    log.info(
        "landed %d of %d records and set %d answers aside",
        accepted_df.count(),
        expected_count,
        rejected_df.count(),
    )


def _record(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append a directory's new and modified CSV files to an upload log for streaming jobs to consume."""
    log.info(
        "logged %d uploads",
        UploadLog(spark, options.output).record_folder(options.data, options.batches),
    )


def _run_weather(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch the weather for all cities from a live endpoint and publish the run."""
    cities_df = read_table(spark, options.data, "world_cities")
    publish_weather(
        cities_df,
        _build_http_service(options, options.url),
        options.date,
        options.output,
        _build_request_policy(options),
    )


def _run_copy(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a table or query result from one database to another and reconcile the row counts."""
    source_table = DatabaseTable(
        spark,
        Database(os.environ[options.source[0]]),
        options.source[1],
        options.split_key,
    )
    source_df = (
        source_table.query(options.query, split_key=options.split_key)
        if options.query
        else source_table.read()
    )
    target_table = DatabaseTable(
        spark, Database(os.environ[options.target[0]]), options.target[1]
    )
    copy_table(
        source_df,
        dict(options.column or zip(source_df.columns, source_df.columns)),
        target_table,
        options.append,
    )


def _run_expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print a table's stale paths left by refreshes, deletes and failed writes, in a safe deletion order."""
    if options.versions:
        expiry = versions.expire_versions(
            versions.open_version_store(spark, options.table), options.before
        )
    else:
        expiry = open_table(spark, options.table).expire(options.before, options.before)
    for path in expiry.left:
        print(path)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a table from new files in its source table, once or continuously."""
    job, source_table = _STREAM_JOBS[options.job]
    trigger_interval = (
        None if options.every is None else timedelta(seconds=options.every)
    )
    job(
        stream_table(spark, options.data, source_table),
        location=options.output,
        every=trigger_interval,
    )


def _build_http_service(options: argparse.Namespace, url: str) -> HttpService:
    secrets = {parameter: os.environ[env_var] for parameter, env_var in options.secret}
    query_suffix = (
        ("&" if "?" in url else "?") + urlencode(dict(options.argument))
        if options.argument
        else ""
    )
    return HttpService(url + query_suffix, credentials=Credentials(parameters=secrets))


def _build_request_policy(options: argparse.Namespace) -> RequestPolicy:
    return RequestPolicy(
        options.retry_limit,
        options.retry_delay,
        options.tasks_at_once,
        options.requests_per_task,
    )


def _get_expected_row_count(options: argparse.Namespace) -> int:
    if options.count_url:
        return fetch_row_count(
            _build_http_service(options, options.count_url),
            _build_request_policy(options),
        )
    return options.rows if options.sample is None else options.sample


def _get_snapshot_tables(
    spark: SparkSession, options: argparse.Namespace
) -> snapshots.SnapshotTables:
    return snapshots.SnapshotTables.at(
        spark, options.data, f"{options.output}/movies", f"{options.output}/history"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="batchwell",
        description="Ingestion, enrichment and snapshot jobs on Spark.",
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or else local[*]",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name,
        handler,
        data_help="folder of input tables",
        requires_date=True,
        requires_output=True,
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if data_help:
            subparser.add_argument("--data", required=True, help=data_help)
        subparser.add_argument(
            "--output", required=requires_output, help="folder to write to"
        )
        if requires_date:
            subparser.add_argument(
                "--date",
                required=True,
                type=datetime.fromisoformat,
                help="logical date, in UTC",
            )
        return subparser

    query_parser = add_command(
        "query", _run_query, requires_date=False, requires_output=False
    )
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )

    for name, handler in (("snapshot", _run_snapshot), ("backfill", _run_backfill)):
        since_kwargs = {
            "type": datetime.fromisoformat,
            "required": handler is _run_backfill,
            "help": "first logical date",
        }
        add_command(name, handler).add_argument("--since", **since_kwargs)

    load_parser = add_command(
        "load", _load, data_help="folder of CSV files", requires_date=False
    )
    load_parser.add_argument("dataset", choices=_LOAD_JOBS)
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on any bad record, and write nothing",
    )

    land_parser = add_command("land", _run_land, data_help="Parquet file or folder")
    land_parser.add_argument(
        "--order-key", required=True, help="unique column that orders the rows"
    )
    land_parser.add_argument("--page-size", type=int, default=5000)
    land_parser.add_argument(
        "--columns", nargs="+", help="columns to land; by default all"
    )

    land_api_parser = _add_api_options(
        add_command("land-api", _run_land_api, data_help=None)
    )
    land_api_parser.add_argument(
        "--schema",
        required=True,
        help="the records' keys and types, such as 'id long, name string'",
    )
    land_api_parser.add_argument(
        "--columns", nargs="+", help="columns to ask each page for; by default all"
    )
    land_api_parser.add_argument(
        "--log",
        nargs=3,
        metavar=("FOLDER", "DATASET", "FEED"),
        help="upload log for the pages",
    )
    _add_api_options(
        add_command("infer-api", _run_infer_api, data_help=None, requires_date=False)
    )

    record_parser = add_command(
        "record",
        _record,
        data_help="folder of <dataset>/<feed>/<run key>/batch_<number>.csv",
        requires_date=False,
    )
    record_parser.add_argument(
        "--batches", type=int, default=1, help="batches that make a run complete"
    )

    expire_parser = subparsers.add_parser(
        "expire", help=_run_expire.__doc__, description=_run_expire.__doc__
    )
    expire_parser.set_defaults(run=_run_expire)
    expire_parser.add_argument("table", help="location of the table")
    expire_parser.add_argument(
        "--before", required=True, type=datetime.fromisoformat, help="cutoff, in UTC"
    )
    expire_parser.add_argument(
        "--versions",
        action="store_true",
        help="first empty the replaced versions of an object store",
    )

    copy_parser = subparsers.add_parser(
        "copy", help=_run_copy.__doc__, description=_run_copy.__doc__
    )
    copy_parser.set_defaults(run=_run_copy)
    for flag in ("--source", "--target"):
        table_kwargs = {
            "metavar": ("VARIABLE", "TABLE"),
            "help": "environment variable that holds a JDBC URL, and a table",
        }
        copy_parser.add_argument(flag, nargs=2, required=True, **table_kwargs)
    copy_parser.add_argument(
        "--query",
        help="SQL for the source database to run, with {source} for its table",
    )
    copy_parser.add_argument(
        "--split-key", help="integer column by which to read in parallel"
    )
    copy_parser.add_argument(
        "--column",
        nargs=2,
        action="append",
        metavar=("FROM", "TO"),
        help="by default all, unrenamed",
    )
    copy_parser.add_argument(
        "--append", action="store_true", help="keep the target's rows"
    )

    stream_parser = add_command("stream", _run_stream, requires_date=False)
    stream_parser.add_argument("job", choices=_STREAM_JOBS)
    stream_parser.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running, looking for files this often",
    )

    _add_service_options(add_command("weather", _run_weather))
    return parser


def _add_service_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("--url", required=True, help="address of the endpoint")
    pair_kwargs = {"nargs": 2, "action": "append", "default": []}
    parser.add_argument(
        "--argument",
        metavar=("PARAMETER", "VALUE"),
        help="send this with every request",
        **pair_kwargs,
    )
    secret_help = (
        "send an environment variable, such as an API key, as a query parameter"
    )
    parser.add_argument(
        "--secret", metavar=("PARAMETER", "VARIABLE"), help=secret_help, **pair_kwargs
    )
    for name, default in vars(RequestPolicy()).items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", type=type(default), default=default
        )
    return parser


def _add_api_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    row_count_group = parser.add_mutually_exclusive_group(required=True)
    row_count_group.add_argument(
        "--count-url", help="endpoint that tells the number of rows"
    )
    row_count_group.add_argument("--rows", type=int, help="number of rows to read")
    row_count_group.add_argument(
        "--sample", type=int, metavar="LIMIT", help="have the API draw this many rows"
    )
    parser.add_argument("--seed", type=int, help="seed for the sample")
    parser.add_argument("--page-size", type=int, default=5000)
    return _add_service_options(parser)
