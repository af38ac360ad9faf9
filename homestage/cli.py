"""Load property listing feeds into a warehouse and run downstream jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import re
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from homestage.functions.columns import quoted
from homestage.jobs import all_jobs
from homestage.model.formats import PAGED_LISTINGS, AddedColumn, FeedFormat
from homestage.model.listing import DATA_KEY, DATE_FIELD, FEEDS
from homestage.model.tables import with_added_columns
from homestage.operators.cutoff import fixed_cutoff
from homestage.operators.normalize import parse_schema
from homestage.plans.curation import curate, summarize_batches
from homestage.plans.daily import StoragePaths, run_daily_load
from homestage.plans.paging import build_requests, expand_by_date_and_feed
from homestage.plans.refetch import (
    build_refetch_requests,
    refetch,
    refetch_log,
    refetch_report,
)
from homestage.plans.staging import stage_curated
from homestage.plans.upkeep import backfill_added_columns
from homestage.plans.warehouse import Warehouse, merge_report
from homestage.runtime import build_session
from homestage.sources.page_files import read_page_files
from homestage.sources.run_log import RunLog
from homestage.sources.service import Fetcher, HttpService
from homestage.sources.zones import curated_zone, fetch_log, quarantine_zone, raw_zone
from homestage.streaming.ingest import ingest_pages, quarantine_table
from homestage.streaming.runs import run_available_now

PAGE_LIST_SCHEMA = "city string, state_code string, page_offset int, page_limit int"


def list_jobs(_options: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in all_jobs().items():
        print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")


def run_job(options: argparse.Namespace) -> None:
    """Run a built-in job on a data directory."""
    job = all_jobs()[options.job]
    export_kwargs = {"export_dir": options.export} if options.export else {}
    if export_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{options.job} exports nothing besides its result; use --output."
        )
    result = job(build_session(), options.data, **export_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def daily(options: argparse.Namespace) -> None:
    """Fetch the feeds from the listing service and merge changes since the last successful run."""
    spark, paths = build_session(), _folders(options)
    pages = spark.read.csv(
        options.pages,
        PAGE_LIST_SCHEMA,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    requests = build_requests(
        expand_by_date_and_feed(pages, options.dates, options.feeds)
    )

    # Each combination of feeds has its own run log, so running one feed doesn't advance the cutoff for the others.
    run_log = RunLog(spark, f"{paths.run_log}/{'+'.join(sorted(options.feeds))}")
    with run_log.recording(options.dates):
        source_args = (requests, _build_fetcher(options), run_log.read())
        merges = run_daily_load(
            options.dates,
            options.feeds,
            paths,
            *source_args,
            _build_feed_format(options),
            options.strict,
        )
        _register_tables(_build_warehouse(spark, options), options)
        merge_report(merges).show()
        # Fetched pages are staged, but a successful run would advance the cutoff past records on the missing pages.
        fetch_results = fetch_log(spark, paths.fetch_log).read(
            options.dates, options.feeds
        )
        if failure_count := fetch_results.where("NOT landed").count():
            raise SystemExit(
                f"{failure_count} request(s) failed, so the cutoff stays. See {paths.fetch_log}."
            )


def refetch_pages(options: argparse.Namespace) -> None:
    """Refetch missing pages and append them to the raw zone without overwriting their batches."""
    spark, paths = build_session(), _folders(options)
    raw = raw_zone(spark, paths.raw)
    log = refetch_log(spark, paths.refetch_log)
    refetch(
        build_refetch_requests(spark.read.parquet(options.gaps)),
        _build_fetcher(options),
        raw,
        log,
    )
    refetch_report(raw, log, options.data_key).show()


def curate_pages(options: argparse.Namespace) -> None:
    """Filter and fingerprint stored pages into the curated zone, without fetching."""
    spark, paths = build_session(), _folders(options)
    if options.page_files:
        pages = read_page_files(spark, options.page_files, options.dates, options.feeds)
    else:
        pages = raw_zone(spark, paths.raw).read(options.dates, options.feeds)
    curated = curated_zone(spark, paths.curated)
    quarantine = quarantine_zone(spark, paths.unreadable)
    curate(
        pages,
        curated,
        quarantine,
        fixed_cutoff(options.cutoff),
        _build_feed_format(options),
        options.strict,
    )
    summarize_batches(
        curated.read(options.dates, options.feeds), _build_feed_format(options)
    ).show()


def stage(options: argparse.Namespace) -> None:
    """Merge curated batches into the warehouse to resume an interrupted load or run a backfill."""
    spark, paths = build_session(), _folders(options)
    warehouse = _build_warehouse(spark, options)
    curated = curated_zone(spark, paths.curated)
    quarantine = quarantine_zone(spark, paths.mistyped)
    merges = stage_curated(
        curated,
        warehouse,
        quarantine,
        options.dates,
        options.feeds,
        _build_feed_format(options),
    )
    _register_tables(warehouse, options)
    merge_report(merges).show()


def ingest(options: argparse.Namespace) -> None:
    """Incrementally merge raw files that arrived since the last run, without applying a cutoff."""
    spark, paths = build_session(), _folders(options)
    raw = raw_zone(spark, paths.raw)
    warehouse = _build_warehouse(spark, options)
    quarantine = quarantine_table(spark, f"{paths.quarantine}/ingest")
    run_available_now(
        ingest_pages(
            raw,
            warehouse,
            quarantine,
            f"{paths.logs}/ingest",
            _build_feed_format(options),
            options.dates_per_load,
        )
    )
    _register_tables(warehouse, options)


def widen(options: argparse.Namespace) -> None:
    """Add columns to the properties table and backfill them from previously loaded curated batches."""
    spark = build_session()
    warehouse = _build_warehouse(spark, options)
    curated = curated_zone(spark, _folders(options).curated)
    properties = warehouse.entities[-1]
    merge = backfill_added_columns(
        warehouse,
        properties,
        curated,
        _build_feed_format(options),
        options.dates,
        options.feeds,
    )
    merge_report({properties.name: merge}).show()


def compact(options: argparse.Namespace) -> None:
    """Compact each table's files and list the obsolete directories that new readers no longer need."""
    for path in Warehouse(build_session(), options.warehouse).compact():
        print(path)


def _folders(options: argparse.Namespace) -> StoragePaths:
    return StoragePaths.under(
        options.root,
        **{field.name: getattr(options, field.name) for field in fields(StoragePaths)},
    )


def _build_feed_format(options: argparse.Namespace) -> FeedFormat:
    schema = PAGED_LISTINGS.schema
    if options.date_field not in parse_schema(schema).names:
        schema = f"{schema}, {quoted(options.date_field)} string"
    overrides = {
        "data_key": options.data_key,
        "date_field": options.date_field,
        "added_columns": tuple(options.column),
    }
    return replace(PAGED_LISTINGS, schema=schema, **overrides)


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        _folders(options).warehouse,
        with_added_columns(options.column),
        options.strict,
    )


def _build_fetcher(options: argparse.Namespace) -> Fetcher:
    headers = (
        json.loads(options.headers.read_text(encoding="utf-8"))
        if options.headers
        else {}
    )
    service = HttpService(options.url, dict(options.parameter))
    return Fetcher(
        service, headers, first_wait_seconds=options.first_wait, tasks=options.tasks
    )


def _register_tables(warehouse: Warehouse, options: argparse.Namespace) -> None:
    if options.database:
        warehouse.register(options.database)


def _parse_argument(pattern: str, text: str) -> tuple[str, ...]:
    if match := re.fullmatch(pattern, text):
        return match.groups()
    raise argparse.ArgumentTypeError(f"{text!r} doesn't have the form shown above")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="homestage", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser

    storage_args, format_args, catalog_args, batch_args, service_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    storage_args.add_argument(
        "--root", required=True, help="folder of the zones, logs and warehouse"
    )
    for field in fields(StoragePaths):
        storage_args.add_argument(
            f"--{field.name}", metavar="FOLDER", help=f"default: ROOT/{field.name}"
        )
    storage_args.add_argument(
        "--data-key",
        default=DATA_KEY,
        help=f"key of a page's records (default: {DATA_KEY})",
    )
    format_args.add_argument(
        "--date-field",
        default=DATE_FIELD,
        help=f"when a record last changed (default: {DATE_FIELD})",
    )
    format_args.add_argument(
        "--strict",
        action="store_true",
        help="fail on unreadable input and on values that don't fit",
    )
    format_args.add_argument(
        "--column",
        action="append",
        default=[],
        type=lambda text: AddedColumn(*_parse_argument(r"(\w+)=(.+):([^:]+)", text)),
        metavar="NAME=PATH:TYPE",
        help="a further column of the properties table, such as grade=energy.grade:string; may be repeated",
    )
    catalog_args.add_argument(
        "--database", help="register the tables in this catalog database"
    )
    batch_args.add_argument(
        "--dates",
        required=True,
        nargs="+",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
    )
    batch_args.add_argument(
        "--feeds", nargs="+", default=FEEDS, help=f"default: {' '.join(FEEDS)}"
    )
    service_args.add_argument(
        "--url", required=True, help="base URL of the listing service"
    )
    service_args.add_argument(
        "--headers", type=Path, help="JSON file of HTTP headers, such as an API key"
    )
    service_args.add_argument(
        "--tasks", type=int, default=8, help="calls in flight at once (default: 8)"
    )
    service_args.add_argument(
        "--first-wait",
        type=float,
        default=1.0,
        help="seconds before the first retry (default: 1)",
    )
    service_args.add_argument(
        "--parameter",
        action="append",
        default=[],
        type=lambda text: _parse_argument("([^=]+)=(.*)", text),
        metavar="NAME=VALUE",
        help="a further query parameter for every call; may be repeated",
    )

    add_command("list", list_jobs)
    run_parser = add_command("run", run_job)
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name from 'homestage list'"
    )
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    run_parser.add_argument(
        "--export", help="new folder for the files that an export job writes"
    )

    daily_parser = add_command(
        "daily",
        daily,
        storage_args,
        format_args,
        batch_args,
        catalog_args,
        service_args,
    )
    daily_parser.add_argument(
        "--pages",
        required=True,
        help="CSV file with the header city,state_code,page_offset,page_limit",
    )
    refetch_parser = add_command("refetch", refetch_pages, storage_args, service_args)
    refetch_parser.add_argument(
        "--gaps", required=True, help="the output folder of 'homestage run paging_gaps'"
    )

    curate_parser = add_command(
        "curate", curate_pages, storage_args, format_args, batch_args
    )
    curate_parser.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        help="keep only records updated after this time",
    )
    curate_parser.add_argument(
        "--page-files",
        help="read <date>/<feed>_<date>.json.gz files here instead of the raw zone",
    )

    add_command("stage", stage, storage_args, format_args, batch_args, catalog_args)
    ingest_parser = add_command(
        "ingest", ingest, storage_args, format_args, catalog_args
    )
    ingest_parser.add_argument(
        "--dates-per-load",
        type=int,
        default=1,
        help="dates of a backlog in one merge (default: 1)",
    )
    add_command("widen", widen, storage_args, format_args, batch_args)
    add_command("compact", compact).add_argument(
        "--warehouse", required=True, help="folder of the tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    options.action(options)
