"""Command-line interface with one subcommand per job, for use with a scheduler or `spark-submit`."""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmill.analytics import queries as analytics
from tripmill.audits import queries as audits
from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.models import queries as models
from tripmill.operators import queries as operators
from tripmill.plans import (
    adhoc,
    archiving,
    backfill,
    compaction,
    corrections,
    export,
    load_requests,
    mart_merge,
    monthly_load,
    publish,
    rehome,
    revenue_mart,
    sampling,
    trip_merge,
    verification,
)
from tripmill.schema import MissingColumnsError
from tripmill.session import get_or_create_session
from tripmill.sources import catalog, upload
from tripmill.sources.lake import Lake
from tripmill.streaming import demand, distinct, ingest, totals
from tripmill.streaming.runner import count_deliveries, read_deliveries
from tripmill.toolkit.journal import UnfinishedChangeError

REPORTS = {
    name: query
    for module in (operators, audits, analytics, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
}

STREAMS = {
    "daily-revenue": totals.stream_daily_revenue,
    "quality-counts": totals.stream_quality_counts,
    "distinct-trips": distinct.stream_distinct_trips,
    "sliding-demand": demand.stream_sliding_demand,
    "pickup-spells": demand.stream_pickup_spells,
}

OPTIONS = {
    "--root": {"help": "the lake's root folder or URI"},
    "--year": {"help": "four digits"},
    "--month": {"help": "two digits"},
    "--trips": {"help": "a Parquet file or folder of trips"},
    "--requests": {"help": "a Parquet file or folder of load requests"},
    "--data-dir": {"help": "the folder of the input tables"},
    "--inbox": {"help": "the folder in which Parquet deliveries arrive"},
    "--output": {"help": "the folder that the job writes to"},
    "--checkpoint": {"help": "the shared folder in which the job keeps its progress"},
    "--landing-path": {
        "help": "the CSV files to build from, if not the lake's flat zone"
    },
    "--database": {
        "default": "trips",
        "help": "the catalog database (default: %(default)s)",
    },
    "--prefix": {
        "default": "",
        "help": "what the names of the store's and the findings' tables begin with",
    },
    "--store": {"help": "the store to check, if not the lake's own"},
    "--table": {"help": "a registered table, as database.name"},
    "--query": {"help": "the SQL text"},
    "--batch": {"type": int, "help": "the batch's number"},
    "--stop-after": {"type": int, "help": "load at most this many months"},
    "--seed": {"type": int, "default": sampling.DEFAULT_SEED},
    "--append": {
        "action": "store_true",
        "help": "add to the folder instead of replacing it",
    },
    "--strict": {"action": "store_true", "help": "fail on an unreadable value"},
    "--source-zone": {
        "default": DEFAULT_RULES.source_zone,
        "help": "the zone of the feed's clocks",
    },
    "--local-zone": {
        "default": DEFAULT_RULES.local_zone,
        "help": "the zone of the local time columns",
    },
    "--name": {
        "choices": sorted(REPORTS),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--job": {"choices": list(STREAMS)},
}
TIME_ZONE_OPTIONS = "--source-zone --local-zone"

Job = Callable[[SparkSession, Namespace], object]

parser = ArgumentParser(
    prog="tripmill", description="Load, audit and analyse taxi trip records."
)
_commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")


def command(name: str, required: str, optional: str = "") -> Callable[[Job], Job]:
    """Register a job as a subcommand with the given `OPTIONS`, using its docstring as the help text."""

    def register(job: Job) -> Job:
        subparser = _commands.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in [*required.split(), *optional.split()]:
            subparser.add_argument(
                option, required=option in required.split(), **OPTIONS[option]
            )
        subparser.add_argument(
            "--save", help="write a resulting table to this new Parquet folder"
        )
        subparser.set_defaults(run=job)
        return job

    return register


def main(argv: Sequence[str] | None = None) -> int:
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    try:
        result = args.run(get_or_create_session(f"tripmill {args.command}"), args)
    except (
        MissingColumnsError,
        FileNotFoundError,
        UnfinishedChangeError,
        backfill.MonthsFailedError,
    ) as error:
        print(f"tripmill {args.command}: {error}", file=sys.stderr)
        return 1

    if isinstance(result, DataFrame) and args.save:
        result.write.parquet(args.save)
    elif isinstance(result, DataFrame):
        result.show(50, truncate=False)
    elif result is not None:
        print(json.dumps(asdict(result), indent=2) if is_dataclass(result) else result)
    return 0


def _build_rules(args: Namespace) -> TripRules:
    return TripRules(source_zone=args.source_zone, local_zone=args.local_zone)


@command("land", "--trips --root", "--year --month --append")
def _land(spark, args):
    """Write trips as CSV to a month of the landing zone, or to the flat zone."""
    return upload.land_csv(
        spark.read.parquet(args.trips), args.root, args.year, args.month, args.append
    )


@command("load-month", "--root --year --month", TIME_ZONE_OPTIONS)
def _load_month(spark, args):
    """Validate, profile and enrich one landing month, and overwrite it in the store."""
    return monthly_load.load_month(
        spark, args.root, args.year, args.month, _build_rules(args)
    )


@command("backfill", "--root", f"--stop-after {TIME_ZONE_OPTIONS}")
def _backfill(spark, args):
    """Load all pending landing months and reconcile row counts."""
    backfill.backfill_months(spark, args.root, args.stop_after, _build_rules(args))
    return backfill.reconcile_backfill(spark, args.root).orderBy("folder")


@command("reload", "--root", TIME_ZONE_OPTIONS)
def _reload(spark, args):
    """Reload the months whose source files were corrected or removed."""
    return backfill.reload_corrected_months(
        spark, args.root, _build_rules(args)
    ).orderBy("date")


@command("reload-and-rehome", "--root", TIME_ZONE_OPTIONS)
def _reload_and_rehome(spark, args):
    """Reload corrected months and resync relocated trips with their source files."""
    return corrections.reload_after_rehome(
        spark, args.root, _build_rules(args)
    ).orderBy("date")


@command("findings", "--root", f"--database --prefix {TIME_ZONE_OPTIONS}")
def _findings(spark, args):
    """Load all pending months, and publish findings on corrupt lines and missing values in extra columns."""
    catalog.create_database(
        spark, args.database, Lake(args.root).database(args.database)
    )
    return backfill.publish_load_findings(
        spark, args.root, args.database, args.prefix, _build_rules(args)
    )


@command("verify", "--root", f"--store {TIME_ZONE_OPTIONS}")
def _verify(spark, args):
    """List missing, duplicate or stale trips in the store, and log the months to reload."""
    return verification.verify_store(
        spark, args.root, args.store, _build_rules(args)
    ).differences


@command(
    "serve-requests", "--root --requests", f"--database --prefix {TIME_ZONE_OPTIONS}"
)
def _serve_requests(spark, args):
    """Load the months requested by trigger events and register the store in the catalog."""
    catalog.create_database(
        spark, args.database, Lake(args.root).database(args.database)
    )
    requests = spark.read.parquet(args.requests)
    return load_requests.serve_load_requests(
        requests, args.root, args.database, args.prefix, rules=_build_rules(args)
    )


@command("ingest", "--root --output --checkpoint", TIME_ZONE_OPTIONS)
def _ingest(spark, args):
    """Ingest and enrich files that have landed since the last run, and list the rejected files."""
    ingest.ingest_new_files(
        spark, args.root, args.output, args.checkpoint, rules=_build_rules(args)
    )
    return ingest.read_refused_files(spark, args.output)


@command("publish", "--trips --root", f"--database --prefix {TIME_ZONE_OPTIONS}")
def _publish(spark, args):
    """Rebuild the entire store from typed trips and register it in the catalog."""
    lake = Lake(args.root)
    trips = spark.read.parquet(args.trips)
    catalog.create_database(spark, args.database, lake.database(args.database))
    table = publish.publish_processed_trips(
        trips, lake.processed, args.database, args.prefix, _build_rules(args)
    )
    return publish.partition_summary(spark, table).orderBy("date")


@command("refresh-catalog", "--table")
def _refresh_catalog(spark, args):
    """Sync a table's catalog metadata with its data files."""
    return catalog.refresh_dataset(spark, args.table)


@command("build-mart", "--root", "--landing-path --database --strict")
def _build_mart(spark, args):
    """Publish the staging view over the landed CSV, and rebuild the daily revenue table."""
    lake = Lake(args.root)
    catalog.create_database(spark, args.database, lake.database(args.database))
    revenue_mart.build_marts(
        spark, args.landing_path or lake.flat, args.database, args.strict
    )
    return revenue_mart.read_mart(spark, args.database)


@command("stale-days", "--root", "--database")
def _stale_days(spark, args):
    """List the days for which the stored mart is stale relative to the flat zone."""
    adhoc.register_lake_layers(
        spark, args.root, args.database, query=revenue_mart.MART_TABLE
    )
    return revenue_mart.find_stale_mart_days(spark, args.database).orderBy("pickup_day")


@command("sql", "--root --query", "--database --prefix")
def _sql(spark, args):
    """Run SQL over raw_trips, staged_trips, daily_revenue, processed and findings."""
    adhoc.register_lake_layers(spark, args.root, args.database, args.prefix, args.query)
    return adhoc.run_adhoc_sql(spark, args.database, args.query)


@command("merge-trips", "--trips --output")
def _merge_trips(spark, args):
    """Insert the trips from a delivery that are not already in the store."""
    trip_merge.merge_new_trips(spark.read.parquet(args.trips), args.output)


@command("merge-mart", "--trips --batch --output")
def _merge_mart(spark, args):
    """Upsert a numbered batch of trips into a stored daily mart."""
    mart_merge.merge_daily_revenue(
        spark.read.parquet(args.trips), args.batch, args.output
    )
    return mart_merge.read_merged_mart(spark, args.output)


@command("rehome", "--root")
def _rehome(spark, args):
    """Move misfiled trips from the side dataset to their correct date partitions."""
    rehome.rehome_stray_trips(spark, args.root)
    return rehome.rehoming_report(spark, args.root).orderBy("date")


@command("compact", "--output")
def _compact(spark, args):
    """Compact the small files in a store."""
    return compaction.compact_processed(spark, args.output).orderBy("date")


@command("export", "--trips --output", TIME_ZONE_OPTIONS)
def _export(spark, args):
    """Export all enriched trips, globally sorted by pickup time."""
    export.export_by_pickup(
        spark.read.parquet(args.trips), args.output, _build_rules(args)
    )


@command("sample", "--trips --output", "--seed")
def _sample(spark, args):
    """Write a reproducible 1-in-100 sample of each day's trips as CSV."""
    sampling.sample_trips_by_day(spark.read.parquet(args.trips), args.output, args.seed)


@command("stream", "--job --inbox --output --checkpoint")
def _stream(spark, args):
    """Run a streaming job until all available deliveries are processed."""
    sizing_kwargs = (
        {"batch_rows": count_deliveries(spark, args.inbox)}
        if args.job == "distinct-trips"
        else {}
    )
    STREAMS[args.job](
        read_deliveries(spark, args.inbox),
        args.output,
        args.checkpoint,
        **sizing_kwargs,
    )


@command("archive", "--root --data-dir")
def _archive(spark, args):
    """Record new, corrected and removed landing zone files for auditing."""
    return archiving.update_archive(spark, args.root, args.data_dir)


@command("report", "--name --data-dir")
def _report(spark, args):
    """Run an audit, report or model on the tables in a data directory."""
    return REPORTS[args.name](spark, args.data_dir)
