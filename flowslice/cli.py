"""Attribute data flows to network cells and time buckets."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowslice.feeds import ALLOWED_DELAY, FLOWS, MAX_BATCH_BYTES, POSITIONS, Feed
from flowslice.functions.clock import HALF_HOUR, timestamp_ntz_lit
from flowslice.jobs import backfill, ingest, late_rows, tables
from flowslice.jobs import queries as job_queries
from flowslice.jobs.corrections import CurrentFlows
from flowslice.jobs.stay_history import StayHistory
from flowslice.models import queries as model_queries
from flowslice.plans import queries as plan_queries
from flowslice.plans.attribution import LIVE_LIMITS, Limits
from flowslice.reports import queries as report_queries
from flowslice.session import get_session
from flowslice.streaming import attribution, lookups, monitoring, staging
from flowslice.streaming import queries as live_queries
from flowslice.streaming.application import LiveApplication
from flowslice.streaming.control import request_stop
from flowslice.streaming.events import mark_complete, watch_events
from flowslice.streaming.job import LiveJob
from flowslice.streaming.settling import SettlingJob

Query = Callable[[SparkSession, str], DataFrame]

STREAM_JOBS = {
    "slices": attribution.SliceJob,
    "sub-flows": attribution.SubFlowJob,
    "cell-traffic": attribution.CellTrafficJob,
    "immediate-slices": attribution.ImmediateSliceJob,
    "position-history": lookups.PositionHistoryJob,
    "position-matches": lookups.PositionMatchJob,
    "unlocated-flows": lookups.UnlocatedFlowJob,
    "usage-alerts": monitoring.UsageAlertJob,
    "handover-rates": monitoring.HandoverRateJob,
    "cell-population": monitoring.CellPopulationJob,
    "staging": staging.StagingJob,
    "unique-flows": staging.DeduplicationJob,
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (
            job_queries,
            plan_queries,
            report_queries,
            live_queries,
            model_queries,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def attribute(spark: SparkSession, args: Namespace) -> None:
    """Attribute stored flows and write the result to the 'slices' table."""
    tables.build_slices(
        *_read_feeds(spark, args), args.output, args.grid, _limits_from_args(args)
    )


def attribute_csv(spark: SparkSession, args: Namespace) -> None:
    """Validate the CSV feeds in a landing folder and attribute their flows."""
    ingest.attribute_landing_folder(
        spark, args.landing, args.output, args.grid, _limits_from_args(args)
    )


def ingest_csv(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV feeds in a landing folder into typed tables and a quarantine table."""
    ingest.ingest(spark, args.landing, args.output)


def backfill_dates(spark: SparkSession, args: Namespace) -> None:
    """Backfill slices for a date range, skipping completed dates."""
    has_config_options = args.grid or _limits_from_args(args)
    backfill.backfill_slices(
        *_read_feeds(spark, args),
        args.output,
        args.first,
        args.last,
        args.days_per_pass,
        args.redo,
        (
            tables.Slicing(args.grid or HALF_HOUR, _limits_from_args(args))
            if has_config_options
            else None
        ),
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Update the stored slices with rows received since they were built."""
    _require_slices(spark, args)
    feed_dfs = _read_feeds(spark, args)
    late_dfs = [
        df.filter(col("received_time") >= timestamp_ntz_lit(args.since))
        for df in feed_dfs
    ]
    late_rows.recompute_affected_slices(
        *feed_dfs, *late_dfs, args.output, args.merge_id
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the stored slices as one CSV file per hour."""
    _require_slices(spark, args)
    tables.export_slices(tables.SliceTable(spark, args.output).read(), args.output)


def merge_stays(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of positions into the 'stays' table."""
    StayHistory(spark, args.output).merge(_read(spark, args, POSITIONS), args.load_id)


def upsert_flows(spark: SparkSession, args: Namespace) -> None:
    """Upsert new daily loads into the 'current_flows' table."""
    current_flows = CurrentFlows(spark, args.output)
    flows = _read(spark, args, FLOWS)
    current_flows.upsert(
        flows, [day for day in current_flows.load_dates(flows) if day <= args.through]
    )


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Compact the position log to the history needed to bootstrap a streaming job."""
    positions = _read(spark, args, POSITIONS)
    tables.build_history_snapshot(
        positions, args.output, _limits_from_args(args) or LIVE_LIMITS
    )


def live(spark: SparkSession, args: Namespace) -> None:
    """Control the streaming application that converts incoming CSV feeds to CSV slices."""
    settings = args.delay, _limits_from_args(args) or LIVE_LIMITS, args.max_batch_bytes
    _run_action(LiveApplication(spark, args.landing, args.output, *settings), args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Control a single streaming job that reads Parquet files from input folders."""
    if args.action == "stop":
        request_stop(spark, args.output)
        return
    job_class = STREAM_JOBS[args.job]
    feed_paths = {feed: _location(args, feed) for feed in job_class.feeds}
    events = watch_events(spark, feed_paths, args.max_batch_bytes)
    settings = (
        {"limits": _limits_from_args(args) or LIVE_LIMITS}
        if issubclass(job_class, SettlingJob)
        else {}
    )
    _run_action(
        job_class(events, args.output, allowed_delay=args.delay, **settings), args
    )


def mark(spark: SparkSession, args: Namespace) -> None:
    """Signal to streaming jobs that a feed's folder is complete up to a given received time."""
    mark_complete(spark, args.folder, args.through)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder, and show or store its result."""
    result = discover_queries()[args.name](spark, args.data)
    if args.to is None:
        result.show(truncate=False)
    else:
        result.write.parquet(args.to)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flowslice", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(handler=handler)
        for option in path_options:
            command_parser.add_argument(f"--{option}", required=True, metavar="PATH")
        return command_parser

    feeds = ("flows", "positions")
    _add_limit_options(
        _add_grid_options(add_command("attribute", attribute, *feeds, "output"))
    )
    _add_limit_options(
        _add_grid_options(
            add_command("attribute-csv", attribute_csv, "landing", "output")
        )
    )
    _add_limit_options(add_command("snapshot", snapshot, "positions", "output"))
    add_command("ingest", ingest_csv, "landing", "output")
    add_command("export", export, "output")

    subparser = _add_limit_options(
        add_command("backfill", backfill_dates, *feeds, "output")
    )
    subparser.add_argument(
        "--grid-minutes", dest="grid", type=minutes, help="for a new table (30)"
    )
    subparser.add_argument("--first", required=True, type=date.fromisoformat)
    subparser.add_argument("--last", required=True, type=date.fromisoformat)
    subparser.add_argument("--days-per-pass", type=int, default=1)
    subparser.add_argument(
        "--redo", action="store_true", help="also rebuild complete dates"
    )

    subparser = add_command("repair", repair, *feeds, "output")
    subparser.add_argument("--since", required=True, type=datetime.fromisoformat)
    subparser.add_argument("--merge-id", required=True)

    subparser = add_command("merge-stays", merge_stays, "positions", "output")
    subparser.add_argument("--load-id", required=True)

    subparser = add_command("upsert-flows", upsert_flows, "flows", "output")
    subparser.add_argument(
        "--through",
        required=True,
        type=date.fromisoformat,
        help="the last fully received date",
    )

    actions = ["start", "catch-up", "finish", "stop"]
    subparser = _add_streaming_options(add_command("live", live, "landing", "output"))
    subparser.add_argument("action", choices=["set-up", *actions, "reset"])

    subparser = _add_streaming_options(add_command("stream", stream, "output"))
    subparser.add_argument("job", choices=STREAM_JOBS)
    subparser.add_argument("action", choices=actions)
    for feed in feeds:
        subparser.add_argument(f"--{feed}", metavar="PATH")

    subparser = add_command("mark-complete", mark, "folder")
    subparser.add_argument("--through", required=True, type=datetime.fromisoformat)

    subparser = add_command("query", query, "data")
    subparser.add_argument("name", choices=discover_queries(), metavar="NAME")
    subparser.add_argument(
        "--to", metavar="PATH", help="a new folder for the result, as Parquet"
    )
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, function in sorted(discover_queries().items()):
            print(f"{name:34}{function.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("flowslice").setLevel(logging.INFO)
    args.handler(get_session(f"flowslice {args.command}"), args)


def minutes(text: str) -> timedelta:
    return timedelta(minutes=int(text))


def hours(text: str) -> timedelta:
    return timedelta(hours=int(text))


def _add_grid_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("--grid-minutes", dest="grid", type=minutes, default=HALF_HOUR)
    return parser


def _add_limit_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    group = parser.add_argument_group(
        "limits", "Giving one also applies the others' defaults."
    )
    group.add_argument("--max-positions", type=int, help="positions per flow (20)")
    group.add_argument(
        "--history-hours", dest="history", type=hours, help="age of those (24)"
    )
    group.add_argument("--max-buckets", type=int, help="buckets per stay (8)")
    return parser


def _add_streaming_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--delay-minutes", dest="delay", type=minutes, default=ALLOWED_DELAY
    )
    parser.add_argument(
        "--interval", default="1 minute", help="time between micro-batches"
    )
    parser.add_argument("--max-batch-bytes", type=int, default=MAX_BATCH_BYTES)
    return _add_limit_options(parser)


def _limits_from_args(args: Namespace) -> Limits | None:
    names = ("max_positions", "history", "max_buckets")
    overrides = {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }
    return replace(LIVE_LIMITS, **overrides) if overrides else None


def _location(args: Namespace, feed: Feed) -> str:
    path = getattr(args, feed.name)
    if path is None:
        raise SystemExit(f"this job needs --{feed.name}")
    return path


def _read(spark: SparkSession, args: Namespace, feed: Feed) -> DataFrame:
    return spark.read.schema(feed.delivered_schema).parquet(_location(args, feed))


def _read_feeds(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    return _read(spark, args, FLOWS), _read(spark, args, POSITIONS)


def _require_slices(spark: SparkSession, args: Namespace) -> None:
    if not tables.SliceTable(spark, args.output).path.exists():
        raise SystemExit(f"there are no stored slices in {args.output}")


def _run_action(job: LiveJob | LiveApplication, args: Namespace) -> None:
    if args.action == "start":
        job.run(processingTime=args.interval)
    else:
        getattr(job, args.action.replace("-", "_"))()
