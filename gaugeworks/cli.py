"""The command line: one command per service or batch job.

Options of the two services default to environment variables, so a container needs no arguments
beyond its folders.
"""

import argparse
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gaugeworks import plans
from gaugeworks.functions.clock import HOUR
from gaugeworks.jobs import archive, backfill, merges
from gaugeworks.jobs.retention import SampleArchive
from gaugeworks.logs import configure_logging
from gaugeworks.model import GAUGE_TTL_SECONDS
from gaugeworks.operators.exposition import open_exposition
from gaugeworks.operators.farms import FarmRules
from gaugeworks.session import session_builder
from gaugeworks.sources import tables
from gaugeworks.sources.outputs import current_folders, stale_folders
from gaugeworks.sources.rule_files import read_rules
from gaugeworks.sources.topics import KAFKA_SCHEME
from gaugeworks.streaming import record_monitors, restarts, sample_monitors
from gaugeworks.streaming.converter import ConverterSettings, start_converter
from gaugeworks.streaming.dashboards import DashboardFeed
from gaugeworks.streaming.exporter import (
    ExporterSettings,
    start_converter_and_exporter,
    start_exporter,
)
from gaugeworks.streaming.service import StreamSettings, serve

MONITORS = {
    "reject-rate": record_monitors.RejectRate,
    "gauge-feed": record_monitors.GaugeFeed,
    "distinct-samples": record_monitors.DistinctSamples,
    "gauge-expiries": record_monitors.GaugeExpiries,
    "farm-windows": sample_monitors.FarmWindows,
    "status-changes": sample_monitors.StatusChanges,
    "backlog-alerts": sample_monitors.BacklogAlerts,
}
MERGE_TARGETS = {"gauges": merges.GaugeTable, "points": merges.PointArchive}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, or in the process's arguments."""
    args = build_parser().parse_args(argv)
    configure_logging(args.log_level, args.log_file)
    args.run(session_builder(f"gaugeworks {args.command}").getOrCreate(), args)


def build_parser() -> argparse.ArgumentParser:
    """Return the parser of all commands, with defaults taken from the environment."""
    parser = argparse.ArgumentParser(prog="gaugeworks", description=__doc__)
    parser.add_argument("--log-level", default=os.environ.get("LOG_LEVEL", "INFO"))
    parser.add_argument("--log-file", default=os.environ.get("LOG_FILE"))
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *required: str, **defaults: str | None
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for option, default in {**dict.fromkeys(required), **defaults}.items():
            options.add_argument(
                f"--{option}", default=default, required=default is None
            )
        return options

    raw = _get_kafka_uri("KAFKA_INPUT_TOPIC")
    records = _get_kafka_uri("KAFKA_OUTPUT_TOPIC")
    rules = os.environ.get("FARM_RULES_PATH")
    folders = ("output", "checkpoint")

    convert = command(
        _convert, "checkpoint", "rejects", source=raw, output=records, rules=rules
    )
    export = command(_export, *folders, source=records)
    both = command(
        _convert_and_export,
        *folders,
        "rejects",
        source=raw,
        records=records,
        rules=rules,
    )
    feed = command(
        _feed_dashboards, *folders, "rejects", source=raw, records=records, rules=rules
    )
    feed.add_argument(
        "--seed", metavar="HISTORY", help="the archive for the first run to build on"
    )
    monitor = command(_monitor, "source", *folders)
    monitor.add_argument("name", choices=MONITORS)
    roll_out = command(_roll_out, "source", "rule-files", *folders)
    for service in (convert, export, both, feed, monitor, roll_out):
        service.add_argument(
            "--every", type=float, help="keep running; seconds between batches"
        )
        service.add_argument(
            "--batch-size", type=int, help="most files or messages per batch"
        )
        service.add_argument(
            "--kafka-option", action="append", default=[], metavar="KEY=VALUE"
        )
    for service in (convert, export):
        service.add_argument(
            "--hourly-windows",
            action="store_true",
            help="skip the backlog in a new hour",
        )
    for service in (convert, both, feed):
        service.add_argument(
            "--message-log", help="a folder for log lines on single messages"
        )
        service.add_argument(
            "--keep-days", type=int, help="retire older folders of batches"
        )
    for service in (export, both):
        service.add_argument("--lifetime", type=int, default=GAUGE_TTL_SECONDS)

    command(_scrape, "output")
    refill = command(_backfill, "messages", "output", rules=rules)
    refill.add_argument(
        "--day", type=date.fromisoformat, help="replace just this day of arrivals"
    )
    command(_quarantine, "messages", "output")
    command(_upgrade, "records", "output")
    merge = command(_merge, "records", "output")
    merge.add_argument("target", choices=MERGE_TARGETS)
    merge.add_argument(
        "--seed", metavar="HISTORY", help="first start afresh from this archive"
    )
    maintain = command(_maintain, "archive")
    maintain.add_argument("--retention-hours", type=int, required=True)
    maintain.add_argument("--add", metavar="HISTORY", help="first store these samples")
    command(_rollup, "history", "output")
    command(_relabel, "history", "output", "rules")
    command(_export_history, "history", "output")
    listing = command(_folders, "table")
    listing.add_argument(
        "--stale", action="store_true", help="list those it no longer needs"
    )
    query = command(_query, "data")
    query.add_argument("name", choices=sorted(plans.catalogue()), metavar="NAME")
    query.add_argument("--output", help="a folder that doesn't exist yet")
    return parser


def _convert(spark: SparkSession, args: Arguments) -> None:
    """Run the converter: raw messages in, JSON gauge records out."""
    settings = _build_converter_settings(args)
    if args.hourly_windows:
        serve(
            lambda: [
                restarts.start_converter_in_window(
                    spark, settings, datetime.now(timezone.utc)
                )
            ]
        )
    else:
        serve(lambda: [start_converter(spark, settings)])


def _export(spark: SparkSession, args: Arguments) -> None:
    """Run the exporter: JSON gauge records in, exposition text out."""
    settings = _build_exporter_settings(args)
    now = datetime.now(timezone.utc)
    if args.hourly_windows:
        serve(lambda: [restarts.start_exporter_in_window(spark, settings, now)])
    else:
        serve(lambda: [start_exporter(spark, settings)])


def _scrape(spark: SparkSession, args: Arguments) -> None:
    """Print the exporter's current text."""
    document = open_exposition(spark, args.output)
    if not document.exists():
        sys.exit(f"there is no text at {document.path}")
    sys.stdout.buffer.writelines(document.parts())


def _convert_and_export(spark: SparkSession, args: Arguments) -> None:
    """Run both services: raw messages in, exposition text out."""
    exporter = _build_exporter_settings(
        args, source=args.records, checkpoint=f"{args.checkpoint}/exporter"
    )
    serve(
        lambda: start_converter_and_exporter(
            spark, _build_converter_stage_settings(args), exporter
        )
    )


def _feed_dashboards(spark: SparkSession, args: Arguments) -> None:
    """Convert raw messages, archive their records and keep the counter rates current."""
    second = _build_stream_options(
        args, source=args.records, checkpoint=f"{args.checkpoint}/archiver"
    )
    feed = DashboardFeed(spark, StreamSettings(**second))
    history = (
        tables.read(spark, args.seed, tables.METRIC_HISTORY_SCHEMA)
        if args.seed
        else None
    )
    serve(
        lambda: feed.start_with_converter(
            _build_converter_stage_settings(args), history
        )
    )


def _monitor(spark: SparkSession, args: Arguments) -> None:
    """Keep a live table of rates, events or alerts."""
    serve(
        lambda: [
            MONITORS[args.name](
                spark, StreamSettings(**_build_stream_options(args))
            ).start()
        ]
    )


def _roll_out(spark: SparkSession, args: Arguments) -> None:
    """Tag messages by the rule file that was deployed when each arrived."""
    rule_files = tables.read(spark, args.rule_files, tables.FARM_RULE_FILES_SCHEMA)
    serve(
        lambda: [
            restarts.start_tagging(
                rule_files, StreamSettings(**_build_stream_options(args))
            )
        ]
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Convert a dump of raw messages into the metrics and rejects tables."""
    rules = FarmRules(read_rules(spark, args.rules))
    backfill.MetricsBackfill(spark, args.output).run(
        _read_messages(spark, args), rules, day=args.day
    )


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Write only the rejects of a dump of raw messages."""
    backfill.quarantine(_read_messages(spark, args), args.output)


def _upgrade(spark: SparkSession, args: Arguments) -> None:
    """Write old flat records again in the current shape."""
    backfill.upgrade_records(_read_records(spark, args), args.output)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge records into the table of current gauges or into the archive of points."""
    target = MERGE_TARGETS[args.target](spark, args.output)
    if args.seed:
        target.seed(tables.read(spark, args.seed, tables.METRIC_HISTORY_SCHEMA))
    target.merge(_read_records(spark, args))


def _maintain(spark: SparkSession, args: Arguments) -> None:
    """Drop expired, doubled and corrected samples from an archive, and set unusable ones aside."""
    stored = SampleArchive(spark, args.archive)
    if args.add:
        stored.add(tables.read(spark, args.add, tables.METRIC_HISTORY_SCHEMA))
    stored.maintain(args.retention_hours * HOUR)


def _rollup(spark: SparkSession, args: Arguments) -> None:
    """Build or refresh the hourly table."""
    archive.HourlyRollup(spark, args.output).refresh(_read_history(spark, args))


def _relabel(spark: SparkSession, args: Arguments) -> None:
    """Copy the archive with the farms of other rules."""
    rules = FarmRules(read_rules(spark, args.rules))
    archive.relabel_farms(_read_history(spark, args), rules, args.output)


def _export_history(spark: SparkSession, args: Arguments) -> None:
    """Write the archive as timestamped exposition text."""
    archive.export_exposition(_read_history(spark, args), args.output)


def _folders(spark: SparkSession, args: Arguments) -> None:
    """List the folders that hold a written table or exposition."""
    for folder in (stale_folders if args.stale else current_folders)(spark, args.table):
        print(folder)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query, and write its result as Parquet or show its first rows."""
    result = plans.catalogue()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _get_kafka_uri(variable: str) -> str | None:
    brokers = os.environ.get("KAFKA_BOOTSTRAP_SERVER")
    topic = os.environ.get(variable)
    return f"{KAFKA_SCHEME}{brokers}/{topic}" if brokers and topic else None


def _build_stream_options(args: Arguments, **locations: str) -> dict:
    options = {name: getattr(args, name) for name in ("source", "output", "checkpoint")}
    options["kafka_options"] = dict(
        option.split("=", 1) for option in args.kafka_option
    )
    return {
        **options,
        **locations,
        "trigger_seconds": args.every,
        "batch_size": args.batch_size,
    }


def _build_converter_settings(args: Arguments, **locations: str) -> ConverterSettings:
    names = ("rules", "rejects", "message_log", "log_level", "keep_days")
    own = {name: getattr(args, name) for name in names}
    return ConverterSettings(**_build_stream_options(args, **locations), **own)


def _build_converter_stage_settings(args: Arguments) -> ConverterSettings:
    return _build_converter_settings(
        args, output=args.records, checkpoint=f"{args.checkpoint}/converter"
    )


def _build_exporter_settings(args: Arguments, **locations: str) -> ExporterSettings:
    """An exporter that keeps running follows real time; a single pass follows the arrivals."""
    return ExporterSettings(
        **_build_stream_options(args, **locations),
        lifetime_seconds=args.lifetime,
        wall_clock=args.every is not None,
    )


def _read_messages(spark: SparkSession, args: Arguments) -> DataFrame:
    return tables.repartition_small_input(
        tables.read(spark, args.messages, tables.RAW_MESSAGES_SCHEMA)
    )


def _read_records(spark: SparkSession, args: Arguments) -> DataFrame:
    return tables.repartition_small_input(
        tables.read(spark, args.records, tables.METRIC_RECORDS_SCHEMA)
    )


def _read_history(spark: SparkSession, args: Arguments) -> DataFrame:
    return tables.read(spark, args.history, tables.METRIC_HISTORY_SCHEMA)
