"""Load cab trip files from an inbox into an outbox, and look after what was loaded."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cabstand.catalog import QUERIES
from cabstand.functions.trips import MAX_SPEED_MPH
from cabstand.operators.enrich import ZoneLookup
from cabstand.operators.rules import RuleSet, strict_rules
from cabstand.plans import compaction, maintenance
from cabstand.plans.incremental import FILES_PER_COMMIT, run_incremental
from cabstand.plans.landing import land_tables
from cabstand.plans.migration import migrate_json_state
from cabstand.plans.rebuild import (
    BadFilesError,
    merge_late_trips,
    read_trip_files,
    run_rebuild,
)
from cabstand.reports.inbox import load_status
from cabstand.reports.runs import compare_run_types, run_summaries
from cabstand.sources.inbox import FolderInbox
from cabstand.sources.json_state import read_documents
from cabstand.sources.lookup import read_zones
from cabstand.sources.outbox import compacted_outbox, date_outbox, file_outbox
from cabstand.sources.state import Manifest, RunLog, ValidationLog
from cabstand.streaming.ingest import start_ingest
from cabstand.streaming.runner import Schedule

_PATH_OPTIONS = {
    "inbox": "folder into which trip files are delivered",
    "lookup": "Parquet zone lookup",
    "outbox": "folder of the cleaned trips",
    "state": "folder of the manifest, the validation log and the run log",
    "appended": "Parquet folder to which trips were appended, perhaps more than once",
    "target": "folder of the compacted outbox",
    "data": "folder of the tables that the reports read",
}
_MAX_DISPLAY_ROWS = 1000


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the inbox files that the manifest lacks."""
    outcome = run_incremental(
        spark,
        args.inbox,
        args.lookup,
        args.outbox,
        args.state,
        rules=_build_custom_rules(args),
        files_per_commit=args.files_per_commit,
        rows_per_commit=args.rows_per_commit,
    )
    for name, row_count in outcome.loaded.items():
        print(f"loaded    {name}: {row_count} raw rows")
    for name, reason in outcome.rejected.items():
        print(f"rejected  {name}: {reason}")
    print(f"{len(outcome.loaded)} loaded, {len(outcome.rejected)} rejected")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Load inbox files continuously as they arrive."""
    locations = args.inbox, args.lookup, args.outbox, args.state
    schedule = Schedule(args.checkpoint, args.interval)
    start_ingest(
        spark, *locations, schedule, rules=_build_custom_rules(args)
    ).awaitTermination()


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Recompute an outbox by pickup date from the whole inbox, and log the run."""
    locations = args.inbox, args.lookup, args.outbox
    options = {
        "state": args.state,
        "skip_bad_files": args.skip_bad_files,
        "explain": args.explain,
    }
    run_rebuild(spark, *locations, args.run_type, **options)
    runs(spark, args)


def merge_late(spark: SparkSession, args: Namespace) -> None:
    """Add the trips of some inbox files to an outbox by pickup date, without recomputing it."""
    inbox = FolderInbox(spark, args.inbox)
    zones = ZoneLookup(read_zones(spark, args.lookup))
    counts = merge_late_trips(
        read_trip_files(inbox, args.files), zones, date_outbox(spark, args.outbox)
    )
    _show(counts.filter(col("rows_added") > 0).orderBy("pickup_date"))


def runs(spark: SparkSession, args: Namespace) -> None:
    """Show the last full run, and the latest initial run against the latest incremental one."""
    log = RunLog(spark, args.state)
    if log.entries().isEmpty():
        print("No run has been logged yet.")
        return
    _show(run_summaries(log.entries().filter(col("run_seq") == log.last_run_seq())))
    _show(compare_run_types(log.entries()))


def status(spark: SparkSession, args: Namespace) -> None:
    """Show each file's load, rejections and stored trips."""
    manifest = Manifest(spark, args.state)
    rejections = ValidationLog(spark, args.state)
    trips = file_outbox(spark, args.outbox).read()
    _show(
        load_status(manifest.entries(), rejections.entries(), trips).orderBy("filename")
    )
    print(
        f"last processed: {manifest.last_processed()!r}, last update: {manifest.last_update()}"
    )


def roll_back(spark: SparkSession, args: Namespace) -> None:
    """Take out the files that were replaced after loading, so that they are loaded again."""
    outbox = file_outbox(spark, args.outbox)
    manifest = Manifest(spark, args.state)
    listing = FolderInbox(spark, args.inbox).listing()
    for name in maintenance.roll_back_replaced(outbox, manifest, listing):
        print(f"rolled back {name}")


def refresh_zones(spark: SparkSession, args: Namespace) -> None:
    """Renew the stored zone names after the lookup has changed."""
    zones = ZoneLookup(read_zones(spark, args.lookup))
    changes = maintenance.refresh_zone_names(file_outbox(spark, args.outbox), zones)
    _show(changes.orderBy("source_file"))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Bring a verified copy of the outbox with few files per pickup date up to date."""
    outbox = file_outbox(spark, args.outbox)
    compacted = compacted_outbox(spark, args.target)
    print(f"{len(compaction.compact(outbox, compacted))} dates rewritten")


def recover(spark: SparkSession, args: Namespace) -> None:
    """Take over an appended outbox whose manifest is lost, keeping each file's latest load."""
    inbox = FolderInbox(spark, args.inbox)
    appended = spark.read.parquet(args.appended)
    still_there = inbox.names().intersect(appended.select("source_file"))
    raw = inbox.read([name for (name,) in still_there.collect()])
    outbox = file_outbox(spark, args.outbox)
    manifest = Manifest(spark, args.state)
    _show(
        maintenance.recover_lost_manifest(appended, raw, outbox, manifest).orderBy(
            "filename"
        )
    )


def folders(spark: SparkSession, args: Namespace) -> None:
    """Print the Parquet folders of the compacted outbox, or those that it no longer needs."""
    table = compacted_outbox(spark, args.target)
    for folder in (
        table.stale_folders(args.keep_versions) if args.stale else table.data_folders()
    ):
        print(folder)


def land(spark: SparkSession, args: Namespace) -> None:
    """Copy the raw inbox, the lookup and the state into a new data folder for the reports."""
    land_tables(spark, args.inbox, args.lookup, args.state, args.data)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a query over a data folder, and show its first rows or store all of them."""
    rows = QUERIES[args.name](spark, args.data)
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show(rows)


def import_state(spark: SparkSession, args: Namespace) -> None:
    """Take over a manifest, validation log and run log that were kept as JSON files."""
    migrate_json_state(read_documents(spark, *args.documents), args.state)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and the cluster's settings come from ``spark-submit``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    builder = SparkSession.builder.appName(f"cabstand {args.command}")
    try:
        args.handler(builder.config("spark.ui.enabled", "false").getOrCreate(), args)
    except BadFilesError as error:
        raise SystemExit(f"The outbox was left as it is. {error}") from error


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_custom_rules(args: Namespace) -> RuleSet | None:
    """The strict rules as the options change them; None if they are left as they are."""
    if args.max_speed_mph == MAX_SPEED_MPH and not args.require:
        return None
    conditions = {name: expr(condition) for name, condition in args.require}
    return strict_rules(args.max_speed_mph).requiring(**conditions)


def _named_condition(text: str) -> tuple[str, str]:
    name, _, condition = text.partition(":")
    if not name.isidentifier() or not condition.strip():
        raise ArgumentTypeError(
            "expected a name and a condition, such as 'paid: total_amount > 0'"
        )
    return name, condition


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cabstand", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add(handler: Callable, *locations: str) -> ArgumentParser:
        name = handler.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for location in locations:
            command.add_argument(
                f"--{location}", required=True, help=_PATH_OPTIONS[location]
            )
        return command

    def add_loader(handler: Callable) -> ArgumentParser:
        command = add(handler, "inbox", "lookup", "outbox", "state")
        command.add_argument("--max-speed-mph", type=float, default=MAX_SPEED_MPH)
        command.add_argument(
            "--require",
            action="append",
            default=[],
            type=_named_condition,
            metavar="'NAME: SQL'",
            help="a further condition that stored trips must meet",
        )
        return command

    command = add_loader(ingest)
    command.add_argument("--files-per-commit", type=int, default=FILES_PER_COMMIT)
    command.add_argument(
        "--rows-per-commit", type=int, help="default: by the number of cores"
    )

    command = add_loader(stream)
    command.add_argument(
        "--checkpoint", required=True, help="folder of the stream's progress"
    )
    command.add_argument(
        "--interval", help="such as '1 minute'; default: catch up, then end"
    )

    command = add(rebuild, "inbox", "lookup", "outbox", "state")
    command.add_argument(
        "--run-type", default="initial", help="label of the run in the run log"
    )
    command.add_argument(
        "--skip-bad-files",
        action="store_true",
        help="go on without the trips of unreadable files",
    )
    command.add_argument(
        "--explain", action="store_true", help="print each stage's physical plan"
    )

    command = add(merge_late, "inbox", "lookup", "outbox")
    command.add_argument("files", nargs="+", help="names of the files in the inbox")

    command = add(folders, "target")
    command.add_argument(
        "--stale", action="store_true", help="print the folders no longer in use"
    )
    command.add_argument(
        "--keep-versions", type=int, default=1, help="versions still to be read"
    )

    command = add(report, "data")
    command.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    command.add_argument("--output", help="new folder for the result, as Parquet")

    add(land, "inbox", "lookup", "state", "data")
    add(runs, "state")
    add(status, "outbox", "state")
    add(roll_back, "inbox", "outbox", "state")
    add(refresh_zones, "lookup", "outbox")
    add(compact, "outbox", "target")
    add(recover, "appended", "inbox", "outbox", "state")
    add(import_state, "state").add_argument(
        "documents", nargs="+", help="the JSON files"
    )
    return parser
