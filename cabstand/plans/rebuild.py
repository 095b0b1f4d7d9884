"""Rebuild the date-partitioned outbox in full, and merge late-arriving files into it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from cabstand.functions.logic import all_of
from cabstand.functions.trips import pickup_date
from cabstand.operators.cleaning import clean
from cabstand.operators.dedup import deduplicate_against_stored
from cabstand.operators.enrich import (
    ZoneLookup,
    format_load_time,
    add_date_outbox_columns,
)
from cabstand.operators.rules import lenient_rules
from cabstand.operators.validation import lenient_schema_error, is_trip_file
from cabstand.plans.incremental import find_schema_errors, split_valid_files
from cabstand.plans.monitor import CountedRows, RunMonitor, RowSource
from cabstand.plans.trip_tables import read_candidate_duplicates
from cabstand.sources import files
from cabstand.sources.inbox import FolderInbox
from cabstand.sources.lookup import read_zones
from cabstand.sources.outbox import date_outbox
from cabstand.sources.partitioned import PartitionedTable, rebalance_by
from cabstand.sources.state import RunLog, RunRecord, ValidationLog
from cabstand.sources.tables import count_rows_by_partition


class BadFilesError(RuntimeError):
    """Raised when invalid or unreadable trip files prevent rebuilding their date partitions."""


def run_rebuild(
    spark: SparkSession,
    inbox: str,
    lookup: str,
    outbox: str,
    run_type: str = "initial",
    *,
    state: str | None = None,
    skip_bad_files: bool = False,
    explain: bool = False,
) -> RunRecord:
    """Rebuild the outbox from every trip file in the ``inbox`` directory, and log the run.

    Date partitions are overwritten in full, so skipping a file would delete its stored trips. A
    file that is corrupt or lacks a column required by the lenient rules therefore fails the run
    before the outbox is modified. With ``skip_bad_files``, it is logged and skipped instead.

    The ``lookup`` file may be inside the inbox. Logs are written to ``state``, which defaults to
    an outbox subdirectory that Parquet readers ignore. ``run_type`` is only a label in the run
    log. With ``explain``, the physical plan is printed after each stage.
    """
    state = state or files.join(outbox, "_state")
    monitor = RunMonitor(run_type, explain=explain)

    def read_inbox() -> CountedRows:
        folder_inbox = FolderInbox(spark, inbox)
        filenames = list_trip_files(folder_inbox, lookup)
        if skip_bad_files:
            filenames, rejected = split_valid_files(
                folder_inbox, filenames, lenient_schema_error()
            )
            ValidationLog(spark, state).record(rejected, monitor.started_at)
            df = folder_inbox.read(filenames)
        else:
            df = read_trip_files(folder_inbox, filenames)
        # Schema validation already read every footer, so counting rows reopens no files.
        return CountedRows(df, sum(folder_inbox.row_counts(filenames).values()))

    zones = ZoneLookup(read_zones(spark, lookup))
    run = rebuild_dates(read_inbox, zones, date_outbox(spark, outbox), monitor)
    RunLog(spark, state).record(run)
    return run


def list_trip_files(inbox: FolderInbox, lookup: str) -> list[str]:
    """Return the sorted names of all trip files in the inbox, excluding the lookup file."""
    filenames = {name for (name,) in inbox.names().filter(is_trip_file()).collect()}
    return sorted(filenames - {inbox.name_of(lookup)})


def read_trip_files(inbox: FolderInbox, filenames: Sequence[str]) -> DataFrame:
    """Read the given files, raising :class:`BadFilesError` if any fail the lenient schema check."""
    if errors := find_schema_errors(inbox, filenames, lenient_schema_error()):
        raise BadFilesError(
            "; ".join(f"{name}: {reason}" for name, reason in errors.items())
        )
    return inbox.read(filenames)


def rebuild_dates(
    source: RowSource, zones: ZoneLookup, outbox: PartitionedTable, monitor: RunMonitor
) -> RunRecord:
    """Clean and enrich the trips from ``source``, and overwrite the resulting date partitions.

    Partitions are overwritten in full, so ``source`` must contain all trips for its pickup dates.
    To add only new files, use :func:`merge_late_trips`.
    """
    raw_df = monitor.read("read_parquet", source)
    # Doing the last shuffle here keeps zone names out of it and collects the row counts in the
    # write tasks, whose metrics Spark counts only once even if they are retried.
    cleaned_df = monitor.transform(
        "clean_and_dedup", lambda: _rebalance_by_date(clean(raw_df, lenient_rules()))
    )
    enriched_df = monitor.transform(
        "enrich_join", lambda: zones.with_zones_and_boroughs(cleaned_df)
    )
    output_df = monitor.transform(
        "derive_fields",
        lambda: add_date_outbox_columns(enriched_df, monitor.started_at),
    )
    monitor.write(
        "write_parquet", lambda: outbox.replace_partitions(output_df, arranged=True)
    )
    return monitor.finish()


def merge_late_trips(
    trips: DataFrame,
    zones: ZoneLookup,
    outbox: PartitionedTable,
    *,
    report_all: bool = False,
) -> DataFrame:
    """Append trips missing from the outbox, however late, and return row counts per date.

    Duplicates share a pickup date, so deduplication reads only the key columns of the partitions
    that ``trips`` covers. The merge is append-only and idempotent, even after an interrupted run.
    The report covers those dates, or every date in the outbox if ``report_all`` is set.
    """
    loaded_at = datetime.now(UTC)
    rules = lenient_rules()
    valid_df = trips.filter(all_of(rules.conditions.values()))
    rows_per_date = count_rows_by_partition(valid_df, pickup_date())
    existing_df = read_candidate_duplicates(outbox, valid_df, rows_per_date)
    new_df = zones.with_zones_and_boroughs(
        _rebalance_by_date(deduplicate_against_stored(valid_df, existing_df, rules.key))
    )
    outbox.append(add_date_outbox_columns(new_df, loaded_at), arranged=True)

    is_added = col("ingested_at") == format_load_time(loaded_at)
    return (
        outbox.read(None if report_all else rows_per_date)
        .groupBy("pickup_date")
        .agg(
            count_if(~is_added).alias("rows_before"),
            count_if(is_added).alias("rows_added"),
            count("*").alias("rows_after"),
        )
    )


def _rebalance_by_date(trips: DataFrame) -> DataFrame:
    return rebalance_by(trips.withColumn("pickup_date", pickup_date()), "pickup_date")
