"""Queries that run the batch jobs against the tables in a data directory.

Each query runs its job in a new scratch directory under the shared checkpoint directory and
returns the job's output. This previews a job without modifying production tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode, when

from cabstand.functions.trips import trip_seconds
from cabstand.operators.cleaning import clean
from cabstand.operators.deliveries import split_by_manifest
from cabstand.operators.enrich import ZoneLookup, format_load_time, to_file_outbox_rows
from cabstand.operators.rules import strict_rules
from cabstand.operators.tallies import add_file_row_counts
from cabstand.plans import (
    compaction,
    maintenance,
    quality_gates,
    rebuild,
    summaries,
    trip_tables,
)
from cabstand.plans.incremental import IncrementalJob, store_trips
from cabstand.plans.monitor import RunMonitor
from cabstand.schemas import RECORD_ID, TRIPS_SCHEMA
from cabstand.scratch import materialize, new_scratch_path
from cabstand.sources.by_file import FilePartitionedTable
from cabstand.sources.inbox import TableInbox
from cabstand.sources.outbox import compacted_outbox, date_outbox, file_outbox
from cabstand.sources.state import Manifest, RunLog
from cabstand.sources.tables import read_table, read_tables
from cabstand.sources.versioned import VersionedTable


def trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips as the incremental job would write them, without writing anything."""
    trips, zones = read_tables(spark, data_dir, "trips", "zones")
    cleaned_df = clean(trips, strict_rules())
    return to_file_outbox_rows(cleaned_df, ZoneLookup(zones)).drop("ingested_at")


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips an incremental run appends, given the stored manifest and validation log."""
    job = _job_with_stored_manifest(spark, data_dir)
    job.validation_log.adopt(read_table(spark, data_dir, "validation_log"))
    return job.outbox.read(job.run().loaded)


def ingest_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files an incremental run rejects, with the reason and total rejection count."""
    job = _job_with_stored_manifest(spark, data_dir)
    job.validation_log.adopt(read_table(spark, data_dir, "validation_log"))
    is_new = col("logged_at") == lit(job.run().loaded_at)
    return (
        job.validation_log.entries()
        .groupBy("filename")
        .agg(
            F.max(when(is_new, col("reason"))).alias("reason"),
            count("*").alias("times_rejected"),
        )
        .dropna(subset="reason")
    )


def ingest_manifest_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest after an incremental run, flagging the entries that run added."""
    job = _job_with_stored_manifest(spark, data_dir)
    report = job.run()
    return job.manifest.entries().withColumns(
        {
            "is_new": col("processed_at") == lit(report.loaded_at),
            "last_processed": lit(job.manifest.last_processed()),
        }
    )


def rebuild_overwrite_touched_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild from processed files, then from new files, and report which run wrote each date."""
    trips, manifest, zones = read_tables(
        spark, data_dir, "trips", "processed_files", "zones"
    )
    processed_df, new_df = split_by_manifest(trips, manifest)
    lookup = ZoneLookup(zones)
    outbox = date_outbox(spark, new_scratch_path(spark, "outbox"))
    rebuild.rebuild_dates(lambda: processed_df, lookup, outbox, RunMonitor("initial"))
    rerun_monitor = RunMonitor("incremental")
    rebuild.rebuild_dates(lambda: new_df, lookup, outbox, rerun_monitor)

    run_no = when(
        col("ingested_at") == format_load_time(rerun_monitor.started_at), 2
    ).otherwise(1)
    return (
        outbox.read()
        .groupBy("pickup_date")
        .agg(
            F.max(run_no).alias("written_by_run"),
            count("*").alias("trip_count"),
            F.sum(trip_seconds()).alias("total_seconds"),
        )
    )


def rebuild_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-stage row counts and durations of a full rebuild, read back from the run log."""
    zones, previous_runs = read_tables(spark, data_dir, "zones", "run_log")
    run_log = RunLog(spark, new_scratch_path(spark, "state"))
    run_log.adopt(previous_runs)
    run = rebuild.rebuild_dates(
        lambda: read_table(spark, data_dir, "trips"),
        ZoneLookup(zones),
        date_outbox(spark, new_scratch_path(spark, "outbox")),
        RunMonitor("initial"),
    )
    run_seq = run_log.record(run)
    return (
        run_log.entries()
        .filter(col("run_seq") == run_seq)
        .select("*", posexplode("stages").alias("position", "step"))
        .select(
            "run_id",
            "run_type",
            (col("position") + 1).alias("stage_no"),
            "step.stage",
            "step.row_count",
            "step.elapsed_seconds",
            "total_elapsed_seconds",
        )
    )


def merge_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per date before and after merging new files into a rebuilt outbox."""
    trips, manifest, zones = read_tables(
        spark, data_dir, "trips", "processed_files", "zones"
    )
    processed_df, new_df = split_by_manifest(trips, manifest)
    lookup = ZoneLookup(zones)
    outbox = date_outbox(spark, new_scratch_path(spark, "outbox"))
    rebuild.rebuild_dates(lambda: processed_df, lookup, outbox, RunMonitor())
    return rebuild.merge_late_trips(new_df, lookup, outbox, report_all=True)


def quarantine_dropped_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the strict rules drop, with the reason, read back from the quarantine."""
    trips = read_table(spark, data_dir, "trips")
    result = quality_gates.quarantine(
        trips, strict_rules(), new_scratch_path(spark, "quarantine")
    )
    return result.quarantined.select(
        "source_file", "row_index", "reason", "duplicate_of"
    )


def replay_quarantined_trips(
    spark: SparkSession, data_dir: str, disabled_rule: str = "passengers"
) -> DataFrame:
    """Return the rows that move between the kept and quarantine tables when a rule is disabled."""
    trips = read_table(spark, data_dir, "trips")
    rules = strict_rules()
    initial_path = new_scratch_path(spark, "quarantine")
    replay_path = new_scratch_path(spark, "quarantine")
    initial_result = quality_gates.quarantine(
        trips, rules, initial_path, mark_copies=True
    )
    _, moved_df = quality_gates.replay_quarantine(
        initial_result, rules, disabled_rule, replay_path
    )
    return moved_df.select(*RECORD_ID, "movement", "passenger_count", "total_amount")


def audit_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run write-audit-publish on the cleaned trips and return the audit report."""
    rules = strict_rules()
    cleaned_df = clean(read_table(spark, data_dir, "trips"), rules)
    table = VersionedTable(spark, new_scratch_path(spark, "clean-trips"), TRIPS_SCHEMA)
    return quality_gates.write_audit_publish(cleaned_df, rules, table)


def upsert_resent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's latest values after upserting the processed files, then the new ones."""
    trips, inbox, manifest = read_tables(
        spark, data_dir, "trips", "inbox_files", "processed_files"
    )
    table = trip_tables.LatestTrips(spark, new_scratch_path(spark, "latest-trips"))
    for batch_df in split_by_manifest(trips, manifest):
        table.upsert(batch_df, inbox)
    return table.read_with_actions()


def append_unseen_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that new files add to a table seeded from the processed files."""
    processed_df, new_df = split_by_manifest(
        *read_tables(spark, data_dir, "trips", "processed_files")
    )
    table = trip_tables.FirstSeenTrips(
        spark, new_scratch_path(spark, "first-seen-trips")
    )
    table.adopt(processed_df)
    return table.read(appended_at=table.append_unseen(new_df))


def trip_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each trip across deliveries, read back from the history table."""
    trips, inbox = read_tables(spark, data_dir, "trips", "inbox_files")
    return trip_tables.write_revision_history(
        trips, inbox, new_scratch_path(spark, "history")
    ).read()


def roll_back_replaced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back replaced files and report row and manifest entry counts per processed file."""
    trips, zones, inbox, manifest_df = read_tables(
        spark, data_dir, "trips", "zones", "inbox_files", "processed_files"
    )
    processed_df, _ = split_by_manifest(trips, manifest_df)
    outbox = _build_outbox(processed_df, zones)
    manifest = Manifest(spark, new_scratch_path(spark, "state"))
    manifest.adopt(manifest_df)

    before_df = add_file_row_counts(
        manifest_df.select("filename").distinct(), rows_before=outbox.read()
    )
    before_df = materialize(before_df, "stored-rows")
    is_rolled_back = col("filename").isin(
        maintenance.roll_back_replaced(outbox, manifest, inbox)
    )
    return add_file_row_counts(
        before_df.select(
            "filename", is_rolled_back.alias("rolled_back"), "rows_before"
        ),
        rows_after=outbox.read(),
        entries_after=manifest.entries(),
    )


def compact_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact an outbox of all trips and count trips, source files and data files per date."""
    outbox = _build_outbox(*read_tables(spark, data_dir, "trips", "zones"))
    compacted = compacted_outbox(spark, new_scratch_path(spark, "compacted"))
    compaction.compact(outbox, compacted)
    return compaction.summarize_layout_by_date(compacted)


def daily_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the summary table of cleaned trips by date and pickup zone."""
    trips, zones = read_tables(spark, data_dir, "trips", "zones")
    cleaned_df = clean(trips, strict_rules())
    path = new_scratch_path(spark, "daily-summary")
    return summaries.write_daily_zone_summary(
        cleaned_df, ZoneLookup(zones), path
    ).read()


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips per month and overall from stored HyperLogLog sketches."""
    counter = summaries.DistinctTripCounter(spark, new_scratch_path(spark, "sketches"))
    counter.add_files(read_table(spark, data_dir, "trips"))
    return counter.estimates()


def _job_with_stored_manifest(spark: SparkSession, data_dir: str) -> IncrementalJob:
    inbox = TableInbox(*read_tables(spark, data_dir, "inbox_files", "trips"))
    zones = ZoneLookup(read_table(spark, data_dir, "zones"))
    outbox_dir = new_scratch_path(spark, "outbox")
    state_dir = new_scratch_path(spark, "state")
    job = IncrementalJob(spark, inbox, zones, outbox_dir, state_dir)
    job.manifest.adopt(read_table(spark, data_dir, "processed_files"))
    return job


def _build_outbox(trips: DataFrame, zones: DataFrame) -> FilePartitionedTable:
    spark = trips.sparkSession
    outbox = file_outbox(spark, new_scratch_path(spark, "outbox"))
    store_trips(trips, ZoneLookup(zones), outbox, strict_rules())
    return outbox
