"""Maintenance of the incremental job's outbox: rollback, zone name refresh and recovery."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from cabstand.functions.logic import any_of
from cabstand.operators.enrich import ZoneLookup
from cabstand.operators.skew import broadcast_if_small
from cabstand.operators.tallies import add_file_row_counts
from cabstand.scratch import materialize
from cabstand.sources.by_file import FilePartitionedTable
from cabstand.sources.state import Manifest

_ZONE_NAME_COLUMNS = ("pickup_zone", "dropoff_zone")


def find_replaced_files(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the ``filename`` of each file that was modified after its latest load."""
    return (
        manifest.groupBy("filename")
        .agg(F.max("processed_at").alias("processed_at"))
        .join(listing, "filename")
        .filter(col("modified_at") > col("processed_at"))
        .select("filename")
    )


def roll_back(
    outbox: FilePartitionedTable, manifest: Manifest, filenames: Collection[str]
) -> None:
    """Remove files from the outbox and the manifest, so that the next run reloads them.

    The manifest is updated last, so rerunning after an interruption completes the rollback. No
    trips are read or rewritten.
    """
    if filenames:
        outbox.clear_files(filenames)
        manifest.forget(filenames)


def roll_back_replaced(
    outbox: FilePartitionedTable, manifest: Manifest, listing: DataFrame
) -> list[str]:
    """Roll back the files that were replaced after loading, and return their names."""
    filenames = sorted(
        name for (name,) in find_replaced_files(manifest.entries(), listing).collect()
    )
    roll_back(outbox, manifest, filenames)
    return filenames


def refresh_zone_names(outbox: FilePartitionedTable, zones: ZoneLookup) -> DataFrame:
    """Update the stored zone names from a changed lookup, leaving all other columns unchanged.

    A first pass over the location and zone name columns finds the files with stale names, and only
    those are rewritten, without a shuffle. Returns ``outbox_rows``, ``changed_rows`` and
    ``unnamed_rows`` per file.
    """
    outbox.finish_rewrite()
    previous_cols = {name: f"previous_{name}" for name in _ZONE_NAME_COLUMNS}
    is_changed = any_of(
        ~col(new).eqNullSafe(col(old)) for new, old in previous_cols.items()
    )
    has_null_zone = any_of(col(name).isNull() for name in _ZONE_NAME_COLUMNS)
    report = materialize(
        zones.with_zones(outbox.read().withColumnsRenamed(previous_cols))
        .groupBy("source_file")
        .agg(
            count("*").alias("outbox_rows"),
            count_if(is_changed).alias("changed_rows"),
            count_if(has_null_zone).alias("unnamed_rows"),
        ),
        "zone-changes",
    )
    stale_files = [
        row.source_file for row in report.filter(col("changed_rows") > 0).collect()
    ]
    if stale_files:
        outbox.replace_files(zones.with_zones(outbox.read(stale_files)), arranged=True)
    return report


def recover_lost_manifest(
    appended_trips: DataFrame,
    raw_trips: DataFrame,
    outbox: FilePartitionedTable,
    manifest: Manifest,
) -> DataFrame:
    """Recover from an append-mode outbox in which files were loaded more than once.

    For each file in ``appended_trips``, writes all rows of its latest load to ``outbox`` and, if it
    has no manifest entry, adds one with that load's timestamp and its row count in ``raw_trips``.
    Recovery is idempotent. Returns ``filename``, ``loads_found`` and ``rows_before`` per file.
    """
    load_stats = materialize(
        appended_trips.groupBy("source_file", "ingested_at")
        .count()
        .groupBy(col("source_file").alias("filename"))
        .agg(
            F.max("ingested_at").alias("processed_at"),
            count("*").alias("loads_found"),
            F.sum("count").alias("rows_before"),
        ),
        "loads",
    )
    is_same_file = col("source_file") == col("filename")
    is_latest_load = is_same_file & col("ingested_at").eqNullSafe(col("processed_at"))
    outbox.replace_files(
        appended_trips.join(
            broadcast_if_small(load_stats, load_stats.count()), is_latest_load, "semi"
        )
    )
    unrecorded_files = load_stats.join(manifest.entries(), "filename", "left_anti")
    manifest.adopt(add_file_row_counts(unrecorded_files, row_count=raw_trips))
    return load_stats.drop("processed_at")
