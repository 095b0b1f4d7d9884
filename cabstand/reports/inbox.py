"""Reports on inbox files and their load and validation history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    struct,
    when,
)

from cabstand.functions.text import lower_case
from cabstand.operators.tallies import add_file_row_counts
from cabstand.operators.validation import is_trip_file, find_new_files


def next_run_preview(
    listing: DataFrame, manifest: DataFrame, validation_log: DataFrame, trips: DataFrame
) -> DataFrame:
    """List the files pending for the next incremental run, with row and rejection counts."""
    pending_files = find_new_files(listing, manifest).select("filename")
    # The unpartitioned window is safe: it has one row per pending file, regardless of trip volume.
    load_order = row_number().over(Window.orderBy("filename"))
    return add_file_row_counts(
        pending_files, raw_rows=trips, times_rejected=validation_log
    ).select("filename", load_order.alias("load_order"), "raw_rows", "times_rejected")


def load_status(
    manifest: DataFrame, validation_log: DataFrame, outbox: DataFrame
) -> DataFrame:
    """Return the latest load, rejections and outbox row count of each loaded or rejected file."""
    loads = manifest.groupBy("filename").agg(
        count("*").alias("manifest_entries"),
        max_by("row_count", struct("processed_at", "row_count")).alias("row_count"),
        F.max("processed_at").alias("processed_at"),
    )
    rejections = validation_log.groupBy("filename").agg(
        count("*").alias("rejections"),
        F.max(struct("logged_at", "reason")).reason.alias("reason"),
    )
    known_files = loads.join(rejections, "filename", "full").fillna(
        0, ["manifest_entries", "rejections"]
    )
    return add_file_row_counts(known_files, outbox_rows=outbox)


def manifest_reconciliation(
    manifest: DataFrame, listing: DataFrame, trips: DataFrame
) -> DataFrame:
    """Reconcile each file's latest manifest entry with its current state in the inbox."""
    manifest_summary = manifest.groupBy("filename").agg(
        count("*").alias("manifest_entries"),
        F.max(struct("processed_at", "row_count")).alias("latest"),
    )
    is_loaded = col("manifest_entries").isNotNull()
    in_inbox = col("modified_at").isNotNull()
    known_files = manifest_summary.join(listing, "filename", "full").filter(
        is_loaded | is_trip_file()
    )
    finding = (
        when(~is_loaded, "not_loaded")
        .when(~in_inbox, "gone")
        .when(col("latest.row_count") != col("raw_rows"), "count_differs")
        .when(col("modified_at") > col("latest.processed_at"), "modified")
        .otherwise("ok")
    )
    return add_file_row_counts(known_files, raw_rows=trips).select(
        "filename",
        coalesce("manifest_entries", lit(0)).alias("manifest_entries"),
        col("latest.row_count").alias("recorded_rows"),
        when(in_inbox, col("raw_rows")).alias("current_rows"),
        finding.alias("finding"),
    )


def rejection_history(
    validation_log: DataFrame, manifest: DataFrame, listing: DataFrame
) -> DataFrame:
    """Summarize each file's rejections and its outcome: loaded, waiting or withdrawn."""
    rejections = (
        validation_log.distinct()
        .groupBy("filename")
        .agg(
            count("*").alias("rejections"),
            count_distinct("reason").alias("distinct_reasons"),
            F.min("logged_at").alias("first_rejected"),
            F.max("logged_at").alias("last_rejected"),
            F.max(struct("logged_at", "reason")).reason.alias("last_reason"),
        )
    )
    loads = manifest.groupBy("filename").agg(F.max("processed_at").alias("last_loaded"))
    outcome = (
        when(col("last_loaded") > col("last_rejected"), "loaded")
        .when(col("modified_at").isNotNull(), "waiting")
        .otherwise("withdrawn")
    )
    return (
        rejections.join(loads, "filename", "left")
        .join(listing, "filename", "left")
        .select(*rejections.columns, outcome.alias("outcome"))
    )


def schema_drift(inbox_files: DataFrame) -> DataFrame:
    """Return the columns in which each readable trip file differs from the baseline schema.

    The baseline schema consists of the columns present in more than half of the files, each with
    its most frequent type.
    """
    readable_files = inbox_files.filter(
        is_trip_file() & col("file_columns").isNotNull()
    )
    actual_columns = (
        readable_files.select(
            "filename", posexplode("file_columns").alias("position", "column")
        )
        .select("filename", "position", "column.*")
        .dropna(subset=["column_name", "column_type"])
        .groupBy("filename", "column_name")
        .agg(lower_case(max_by("column_type", "position")).alias("file_type"))
    )
    most_frequent_type = min_by("file_type", struct(-col("count"), "file_type"))
    baseline_columns = (
        actual_columns.groupBy("column_name", "file_type")
        .count()
        .groupBy("column_name")
        .agg(F.sum("count").alias("files"), most_frequent_type.alias("usual_type"))
        .filter(col("files") * 2 > readable_files.select(count("*")).scalar())
    )
    # Safe to collect into one array: the baseline has at most twice the average file's columns.
    baseline_schema = baseline_columns.select(
        collect_list(struct("column_name", "usual_type"))
    ).scalar()
    expected_columns = readable_files.withColumn("usual", baseline_schema).select(
        "filename", inline("usual")
    )
    drift_type = (
        when(col("file_type").isNull(), "missing")
        .when(col("usual_type").isNull(), "added")
        .otherwise("retyped")
    )
    return (
        expected_columns.join(actual_columns, ["filename", "column_name"], "full")
        .filter(~col("file_type").eqNullSafe(col("usual_type")))
        .select(
            "filename",
            "column_name",
            drift_type.alias("drift"),
            "usual_type",
            "file_type",
        )
    )
