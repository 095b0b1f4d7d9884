"""Readers for job state that an installation saved as JSON documents.

Truncated or otherwise malformed documents are treated as empty, with no partial recovery.
In a valid document, missing or unparseable values become null and unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    posexplode_outer,
    when,
    xxhash64,
)

from cabstand.functions.casts import parse_timestamp, parse_whole_number
from cabstand.functions.json_text import json_list, parse_json_object
from cabstand.schemas import STATE_DOCUMENTS_SCHEMA
from cabstand.session import configure_session
from cabstand.sources import files
from cabstand.sources.tables import small_table

MANIFEST_DOCUMENT = "manifest.json"
VALIDATION_LOG_DOCUMENT = "validation_log.json"
RUN_LOG_DOCUMENT = "performance_log.json"


def read_documents(spark: SparkSession, *paths: str) -> DataFrame:
    """Read each JSON file as one row with ``doc_id``, ``doc_name``, ``saved_at`` and ``body``."""
    if not paths:
        return small_table(spark, [], STATE_DOCUMENTS_SCHEMA)
    raw_df = configure_session(spark).read.text(
        [files.escape_glob(path) for path in paths], wholetext=True
    )
    return raw_df.select(
        xxhash64("_metadata.file_path").alias("doc_id"),
        col("_metadata.file_name").alias("doc_name"),
        col("_metadata.file_modification_time").alias("saved_at"),
        col("value").alias("body"),
    )


def parse_manifest_entries(documents: DataFrame) -> DataFrame:
    """Parse manifests into one row per loaded file. An empty manifest yields a row with ``entry_no`` 0."""
    header = parse_json_object(
        col("body"), "processed_files", "last_processed", "last_update"
    )
    is_readable = col("header").isNotNull()
    manifests = (
        _filter_documents(documents, MANIFEST_DOCUMENT)
        .select("doc_id", header.alias("header"))
        .select(
            "doc_id",
            is_readable.alias("readable"),
            when(is_readable, col("header.last_processed"))
            .otherwise("")
            .alias("last_processed"),
            parse_timestamp(col("header.last_update")).alias("last_update"),
            "header.processed_files",
        )
    )
    entries = _explode_json_array(
        manifests,
        "processed_files",
        "entry",
        ["filename", "row_count", "processed_at"],
        outer=True,
    )
    return entries.select(
        "doc_id",
        "entry_no",
        "readable",
        "entry.filename",
        parse_whole_number(col("entry.row_count")).alias("row_count"),
        parse_timestamp(col("entry.processed_at")).alias("processed_at"),
        "last_processed",
        "last_update",
    )


def parse_rejection_entries(documents: DataFrame) -> DataFrame:
    """Parse validation logs into one row per rejection."""
    logs = _filter_documents(documents, VALIDATION_LOG_DOCUMENT)
    return _explode_json_array(
        logs, "body", "entry", ["filename", "reason", "timestamp"]
    ).select(
        "doc_id",
        "entry_no",
        "entry.filename",
        "entry.reason",
        parse_timestamp(col("entry.timestamp")).alias("logged_at"),
    )


def parse_run_stages(documents: DataFrame) -> DataFrame:
    """Parse run logs into one row per stage. A run with no stages yields a row with ``stage_no`` 0."""
    logs = _filter_documents(documents, RUN_LOG_DOCUMENT)
    runs = _explode_json_array(
        logs, "body", "run", ["run_id", "run_type", "total_elapsed_seconds", "stages"]
    )
    stages = _explode_json_array(
        runs.select("doc_id", "run_no", "run.*"),
        "stages",
        "stage",
        ["stage", "elapsed_seconds", "row_count", "notes"],
        outer=True,
    )
    return stages.select(
        "doc_id",
        "run_no",
        "stage_no",
        "run_id",
        "run_type",
        _parse_seconds("total_elapsed_seconds").alias("total_elapsed_seconds"),
        "stage.stage",
        _parse_seconds("stage.elapsed_seconds").alias("elapsed_seconds"),
        parse_whole_number(col("stage.row_count")).alias("row_count"),
        "stage.notes",
    )


def _filter_documents(documents: DataFrame, doc_name: str) -> DataFrame:
    return documents.filter(col("doc_name") == doc_name).select("doc_id", "body")


def _parse_seconds(column: str) -> Column:
    return col(column).try_cast("double")


def _explode_json_array(
    df: DataFrame,
    column: str,
    struct_name: str,
    fields: list[str],
    *,
    outer: bool = False,
) -> DataFrame:
    """Explode a JSON array column into one ``struct_name`` struct per element, numbered from 1.

    With ``outer``, rows with no elements are kept and numbered 0.
    """
    explode = posexplode_outer if outer else posexplode
    other_columns = [name for name in df.columns if name != column]
    elements = df.select(
        *other_columns, explode(json_list(col(column))).alias("_position", "_text")
    )
    return elements.select(
        *other_columns,
        coalesce(col("_position") + 1, lit(0)).alias(f"{struct_name}_no"),
        parse_json_object(col("_text"), *fields).alias(struct_name),
    )
