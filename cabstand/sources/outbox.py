"""Output tables (outboxes) for cleaned, enriched trips."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cabstand.schemas import DATE_OUTBOX_SCHEMA, FILE_OUTBOX_SCHEMA
from cabstand.sources.by_file import FilePartitionedTable
from cabstand.sources.partitioned import PartitionedTable
from cabstand.sources.versioned import VersionedTable


def file_outbox(spark: SparkSession, path: str) -> FilePartitionedTable:
    """Return the incremental job's outbox, a plain Parquet table partitioned by source file."""
    return FilePartitionedTable(spark, path, FILE_OUTBOX_SCHEMA)


def compacted_outbox(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of compacted :func:`file_outbox` rows, partitioned for queries by pickup date."""
    return VersionedTable(spark, path, FILE_OUTBOX_SCHEMA, "pickup_date")


def date_outbox(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the full job's outbox, a plain Parquet table partitioned by pickup date."""
    return PartitionedTable(spark, path, DATE_OUTBOX_SCHEMA, "pickup_date")
