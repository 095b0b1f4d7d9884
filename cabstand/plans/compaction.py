"""Maintain a compacted copy of the incremental job's outbox, with few files per pickup date.

An index records the dates in each outbox partition as of the last compaction, so a run reads only
the partitions written since then and rewrites only the affected dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    input_file_name,
    isnull,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from cabstand.functions.trips import trip_seconds
from cabstand.operators.skew import broadcast_if_small
from cabstand.schemas import BIGINT, DATE, STRING, build_schema
from cabstand.scratch import materialize
from cabstand.sources import files
from cabstand.sources.by_file import FilePartitionedTable
from cabstand.sources.tables import count_rows_by_partition
from cabstand.sources.versioned import VersionedTable

_CHECKSUM_TYPE = DecimalType(38, 0)
_INDEX_SCHEMA = build_schema(
    partition=STRING,
    stamp=BIGINT,
    pickup_date=DATE,
    rows=BIGINT,
    checksum=_CHECKSUM_TYPE,
    source_file=STRING,
)
_PARTITION_STAMP_COLUMNS = ["partition", "stamp"]


class CompactionError(RuntimeError):
    """Raised when the rewritten date partitions do not match the outbox's row count and checksum."""


def compact(outbox: FilePartitionedTable, compacted: VersionedTable) -> list[str]:
    """Incrementally update ``compacted`` and return the dates that changed.

    Loads, rollbacks and zone renames all count as changes. The new version is published atomically,
    and only if the rewritten dates match the outbox's row count and checksum.
    """
    index = VersionedTable(
        outbox.spark, files.join(compacted.path, "_index"), _INDEX_SCHEMA
    )
    previous_index = index.read_version(
        index.version(int(compacted.current().notes.get("index", 0)))
    )
    stamps = materialize(outbox.stamps(), "stamps")
    changed_partitions = [
        row.partition
        for row in stamps.join(
            previous_index, _PARTITION_STAMP_COLUMNS, "left_anti"
        ).collect()
    ]
    new_entries = materialize(
        _build_index(outbox, changed_partitions).join(stamps, "partition"), "dates"
    ).to(_INDEX_SCHEMA)
    stale_entries = previous_index.join(stamps, _PARTITION_STAMP_COLUMNS, "left_anti")
    dates = sorted(
        count_rows_by_partition(new_entries.union(stale_entries), "pickup_date")
    )
    if not dates:
        return []

    index.replace_all(
        previous_index.join(stamps, _PARTITION_STAMP_COLUMNS, "semi").union(new_entries)
    )
    # An index entry with a null source_file belongs to a file that has a dedicated partition.
    file_partition = coalesce(outbox.partition_of("source_file"), "partition")
    stale_partitions = stale_entries.select(
        file_partition.alias("partition")
    ).distinct()
    is_stale = outbox.partition_of("source_file") == col("partition")
    retained = compacted.read(dates).join(
        broadcast_if_small(stale_partitions, stale_partitions.count()),
        is_stale,
        "left_anti",
    )
    merged = retained.union(outbox.read_partitions(changed_partitions))
    staged = compacted.stage(merged, index=str(index.current().number))

    affected_entries = index.read().filter(col("pickup_date").isin(dates))
    expected = affected_entries.agg(
        zeroifnull(F.sum("rows")), F.sum("checksum")
    ).first()
    actual = compute_fingerprint(compacted.read_version(staged))
    if expected != actual:
        raise CompactionError(
            f"The outbox has {expected}, but its rewritten copy has {actual}."
        )
    compacted.publish(compacted.on_top(staged, clear=dates))
    return dates


def summarize_layout_by_date(outbox: VersionedTable) -> DataFrame:
    """Return the trip, source file and data file counts and the total trip seconds per pickup date."""
    return (
        outbox.read()
        .withColumn("data_file", input_file_name())
        .groupBy("pickup_date", "source_file", "data_file")
        .agg(count("*").alias("trips"), F.sum(trip_seconds()).alias("seconds"))
        .groupBy("pickup_date")
        .agg(
            F.sum("trips").alias("trip_count"),
            count_distinct("source_file").alias("source_files"),
            F.sum("seconds").alias("total_seconds"),
            count_distinct("data_file").alias("data_files"),
        )
    )


def compute_fingerprint(df: DataFrame) -> Row:
    """Return the row count and sum of row hashes. Both are order-independent and shuffle no rows."""
    return df.agg(*_fingerprint_aggregates(df.columns)).first()


def _fingerprint_aggregates(columns: list[str]) -> list[Column]:
    # xxhash64 skips nulls, so include null flags to distinguish (x, null) from (null, x).
    row_hash = xxhash64(*columns, *(isnull(name) for name in columns))
    return [
        count("*").alias("rows"),
        F.sum(row_hash.cast(_CHECKSUM_TYPE)).alias("checksum"),
    ]


def _build_index(outbox: FilePartitionedTable, partitions: list[str]) -> DataFrame:
    trips = outbox.read_with_partition(partitions)
    grouped = trips.groupBy("partition", "source_file", "pickup_date")
    return grouped.agg(*_fingerprint_aggregates(outbox.schema.names))
