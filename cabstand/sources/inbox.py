"""Readers for the inbox of trip files delivered by fleets."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    raise_error,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import ArrayType, IntegralType, StructType

from cabstand.functions.times import timestamp_from_nanos
from cabstand.operators.conform import conform_and_union
from cabstand.operators.skew import broadcast_if_small
from cabstand.schemas import (
    DROPOFF,
    FILE_COLUMNS_TYPE,
    PICKUP,
    STRING,
    TIMESTAMP,
    TRIPS_SCHEMA,
    build_schema,
)
from cabstand.session import configure_session
from cabstand.sources import files, small_files
from cabstand.sources.footers import EntryMetadata, FileLayout, inspect_entries
from cabstand.sources.tables import small_table

_FILENAME_SCHEMA = build_schema(filename=STRING)
_LISTING_SCHEMA = build_schema(*_FILENAME_SCHEMA, modified_at=TIMESTAMP)
_DESCRIPTION_SCHEMA = build_schema(
    *_FILENAME_SCHEMA, file_columns=FILE_COLUMNS_TYPE, read_error=STRING
)
_LAYOUT_SCHEMA = build_schema(
    filename=ArrayType(STRING), file_columns=FILE_COLUMNS_TYPE, read_error=STRING
)


class Inbox(Protocol):
    """Interface for listing, inspecting and reading delivered files."""

    def names(self) -> DataFrame:
        """Return the ``filename`` of every entry."""

    def describe(self, names: Sequence[str]) -> DataFrame:
        """Return ``filename`` and either ``file_columns`` or ``read_error`` for the given entries."""

    def row_counts(self, names: Sequence[str]) -> dict[str, int]:
        """Return the row count of each given entry without reading any trip columns."""

    def read(self, names: Sequence[str]) -> DataFrame:
        """Read the given entries, with the standard trip columns first."""

    def damaged(self, names: Sequence[str]) -> dict[str, str]:
        """Return an error message for each given entry that has a schema but cannot be fully read."""


@dataclass(frozen=True)
class TableInbox:
    """An inbox backed by two landed tables: one of file entries and one of trip rows."""

    entries: DataFrame
    trips: DataFrame

    def names(self) -> DataFrame:
        return self.entries.select("filename")

    def describe(self, names: Sequence[str]) -> DataFrame:
        return self.entries.filter(col("filename").isin(list(names))).to(
            _DESCRIPTION_SCHEMA
        )

    def row_counts(self, names: Sequence[str]) -> dict[str, int]:
        counts = self.read(names).groupBy("source_file").count()
        return dict.fromkeys(names, 0) | dict(counts.collect())

    def read(self, names: Sequence[str]) -> DataFrame:
        return self.trips.filter(col("source_file").isin(list(names)))

    def damaged(self, names: Sequence[str]) -> dict[str, str]:
        """Return no errors, since a table read failure cannot be attributed to a single entry."""
        return {}


class FolderInbox:
    """An inbox backed by a folder of Parquet files or part-file folders, each with its own schema.

    A missing folder is treated as an empty inbox.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = configure_session(spark)
        self._path = path
        self._entries: dict[str, EntryMetadata] = {}
        self._layouts: dict[str, FileLayout] = {}

    def names(self) -> DataFrame:
        names = files.list_names(self._spark, self._path)
        return small_table(self._spark, [(name,) for name in names], _FILENAME_SCHEMA)

    def listing(self) -> DataFrame:
        """Return the ``filename`` and ``modified_at`` of every entry."""
        modification_times = files.get_modification_times(self._spark, self._path)
        return small_table(self._spark, modification_times.items(), _LISTING_SCHEMA)

    def name_of(self, path: str) -> str | None:
        """Return the entry name for ``path``, or None if it is not directly under this inbox."""
        parent, _, name = files.qualify_path(self._spark, path).rpartition("/")
        return (
            name
            if parent == files.qualify_path(self._spark, self._path).rstrip("/")
            else None
        )

    def describe(self, names: Sequence[str]) -> DataFrame:
        entries = inspect_entries(self._spark, self._path, names, self._layouts)
        self._entries |= entries
        rows = [
            (group, layout.columns(), layout.error)
            for layout, group in _group_by_layout(entries).items()
        ]
        layouts = small_table(self._spark, rows, _LAYOUT_SCHEMA)
        return layouts.withColumn("filename", explode("filename"))

    def row_counts(self, names: Sequence[str]) -> dict[str, int]:
        return {name: entry.rows for name, entry in self._readable(names).items()}

    def read(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return small_table(self._spark, [], TRIPS_SCHEMA)
        small_groups, scan_groups = (
            _group_by_layout(entries).items() for entries in self._by_size(names)
        )
        return conform_and_union(
            [self._small_records(group, layout) for layout, group in small_groups]
            + [self._records(group, layout) for layout, group in scan_groups]
        )

    def damaged(self, names: Sequence[str]) -> dict[str, str]:
        """Find all corrupt entries in one pass by decoding every column and continuing past errors."""
        _, unchecked = self._by_size(names)
        if not unchecked:
            return {}

        def scan_all_columns(layout: FileLayout, group: Sequence[str]) -> DataFrame:
            escaped_names = (name.replace("`", "``") for name in layout.schema.names)
            has_null = " OR ".join(f"`{name}` IS NULL" for name in escaped_names)
            scan = self._scan(group, layout.schema, tolerant=True)
            return scan.selectExpr(
                "_metadata.file_path AS _part", f"{has_null} AS _has_null"
            )

        scans = (
            scan_all_columns(layout, group)
            for layout, group in _group_by_layout(unchecked).items()
        )
        # _has_null is collected only to stop Spark from pruning the columns it references.
        part_row_counts = (
            reduce(DataFrame.union, scans).groupBy("_part", "_has_null").count()
        )
        missing_counts = self.row_counts(list(unchecked))
        for name, _, count in part_row_counts.select(
            self._entry_of_part(), "_has_null", "count"
        ).collect():
            missing_counts[name] -= count
        return {
            name: f"{missing} rows cannot be read."
            for name, missing in missing_counts.items()
            if missing
        }

    def _readable(self, names: Sequence[str]) -> dict[str, EntryMetadata]:
        if uncached := [name for name in names if name not in self._entries]:
            self._entries |= inspect_entries(
                self._spark, self._path, uncached, self._layouts
            )
        for name in names:
            if error := self._entries[name].layout.error:
                raise ValueError(f"Cannot read {name}: {error}")
        return {name: self._entries[name] for name in names}

    def _by_size(
        self, names: Sequence[str]
    ) -> tuple[dict[str, EntryMetadata], dict[str, EntryMetadata]]:
        """Split entries into small files to read in bulk and entries that need a Spark scan."""
        entries = self._readable(names)
        small_entries = {
            name: entry for name, entry in entries.items() if entry.is_small
        }
        return small_entries, {
            name: entry for name, entry in entries.items() if not entry.is_small
        }

    @cached_property
    def _arrow_url(self) -> str:
        return small_files.to_arrow_url(self._spark, self._path)

    def _small_records(self, names: Sequence[str], layout: FileLayout) -> DataFrame:
        """Read small files with Arrow, producing the same output as :meth:`_records`."""
        df = small_files.read_small_files(
            self._spark, self._arrow_url, names, layout.schema
        )
        derived_columns = {
            "source_file": col(small_files.PART_COLUMN),
            **_nanosecond_conversions(layout),
        }
        if not _has_row_index(layout.schema):
            derived_columns["row_index"] = col(small_files.POSITION_COLUMN)
        return df.withColumns(derived_columns).drop(
            small_files.PART_COLUMN, small_files.POSITION_COLUMN
        )

    def _scan(
        self, names: Sequence[str], schema: StructType, tolerant: bool = False
    ) -> DataFrame:
        patterns = [files.escape_glob(files.join(self._path, name)) for name in names]
        reader = self._spark.read.schema(schema).option("ignoreCorruptFiles", tolerant)
        return reader.parquet(*patterns, recursiveFileLookup=True)

    def _records(self, names: Sequence[str], layout: FileLayout) -> DataFrame:
        """Scan entries, adding ``source_file`` and, unless they already have one, ``row_index``."""
        file_path = col("_metadata.file_path")
        scan = self._scan(names, layout.schema)
        source_file = entry_name(
            inbox_relative_path(self._spark, self._path, file_path)
        )
        df = scan.withColumns(
            {"source_file": source_file, **_nanosecond_conversions(layout)}
        )
        if _has_row_index(layout.schema):
            return df

        df = df.withColumn("row_index", col("_metadata.row_index"))
        part_count = sum(self._entries[name].parts for name in names)
        if part_count <= len(names):
            return df
        part_window = Window.partitionBy("source_file").orderBy("_part")
        offset = F.sum("count").over(part_window) - col("count")
        offsets = self._part_sizes(scan).select("_part", offset.alias("_offset"))
        return (
            df.withColumn("_part", file_path)
            .join(broadcast_if_small(offsets, part_count), "_part")
            .withColumn("row_index", col("row_index") + col("_offset"))
            .drop("_part", "_offset")
        )

    def _part_sizes(self, scan: DataFrame) -> DataFrame:
        """Return the path (``_part``), ``source_file`` and row ``count`` of each non-empty part file."""
        parts = scan.select(col("_metadata.file_path").alias("_part"))
        return (
            parts.groupBy("_part")
            .count()
            .withColumn("source_file", self._entry_of_part())
        )

    def _entry_of_part(self) -> Column:
        return entry_name(inbox_relative_path(self._spark, self._path, col("_part")))


def _group_by_layout(
    entries: Mapping[str, EntryMetadata],
) -> dict[FileLayout, list[str]]:
    """Group entry names by layout, since Spark cannot mix column types within a single scan."""
    groups = defaultdict(list)
    for name, entry in entries.items():
        groups[entry.layout].append(name)
    return groups


def _nanosecond_conversions(layout: FileLayout) -> dict[str, Column]:
    return {
        name: timestamp_from_nanos(name)
        for name in {PICKUP, DROPOFF} & {*layout.nanoseconds}
    }


def _has_row_index(schema: StructType) -> bool:
    return "row_index" in schema.names and isinstance(
        schema["row_index"].dataType, IntegralType
    )


def inbox_relative_path(
    spark: SparkSession, inbox_path: str, file_path: Column
) -> Column:
    """Return a scanned file's path relative to the inbox, still percent-encoded."""
    prefix = files.to_url(spark, inbox_path).rstrip("/") + "/"
    # This runs for every row, and substr is much faster on binary values than on strings.
    relative_path = substr(
        file_path.cast("binary"), lit(len(prefix.encode()) + 1)
    ).cast("string")
    outside_inbox_error = raise_error(
        concat(file_path, lit(f" does not lie below {prefix}"))
    )
    return when(file_path.startswith(prefix), relative_path).otherwise(
        outside_inbox_error
    )


def entry_name(relative_path: Column) -> Column:
    """Extract the entry name from an :func:`inbox_relative_path` by decoding its first segment."""
    segment = substring_index(relative_path, "/", 1)
    # Plus signs in the path are literal, so escape them or url_decode would turn them into spaces.
    decoded = url_decode(replace(segment, lit("+"), lit("%2B")))
    return when(segment.contains("%"), decoded).otherwise(segment)
