"""Versioned Parquet tables with atomic commits, for jobs that must never expose partial writes.

Spark writes every change to a new folder. A small version file then lists the folders that make
up the table, and readers use the latest version file::

    <path>/_versions/0000000002.json
    <path>/_data/write=v1-5c0e.../pickup_date=2024-01-01/part-...
    <path>/_data/write=v2-91ab.../pickup_date=2024-01-02/part-...

A job that stops before writing its version file leaves the table unchanged, and existing files are
never modified or deleted. Parquet readers skip ``_data``, so reading ``<path>`` directly fails
instead of counting superseded rows. Version files list every partition, so these tables are
either partitioned by calendar period or unpartitioned.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabstand.sources import files
from cabstand.sources.partitioned import (
    list_partition_folders,
    read_partition_folders,
    write_partitioned,
)

_UNPARTITIONED_KEY = ""
_WRITE_FOLDER_PATTERN = re.compile(r"write=v(?P<number>\d+)-\w+")


@dataclass(frozen=True)
class Version:
    """A table snapshot: the folders of each partition, plus metadata from the job that wrote it."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)

    def folders_of(self, partitions: Collection | None = None) -> list[str]:
        """Return the folders of the given partitions, or of all partitions by default."""
        partition_values = (
            self.folders if partitions is None else set(map(str, partitions))
        )
        return [
            folder
            for value in sorted(partition_values)
            for folder in self.folders.get(value, [])
        ]


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table that supports one writer at a time and any number of concurrent readers."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None

    def current(self) -> Version:
        """Return the latest published version, or version 0 if the table was never written.

        Version numbers are contiguous, so an exponential search finds it in O(log n) existence checks.
        """

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self.version(
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def version(self, number: int) -> Version:
        """Load a published version, or return the empty version if ``number`` is 0."""
        if not number:
            return Version()
        return Version(
            **json.loads(files.read_text(self.spark, self._version_file(number)))
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        return self.read_version(self.current(), partitions)

    def read_version(
        self, version: Version, partitions: Collection | None = None
    ) -> DataFrame:
        """Read a staged or previously published version."""
        return read_partition_folders(
            self.spark, self._data, version.folders_of(partitions), self.schema
        )

    def stage(self, rows: DataFrame, **notes: str) -> Version:
        """Write ``rows`` as the table's next version without making it visible to readers."""
        number = self.current().number + 1
        write_folder = f"write=v{number}-{uuid.uuid4().hex}"
        target_path = files.join(self._data, write_folder)
        if self.partition_by is None:
            rows.to(self.schema).write.parquet(target_path)
            return Version(number, {_UNPARTITIONED_KEY: [write_folder]}, notes)
        write_partitioned(rows.to(self.schema), self.partition_by, target_path)
        folders = {
            value: [folder]
            for value, folder in self._partitions_in(write_folder).items()
        }
        return Version(number, folders, notes)

    def publish(self, version: Version) -> None:
        """Commit a staged version. Fails if another writer has published since it was staged."""
        version_json = json.dumps(asdict(version), indent=1)
        files.create_text_file(
            self.spark, self._version_file(version.number), version_json
        )

    def replace_all(self, rows: DataFrame, **notes: str) -> None:
        """Overwrite the entire table with ``rows``."""
        self.publish(self.stage(rows, **notes))

    def data_folders(self) -> list[str]:
        """Return the current version's folder paths, which any Parquet reader can read directly."""
        return [
            files.join(self._data, folder) for folder in self.current().folders_of()
        ]

    def stale_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders unreferenced by the latest ``keep_versions`` versions, for a retention job to delete.

        Staged writes that could still be published are never included.
        """
        if keep_versions < 1:
            raise ValueError("At least the current version must be kept.")
        latest_number = self.current().number
        retained_versions = map(self.version, range(latest_number + 1)[-keep_versions:])
        referenced = {
            folder for version in retained_versions for folder in version.folders_of()
        }
        partly_referenced = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        stale = []
        for write_folder in files.list_names(self.spark, self._data):
            match = _WRITE_FOLDER_PATTERN.fullmatch(write_folder)
            if not match or int(match["number"]) > latest_number:
                continue
            if write_folder in partly_referenced:
                stale += set(self._partitions_in(write_folder).values()) - referenced
            elif write_folder not in referenced:
                stale.append(write_folder)
        return sorted(files.join(self._data, folder) for folder in stale)

    def on_top(self, staged: Version, clear: Collection = ()) -> Version:
        """Return ``staged`` extended with the current partitions it lacks, except those in ``clear``."""
        dropped = set(map(str, clear))
        retained = {
            value: folders
            for value, folders in self.current().folders.items()
            if value not in dropped
        }
        return Version(staged.number, retained | staged.folders, staged.notes)

    def replace_partitions(self, rows: DataFrame, *, clear: Collection = ()) -> None:
        """Overwrite the partitions present in ``rows`` and drop any others listed in ``clear``."""
        self.publish(self.on_top(self.stage(rows), clear))

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to their partitions."""
        staged, current = self.stage(rows), self.current()
        updated_folders = {
            value: current.folders_of([value]) + new
            for value, new in staged.folders.items()
        }
        self.publish(Version(staged.number, current.folders | updated_folders))

    @property
    def _data(self) -> str:
        return files.join(self.path, "_data")

    def _version_file(self, number: int) -> str:
        return files.join(self.path, "_versions", f"{number:010d}.json")

    def _partitions_in(self, write_folder: str) -> dict[str, str]:
        folders = list_partition_folders(
            self.spark, files.join(self._data, write_folder), self.partition_by
        )
        return {
            value: files.join(write_folder, folder) for value, folder in folders.items()
        }
