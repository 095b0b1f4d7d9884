"""Plain Parquet tables partitioned by source file, where reloading a file overwrites its rows.

Each source file has a partition, so the directory contains only current rows and any Parquet
reader can open it. The partition column is ``file_key``, a hash of the file name, because a valid
file name can be too long for a partition directory. The name itself is a regular column.

Small files written together may share a partition instead. To remove one of them, the partition's
new contents are first written to a staging directory that readers ignore. An interrupted job
therefore cannot lose the other files' rows: the next write to the table completes the rewrite.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Collection, Iterable, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    left,
    lit,
    sha2,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from cabstand.operators.skew import broadcast_if_small
from cabstand.schemas import BIGINT, STRING, build_schema
from cabstand.scratch import materialize
from cabstand.sources import files
from cabstand.sources.partitioned import (
    rebalance_by,
    read_partition_folders,
    write_partitioned,
)
from cabstand.sources.tables import read_or_empty, small_table

_FILE_KEY_COLUMN = "file_key"
_FILE_KEY_LENGTH = 32
_SHARED_PARTITION_PREFIX = "shared-"
_SHARED_PARTITIONS_MARKER = "_has_shared_partitions"
_STAGING_FOLDER = "_draft"


@dataclass(frozen=True)
class FilePartitionedTable:
    """A table partitioned by source file. ``schema`` must include a ``source_file`` column."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self, names: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the source files in ``names``, pruning unrelated partitions."""
        if names is None:
            return read_or_empty(self.spark, self.path, self._stored).drop(
                _FILE_KEY_COLUMN
            )
        shared_keys = self._homes(names)
        dedicated_df = self.read_partitions(self._existing(names))
        if not shared_keys:
            return dedicated_df
        shared_df = self.read_partitions(_partition_folder_names(shared_keys))
        return dedicated_df.unionByName(
            shared_df.join(self._as_table(shared_keys), "source_file", "semi")
        )

    def read_partitions(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions, named as in :meth:`stamps`."""
        return self._keyed(partitions).drop(_FILE_KEY_COLUMN)

    def read_with_partition(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions and add a ``partition`` column."""
        partition = concat(lit(f"{_FILE_KEY_COLUMN}="), _FILE_KEY_COLUMN)
        return (
            self._keyed(partitions)
            .withColumn("partition", partition)
            .drop(_FILE_KEY_COLUMN)
        )

    @staticmethod
    def partition_of(name: Column | str) -> Column:
        """Return the partition name for a source file, assuming it is not in a shared partition."""
        return concat(lit(f"{_FILE_KEY_COLUMN}="), _file_key(name))

    def stamps(self) -> DataFrame:
        """List each ``partition`` with a ``stamp`` that changes on every write. Opens no files."""
        if not files.exists(self.spark, self.path):
            return small_table(
                self.spark, [], build_schema(partition=STRING, stamp=BIGINT)
            )
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        relative_path = substring_index("path", "/", -2)
        return (
            reader.load(files.escape_glob(self.path))
            .groupBy(substring_index(relative_path, "/", 1).alias("partition"))
            .agg(bit_xor(xxhash64(relative_path)).alias("stamp"))
        )

    def replace_files(
        self,
        rows: DataFrame,
        *,
        clear: Collection[str] = (),
        arranged: bool = False,
        together: Iterable[Collection[str]] = (),
    ) -> None:
        """Overwrite the source files in ``rows`` and delete the rows of other files in ``clear``.

        If given, ``clear`` must include every file in ``rows``, and each group of files in
        ``together`` is written to one shared partition. Otherwise, files keep their partitions.
        """
        rows = (rows if arranged else rebalance_by(rows, "source_file")).to(self.schema)
        if clear:
            self._leave_shared(clear)
            with self._emptying_unwritten(self._existing(clear)):
                self._write(rows, self._new_homes(together))
        elif self._shared_folders():
            # Materialize first, since the input may be read from the partitions being overwritten.
            self._replace_in_place(materialize(rows, "replacements"))
        else:
            self._write(rows, {})

    def clear_files(self, names: Collection[str]) -> None:
        """Delete all rows of the given source files, rewriting only their partitions."""
        self._leave_shared(names)
        self._empty(self._existing(names))

    def finish_rewrite(self) -> None:
        """Overwrite shared partitions with their staged data, if there is any."""
        staging_path = files.join(self.path, _STAGING_FOLDER)
        if not files.exists(self.spark, staging_path):
            return
        staged_df = read_or_empty(self.spark, staging_path, self._stored)
        if not staged_df.isEmpty():
            write_partitioned(
                staged_df, _FILE_KEY_COLUMN, self.path, replace=True, arranged=True
            )
            small_table(self.spark, [], self._stored).write.parquet(
                staging_path, mode="overwrite"
            )

    def _write(self, rows: DataFrame, shared_keys: Mapping[str, str]) -> None:
        partition_key = _file_key("source_file")
        if shared_keys:
            rows = rows.join(self._as_table(shared_keys), "source_file", "left")
            partition_key = coalesce(_FILE_KEY_COLUMN, partition_key)
        keyed_df = rows.select(
            *self.schema.names, partition_key.alias(_FILE_KEY_COLUMN)
        )
        write_partitioned(
            keyed_df, _FILE_KEY_COLUMN, self.path, replace=True, arranged=True
        )

    def _replace_in_place(self, rows: DataFrame) -> None:
        self.finish_rewrite()
        shared_keys = self._homes(
            [name for (name,) in rows.select("source_file").distinct().collect()]
        )
        shared_keys_df = self._as_table(shared_keys)
        self._write(rows.join(shared_keys_df, "source_file", "left_anti"), {})
        self._rewrite_shared(shared_keys, rows.join(shared_keys_df, "source_file"))

    def _leave_shared(self, names: Collection[str]) -> None:
        self.finish_rewrite()
        self._rewrite_shared(self._homes(names))

    def _rewrite_shared(
        self, shared_keys: Mapping[str, str], new_df: DataFrame | None = None
    ) -> None:
        """Remove the files in ``shared_keys`` from their shared partitions and add ``new_df``."""
        if not shared_keys:
            return
        rows = self._keyed(_partition_folder_names(shared_keys)).join(
            self._as_table(shared_keys), "source_file", "left_anti"
        )
        if new_df is not None:
            rows = rows.unionByName(new_df)
        # No partition spans files, so an interrupted write stages each one fully or not at all.
        rows.repartition(_FILE_KEY_COLUMN).write.option("maxRecordsPerFile", 0).parquet(
            files.join(self.path, _STAGING_FOLDER), mode="overwrite"
        )
        with self._emptying_unwritten(_partition_folder_names(shared_keys)):
            self.finish_rewrite()

    def _new_homes(self, file_groups: Iterable[Collection[str]]) -> dict[str, str]:
        shared_keys = {}
        for group in file_groups:
            shared_keys |= dict.fromkeys(
                group, _SHARED_PARTITION_PREFIX + uuid.uuid4().hex
            )
        if shared_keys:
            files.make_folder(
                self.spark, files.join(self.path, _SHARED_PARTITIONS_MARKER)
            )
        return shared_keys

    def _homes(self, names: Collection[str]) -> dict[str, str]:
        """Map each named file that has rows in a shared partition to that partition's key."""
        if not names or not (shared_partitions := self._shared_folders()):
            return {}
        names_df = small_table(
            self.spark, [(name,) for name in names], build_schema(source_file=STRING)
        )
        return dict(
            self._keyed(shared_partitions)
            # Files are loaded in name order, so Parquet min/max statistics skip most partitions.
            .filter(col("source_file").between(min(names), max(names)))
            .join(broadcast_if_small(names_df, len(names)), "source_file", "semi")
            .select("source_file", _FILE_KEY_COLUMN)
            .distinct()
            .collect()
        )

    def _shared_folders(self) -> list[str]:
        """List the shared partitions, skipping the directory listing if the marker is absent."""
        if not files.exists(
            self.spark, files.join(self.path, _SHARED_PARTITIONS_MARKER)
        ):
            return []
        folders = files.list_names(self.spark, self.path)
        return [
            folder
            for folder in folders
            if folder.startswith(f"{_FILE_KEY_COLUMN}={_SHARED_PARTITION_PREFIX}")
        ]

    def _as_table(self, shared_keys: Mapping[str, str]) -> DataFrame:
        schema = build_schema(source_file=STRING, **{_FILE_KEY_COLUMN: STRING})
        return broadcast_if_small(
            small_table(self.spark, shared_keys.items(), schema), len(shared_keys)
        )

    def _keyed(self, partitions: Iterable[str]) -> DataFrame:
        return read_partition_folders(self.spark, self.path, partitions, self._stored)

    @contextmanager
    def _emptying_unwritten(self, folders: Iterable[str]) -> Iterator[None]:
        files_before = {folder: self._contents(folder) for folder in folders}
        yield
        self._empty(
            folder
            for folder in files_before
            if self._contents(folder) == files_before[folder]
        )

    @property
    def _stored(self) -> StructType:
        return build_schema(*self.schema, **{_FILE_KEY_COLUMN: STRING})

    def _existing(self, names: Collection[str]) -> list[str]:
        keys = (
            hashlib.sha256(name.encode()).hexdigest()[:_FILE_KEY_LENGTH]
            for name in set(names)
        )
        return files.find_existing_names(
            self.spark, self.path, [f"{_FILE_KEY_COLUMN}={key}" for key in keys]
        )

    def _contents(self, folder: str) -> list[str]:
        return files.list_names(self.spark, files.join(self.path, folder))

    def _empty(self, folders: Iterable[str]) -> None:
        """Truncate partitions by path, since dynamic overwrite skips those that receive no rows."""
        for folder in folders:
            empty_df = small_table(self.spark, [], self.schema)
            empty_df.write.mode("overwrite").parquet(files.join(self.path, folder))


def _partition_folder_names(shared_keys: Mapping[str, str]) -> list[str]:
    return sorted({f"{_FILE_KEY_COLUMN}={key}" for key in shared_keys.values()})


def _file_key(name: Column | str) -> Column:
    return left(sha2(name, 256), lit(_FILE_KEY_LENGTH))
