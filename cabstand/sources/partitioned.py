"""Plain partitioned Parquet storage for tables that are only appended to or recomputed."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabstand.session import configure_session, write_task_sizes
from cabstand.sources import files
from cabstand.sources.tables import isolated_append_writer, read_or_empty, small_table


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with Hive-style ``<partition_by>=<value>`` partition folders."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in other partitions."""
        if partitions is None:
            return read_or_empty(self.spark, self.path, self.schema)
        folders = list_partition_folders(self.spark, self.path, self.partition_by)
        selected_folders = (
            folders[value]
            for value in sorted(folders.keys() & set(map(str, partitions)))
        )
        return read_partition_folders(
            self.spark, self.path, selected_folders, self.schema
        )

    def append(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Append ``df`` as new files, leaving existing files unchanged."""
        write_partitioned(df, self.partition_by, self.path, arranged=arranged)

    def replace_partitions(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        write_partitioned(
            df, self.partition_by, self.path, replace=True, arranged=arranged
        )


def rebalance_by(df: DataFrame, column: str) -> DataFrame:
    """Rebalance ``df`` so that each value of ``column`` is written to a few well-sized files.

    Rebalancing coalesces small partitions and splits skewed ones, so a date or file that holds a
    third of all rows is still written by many tasks.
    """
    return df.hint("rebalance", column)


def write_partitioned(
    df: DataFrame,
    column: str,
    path: str,
    *,
    replace: bool = False,
    arranged: bool = False,
) -> None:
    """Append ``df`` partitioned by ``column``, or use dynamic partition overwrite if ``replace`` is set.

    Set ``arranged`` to skip the rebalance if each task already holds few partition values, for
    example because :func:`rebalance_by` was applied earlier, while the rows were still narrow.
    """
    if not arranged:
        df = rebalance_by(df, column)
    if replace:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = isolated_append_writer(df)
    with write_task_sizes(df):
        writer.partitionBy(column).parquet(path)


def list_partition_folders(
    spark: SparkSession, path: str, column: str
) -> dict[str, str]:
    """Map each partition value, as a string, to its folder name under ``path``."""
    prefix = f"{column}="
    return {
        unquote(name.removeprefix(prefix)): name
        for name in files.list_names(spark, path)
        if name.startswith(prefix)
    }


def read_partition_folders(
    spark: SparkSession, path: str, folders: Iterable[str], schema: StructType
) -> DataFrame:
    """Read the given partition folders under ``path`` into one DataFrame."""
    patterns = [files.escape_glob(files.join(path, folder)) for folder in folders]
    if not patterns:
        return small_table(configure_session(spark), [], schema)
    reader = configure_session(spark).read.schema(schema).option("basePath", path)
    return reader.parquet(*patterns).select(schema.names)
