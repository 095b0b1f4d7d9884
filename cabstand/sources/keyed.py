"""Merge-on-read tables with one current row per key, where upserts write only the changed rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from cabstand.operators.dedup import deduplicate
from cabstand.schemas import INT, build_schema
from cabstand.sources.versioned import Version, VersionedTable

MAX_LAYERS = 32


class MergeOnReadTable:
    """A table where upserts add a layer to each affected partition and reads take the latest row per key.

    Partitions with more than ``MAX_LAYERS`` layers are compacted to one layer to bound read
    amplification. The key must determine the partition. ``written_in`` holds each row's version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition_by: str,
    ) -> None:
        self.key = key
        self.layers = VersionedTable(
            spark, path, build_schema(*schema, written_in=INT), partition_by
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the current or given version. Single-layer partitions need no shuffle."""
        version = version or self.layers.current()
        multi_layer_partitions = _partitions_exceeding_layers(1, version)
        single_layer_df = self.layers.read_version(
            version, version.folders.keys() - multi_layer_partitions
        )
        return single_layer_df.union(self._merged(version, multi_layer_partitions))

    def put(self, rows: DataFrame) -> None:
        """Atomically upsert ``rows``, which must have unique keys."""
        version = self.layers.current()
        if partitions_to_compact := _partitions_exceeding_layers(MAX_LAYERS, version):
            self.layers.replace_partitions(self._merged(version, partitions_to_compact))
        self.layers.append(
            rows.withColumn("written_in", lit(self.layers.current().number + 1))
        )

    def _merged(self, version: Version, partitions: Collection[str]) -> DataFrame:
        stored_df = self.layers.read_version(version, partitions)
        return deduplicate(stored_df, self.key, [desc("written_in")])


def _partitions_exceeding_layers(max_layers: int, version: Version) -> set[str]:
    return {
        value for value, folders in version.folders.items() if len(folders) > max_layers
    }
