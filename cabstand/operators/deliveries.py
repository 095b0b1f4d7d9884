"""Join trips to the metadata of their source files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabstand.operators.skew import broadcast_if_small


def select_source_files(files: DataFrame) -> DataFrame:
    """Select ``filename`` as the join key ``source_file``, with a broadcast hint if small enough."""
    return broadcast_if_small(
        files.select(col("filename").alias("source_file")), files.count()
    )


def split_by_manifest(
    trips: DataFrame, manifest: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split trips into those whose source file is in the manifest and all others."""
    loaded_files = select_source_files(manifest)
    return trips.join(loaded_files, "source_file", "semi"), trips.join(
        loaded_files, "source_file", "anti"
    )


def with_delivery_time(trips: DataFrame, inbox_files: DataFrame) -> DataFrame:
    """Add ``delivered_at``, the source file's modification time. Drops rows of unlisted files."""
    delivery_times = inbox_files.select(
        col("filename").alias("source_file"), col("modified_at").alias("delivered_at")
    )
    return trips.join(
        broadcast_if_small(delivery_times, inbox_files.count()), "source_file"
    )
