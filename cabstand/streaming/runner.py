"""Helpers for reading trip streams and processing their micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from cabstand.schemas import TRIPS_SCHEMA
from cabstand.session import configure_session
from cabstand.sources import files
from cabstand.sources.footers import inspect_parts, list_scanned_parts

# By default Spark skips files over a week older than the newest, which could drop late arrivals.
_MAX_FILE_AGE = "36500d"
# Reader option that tags a source with the folder whose files must use the standard column types.
_TRIP_FOLDER_OPTION = "cabstand.trip_folder"


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    ``checkpoint`` must be on shared storage and unique to this query. With an ``interval`` such as
    '1 minute' the query runs until stopped; otherwise it processes the available data and exits.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume a query on ``stream_df``, passing each micro-batch to ``write_batch``."""
        folders = _get_source_folders(stream_df)

        def validate_and_write(batch_df: DataFrame, _: int) -> None:
            for folder in folders:
                _reject_decimal_columns(stream_df.sparkSession, folder)
            write_batch(batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(validate_and_write)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader with the given ``schema`` and recursive file lookup."""
    reader = configure_session(spark).readStream.schema(schema)
    reader = reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_trip_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the standard trips schema.

    Spark would misread decimals as whole numbers under this schema. The stream therefore fails to
    start if the folder has any, and ``Schedule`` fails the query before writing a batch if one
    arrives later. It can resume once that file is converted. Use ``start_ingest`` for files with
    arbitrary schemas.
    """
    _reject_decimal_columns(spark, folder)
    return (
        file_stream_reader(spark, TRIPS_SCHEMA, files_per_batch)
        .option(_TRIP_FOLDER_OPTION, folder)
        .parquet(folder)
    )


def _get_source_folders(stream_df: DataFrame) -> list[str]:
    """Return the source folders of ``stream_df`` that were opened by ``read_trip_stream``."""
    leaves = stream_df._jdf.queryExecution().analyzed().collectLeaves()
    folder_options = (
        leaf.dataSource().options().get(_TRIP_FOLDER_OPTION)
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "StreamingRelation"
    )
    return [option.get() for option in folder_options if option.isDefined()]


def _reject_decimal_columns(spark: SparkSession, folder: str) -> None:
    validated_paths = _validated_parts_cache(files.to_url(spark, folder))
    parts = list_scanned_parts(spark, folder, files.list_names(spark, folder))
    for path, part in inspect_parts(
        spark, folder, sorted(set(parts) - validated_paths)
    ).items():
        for column, dtype in part.layout.columns() or []:
            if column.lower() in TRIPS_SCHEMA.names and dtype.startswith("decimal"):
                raise ValueError(
                    f"{path} holds {column} as {dtype}, not in the standard type."
                )
        if not part.layout.error:
            validated_paths.add(path)


@cache
def _validated_parts_cache(folder_url: str) -> set[str]:
    """Return a folder's per-process set of validated files, so each footer is read only once."""
    return set()
