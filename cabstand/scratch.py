"""Store intermediate results in the shared checkpoint directory or on executor disks."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cabstand.session import temporary_setting
from cabstand.sources import files


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder below ``spark.checkpoint.dir``, which every executor can reach."""
    return files.join(_get_scratch_root(spark), f"{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet and return a DataFrame that reads it back.

    This truncates the lineage and, unlike a cache, survives executor loss. The data is
    written to a new scratch directory, which is deleted when the application exits.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(scratch_path)
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(files.escape_glob(scratch_path))


@contextmanager
def computed_once(df: DataFrame) -> Iterator[None]:
    """Persist ``df`` for the duration of the block so that its jobs share one computation.

    Like shuffle files, the data is stored on executor disks, so it need not fit in memory, and
    lost partitions are recomputed.
    """
    # Columnar compression would cost more than it saves for data that is read only a few times.
    compression_conf = "spark.sql.inMemoryColumnarStorage.compressed"
    with temporary_setting(df.sparkSession, compression_conf, "false"):
        df.persist(StorageLevel.DISK_ONLY)
        try:
            yield
        finally:
            df.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_temp_dir().name


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local sessions, kept until the process exits."""
    return tempfile.TemporaryDirectory(prefix="cabstand-", ignore_cleanup_errors=True)
