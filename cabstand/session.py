"""Spark session settings that the jobs depend on."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

REQUIRED_SETTINGS = {
    # Trip timestamps are timezone-naive UTC. Any other session time zone would shift pickup dates
    # and distort the duration of trips that cross a daylight-saving transition.
    "spark.sql.session.timeZone": "UTC",
    # Write timestamps, however old, in a format that all Parquet readers support.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
_MAX_JIT_METHOD_BYTES = 8000
_MIN_TASKS = 8

_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_SMALL_WRITE_TASK_BYTES = 2 * 2**20

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_INITIAL_PARTITION_NUM_CONF = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
# Trip data is compressed in storage and in shuffles, and expands about tenfold during a sort.
MAX_TASK_BYTES = 32 * 2**20
# Row-based shuffle data compresses less well than columnar Parquet.
_SHUFFLE_EXPANSION_FACTOR = 3


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings, plus two defaults unless the session already sets them.

    Every reader in the library calls this.
    """
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    if spark.conf.get(_LISTING_PARALLELISM_CONF, None) is None:
        # Run partition discovery in one wave of tasks instead of one task per directory.
        spark.conf.set(_LISTING_PARALLELISM_CONF, tasks_per_wave(spark))
    if spark.conf.get(_HUGE_METHOD_LIMIT_CONF, None) is None:
        # The JVM won't JIT-compile larger methods; skipping whole-stage codegen is far faster.
        spark.conf.set(_HUGE_METHOD_LIMIT_CONF, _MAX_JIT_METHOD_BYTES)
    return spark


def tasks_per_wave(spark: SparkSession) -> int:
    """Return the default parallelism, with a lower bound in case executors are still starting."""
    return max(spark.sparkContext.defaultParallelism, _MIN_TASKS)


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set config ``name`` to ``value`` inside the block, unless the session already sets it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    with _temporary_conf(spark, name, value):
        yield


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Cap the task size for jobs over ``rows``, so that the task count scales with the input.

    Deduplication and partitioned writes sort all rows in a task, so scan partitions and
    coalesced shuffle partitions are limited to ``MAX_TASK_BYTES`` each. Session settings
    that request smaller tasks take precedence.
    """
    spark = rows.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    input_bytes = sum(
        size for size in _source_sizes(rows) if size < sql_conf.defaultSizeInBytes()
    )
    shuffle_tasks = input_bytes * _SHUFFLE_EXPANSION_FACTOR // MAX_TASK_BYTES + 1
    with ExitStack() as stack:
        for name in (_MAX_PARTITION_BYTES_CONF, _ADVISORY_PARTITION_SIZE_CONF):
            if not _is_within_task_size_limit(spark, name):
                stack.enter_context(_temporary_conf(spark, name, str(MAX_TASK_BYTES)))
        if sql_conf.numShufflePartitions() < shuffle_tasks:
            stack.enter_context(
                _temporary_conf(spark, _INITIAL_PARTITION_NUM_CONF, str(shuffle_tasks))
            )
        yield


@contextmanager
def write_task_sizes(rows: DataFrame) -> Iterator[None]:
    """Size the write tasks for ``rows`` to use every core, subject to :func:`bounded_tasks`.

    Spark only splits a skewed partition above a fixed size. A load too small to give every core
    a task of that size would be bottlenecked by the task that writes its largest date partition.
    """
    spark = rows.sparkSession
    bytes_per_core = sum(_source_sizes(rows)) // spark.sparkContext.defaultParallelism
    target_bytes = min(max(bytes_per_core, _SMALL_WRITE_TASK_BYTES), MAX_TASK_BYTES)
    with (
        temporary_setting(spark, _ADVISORY_PARTITION_SIZE_CONF, str(target_bytes)),
        # Opening a small file costs more than writing it, so even small loads need many tasks.
        temporary_setting(spark, _MIN_PARTITION_SIZE_CONF, "16KB"),
        bounded_tasks(rows),
    ):
        yield


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def _is_within_task_size_limit(spark: SparkSession, conf_key: str) -> bool:
    """Return whether the session explicitly sets ``conf_key`` to at most ``MAX_TASK_BYTES``."""
    size = spark.conf.get(conf_key, None)
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return size is not None and java_utils.byteStringAsBytes(size) <= MAX_TASK_BYTES


def _source_sizes(rows: DataFrame) -> list[int]:
    """Return the size in bytes of each source of ``rows``, based on Spark's file listing."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    ]
