"""Job state persisted between runs, stored as three tables in one state folder."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, desc, lit

from cabstand.schemas import (
    MANIFEST_SCHEMA,
    RUN_LOG_SCHEMA,
    TIMESTAMP,
    VALIDATION_LOG_SCHEMA,
    build_schema,
)
from cabstand.sources import files
from cabstand.sources.tables import isolated_append_writer, read_or_empty, small_table
from cabstand.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Each load appends a small file to the manifest. Reaching this many files triggers compaction.
MAX_MANIFEST_FILES = 1_000


class Manifest:
    """Tracks loaded files with their raw row counts and load times.

    A missing manifest is treated as empty. An unreadable one raises an error, because
    treating it as empty would reload the entire history.
    """

    def __init__(self, spark: SparkSession, state: str) -> None:
        storage_schema = build_schema(*MANIFEST_SCHEMA, saved_at=TIMESTAMP)
        self._table = VersionedTable(
            spark, files.join(state, "manifest"), storage_schema
        )

    def entries(self) -> DataFrame:
        """Return one row per file load with ``filename``, ``row_count`` and ``processed_at``."""
        return self._table.read().drop("saved_at")

    def last_processed(self) -> str:
        """Return the name of the most recently loaded file, or an empty string if there is none."""
        latest = self._latest_entry()
        return latest.filename if latest else ""

    def last_update(self) -> datetime | None:
        """Return the time the manifest was last modified."""
        rewritten_at = self._table.current().notes.get("rewritten_at")
        latest = self._latest_entry()
        timestamps = filter(None, [rewritten_at, latest and latest.saved_at])
        return max(map(datetime.fromisoformat, timestamps), default=None)

    def record(self, row_counts: Mapping[str, int], loaded_at: datetime) -> None:
        """Record the files from one load. They are treated as loaded in filename order.

        Unless the manifest needs compaction, only the new entries are written, atomically as one file.
        """
        if not row_counts:
            return
        spark = self._table.spark
        saved_at = datetime.now(UTC)
        rows = [
            (name, count, loaded_at, saved_at) for name, count in row_counts.items()
        ]
        new_entries = small_table(spark, rows, self._table.schema).coalesce(1)
        folder = next(iter(self._table.data_folders()), None)
        if folder and len(files.list_names(spark, folder)) < MAX_MANIFEST_FILES:
            isolated_append_writer(new_entries).parquet(folder)
        else:
            self._rewrite(self._table.read().union(new_entries))

    def adopt(self, entries: DataFrame) -> None:
        """Import the entries of an earlier manifest unchanged."""
        new_entries = entries.select(*MANIFEST_SCHEMA.names, lit(datetime.now(UTC)))
        self._rewrite(self._table.read().union(new_entries))

    def forget(self, filenames: Collection[str]) -> None:
        """Delete all entries for the given files so that they are treated as unprocessed."""
        self._rewrite(self._table.read().filter(~col("filename").isin(list(filenames))))

    def _rewrite(self, entries: DataFrame) -> None:
        now = datetime.now(UTC).isoformat()
        self._table.replace_all(entries.hint("rebalance"), rewritten_at=now)

    def _latest_entry(self) -> Row | None:
        newest_first = (desc(name) for name in ("saved_at", "processed_at", "filename"))
        saved_at = date_format("saved_at", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX").alias(
            "saved_at"
        )
        return (
            self._table.read()
            .orderBy(*newest_first)
            .select("filename", saved_at)
            .first()
        )


class ValidationLog:
    """Log of file rejections. An invalid file is logged again by every run that encounters it."""

    def __init__(self, spark: SparkSession, state: str) -> None:
        self._spark = spark
        self._path = files.join(state, "validation_log")

    def entries(self) -> DataFrame:
        """Return one row per rejection with ``filename``, ``reason`` and ``logged_at``."""
        return read_or_empty(self._spark, self._path, VALIDATION_LOG_SCHEMA)

    def record(self, reasons: Mapping[str, str], logged_at: datetime) -> None:
        """Append the rejection reason for each file in ``reasons``."""
        for name, reason in reasons.items():
            log.warning("Rejected %s: %s", name, reason)
        if reasons:
            rows = [(name, reason, logged_at) for name, reason in reasons.items()]
            self.adopt(
                small_table(self._spark, rows, VALIDATION_LOG_SCHEMA).hint("rebalance")
            )

    def adopt(self, entries: DataFrame) -> None:
        """Append the entries of an earlier log unchanged."""
        isolated_append_writer(entries.to(VALIDATION_LOG_SCHEMA)).parquet(self._path)


@dataclass(frozen=True)
class StageRecord:
    """Elapsed time and output row count for one stage of a run."""

    stage: str
    elapsed_seconds: float
    row_count: int | None = None
    notes: str = ""


@dataclass(frozen=True)
class RunRecord:
    """Timings for one run. The total is measured separately and is not the sum of the stages."""

    run_id: str
    run_type: str
    total_elapsed_seconds: float
    stages: Sequence[StageRecord]


class RunLog:
    """Log of run timings, numbered by ``run_seq`` in append order."""

    def __init__(self, spark: SparkSession, state: str) -> None:
        self._spark = spark
        self._path = files.join(state, "run_log")

    def entries(self) -> DataFrame:
        """Return one row per run, with its stages as an array."""
        return read_or_empty(self._spark, self._path, RUN_LOG_SCHEMA)

    def last_run_seq(self) -> int:
        """Return the latest ``run_seq``, or 0 if the log is empty."""
        return self.entries().agg(F.max("run_seq")).first()[0] or 0

    def record(self, run: RunRecord) -> int:
        """Append a run with the next sequence number and return its ``run_seq``."""
        run_seq = self.last_run_seq() + 1
        stages = [asdict(stage) for stage in run.stages]
        row = (run_seq, run.run_id, run.run_type, run.total_elapsed_seconds, stages)
        self.adopt(small_table(self._spark, [row], RUN_LOG_SCHEMA))
        return run_seq

    def adopt(self, runs: DataFrame) -> None:
        """Append the runs of an earlier log, preserving their sequence numbers."""
        isolated_append_writer(runs.to(RUN_LOG_SCHEMA)).parquet(self._path)
