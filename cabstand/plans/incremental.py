"""The incremental job: load the inbox files that have not been loaded yet."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_list, concat, lit, max_by

from cabstand.operators.cleaning import clean
from cabstand.operators.enrich import ZoneLookup, to_file_outbox_rows
from cabstand.operators.rules import RuleSet, strict_rules
from cabstand.operators.validation import strict_schema_error, find_new_files
from cabstand.session import tasks_per_wave
from cabstand.sources import small_files
from cabstand.sources.by_file import FilePartitionedTable
from cabstand.sources.inbox import FolderInbox, Inbox
from cabstand.sources.lookup import read_zones
from cabstand.sources.outbox import file_outbox
from cabstand.sources.partitioned import rebalance_by
from cabstand.sources.state import Manifest, ValidationLog

log = logging.getLogger(__name__)

FILES_PER_COMMIT = 10_000
# About 4 GB in each of a load's two shuffles.
_ROWS_PER_COMMIT_AND_CORE = 100_000_000
# Small files share outbox partitions when a commit contains at least this many of them.
MIN_FILES_FOR_SHARED_PARTITION = 64
_ROWS_PER_SHARED_PARTITION = 500_000

_UNREADABLE_REASON_PREFIX = "Unreadable file: "


@dataclass(frozen=True)
class LoadReport:
    """Summary of a run: the raw row count per loaded file and the reason per rejected file."""

    loaded_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    loaded: dict[str, int] = field(default_factory=dict)
    rejected: dict[str, str] = field(default_factory=dict)


def run_incremental(
    spark: SparkSession,
    inbox: str,
    lookup: str,
    outbox: str,
    state: str,
    *,
    rules: RuleSet | None = None,
    files_per_commit: int = FILES_PER_COMMIT,
    rows_per_commit: int | None = None,
) -> LoadReport:
    """Validate, clean, enrich and store the new files in the ``inbox`` directory.

    ``lookup`` is the path of the Parquet zone lookup. Trips are written to ``outbox``, and the
    manifest and validation log to ``state``; both are created on first use. ``rules`` defaults to
    the strict rules. See :meth:`IncrementalJob.run` for the per-commit limits.
    """
    zones = ZoneLookup(read_zones(spark, lookup))
    job = IncrementalJob(spark, FolderInbox(spark, inbox), zones, outbox, state, rules)
    return job.run(files_per_commit, rows_per_commit)


class IncrementalJob:
    """Load each inbox file exactly once, even across interrupted and repeated runs.

    Trips are written first, keyed by source file, and the file is then recorded in the manifest.
    If a run fails in between, the file stays pending and the next run overwrites its trips.
    Rejected files are not added to the manifest, so every run retries them until they are fixed.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: Inbox,
        zones: ZoneLookup,
        outbox: str,
        state: str,
        rules: RuleSet | None = None,
    ) -> None:
        self.inbox = inbox
        self.zones = zones
        self.rules = rules or strict_rules()
        self.outbox = file_outbox(spark, outbox)
        self.manifest = Manifest(spark, state)
        self.validation_log = ValidationLog(spark, state)

    def pending(self) -> list[str]:
        """Return the sorted names of the files that the next run will try to load."""
        new_files = find_new_files(self.inbox.names(), self.manifest.entries())
        return sorted(name for (name,) in new_files.select("filename").collect())

    def earlier_rejections(self, filenames: Sequence[str]) -> dict[str, str]:
        """Return the latest rejection reason for each given file that was previously rejected."""
        rejections = self.validation_log.entries().filter(
            col("filename").isin(list(filenames))
        )
        return dict(
            rejections.groupBy("filename").agg(max_by("reason", "logged_at")).collect()
        )

    def run(
        self,
        files_per_commit: int = FILES_PER_COMMIT,
        rows_per_commit: int | None = None,
    ) -> LoadReport:
        """Load all pending files in batches limited by file count and row count.

        The limits bound the shuffle size and the work lost on failure, regardless of backlog size.
        By default ``rows_per_commit`` scales with the cluster; a file that exceeds it is loaded
        whole, in its own commit.
        """
        return self.load(self.pending(), files_per_commit, rows_per_commit)

    def load(
        self,
        filenames: Sequence[str],
        files_per_commit: int = FILES_PER_COMMIT,
        rows_per_commit: int | None = None,
        already_logged: Mapping[str, str] | None = None,
    ) -> LoadReport:
        """Load the given pending files, logging each rejection that is not in ``already_logged``."""
        max_rows = rows_per_commit or _ROWS_PER_COMMIT_AND_CORE * tasks_per_wave(
            self.outbox.spark
        )
        report = LoadReport()
        for batch in batched(filenames, files_per_commit):
            valid, rejected = split_valid_files(self.inbox, batch)
            new_rejections = dict(
                sorted(rejected.items() - (already_logged or {}).items())
            )
            # An interrupted run may have written trips from an earlier, valid version of a rejected file.
            self.outbox.clear_files(rejected)
            self.validation_log.record(new_rejections, report.loaded_at)
            report.rejected.update(rejected)
            for row_counts in _batch_by_row_count(
                max_rows, self.inbox.row_counts(valid)
            ):
                self._commit(row_counts, report)
        log.info(
            "Loaded %d files and rejected %d.", len(report.loaded), len(report.rejected)
        )
        return report

    def _commit(self, row_counts: Mapping[str, int], report: LoadReport) -> None:
        raw_trips = self.inbox.read(list(row_counts))
        file_groups = _group_small_files(row_counts)
        store_trips(
            raw_trips,
            self.zones,
            self.outbox,
            self.rules,
            row_counts,
            report.loaded_at,
            file_groups,
        )
        self.manifest.record(row_counts, report.loaded_at)
        report.loaded.update(row_counts)


def store_trips(
    raw_trips: DataFrame,
    zones: ZoneLookup,
    outbox: FilePartitionedTable,
    rules: RuleSet,
    filenames: Collection[str] = (),
    loaded_at: datetime | None = None,
    file_groups: Iterable[Collection[str]] = (),
) -> None:
    """Clean and enrich the rows of complete files, and overwrite those files' trips in the outbox.

    ``filenames`` lists the source files, if known, so that files with no valid rows are cleared too.
    Each group in ``file_groups`` is written to one shared partition.
    """
    cleaned = clean(raw_trips.drop("ingested_at"), rules)
    if len(filenames) != 1:
        cleaned = rebalance_by(cleaned, "source_file")
    enriched = to_file_outbox_rows(cleaned, zones, loaded_at)
    outbox.replace_files(enriched, clear=filenames, arranged=True, together=file_groups)


def find_schema_errors(
    inbox: Inbox, filenames: Sequence[str], schema_error: Column
) -> dict[str, str]:
    """Return the rejection reason for each file whose schema is unreadable or has a ``schema_error``."""
    reason = coalesce(
        concat(lit(_UNREADABLE_REASON_PREFIX), "read_error"), schema_error
    )
    by_schema = inbox.describe(filenames).groupBy("file_columns", "read_error")
    results = (
        by_schema.agg(collect_list("filename").alias("own"))
        .select("own", reason)
        .collect()
    )
    return dict(
        sorted((name, reason) for names, reason in results if reason for name in names)
    )


def split_valid_files(
    inbox: Inbox, filenames: Sequence[str], schema_error: Column | None = None
) -> tuple[list[str], dict[str, str]]:
    """Split files into valid, fully readable ones and rejected ones with their reasons."""
    rejected = find_schema_errors(
        inbox,
        filenames,
        strict_schema_error() if schema_error is None else schema_error,
    )
    corrupt = inbox.damaged([name for name in filenames if name not in rejected])
    rejected |= {
        name: _UNREADABLE_REASON_PREFIX + error for name, error in corrupt.items()
    }
    return [name for name in filenames if name not in rejected], rejected


def _group_small_files(row_counts: Mapping[str, int]) -> list[dict[str, int]]:
    """Group small files into shared partitions if there are too many to write one partition each."""
    small_file_counts = {
        name: row_count
        for name, row_count in row_counts.items()
        if row_count <= small_files.MAX_SMALL_FILE_ROWS
    }
    if len(small_file_counts) < MIN_FILES_FOR_SHARED_PARTITION:
        return []
    return list(_batch_by_row_count(_ROWS_PER_SHARED_PARTITION, small_file_counts))


def _batch_by_row_count(
    max_rows: int, row_counts: Mapping[str, int]
) -> Iterator[dict[str, int]]:
    """Yield consecutive batches of at most ``max_rows`` rows. A larger file gets its own batch."""
    batch, batch_rows = {}, 0
    for name, row_count in row_counts.items():
        if batch and batch_rows + row_count > max_rows:
            yield batch
            batch, batch_rows = {}, 0
        batch[name] = row_count
        batch_rows += row_count
    if batch:
        yield batch
