"""Streaming version of the incremental job: load trip files as they arrive in the inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from cabstand.operators.enrich import ZoneLookup
from cabstand.operators.rules import RuleSet
from cabstand.plans.incremental import IncrementalJob
from cabstand.schemas import BIGINT, STRING, TIMESTAMP, build_schema
from cabstand.sources import files
from cabstand.sources.inbox import FolderInbox, entry_name, inbox_relative_path
from cabstand.sources.lookup import read_zones
from cabstand.streaming.runner import Schedule, file_stream_reader

_BINARY_FILE_SCHEMA = build_schema(
    path=STRING, modificationTime=TIMESTAMP, length=BIGINT, content=BinaryType()
)


def start_ingest(
    spark: SparkSession,
    inbox: str,
    lookup: str,
    outbox: str,
    state: str,
    config: Schedule,
    *,
    rules: RuleSet | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Validate, clean, enrich and write each new file once, and record it in the manifest.

    The stream contains file names rather than trip rows, because a single read schema would
    silently misread some files. Each micro-batch loads its files the same way as the batch job, so
    both produce the same outbox and manifest, and either can resume from the other.

    Spark's file source emits each path only once, so rejected files are retried at startup and in
    every micro-batch until a fixed copy loads. They are logged again only if the reason is new.
    """

    def create_job() -> IncrementalJob:
        zones = ZoneLookup(read_zones(spark, lookup))
        return IncrementalJob(
            spark, FolderInbox(spark, inbox), zones, outbox, state, rules
        )

    def load_batch(batch_df: DataFrame) -> None:
        job = create_job()
        pending_files = job.pending()
        rejected = job.earlier_rejections(pending_files)
        part_counts = dict(batch_df.groupBy("filename").count().collect())
        # A partial batch means the stream has caught up, so it also loads files Spark never emits.
        if sum(part_counts.values()) == files_per_batch:
            pending_files = [
                name
                for name in pending_files
                if name in part_counts or name in rejected
            ]
        job.load(pending_files, already_logged=rejected)

    job = create_job()
    rejected = job.earlier_rejections(job.pending())
    job.load(sorted(rejected), already_logged=rejected)

    files.make_folder(spark, inbox)
    reader = file_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch).option(
        "ignoreMissingFiles", True
    )
    files_df = reader.format("binaryFile").load(files.escape_glob(inbox))
    filename_col = entry_name(
        inbox_relative_path(spark, inbox, col("_metadata.file_path"))
    )
    return config.start(files_df.select(filename_col.alias("filename")), load_batch)
