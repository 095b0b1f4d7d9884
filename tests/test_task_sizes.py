"""Tests that larger inputs increase the number of tasks, not the rows sorted per task."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabstand import session
from cabstand.plans.compaction import compact
from cabstand.plans.rebuild import run_rebuild
from cabstand.schemas import PICKUP
from cabstand.sources.outbox import compacted_outbox
from cabstand.sources.state import Manifest
from cabstand.streaming.ingest import start_ingest
from cabstand.streaming.runner import Schedule
from tests.builders import SimulatedCrash, stop_at, get_parquet_mtimes, trip

NUM_ROWS = 24_000


@pytest.fixture(autouse=True)
def tiny_tasks(monkeypatch):
    """Lower the task size limit so that one single-date file is many times larger than it."""
    monkeypatch.setattr(session, "MAX_TASK_BYTES", 32 * 2**10, raising=False)


def deliver_large_file(depot, filename="a.parquet", **layout_options):
    path = depot.deliver(filename, map(trip, range(NUM_ROWS)), **layout_options)
    pq.write_table(pq.ParquetFile(path).read(), path, row_group_size=1000)


def assert_written_in_small_tasks(path, expected_rows=NUM_ROWS):
    row_counts = [
        pq.read_metadata(Path(path) / name).num_rows
        for name in get_parquet_mtimes(path)
    ]
    assert sum(row_counts) == expected_rows
    assert max(row_counts) <= NUM_ROWS / 4


def test_bounded_tasks_temporarily_caps_partition_sizes(spark):
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with (
        session.temporary_setting(spark, max_bytes_key, "1g"),
        session.temporary_setting(spark, advisory_key, "1k"),
    ):
        with session.bounded_tasks(spark.range(2**20)):
            assert (spark.conf.get(max_bytes_key), spark.conf.get(advisory_key)) == (
                "32768",
                "1k",
            )
            assert int(spark.conf.get(partitions_key)) >= 256
        assert (
            spark.conf.get(max_bytes_key),
            spark.conf.get(partitions_key, None),
        ) == ("1g", None)


def test_mixed_schema_ingest_uses_small_tasks(depot):
    deliver_large_file(depot)
    deliver_large_file(
        depot, "old.parquet", columns={"passenger_count": pa.array(["2"] * NUM_ROWS)}
    )
    depot.ingest()
    assert_written_in_small_tasks(depot.outbox_path, 2 * NUM_ROWS)


def test_initial_load_uses_small_tasks(depot):
    deliver_large_file(depot)
    depot.deliver("b.parquet", [trip()])
    assert depot.ingest().loaded == {"a.parquet": NUM_ROWS, "b.parquet": 1}
    assert_written_in_small_tasks(depot.outbox_path, NUM_ROWS + 1)


def test_restart_after_crash_uses_small_tasks(depot):
    deliver_large_file(depot)
    depot.deliver("b.parquet", [trip()])
    with stop_at(Manifest, "record"), pytest.raises(SimulatedCrash):
        depot.ingest()
    depot.ingest()
    assert_written_in_small_tasks(depot.outbox_path, NUM_ROWS + 1)


def test_ingest_of_single_repaired_file_uses_small_tasks(spark, depot):
    deliver_large_file(depot, without=[PICKUP])
    assert list(depot.ingest().rejected) == ["a.parquet"]
    deliver_large_file(depot)
    parallelism_first_key = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    with session.temporary_setting(spark, parallelism_first_key, "false"):
        depot.ingest()
    assert_written_in_small_tasks(depot.outbox_path)


def test_streaming_ingest_uses_small_tasks(spark, depot, tmp_path):
    deliver_large_file(depot)
    depot.deliver("b.parquet", [trip()])
    paths = depot.inbox, depot.lookup, depot.outbox_path, depot.state
    start_ingest(spark, *paths, Schedule(str(tmp_path / "progress"))).awaitTermination()
    assert_written_in_small_tasks(depot.outbox_path, NUM_ROWS + 1)


def test_rebuild_of_large_date_partition_uses_small_tasks(spark, depot):
    deliver_large_file(depot)
    run_rebuild(spark, depot.inbox, depot.lookup, depot.outbox_path, state=depot.state)
    assert_written_in_small_tasks(depot.outbox_path)


def test_rebuild_sums_stage_row_counts_across_small_tasks(spark, depot):
    deliver_large_file(depot)
    deliver_large_file(depot, "copy.parquet")
    run = run_rebuild(
        spark, depot.inbox, depot.lookup, depot.outbox_path, state=depot.state
    )
    assert [stage.row_count for stage in run.stages] == [
        2 * NUM_ROWS,
        NUM_ROWS,
        NUM_ROWS,
        NUM_ROWS,
        None,
    ]
    assert_written_in_small_tasks(depot.outbox_path)


def test_compaction_of_large_date_partition_uses_small_tasks(spark, depot, tmp_path):
    deliver_large_file(depot)
    depot.ingest()
    compacted = compacted_outbox(spark, str(tmp_path / "compacted"))
    compact(depot.outbox, compacted)
    assert_written_in_small_tasks(*compacted.data_folders())
