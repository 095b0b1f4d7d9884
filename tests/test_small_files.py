"""Tests for reading small-file backlogs in bulk and storing them in shared partitions."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabstand.operators.enrich import ZoneLookup
from cabstand.plans import compaction, maintenance
from cabstand.schemas import FILE_OUTBOX_SCHEMA, PICKUP, ZONES_SCHEMA
from cabstand.sources import by_file, files, footers
from cabstand.sources.inbox import FolderInbox
from cabstand.sources.outbox import compacted_outbox
from cabstand.sources.state import Manifest
from cabstand.sources.tables import small_table
from tests.builders import NOON, ZONE_ROWS, SimulatedCrash, stop_at, trip, values

FILE_NAMES = [f"{i:02d}.parquet" for i in range(70)]


@pytest.fixture
def backlog(depot):
    for i, name in enumerate(FILE_NAMES):
        depot.deliver(name, [trip(i, dolocationid=2 if i else 4)])
    return depot


def read_column_with_pyarrow(depot, column="source_file"):
    return sorted(pq.read_table(depot.outbox_path)[column].to_pylist())


def test_backlog_is_ingested_in_bulk_into_one_partition(backlog):
    # Simulate a truncated file and a zero-byte file.
    backlog.deliver("cut off.parquet", []).write_bytes(b"PAR1 and no more")
    backlog.deliver("no bytes.parquet", []).write_bytes(b"")
    with (
        patch.object(FolderInbox, "_scan", side_effect=AssertionError),
        patch.object(footers, "_footer_from_here", side_effect=AssertionError),
    ):
        report = backlog.ingest()
    assert report.loaded == dict.fromkeys(FILE_NAMES, 1)
    assert sorted(report.rejected) == ["cut off.parquet", "no bytes.parquet"]
    assert read_column_with_pyarrow(backlog) == FILE_NAMES
    assert len(list(Path(backlog.outbox_path).glob("file_key=*"))) == 1


def test_bulk_read_matches_parquet_scan(spark, depot):
    schema_variants = {
        "millis": {PICKUP: pa.array([NOON, None], pa.timestamp("ms", "Asia/Tokyo"))},
        "nanos": {PICKUP: pa.array([-1, 1_999], pa.timestamp("ns"))},
        "decimal": {"trip_distance": pa.array([Decimal("1.10"), Decimal("0.07")])},
        "float": {"trip_distance": pa.array([1.1, 0.07], pa.float32())},
        "nested": {"meter.log": pa.array([[{"code": 1}], None])},
        "coded": {"vendorid": pa.array(["AAA", "2"]).dictionary_encode()},
        "numbered": {"row_index": pa.array([9, 4], pa.int8())},
        "unsigned": {"pulocationid": pa.array([1, 200], pa.uint8())},
    }
    for name, columns in schema_variants.items():
        depot.deliver(f"{name}.parquet", [trip(0), trip(1)], columns=columns)
    depot.deliver("empty.parquet", [])
    path = depot.deliver("int96.parquet", [trip(0.5)])
    pq.write_table(
        pq.ParquetFile(path).read(), path, use_deprecated_int96_timestamps=True
    )

    names = files.list_names(spark, depot.inbox)
    entries = footers.inspect_entries(spark, depot.inbox, names)
    assert [name for name in names if not entries[name].is_small] == [
        "unsigned.parquet"
    ]
    bulk_df = FolderInbox(spark, depot.inbox).read(names)
    with patch("cabstand.sources.small_files.MAX_BYTES", 0):
        scanned_df = FolderInbox(spark, depot.inbox).read(names)
    assert len(scanned_df.inputFiles()) == len(names)
    assert bulk_df.dtypes == scanned_df.dtypes
    sort_keys = ("source_file", "row_index")
    assert bulk_df.sort(*sort_keys).collect() == scanned_df.sort(*sort_keys).collect()


def test_restart_with_different_batch_size_adds_no_duplicates_to_shared_partitions(
    backlog,
):
    with stop_at(Manifest, "record"), pytest.raises(SimulatedCrash):
        backlog.ingest()
    backlog.deliver(FILE_NAMES[0], [trip()], without=[PICKUP])
    backlog.deliver(FILE_NAMES[1], [])
    backlog.ingest(files_per_commit=66)
    assert read_column_with_pyarrow(backlog) == FILE_NAMES[2:]
    assert (
        values(backlog.outbox.read(FILE_NAMES[64:68]), "source_file")
        == FILE_NAMES[64:68]
    )


def test_interrupted_rollback_preserves_other_files_in_shared_partition(backlog):
    backlog.ingest()
    with stop_at(by_file, "write_partitioned"), pytest.raises(SimulatedCrash):
        maintenance.roll_back(backlog.outbox, backlog.manifest, FILE_NAMES[:1])
    # Simulate an interrupted overwrite that has already deleted the existing rows.
    (partition_dir,) = Path(backlog.outbox_path).glob("file_key=*")
    small_table(backlog.spark, [], FILE_OUTBOX_SCHEMA).write.parquet(
        str(partition_dir), mode="overwrite"
    )

    maintenance.roll_back(backlog.outbox, backlog.manifest, FILE_NAMES[:1])
    assert read_column_with_pyarrow(backlog) == FILE_NAMES[1:]
    assert backlog.ingest().loaded == {FILE_NAMES[0]: 1}
    assert read_column_with_pyarrow(backlog) == FILE_NAMES


def test_refresh_and_rollback_update_shared_partitions_and_compacted_copy(
    spark, backlog, tmp_path
):
    backlog.ingest()
    compacted = compacted_outbox(spark, str(tmp_path / "compacted"))
    compaction.compact(backlog.outbox, compacted)
    new_lookup = ZoneLookup(
        small_table(spark, [*ZONE_ROWS, (4, "West", "Docks")], ZONES_SCHEMA)
    )
    maintenance.refresh_zone_names(backlog.outbox, new_lookup)
    maintenance.roll_back(backlog.outbox, backlog.manifest, FILE_NAMES[-1:])
    assert (
        read_column_with_pyarrow(backlog, "dropoff_zone") == ["Docks"] + ["Market"] * 68
    )

    compaction.compact(backlog.outbox, compacted)
    columns = FILE_OUTBOX_SCHEMA.names
    assert values(compacted.read(), *columns) == values(backlog.outbox.read(), *columns)
