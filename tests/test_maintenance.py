"""Tests for rollback, zone name refresh, compaction and recovery of the incremental outbox."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from cabstand.functions.times import DAY
from cabstand.operators.enrich import ZoneLookup
from cabstand.plans import compaction, maintenance
from cabstand.schemas import FILE_OUTBOX_SCHEMA, ZONES_SCHEMA
from cabstand.sources.inbox import FolderInbox
from cabstand.sources.outbox import compacted_outbox, file_outbox
from cabstand.sources.state import Manifest
from cabstand.sources.tables import small_table
from cabstand.sources.versioned import VersionedTable
from tests.builders import (
    ZONE_ROWS,
    SimulatedCrash,
    stop_at,
    get_parquet_mtimes,
    trip,
    values,
)


@pytest.fixture
def loaded(depot):
    depot.deliver("a.parquet", [trip(0), trip(1)])
    depot.deliver(
        "b.parquet", [trip(0), trip(1, dolocationid=4), trip(2, dolocationid=5)]
    )
    depot.ingest()
    return depot


def roll_back(depot):
    listing = FolderInbox(depot.spark, depot.inbox).listing()
    return maintenance.roll_back_replaced(depot.outbox, depot.manifest, listing)


def test_replaced_file_is_rolled_back_and_reingested(loaded):
    assert roll_back(loaded) == []
    loaded.deliver("b.parquet", [trip(trip_distance=9)])
    with stop_at(Manifest, "forget"), pytest.raises(SimulatedCrash):
        roll_back(loaded)

    assert roll_back(loaded) == ["b.parquet"]
    assert values(loaded.outbox.read(), "source_file") == ["a.parquet"] * 2
    assert values(loaded.manifest.entries(), "filename") == ["a.parquet"]
    assert loaded.manifest.last_processed() == "a.parquet"

    assert loaded.ingest().loaded == {"b.parquet": 1}
    assert values(loaded.outbox.read(), "trip_distance") == [5, 5, 9]


def test_refresh_rewrites_only_files_with_stale_zone_names(spark, loaded):
    new_lookup = ZoneLookup(
        small_table(spark, [*ZONE_ROWS, (4, "West", "Docks")], ZONES_SCHEMA)
    )
    other_columns = [
        name for name in FILE_OUTBOX_SCHEMA.names if name != "dropoff_zone"
    ]
    rows_before = values(loaded.outbox.read(), *other_columns)
    files_before = loaded.outbox.read(["a.parquet"]).inputFiles()
    report = maintenance.refresh_zone_names(loaded.outbox, new_lookup)

    assert values(report, *report.columns) == [
        ("a.parquet", 2, 0, 0),
        ("b.parquet", 3, 1, 1),
    ]
    assert loaded.outbox.read(["a.parquet"]).inputFiles() == files_before
    stored_df = loaded.outbox.read()
    assert stored_df.schema == FILE_OUTBOX_SCHEMA
    assert values(stored_df, "dropoff_zone") == [
        "Docks",
        "Market",
        "Market",
        "Market",
        None,
    ]
    assert values(stored_df, *other_columns) == rows_before

    refreshed_mtimes = get_parquet_mtimes(loaded.outbox_path)
    assert values(
        maintenance.refresh_zone_names(loaded.outbox, new_lookup), "changed_rows"
    ) == [0, 0]
    assert get_parquet_mtimes(loaded.outbox_path) == refreshed_mtimes


def test_plain_parquet_readers_see_exactly_the_current_rows(spark, depot):
    def assert_zones(*expected):
        assert values(spark.read.parquet(depot.outbox_path), "pickup_zone") == list(
            expected
        )
        assert pq.read_table(depot.outbox_path)["pickup_zone"].to_pylist() == list(
            expected
        )

    depot.deliver("a.parquet", [trip(0), trip(1)])
    with stop_at(Manifest, "record"), pytest.raises(SimulatedCrash):
        depot.ingest()
    depot.ingest()
    assert_zones("Pier", "Pier")
    new_lookup = ZoneLookup(small_table(spark, [(1, "East", "Quay")], ZONES_SCHEMA))
    maintenance.refresh_zone_names(depot.outbox, new_lookup)
    assert_zones("Quay", "Quay")
    maintenance.roll_back(depot.outbox, depot.manifest, ["a.parquet"])
    assert_zones()


def test_recovery_keeps_latest_load_per_file_and_is_idempotent(spark, loaded, tmp_path):
    latest_df = loaded.outbox.read()
    duplicates_df = latest_df.filter("source_file = 'a.parquet'")
    older_df = latest_df.withColumn("ingested_at", lit(datetime(2024, 1, 1)))
    raw_df = FolderInbox(spark, loaded.inbox).read(["a.parquet", "b.parquet"])
    loaded.outbox_path, loaded.state = str(tmp_path / "repaired"), str(
        tmp_path / "new state"
    )
    outbox = file_outbox(spark, loaded.outbox_path)
    manifest = Manifest(spark, loaded.state)

    all_loads_df = latest_df.union(duplicates_df).union(older_df)
    report = maintenance.recover_lost_manifest(all_loads_df, raw_df, outbox, manifest)
    assert values(report, *report.columns) == [("a.parquet", 2, 6), ("b.parquet", 2, 6)]
    report = maintenance.recover_lost_manifest(outbox.read(), raw_df, outbox, manifest)
    assert values(report, *report.columns) == [("a.parquet", 1, 4), ("b.parquet", 1, 3)]
    columns = FILE_OUTBOX_SCHEMA.names
    assert values(outbox.read(), *columns) == values(
        latest_df.union(duplicates_df), *columns
    )
    row_counts = values(manifest.entries(), "filename", "row_count")
    assert row_counts == [("a.parquet", 2), ("b.parquet", 3)]
    assert loaded.ingest().loaded == {}


def test_compaction_rewrites_only_changed_date_partitions(spark, loaded, tmp_path):
    compacted = compacted_outbox(spark, str(tmp_path / "compacted"))

    def compact_and_verify():
        dates = compaction.compact(loaded.outbox, compacted)
        columns = FILE_OUTBOX_SCHEMA.names
        assert values(compacted.read(), *columns) == values(
            loaded.outbox.read(), *columns
        )
        return dates

    assert compact_and_verify() == ["2024-01-01"]
    mtimes_before = get_parquet_mtimes(compacted.path)
    assert compact_and_verify() == []
    assert get_parquet_mtimes(compacted.path) == mtimes_before

    loaded.deliver("c.parquet", [trip(DAY), trip(2 * DAY)])
    loaded.deliver("d.parquet", [trip(DAY)])
    loaded.ingest()
    assert compact_and_verify() == ["2024-01-02", "2024-01-03"]
    maintenance.roll_back(loaded.outbox, loaded.manifest, ["c.parquet"])
    assert compact_and_verify() == ["2024-01-02", "2024-01-03"]
    new_lookup = ZoneLookup(
        small_table(spark, [*ZONE_ROWS, (4, "West", "Docks")], ZONES_SCHEMA)
    )
    maintenance.refresh_zone_names(loaded.outbox, new_lookup)
    assert compact_and_verify() == ["2024-01-01"]
    assert compact_and_verify() == []


def test_compaction_preserves_rows_and_writes_one_file_per_date(
    spark, loaded, tmp_path
):
    compacted = compacted_outbox(spark, str(tmp_path / "compacted"))
    compaction.compact(loaded.outbox, compacted)
    columns = FILE_OUTBOX_SCHEMA.names
    assert values(compacted.read(), *columns) == values(loaded.outbox.read(), *columns)
    layout_df = compaction.summarize_layout_by_date(compacted)
    assert values(layout_df, "trip_count", "source_files", "data_files") == [(5, 2, 1)]


def test_compaction_does_not_publish_on_data_mismatch(
    spark, loaded, tmp_path, monkeypatch
):
    original_stage = VersionedTable.stage

    def stage_corrupted_rows(table, df, **metadata):
        return original_stage(
            table, df.withColumn("passenger_count", lit(2)), **metadata
        )

    monkeypatch.setattr(VersionedTable, "stage", stage_corrupted_rows)
    compacted = compacted_outbox(spark, str(tmp_path / "compacted"))
    with pytest.raises(compaction.CompactionError):
        compaction.compact(loaded.outbox, compacted)
    assert compacted.read().isEmpty()


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_positions(spark):
    def fingerprint(*rows):
        return compaction.compute_fingerprint(small_table(spark, rows, ZONES_SCHEMA))

    row_a, row_b = (1, "x", None), (1, None, "x")
    assert fingerprint(row_a, row_b) == fingerprint(row_b, row_a)
    assert fingerprint(row_a) != fingerprint(row_b)
    assert fingerprint(row_a, row_a, row_b) != fingerprint(row_b, row_b, row_b)
