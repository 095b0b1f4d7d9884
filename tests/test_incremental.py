"""Integration tests for incremental ingestion using files on disk."""

from __future__ import annotations

import json
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from cabstand.schemas import DROPOFF, FILE_OUTBOX_SCHEMA, PICKUP
from cabstand.sources import files, footers, state
from cabstand.sources.by_file import FilePartitionedTable
from cabstand.sources.inbox import FolderInbox
from cabstand.sources.state import Manifest
from tests.builders import (
    SimulatedCrash,
    corrupt_column,
    stop_at,
    get_parquet_mtimes,
    count_parquet_rows,
    trip,
    values,
)


def test_ingest_is_noop_when_inbox_is_missing(depot):
    report = depot.ingest()
    assert (report.loaded, report.rejected) == ({}, {})
    assert depot.outbox.read().isEmpty()
    assert (depot.manifest.last_processed(), depot.manifest.last_update()) == ("", None)


def test_initial_load_writes_trips_and_records_raw_row_counts(depot):
    depot.deliver("a.parquet", [trip(0), trip(0), trip(1, passenger_count=0)])
    depot.deliver("b.parquet", [trip(0)])
    depot.deliver("c.parquet", [])
    report = depot.ingest()

    assert depot.outbox.read().schema == FILE_OUTBOX_SCHEMA
    assert values(
        depot.outbox.read(), "source_file", "pickup_zone", "dropoff_zone"
    ) == [
        ("a.parquet", "Pier", "Market"),
        ("b.parquet", "Pier", "Market"),
    ]
    assert report.loaded == {"a.parquet": 3, "b.parquet": 1, "c.parquet": 0}
    assert (
        dict(values(depot.manifest.entries(), "filename", "row_count")) == report.loaded
    )
    assert depot.manifest.last_processed() == "c.parquet"
    assert depot.manifest.last_update() >= report.loaded_at


def test_later_runs_load_only_new_filenames_without_rewriting_output(depot):
    depot.deliver("b.parquet", [trip()])
    depot.ingest()
    mtimes_before = get_parquet_mtimes(depot.outbox_path)

    depot.deliver("b.parquet", [trip(1), trip(2)])
    assert depot.ingest().loaded == {}
    depot.deliver("a.parquet", [trip()])
    assert depot.ingest().loaded == {"a.parquet": 1}

    assert values(depot.outbox.read(), "source_file") == ["a.parquet", "b.parquet"]
    assert mtimes_before.items() <= get_parquet_mtimes(depot.outbox_path).items()
    assert depot.manifest.last_processed() == "a.parquet"


def test_only_top_level_parquet_entries_are_ingested(depot):
    for name in [
        "a.PARQUET",
        "a.parquet.tmp",
        "a_parquet",
        "held/a.parquet",
        "b.parquet",
    ]:
        depot.deliver(name, [trip()])
    report = depot.ingest()
    assert (list(report.loaded), report.rejected) == (["b.parquet"], {})


def test_unusual_filenames_are_preserved(depot):
    stems = [
        "a b+c 100%",
        "a%20b",
        "[1]",
        "1",
        "{x,y}",
        "*",
        "k=v",
        "märz",
        "q?#'\"",
        "x" * 242,
    ]
    names = sorted(f"{stem}.parquet" for stem in stems)
    for name in names:
        depot.deliver(name, [trip()])
    assert depot.ingest().loaded == dict.fromkeys(names, 1)
    assert values(depot.outbox.read(), "source_file") == names
    assert values(depot.outbox.read(["a%20b.parquet"]), "source_file") == [
        "a%20b.parquet"
    ]


def test_row_index_is_contiguous_across_part_files(spark, depot):
    depot.deliver(
        "a.parquet/part-1.parquet", [trip(1, trip_distance=3), trip(2, trip_distance=4)]
    )
    depot.deliver(
        "a.parquet/part-0.parquet", [trip(0, trip_distance=1), trip(1, trip_distance=2)]
    )
    inbox_df = FolderInbox(spark, depot.inbox).read(["a.parquet"])
    assert values(inbox_df, "row_index", "trip_distance") == [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 4),
    ]

    assert depot.ingest().loaded == {"a.parquet": 4}
    assert values(depot.outbox.read(), "trip_distance") == [1, 2, 4]


def test_existing_row_index_determines_deduplication_order(depot):
    duplicates = [trip(trip_distance=1), trip(trip_distance=2)]
    depot.deliver("a.parquet", duplicates, columns={"row_index": pa.array([9, 4])})
    depot.ingest()
    assert values(depot.outbox.read(), "trip_distance") == [2]


def test_invalid_files_are_rejected_with_first_schema_error(depot):
    depot.deliver("good.parquet", [trip()])
    depot.deliver("1.parquet", [trip()], without=[PICKUP, "fare_amount"])
    depot.deliver("2.parquet", [trip()], columns={PICKUP: pa.array(["noon"])})
    depot.deliver("3.parquet", [trip()], columns={"trip_distance": pa.array([5])})
    depot.deliver("4.parquet", [trip()], columns={"dolocationid": pa.array([[2]])})
    depot.deliver("5.parquet", [trip()], without=["total_amount"])
    report = depot.ingest()

    assert report.rejected == {
        "1.parquet": "Missing required column: tpep_pickup_datetime",
        "2.parquet": "Column tpep_pickup_datetime has invalid type: string",
        "3.parquet": "Column trip_distance has invalid type: bigint",
        "4.parquet": "Column DOLocationID has invalid type: array<bigint>",
        "5.parquet": "Missing required column: total_amount",
    }
    assert (
        dict(values(depot.validation_log.entries(), "filename", "reason"))
        == report.rejected
    )
    assert values(depot.manifest.entries(), "filename") == ["good.parquet"]
    assert values(depot.outbox.read(), "source_file") == ["good.parquet"]


def test_corrupt_file_is_retried_on_every_run_until_repaired(depot):
    # Simulate a corrupt file.
    depot.deliver("a.parquet", [trip()]).write_bytes(b"not a Parquet file")
    depot.deliver("b.parquet", [trip()])
    assert list(depot.ingest().loaded) == ["b.parquet"]
    assert list(depot.ingest().rejected) == ["a.parquet"]

    depot.deliver("a.parquet", [trip()])
    assert list(depot.ingest().loaded) == ["a.parquet"]
    assert values(depot.validation_log.entries(), "filename") == ["a.parquet"] * 2
    for reason in values(depot.validation_log.entries(), "reason"):
        assert re.fullmatch(r"Unreadable file: \[.*FOOTER\] .*a\.parquet.*", reason)


def test_files_with_valid_footers_and_corrupt_data_do_not_block_other_files(depot):
    depot.deliver("good.parquet", [trip()])
    for name in ("a+ 1%.parquet", "b.parquet/good.parquet"):
        path = depot.deliver(name, [trip()])
        content = path.read_bytes()
        footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        # Simulate corrupt data pages, leaving the footer intact.
        path.write_bytes(
            content[:4].ljust(footer_start, b"\xff") + content[footer_start:]
        )

    report = depot.ingest()
    assert report.loaded == {"good.parquet": 1}
    assert values(depot.outbox.read(), "source_file") == ["good.parquet"]
    assert values(depot.validation_log.entries(), "filename") == [
        "a+ 1%.parquet",
        "b.parquet",
    ]


def test_non_read_error_aborts_run(depot):
    depot.deliver("a.parquet", [trip()])
    Path(depot.outbox_path).write_text("a file where the outbox folder should be")
    with pytest.raises(Py4JJavaError):
        depot.ingest()
    assert depot.manifest.entries().isEmpty()
    assert depot.validation_log.entries().isEmpty()


def test_files_with_different_schemas_load_in_one_run(depot):
    depot.deliver("new.parquet", [trip()])
    legacy_columns = {
        DROPOFF: pa.array(
            [" 2024-01-01T14:10:00+02:00", "2024-01-01 12:20:00", "01/01/2024"]
        ),
        "vendorid": pa.array(["AAA", "BBB", "CCC"]),
        "passenger_count": pa.array(["2.0", "03", "1"]),
        "trip_distance": pa.array([Decimal("1.10")] * 3),
        "pulocationid": pa.array([1] * 3, pa.int16()),
        "total_amount": pa.array([18] * 3),
        "meter.notes": pa.array(["", "", ""]),
    }
    depot.deliver("old.parquet", [trip()] * 3, columns=legacy_columns)
    assert depot.ingest().loaded == {"new.parquet": 1, "old.parquet": 3}
    assert values(
        depot.outbox.read(), "passenger_count", "trip_distance", "trip_duration_minutes"
    ) == [(1, 5.0, 30.0), (2, 1.1, 10.0), (3, 1.1, 20.0)]


def test_batch_inspection_infers_each_distinct_schema_once(spark, depot):
    for i in range(6):
        depot.deliver(f"plain {i}%.parquet", [trip(i)])
        depot.deliver(
            f"short {i}.parquet/part.parquet", [trip()], without=["fare_amount"]
        )
    depot.deliver("mixed.parquet/0.parquet", [trip()])
    depot.deliver(
        "mixed.parquet/1.parquet", [trip()], columns={PICKUP: pa.array(["noon"])}
    )
    # Simulate a corrupt file.
    depot.deliver("damaged.parquet", []).write_bytes(b"not a Parquet file")
    names = files.list_names(spark, depot.inbox)
    expected = {
        name: footers.inspect_entries(spark, depot.inbox, [name])[name]
        for name in names
    }

    with patch.object(
        footers, "_layout_of", wraps=footers._layout_of
    ) as schema_lookup_spy:
        assert footers.inspect_entries(spark, depot.inbox, names) == expected
    assert schema_lookup_spy.call_count == 3
    unreadable = [name for name, entry in expected.items() if entry.layout.error]
    assert unreadable == ["damaged.parquet", "mixed.parquet"]

    # Simulate a file system that only Spark can access, where the executors return no footers.
    with patch.object(footers, "_footers_from_executors", return_value={}):
        assert footers.inspect_entries(spark, depot.inbox, names) == expected


@pytest.mark.parametrize("backlog", [3, 70])
def test_file_validation_is_independent_of_backlog_size(depot, backlog):
    valid_files = {f"good {i}.parquet": 1 for i in range(backlog)}
    for name in [
        *valid_files,
        "_a.parquet",
        ".a.parquet",
        "12:00.parquet",
        "mixed.parquet/0.parquet",
    ]:
        depot.deliver(name, [trip()])
    in_flight_path = depot.deliver(
        "a.parquet/part-0.parquet._COPYING_", [trip(0), trip(1)]
    )
    depot.deliver(
        "mixed.parquet/1.parquet", [trip(1)], columns={PICKUP: pa.array(["noon"])}
    )
    depot.deliver("no rows.parquet", [])
    depot.deliver("no bytes.parquet", []).write_bytes(b"")
    corrupt_column(depot.deliver("damaged.parquet", [trip()]), "tip_amount")

    report = depot.ingest()
    repairable = {
        "a.parquet": 2,
        "damaged.parquet": 1,
        "mixed.parquet": 2,
        "no bytes.parquet": 1,
    }
    assert report.loaded == valid_files | {"no rows.parquet": 0}
    assert report.rejected.keys() == {
        ".a.parquet",
        "_a.parquet",
        "12:00.parquet",
        *repairable,
    }

    in_flight_path.rename(in_flight_path.with_suffix(""))
    for name in ("damaged.parquet", "mixed.parquet/1.parquet", "no bytes.parquet"):
        depot.deliver(name, [trip(1)])
    assert depot.ingest().loaded == repairable
    assert depot.outbox.read().count() == backlog + 6


def test_loads_nanosecond_timestamps_but_rejects_plain_integers(depot):
    pickup_ns = 1_704_110_400_999_999_999
    int_columns = {
        PICKUP: pa.array([pickup_ns]),
        DROPOFF: pa.array([pickup_ns + 599 * 10**9 + 1]),
    }
    timestamp_columns = {
        name: column.cast(pa.timestamp("ns")) for name, column in int_columns.items()
    }
    depot.deliver("numbers.parquet", [trip()], columns=int_columns)
    depot.deliver("times.parquet", [trip()], columns=timestamp_columns)

    rejected = depot.ingest().rejected
    assert rejected == {
        "numbers.parquet": "Column tpep_pickup_datetime has invalid type: bigint"
    }
    actual = values(
        depot.outbox.read(), col(PICKUP).cast("string"), "trip_duration_minutes"
    )
    assert actual == [("2024-01-01 12:00:00.999999", 10.0)]
    assert SparkSession.builder.getOrCreate() is depot.spark
    assert depot.spark.conf.get(footers.NANOS_AS_LONG_CONF) == "false"


def test_backlog_is_batched_by_rows_per_commit(depot):
    for name, row_count in {"a": 1, "b": 2, "c": 5, "d": 1}.items():
        depot.deliver(f"{name}.parquet", map(trip, range(row_count)))
    depot.ingest(rows_per_commit=3)
    assert len(get_parquet_mtimes(Path(depot.state) / "manifest")) == 3
    assert depot.outbox.read().count() == 9


def test_commit_appends_to_manifest_without_rewriting_history(depot):
    history = {f"{i}.parquet": 1 for i in range(5000)}
    depot.manifest.record(history, datetime(2024, 1, 1))
    files_before = {path for path in Path(depot.state).rglob("*") if path.is_file()}
    depot.deliver("new.parquet", [trip()])
    depot.ingest()

    added_files = {
        path for path in Path(depot.state).rglob("*") if path.is_file()
    } - files_before
    assert count_parquet_rows(depot.state) == depot.manifest.entries().count() == 5001
    assert sum(path.stat().st_size for path in added_files) < 5000


def test_small_manifest_files_are_compacted_periodically(depot, monkeypatch):
    monkeypatch.setattr(state, "MAX_MANIFEST_FILES", 3)
    for name in "edcba":
        depot.manifest.record({name: 1}, datetime(2024, 1, 1))
    assert values(depot.manifest.entries(), "filename") == list("abcde")
    assert len(depot.manifest.entries().inputFiles()) < 3
    assert depot.manifest.last_processed() == "a"


def test_output_is_independent_of_session_time_zone(spark, depot):
    dst_transition = {
        PICKUP: datetime(2025, 3, 9, 1, 50),
        DROPOFF: datetime(2025, 3, 9, 3, 10),
    }
    depot.deliver("a.parquet", [trip(**dst_transition)])
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    depot.ingest()
    actual = values(depot.outbox.read(), "pickup_date", "trip_duration_minutes")
    assert actual == [(date(2025, 3, 9), 80.0)]


@pytest.mark.parametrize(
    "commit", [(FilePartitionedTable, "replace_files"), (Manifest, "record")]
)
@pytest.mark.parametrize("commit_no", [1, 2])
def test_rerun_recovers_from_crash_before_any_commit(spark, depot, commit, commit_no):
    depot.deliver("a.parquet", [trip(0), trip(1)])
    depot.deliver("b.parquet", [trip(0), trip(0)])
    with stop_at(*commit, commit_no), pytest.raises(SimulatedCrash):
        depot.ingest(files_per_commit=1)
    depot.ingest()

    for outbox_df in (depot.outbox.read(), spark.read.parquet(depot.outbox_path)):
        assert values(outbox_df, "source_file") == [
            "a.parquet",
            "a.parquet",
            "b.parquet",
        ]
    assert values(depot.manifest.entries(), "filename") == ["a.parquet", "b.parquet"]
    assert depot.ingest().loaded == {}


@pytest.mark.parametrize(
    "replacement", [{"trips": []}, {"trips": [trip()], "without": [PICKUP]}]
)
def test_rows_from_crashed_run_are_removed_when_source_file_is_replaced(
    depot, replacement
):
    depot.deliver("a.parquet", [trip()])
    with stop_at(Manifest, "record"), pytest.raises(SimulatedCrash):
        depot.ingest()
    depot.deliver("a.parquet", **replacement)
    depot.ingest()
    assert depot.outbox.read().isEmpty()


def test_corrupt_manifest_aborts_run_instead_of_triggering_full_reload(depot):
    depot.deliver("a.parquet", [trip()])
    depot.ingest()
    # Simulate a truncated version file.
    (Path(depot.state) / "manifest" / "_versions" / "0000000002.json").write_text(
        '{"number"'
    )
    with pytest.raises(json.JSONDecodeError):
        depot.ingest()
