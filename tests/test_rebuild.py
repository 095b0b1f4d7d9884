"""Tests for the full rebuild job, its run log, and merging late-arriving trips into its outbox."""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError

from cabstand.functions.times import DAY
from cabstand.plans.monitor import RunMonitor
from cabstand.plans.rebuild import (
    BadFilesError,
    merge_late_trips,
    rebuild_dates,
    run_rebuild,
)
from cabstand.schemas import PICKUP
from cabstand.sources.outbox import date_outbox
from cabstand.sources.state import RunLog, ValidationLog
from tests.builders import (
    corrupt_column,
    get_parquet_mtimes,
    trip,
    create_trips_df,
    values,
    write_lookup,
)


def rebuild(depot, *args, **options):
    return run_rebuild(
        depot.spark, depot.inbox, depot.lookup, depot.outbox_path, *args, **options
    )


def test_rebuild_deduplicates_across_files_and_partitions_by_date(spark, depot):
    depot.deliver(
        "a.parquet", [trip(0, 100), trip(DAY, dolocationid=None)], ["fare_amount"]
    )
    depot.deliver("b.parquet", [trip(0, 100, vendorid=2)])
    depot.lookup = f"{depot.inbox}/lookup.parquet"
    write_lookup(depot.lookup)
    for _ in range(2):
        rebuild(depot, state=depot.state)

    stored_df = spark.read.parquet(depot.outbox_path)
    assert values(
        stored_df, "source_file", "row_index", "pickup_borough", "dropoff_zone"
    ) == [
        ("a.parquet", 0, "East", "Market"),
        ("a.parquet", 1, "East", None),
    ]
    assert values(stored_df, "trip_duration_minutes") == [100 / 60, 30]
    (load_time,) = set(values(stored_df, "ingested_at"))
    assert datetime.fromisoformat(load_time).tzinfo is None
    assert {
        Path(name).parent.name for name in get_parquet_mtimes(depot.outbox_path)
    } == {
        "pickup_date=2024-01-01",
        "pickup_date=2024-01-02",
    }


@pytest.mark.parametrize("fault", ["cut off", "damaged pages", "missing column"])
def test_bad_file_leaves_outbox_unchanged_unless_skipping_is_enabled(
    spark, depot, fault
):
    depot.deliver("a.parquet", [trip(0)])
    path = depot.deliver("b.parquet", [trip(1), trip(2)])
    rebuild(depot, state=depot.state)
    mtimes_before = get_parquet_mtimes(depot.outbox_path)

    # Inject a synthetic fault.
    if fault == "cut off":
        path.write_bytes(path.read_bytes()[:100])
    elif fault == "damaged pages":
        corrupt_column(path, "tip_amount")
    else:
        depot.deliver("b.parquet", [trip(1)], without=[PICKUP])
    with pytest.raises((BadFilesError, Py4JJavaError), match="b.parquet"):
        rebuild(depot, state=depot.state)
    assert get_parquet_mtimes(depot.outbox_path) == mtimes_before

    rebuild(depot, state=depot.state, skip_bad_files=True)
    assert values(spark.read.parquet(depot.outbox_path), "source_file") == ["a.parquet"]
    assert values(ValidationLog(spark, depot.state).entries(), "filename") == [
        "b.parquet"
    ]


def test_rebuild_preserves_extra_columns(spark, depot):
    depot.deliver("a.parquet", [trip(0)], columns={"Airport_Fee": pa.array([1.5])})
    depot.deliver("b.parquet", [trip(1)], columns={"airport_fee": pa.array([2])})
    depot.deliver("c.parquet", [trip(2)])
    rebuild(depot)
    assert values(spark.read.parquet(depot.outbox_path), "airport_fee") == [
        1.5,
        2.0,
        None,
    ]


def test_each_run_is_appended_to_run_log(spark, depot):
    rebuild(depot, state=depot.state)
    depot.deliver("a.parquet", [trip(0), trip(0), trip(1), trip(2, -5)])
    run = rebuild(depot, "incremental", state=depot.state)

    assert re.fullmatch(r"\d{8}T\d{6}Z", run.run_id)
    assert [(stage.stage, stage.row_count) for stage in run.stages] == [
        ("read_parquet", 4),
        ("clean_and_dedup", 2),
        ("enrich_join", 2),
        ("derive_fields", 2),
        ("write_parquet", None),
    ]
    assert all(
        0 <= stage.elapsed_seconds <= run.total_elapsed_seconds for stage in run.stages
    )
    run_log_df = RunLog(spark, depot.state).entries()
    assert values(run_log_df, "run_seq", "run_type", "stages.row_count") == [
        (1, "initial", [0, 0, 0, 0, None]),
        (2, "incremental", [4, 2, 2, 2, None]),
    ]


@pytest.mark.parametrize("skip_bad_files", [False, True])
def test_raw_rows_are_counted_without_extra_scan(spark, depot, skip_bad_files):
    depot.deliver("a.parquet", [trip(0), trip(0), trip(tpep_pickup_datetime=None)])
    depot.deliver("empty.parquet", [])
    for part in range(2):
        depot.deliver(
            f"folder.parquet/part-{part}.parquet", [trip(1, pulocationid=None)]
        )
    depot.deliver("folder.parquet/_unfinished.parquet", [trip(2)])
    depot.deliver(
        "old.parquet", [trip(3)], columns={"passenger_count": pa.array(["2"])}
    )
    depot.lookup = f"{depot.inbox}/lookup.parquet"
    write_lookup(depot.lookup)
    if skip_bad_files:
        # Simulate a corrupt file.
        corrupt_column(depot.deliver("damaged.parquet", [trip(4)]), "tip_amount")

    df_class = type(spark.range(0))
    with patch.object(
        df_class, "count", autospec=True, side_effect=df_class.count
    ) as mock_count:
        run = rebuild(depot, skip_bad_files=skip_bad_files)
    assert [stage.row_count for stage in run.stages] == [6, 3, 3, 3, None]
    mock_count.assert_not_called()


@pytest.fixture
def two_dates(spark, zones, tmp_path):
    outbox = date_outbox(spark, str(tmp_path / "outbox"))
    trips_df = create_trips_df(spark, [trip(0), trip(DAY), trip(DAY + 1)])
    rebuild_dates(lambda: trips_df, zones, outbox, RunMonitor())
    return outbox


def get_first_partition_mtimes(outbox):
    return get_parquet_mtimes(Path(outbox.path) / "pickup_date=2024-01-01")


def test_rerun_overwrites_only_affected_date_partitions(spark, zones, two_dates):
    mtimes_before = get_first_partition_mtimes(two_dates)
    new_trips = [trip(DAY + 2, source_file="b.parquet"), trip(5, total_amount=-1)]
    rebuild_dates(
        lambda: create_trips_df(spark, new_trips), zones, two_dates, RunMonitor()
    )
    assert values(two_dates.read(), "source_file") == ["a.parquet", "b.parquet"]
    assert get_first_partition_mtimes(two_dates) == mtimes_before


def test_merge_late_trips_deduplicates_and_is_idempotent(spark, zones, two_dates):
    mtimes_before = get_first_partition_mtimes(two_dates)
    late_df = create_trips_df(
        spark, [trip(0), trip(DAY + 2), trip(DAY + 2), trip(2 * DAY)]
    )
    count_columns = ("rows_before", "rows_added", "rows_after")

    first_report = merge_late_trips(late_df, zones, two_dates)
    assert values(first_report, *count_columns) == [(0, 1, 1), (1, 0, 1), (2, 1, 3)]
    second_report = merge_late_trips(late_df, zones, two_dates)
    assert values(second_report, *count_columns) == [(1, 0, 1), (1, 0, 1), (3, 0, 3)]
    assert get_first_partition_mtimes(two_dates) == mtimes_before
    assert set(values(two_dates.read(), "dropoff_borough")) == {"West"}
