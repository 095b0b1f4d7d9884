"""Tests for the deduplicated trip tables and the summary tables."""

from __future__ import annotations

from datetime import datetime
from itertools import permutations

import pytest

from cabstand.functions.times import DAY
from cabstand.plans.summaries import DistinctTripCounter, write_daily_zone_summary
from cabstand.plans.trip_tables import FirstSeenTrips, LatestTrips, revision_history
from cabstand.schemas import INBOX_FILES_SCHEMA
from cabstand.sources.tables import small_table
from cabstand.sources.versioned import VersionedTable
from tests.builders import (
    SimulatedCrash,
    stop_at,
    get_parquet_mtimes,
    count_parquet_rows,
    trip,
    create_trips_df,
    values,
)


@pytest.fixture
def inbox(spark):
    """Return an inbox listing where z arrives first, then a and b with the same timestamp."""
    arrival_days = {"z": 1, "a": 2, "b": 2}
    rows = [(name, datetime(2024, 2, day), None) for name, day in arrival_days.items()]
    return small_table(spark, rows, INBOX_FILES_SCHEMA)


def test_append_skips_duplicates_resent_under_another_filename(spark, tmp_path):
    table = FirstSeenTrips(spark, str(tmp_path))
    table.append_unseen(
        create_trips_df(spark, [trip(0, vendorid=None), trip(1, pulocationid=None)])
    )
    mtimes_before = get_parquet_mtimes(tmp_path)

    resent_df = create_trips_df(
        spark, [trip(0, vendorid=None, source_file="0"), trip(2), trip(2)]
    )
    assert values(table.read(table.append_unseen(resent_df)), "row_index") == [1]
    assert table.read(table.append_unseen(resent_df)).isEmpty()
    assert values(table.read(), "source_file") == ["a.parquet"] * 2
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()


def test_append_does_not_publish_uncommitted_files_from_killed_job(spark, tmp_path):
    trips_df = create_trips_df(spark, [trip()])
    # Completed task output is staged here until job commit, which a killed application never runs.
    task_dir = (
        tmp_path
        / "_temporary"
        / "0"
        / "task_202401010000000000000000000000000_0001_m_000000"
    )
    FirstSeenTrips(spark, str(task_dir)).adopt(trips_df)

    table = FirstSeenTrips(spark, str(tmp_path))
    table.append_unseen(trips_df)
    assert table.read().count() == 1


@pytest.mark.parametrize("order", list(permutations("zab")), ids="".join)
def test_upsert_keeps_latest_record_regardless_of_merge_order(
    spark, inbox, tmp_path, order
):
    amounts = {"z": 1, "a": 2, "b": None}
    table = LatestTrips(spark, str(tmp_path))
    for name in order:
        duplicates = [
            trip(source_file=name, total_amount=amounts[name]),
            trip(source_file=name),
        ]
        table.upsert(
            create_trips_df(spark, [*duplicates, trip(source_file="unlisted")]), inbox
        )
    assert values(table.read(), "source_file", "row_index", "total_amount") == [
        ("b", 0, None)
    ]


def test_upsert_is_atomic_idempotent_and_preserves_other_partitions(
    spark, inbox, tmp_path
):
    table = LatestTrips(spark, str(tmp_path))
    table.upsert(
        create_trips_df(spark, [trip(day * DAY, source_file="z") for day in (0, 1)]),
        inbox,
    )
    first_partition = table.table.layers.current().folders["2024-01-01"]
    updates_df = create_trips_df(
        spark, [trip(day * DAY, source_file="a") for day in (1, 2)]
    )

    with stop_at(VersionedTable, "publish"), pytest.raises(SimulatedCrash):
        table.upsert(updates_df, inbox)
    assert values(table.read(), "source_file") == ["z", "z"]

    table.upsert(updates_df, inbox)
    assert values(table.read_with_actions(), "source_file", "merge_action") == [
        ("a", "inserted"),
        ("a", "updated"),
        ("z", "kept"),
    ]
    assert table.table.layers.current().folders["2024-01-01"] == first_partition

    rows_before = values(table.table.read(), *table.table.layers.schema.names)
    table.upsert(updates_df, inbox)
    assert values(table.table.read(), *table.table.layers.schema.names) == rows_before
    assert set(values(table.read_with_actions(), "merge_action")) == {"kept"}


def test_upsert_writes_only_newer_records(spark, inbox, tmp_path):
    table = LatestTrips(spark, str(tmp_path))
    table.upsert(
        create_trips_df(spark, [trip(start, source_file="a") for start in range(100)]),
        inbox,
    )
    updates_df = create_trips_df(
        spark, [trip(1, source_file="z"), trip(2, source_file="b")]
    )
    for _ in range(2):
        table.upsert(updates_df, inbox)
        assert (table.read().count(), count_parquet_rows(tmp_path)) == (100, 101)


def test_upsert_unpersists_cached_data_on_success_and_failure(spark, inbox, tmp_path):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    table = LatestTrips(spark, str(tmp_path))
    rdd_ids_before = set(get_cached_rdds())
    for name in "za":
        table.upsert(create_trips_df(spark, [trip(source_file=name)]), inbox)
    with stop_at(VersionedTable, "publish"), pytest.raises(SimulatedCrash):
        table.upsert(create_trips_df(spark, [trip(source_file="b")]), inbox)
    assert set(get_cached_rdds()) <= rdd_ids_before


def test_revision_history_adds_version_when_value_reverts(spark, inbox):
    revisions = [("z", 1), ("a", 2), ("b", 1)]
    trips_df = create_trips_df(
        spark, [trip(source_file=name, total_amount=total) for name, total in revisions]
    )
    history_df = revision_history(trips_df, inbox)
    assert values(history_df, "version_no", "source_file") == [
        (1, "z"),
        (2, "a"),
        (3, "b"),
    ]
    assert values(history_df.filter("valid_to IS NULL"), "version_no") == [3]


def test_daily_summary_overwrites_only_recomputed_partitions(spark, zones, tmp_path):
    two_days_df = create_trips_df(spark, [trip(0), trip(DAY), trip(DAY + 1)])
    write_daily_zone_summary(two_days_df, zones, str(tmp_path))
    second_day_df = create_trips_df(spark, [trip(DAY, total_amount=7)])
    table = write_daily_zone_summary(second_day_df, zones, str(tmp_path))
    assert values(table.read(), "trip_count", "revenue") == [(1, 7), (1, 18)]


def test_distinct_counter_merges_new_and_stored_sketches(spark, tmp_path):
    counter = DistinctTripCounter(spark, str(tmp_path))
    for name, starts in [("a", range(50)), ("b", range(25, 75)), ("b", range(25, 75))]:
        counter.add_files(
            create_trips_df(spark, [trip(start, source_file=name) for start in starts])
        )
    assert (
        values(counter.estimates(), "record_count", "distinct_trips") == [(100, 75)] * 2
    )
