"""Tests for the streaming jobs, restarted from their checkpoints between micro-batches."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cabstand.functions.times import DAY, HOUR, MINUTE
from cabstand.plans.trip_tables import FirstSeenTrips, LatestTrips
from cabstand.schemas import FILE_OUTBOX_SCHEMA, INBOX_FILES_SCHEMA, PICKUP
from cabstand.sources.partitioned import PartitionedTable
from cabstand.sources.state import Manifest
from cabstand.sources.tables import small_table
from cabstand.sources.versioned import VersionedTable
from cabstand.streaming.ingest import start_ingest
from cabstand.streaming.runner import Schedule, read_trip_stream
from cabstand.streaming.totals import ZoneActivitySessions, HourlyDemand, VendorQuality
from cabstand.streaming.trips import (
    RefundLedger,
    start_dedup,
    start_refunds,
    start_upsert,
)
from tests.awkward_tables import SCHEMAS
from tests.builders import (
    NOON,
    PipelineEnv,
    add_row_index,
    stop_at,
    count_parquet_rows,
    trip,
    values,
)

FAR_FUTURE = 6000 * DAY


class StreamHarness:
    """Feeds a streaming job one file per batch, restarting it from its checkpoint each time."""

    def __init__(self, spark, root, start):
        self._spark, self._start = spark, start
        self._folder = root / "landing"
        self._folder.mkdir()
        self._schedule = Schedule(str(root / "progress"))

    def send(self, *trips, modified_at=None):
        path = self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(add_row_index(trips), SCHEMAS["trips"]), path
        )
        if modified_at is not None:
            os.utime(path, (modified_at, modified_at))
        self.resume()

    def send_with_replay(self, target, method_name, *trips):
        """Crash the job after it writes the batch but before Spark commits it, then restart."""
        with stop_at(target, method_name, after=True), pytest.raises(
            StreamingQueryException
        ):
            self.send(*trips)
        self.resume()

    def resume(self):
        stream_df = read_trip_stream(self._spark, str(self._folder))
        self._start(stream_df, self._schedule).awaitTermination()


def stream_inbox(depot, **options):
    paths = depot.inbox, depot.lookup, depot.outbox_path, depot.state
    config = Schedule(f"{depot.state}/progress")
    query = start_ingest(depot.spark, *paths, config, **options)
    query.awaitTermination()
    return query


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_stream_cleans_each_file_or_directory_as_a_unit(depot, files_per_batch):
    depot.deliver("a+ 1%.parquet", [trip(trip_distance=1), trip(trip_distance=9)])
    depot.deliver(
        "b.parquet/part-1.parquet", [trip(0, trip_distance=9), trip(2, trip_distance=4)]
    )
    depot.deliver(
        "b.parquet/part-0.parquet", [trip(1, trip_distance=2), trip(0, trip_distance=3)]
    )
    depot.deliver("c.csv", []).write_text("no trips")
    query = stream_inbox(depot, files_per_batch=files_per_batch)

    assert len(query.recentProgress) == (4 if files_per_batch else 1)
    assert values(depot.outbox.read(), "trip_distance") == [1, 2, 3, 4]
    assert values(depot.manifest.entries(), "filename", "row_count") == [
        ("a+ 1%.parquet", 2),
        ("b.parquet", 4),
    ]


def test_schema_mismatch_does_not_fail_stream(depot):
    depot.deliver("a.parquet", [trip()])
    depot.deliver(
        "archive.parquet", [trip()], columns={"passenger_count": pa.array(["2"])}
    )
    stream_inbox(depot)
    # Simulate a corrupt file with synthetic content.
    depot.deliver("damaged.parquet", []).write_bytes(b"not a Parquet file")
    stream_inbox(depot)
    depot.deliver("z.parquet", [trip(passenger_count=3)])
    stream_inbox(depot)

    assert values(depot.outbox.read(), "passenger_count") == [1, 2, 3]
    assert values(depot.validation_log.entries(), "filename") == ["damaged.parquet"]


def deliver_all_layouts(depot):
    trips = [trip(start) for start in range(3)]
    decimals = [Decimal(text) for text in ("0.40", "2.50", "5.00")]
    for precision in (8, 12, 20):
        distances = {"trip_distance": pa.array(decimals, pa.decimal128(precision, 2))}
        path = depot.deliver(f"decimal {precision}.parquet", trips, columns=distances)
        pq.write_table(pq.read_table(path), path, store_decimal_as_integer=True)
    narrow_columns = {
        "trip_distance": pa.array([0.5, 2.5, 5.0], pa.float32()),
        "passenger_count": pa.array([1, 2, 3], pa.int8()),
        "pulocationid": pa.array([1, 2, 3], pa.int16()),
    }
    depot.deliver("narrow.parquet", trips, columns=narrow_columns)
    depot.deliver(
        "nanos.parquet",
        [trip()],
        columns={PICKUP: pa.array([NOON], pa.timestamp("ns"))},
    )
    depot.deliver("empty.parquet", [])
    depot.deliver("t_2024-01-01T00:00.parquet", trips)
    depot.deliver("repaired.parquet", trips, without=[PICKUP])


def test_streaming_and_batch_ingest_match_for_all_layouts(spark, tmp_path_factory):
    def run_pipeline(ingest_fn):
        depot = PipelineEnv(spark, tmp_path_factory.mktemp("depot"))
        deliver_all_layouts(depot)
        ingest_fn(depot)
        depot.deliver("repaired.parquet", [trip()])
        ingest_fn(depot)
        return {
            "trips": values(depot.outbox.read(), *FILE_OUTBOX_SCHEMA.names[:-1]),
            "distances": set(values(depot.outbox.read(), "trip_distance")),
            "loaded": dict(values(depot.manifest.entries(), "filename", "row_count")),
            "rejected": set(values(depot.validation_log.entries(), "filename")),
        }

    streamed = run_pipeline(stream_inbox)
    assert streamed == run_pipeline(PipelineEnv.ingest)
    assert (len(streamed["trips"]), streamed["distances"]) == (14, {0.4, 0.5, 2.5, 5.0})
    assert (
        streamed["loaded"]["empty.parquet"],
        streamed["loaded"]["repaired.parquet"],
    ) == (0, 1)
    assert streamed["rejected"] == {"repaired.parquet", "t_2024-01-01T00:00.parquet"}


def test_read_trip_stream_rejects_decimal_columns(spark, depot):
    depot.deliver(
        "a.parquet", [trip()], columns={"trip_distance": pa.array([Decimal("0.40")])}
    )
    with pytest.raises(ValueError, match="trip_distance"):
        read_trip_stream(spark, depot.inbox)


def test_late_file_with_decimals_fails_stream_until_converted(spark, tmp_path):
    table = pa.Table.from_pylist(
        add_row_index([trip(total_amount=2.5)]), SCHEMAS["trips"]
    )
    landing_dir = tmp_path / "landing" / "today"
    landing_dir.mkdir(parents=True)
    pq.write_table(table, landing_dir / "early.parquet")
    stream_df = read_trip_stream(spark, str(landing_dir.parent))
    demand = HourlyDemand(spark, str(tmp_path / "demand"))
    config = Schedule(str(tmp_path / "progress"))

    decimal_table = table.drop("total_amount").append_column(
        "total_amount", [[Decimal("2.50")]]
    )
    pq.write_table(
        decimal_table, landing_dir / "late.parquet", store_decimal_as_integer=True
    )
    with pytest.raises(
        StreamingQueryException, match="late.parquet holds total_amount"
    ):
        demand.start(stream_df, config).awaitTermination()
    assert demand.totals().isEmpty()

    pq.write_table(table, landing_dir / "late.parquet")
    demand.start(stream_df, config).awaitTermination()
    assert values(demand.totals(), "trip_count", "revenue") == [(2, 5.0)]


@pytest.mark.parametrize("after_recording", [False, True])
def test_stream_resumes_from_batch_ingest_and_recovers_from_crash(
    depot, after_recording
):
    depot.deliver("a.parquet", [trip()])
    depot.ingest()
    depot.deliver("b.parquet", [trip()])
    with stop_at(Manifest, "record", after=after_recording), pytest.raises(
        StreamingQueryException
    ):
        stream_inbox(depot)
    stream_inbox(depot)

    assert values(depot.outbox.read(), "source_file") == ["a.parquet", "b.parquet"]
    assert values(depot.manifest.entries(), "filename") == ["a.parquet", "b.parquet"]
    assert depot.ingest().loaded == {}


def test_dedup_emits_each_trip_once_despite_late_duplicates(spark, tmp_path):
    sink = FirstSeenTrips(spark, str(tmp_path / "output"))
    harness = StreamHarness(
        spark, tmp_path, lambda df, config: start_dedup(df, sink, config)
    )
    harness.send(trip(0, total_amount=1), trip(0), trip(FAR_FUTURE, total_amount=2))
    assert values(sink.read(), "total_amount") == [1, 2]
    harness.send_with_replay(
        PartitionedTable, "append", trip(0), trip(-DAY, total_amount=3)
    )
    harness.send(trip(FAR_FUTURE), trip(-2 * DAY, total_amount=4), modified_at=DAY)
    assert values(sink.read(), "total_amount") == [1, 2, 3, 4]


def test_upsert_handles_out_of_order_amendments(spark, tmp_path):
    inbox_rows = [("amended", datetime(2024, 2, 2), None)]
    sink = LatestTrips(spark, str(tmp_path / "output"))

    def start_query(df, config):
        list_inbox_files = partial(small_table, spark, inbox_rows, INBOX_FILES_SCHEMA)
        return start_upsert(df, list_inbox_files, sink, config)

    harness = StreamHarness(spark, tmp_path, start_query)
    harness.send(trip(0, source_file="amended", row_index=5))
    inbox_rows.append(("original", datetime(2024, 2, 1), None))
    harness.send(trip(0, source_file="original"), trip(1, source_file="original"))
    assert values(sink.read(), "source_file", "row_index") == [
        ("amended", 5),
        ("original", 1),
    ]
    harness.send_with_replay(
        VersionedTable, "publish", trip(0, source_file="amended", row_index=2)
    )
    assert values(sink.read(), "source_file", "row_index") == [
        ("amended", 2),
        ("original", 1),
    ]


def test_upsert_reads_each_batch_once_with_nulls_and_duplicates(spark, tmp_path):
    sink = LatestTrips(spark, str(tmp_path / "output"))
    queries = []
    inbox_df = small_table(
        spark, [(name, NOON, None) for name in ("a.parquet", "b")], INBOX_FILES_SCHEMA
    )

    def start_query(df, config):
        queries.append(start_upsert(df, lambda: inbox_df, sink, config))
        return queries[-1]

    harness = StreamHarness(spark, tmp_path, start_query)
    skipped_trips = (
        trip(source_file=None),
        trip(source_file="unlisted"),
        trip(pulocationid=None),
    )
    amended_trip = trip(
        0, vendorid=None, source_file="b", row_index=9, total_amount=None
    )
    harness.send(*skipped_trips)
    harness.send(trip(0, vendorid=None), trip(DAY))
    harness.send(amended_trip, amended_trip, *skipped_trips)
    harness.send()

    assert [query.lastProgress.numInputRows for query in queries] == [3, 2, 5, 0]
    assert values(sink.read(), "vendorid", "row_index", "total_amount") == [
        (1, 1, 18),
        (None, 9, None),
    ]


def test_refund_is_reported_once_when_matched_with_its_charge(spark, tmp_path):
    ledger = RefundLedger(spark, str(tmp_path / "ledger"))
    harness = StreamHarness(
        spark, tmp_path, lambda df, config: start_refunds(df, ledger, config)
    )
    harness.send(trip(0, total_amount=-7), trip(1, total_amount=8), trip(FAR_FUTURE))
    assert ledger.refunded_trips().isEmpty()
    second_batch = trip(0, total_amount=7), trip(1, total_amount=-9)
    harness.send_with_replay(PartitionedTable, "append", *second_batch)
    assert values(ledger.refunded_trips(), "refunded_amount") == [7]
    harness.send(
        trip(0, total_amount=7), trip(0, total_amount=-7), trip(1, total_amount=-8)
    )
    assert values(ledger.refunded_trips(), "refunded_amount") == [7, 8]


def test_hourly_demand_includes_late_rows_without_double_counting_replays(
    spark, zones, tmp_path
):
    demand = HourlyDemand(spark, str(tmp_path / "demand"))
    harness = StreamHarness(spark, tmp_path, demand.start)
    harness.send(trip(0), trip(FAR_FUTURE, total_amount=1))
    assert values(demand.read(zones), "trip_count", "revenue") == [(1, 1), (1, 18)]
    harness.send_with_replay(
        VersionedTable, "publish", trip(HOUR - 1), trip(0, total_amount=-18)
    )
    assert values(demand.read(zones), "pickup_zone", "trip_count", "revenue") == [
        ("Pier", 1, 1),
        ("Pier", 2, 36),
    ]


@pytest.mark.parametrize(
    ("totals", "changed"),
    [(HourlyDemand, 1), (VendorQuality, 4), (ZoneActivitySessions, 1)],
)
def test_batch_writes_only_changed_aggregates(spark, tmp_path, totals, changed):
    harness = StreamHarness(
        spark, tmp_path, totals(spark, str(tmp_path / "totals")).start
    )
    harness.send(*(trip(hour * HOUR) for hour in range(500)))
    count_before = count_parquet_rows(tmp_path / "totals")
    harness.send(trip(1))
    assert count_parquet_rows(tmp_path / "totals") == count_before + changed


def test_trip_is_counted_in_four_sliding_windows(spark, tmp_path):
    quality = VendorQuality(spark, str(tmp_path / "quality"))
    harness = StreamHarness(spark, tmp_path, quality.start)
    harness.send(trip(0, vendorid=None))
    harness.send(trip(-1, vendorid=None, total_amount=-1, trip_distance=120))
    assert values(quality.totals(), "trip_count", "too_fast", "impossible_share") == [
        (1, 0, 0.0),
        (1, 1, 1.0),
        *[(2, 1, 0.5)] * 3,
    ]


def test_sentinel_timestamp_does_not_fail_stream(spark, tmp_path):
    quality = VendorQuality(spark, str(tmp_path / "quality"))
    harness = StreamHarness(spark, tmp_path, quality.start)
    for _ in range(2):
        harness.send(trip(tpep_pickup_datetime=datetime.min))
    assert values(quality.totals(), "trip_count") == [2] * 4


def test_late_pickup_merges_two_sessions(spark, tmp_path):
    sessions = ZoneActivitySessions(spark, str(tmp_path / "spells"))
    harness = StreamHarness(spark, tmp_path, sessions.start)
    harness.send(trip(0), trip(30 * MINUTE), trip(45 * MINUTE + 0.000001))
    assert values(sessions.read(), "trip_count") == [1, 1, 1]
    harness.send(trip(15 * MINUTE))
    assert values(sessions.read(), "trip_count") == [1, 3]
