"""Tests for strict and lenient rules, enrichment, quarantine and audits on synthetic trips."""

from __future__ import annotations

import math
import re
from datetime import UTC, date, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, timestamp_seconds

from cabstand.functions.trips import rounded_trip_minutes
from cabstand.operators import cleaning, skew
from cabstand.operators.cleaning import clean, add_drop_reason
from cabstand.operators.enrich import ZoneLookup, to_file_outbox_rows
from cabstand.operators.rules import lenient_rules, strict_rules
from cabstand.plans.quality_gates import (
    AuditError,
    QuarantineResult,
    audit,
    write_audit_publish,
    quarantine,
    replay_quarantine,
)
from cabstand.schemas import (
    DROPOFF,
    FILE_OUTBOX_SCHEMA,
    PICKUP,
    TRIPS_SCHEMA,
    ZONES_SCHEMA,
)
from cabstand.sources.tables import read_table, small_table
from cabstand.sources.versioned import VersionedTable
from tests.builders import ZONE_ROWS, trip, create_trips_df, values

# Each case is (overrides for a valid trip, strict drop reason, lenient drop reason).
SINGLE_TRIP_CASES = [
    ({}, None, None),
    ({"vendorid": None}, None, None),
    ({"tpep_pickup_datetime": None}, "missing_pickup", "time_order"),
    ({"tpep_dropoff_datetime": None}, "missing_dropoff", "time_order"),
    ({"passenger_count": 0}, "passengers", "passengers"),
    ({"passenger_count": None}, "passengers", "passengers"),
    ({"passenger_count": 0.5}, "passengers", None),
    ({"passenger_count": math.nan}, "passengers", None),
    ({"passenger_count": 2**31}, "passengers", None),
    ({"trip_distance": 0}, "distance", None),
    ({"trip_distance": -1}, "distance", "distance"),
    ({"pulocationid": 0}, "pickup_location", None),
    ({"pulocationid": 300}, "pickup_location", None),
    ({"pulocationid": 2**32 + 1}, "pickup_location", None),
    ({"dolocationid": 263}, None, None),
    ({"dolocationid": 264}, "dropoff_location", None),
    ({"dolocationid": None}, "dropoff_location", None),
    ({"total_amount": 0}, None, None),
    ({"total_amount": math.nan}, None, None),
    ({"total_amount": -5}, "amount", "amount"),
    ({"total_amount": None}, "amount", "amount"),
    ({"trip_distance": 120}, "speed", None),
    ({"trip_distance": 50}, None, None),
    ({"trip_distance": math.nextafter(50, 51)}, "speed", None),
    ({"trip_distance": math.nan}, "speed", None),
    ({"trip_distance": math.nan, "seconds": 0}, None, None),
    ({"seconds": 0.9}, None, None),
    ({"seconds": -60}, None, "time_order"),
    ({"passenger_count": 0, "total_amount": -5}, "passengers", "passengers"),
]


@pytest.mark.parametrize(
    ("make_rules", "verdict"), [(strict_rules, 1), (lenient_rules, 2)]
)
def test_rule_boundary_values(spark, make_rules, verdict):
    trips = create_trips_df(
        spark, [trip(n, **case[0]) for n, case in enumerate(SINGLE_TRIP_CASES)]
    )
    reasons = [case[verdict] for case in SINGLE_TRIP_CASES]
    valid_indices = [
        row_index for row_index, reason in enumerate(reasons) if reason is None
    ]

    labelled_df = add_drop_reason(trips, make_rules())
    assert values(labelled_df, "row_index", "reason") == [*enumerate(reasons)]
    assert values(clean(trips, make_rules()), "row_index") == valid_indices


@pytest.mark.parametrize(
    ("first", "second", "strict_keeps", "lenient_keeps"),
    [
        ({}, {}, [0], [0]),
        ({"vendorid": None}, {"vendorid": None}, [0], [0]),
        ({}, {"source_file": "b.parquet"}, [0, 1], [0]),
        ({}, {"vendorid": 2}, [0, 1], [0]),
        ({}, {"seconds": 1900}, [0], [0, 1]),
        ({"passenger_count": 0}, {}, [1], [1]),
        ({"total_amount": -18}, {}, [], [1]),
        ({"total_amount": math.nan}, {"total_amount": math.nan}, [0], [0]),
    ],
)
def test_deduplication_per_rule_set(spark, first, second, strict_keeps, lenient_keeps):
    trips = create_trips_df(
        spark, [trip(row_index=1, **second), trip(row_index=0, **first)]
    )
    assert values(clean(trips, strict_rules()), "row_index") == strict_keeps
    assert values(clean(trips, lenient_rules()), "row_index") == lenient_keeps


def test_rules_can_be_configured_and_extended(spark):
    trips = [
        trip(0),
        trip(1, trip_distance=40),
        trip(2, pulocationid=265),
        trip(3, total_amount=5),
    ]
    rules = strict_rules(60, zones=(1, 265)).requiring(
        high_value=col("total_amount") > 10
    )
    reasons = values(
        add_drop_reason(create_trips_df(spark, trips), rules), "row_index", "reason"
    )
    assert reasons == [(0, None), (1, "speed"), (2, None), (3, "high_value")]


def test_cross_file_duplicate_references_retained_record(spark):
    trips = create_trips_df(
        spark, [trip(source_file="b.parquet"), trip(source_file="a.parquet")]
    )
    duplicates_df = add_drop_reason(trips, lenient_rules()).filter(
        "reason = 'duplicate'"
    )
    assert values(
        duplicates_df, "source_file", "duplicate_of_file", "duplicate_of"
    ) == [("b.parquet", "a.parquet", 1)]


def test_enrichment_adds_zone_names_and_truncates_seconds_and_passenger_count(
    spark, zones
):
    trips = create_trips_df(
        spark, [trip(0.9, 99.2, passenger_count=1.9, dolocationid=77)]
    )
    enriched_df = to_file_outbox_rows(trips, zones)
    assert enriched_df.schema.simpleString() == FILE_OUTBOX_SCHEMA.simpleString()
    assert values(
        enriched_df,
        "pickup_zone",
        "dropoff_zone",
        "passenger_count",
        "trip_duration_minutes",
    ) == [("Pier", None, 1, 1.67)]
    assert values(enriched_df, "pickup_date") == [date(2024, 1, 1)]


def test_enrichment_preserves_ingested_at_and_skips_missing_columns(spark, zones):
    ingested_at = lit(datetime(2020, 1, 1, tzinfo=UTC))
    trips = (
        create_trips_df(spark, [trip()])
        .drop("passenger_count")
        .withColumn("ingested_at", ingested_at)
    )
    enriched_df = to_file_outbox_rows(trips, zones)
    assert enriched_df.columns == [
        name for name in FILE_OUTBOX_SCHEMA.names if name != "passenger_count"
    ]
    assert enriched_df.filter(col("ingested_at") == ingested_at).count() == 1


def test_rounded_trip_minutes_matches_spark_round(spark):
    seconds = explode(array(col("id"), col("id") * 1_000_003))
    trips = spark.range(-100_000, 100_000).select(seconds.alias("seconds"))
    trips = trips.withColumns(
        {PICKUP: timestamp_seconds(lit(0)), DROPOFF: timestamp_seconds("seconds")}
    )
    assert trips.filter(
        rounded_trip_minutes() != F.round(col("seconds") / 60, 2)
    ).isEmpty()


@pytest.mark.parametrize("max_broadcast_bytes", [100, 10_000])
def test_zone_lookup_rejects_duplicate_location_ids(spark, max_broadcast_bytes):
    zones = small_table(spark, [*ZONE_ROWS, (1, "East", "Second Pier")], ZONES_SCHEMA)
    with pytest.raises(ValueError, match="repeats a location id"):
        ZoneLookup(zones, max_broadcast_bytes)


def test_quarantine_writes_each_row_once_with_raw_columns(spark, awkward_dir, tmp_path):
    trips = read_table(spark, awkward_dir, "trips")
    result = quarantine(trips, strict_rules(), str(tmp_path / "sorted"))
    combined_df = result.kept.unionByName(result.quarantined.select(trips.columns))
    assert combined_df.count() == trips.count()
    assert trips.exceptAll(combined_df).isEmpty()
    assert values(result.kept, "row_index") == values(
        clean(trips, strict_rules()), "row_index"
    )


def test_removing_rule_restores_rows_and_quarantines_later_duplicates(spark, tmp_path):
    trips = [
        trip(0, passenger_count=None),
        trip(0),
        trip(1, passenger_count=0, total_amount=-1),
    ]
    trips += [trip(1), trip(2)]
    result = quarantine(
        create_trips_df(spark, trips), strict_rules(), str(tmp_path / "first")
    )
    result, changes_df = replay_quarantine(
        result, strict_rules(), "passengers", str(tmp_path / "next")
    )

    expected_changes = [(0, "readmitted"), (1, "displaced"), (3, "displaced")]
    assert values(changes_df, "row_index", "movement") == expected_changes
    assert values(result.kept, "row_index") == [0, 4]
    expected_reasons = [(1, "duplicate"), (2, "amount"), (3, "duplicate")]
    assert values(result.quarantined, "row_index", "reason") == expected_reasons
    _, changes_df = replay_quarantine(
        result, strict_rules(), "passengers", str(tmp_path / "last")
    )
    assert changes_df.isEmpty()
    with pytest.raises(ValueError, match="No rule"):
        strict_rules().without("tips")


def test_replay_scans_only_stored_rows_with_duplicate_keys(spark, tmp_path, capsys):
    trips = create_trips_df(spark, [trip(0, passenger_count=0), *map(trip, range(50))])
    quarantine(trips, strict_rules(), str(tmp_path / "first"), mark_copies=True)
    partition_paths = (
        f"{tmp_path}/first/outcome={name}" for name in ("kept", "quarantined")
    )
    valid_df, quarantined_df = map(spark.read.parquet, partition_paths)
    result = QuarantineResult(
        valid_df.drop("reason", "duplicate_of", "duplicate_of_file"), quarantined_df
    )
    with patch.object(
        cleaning, "repeated_keys", wraps=skew.repeated_keys
    ) as repeated_keys_spy:
        _, changes_df = replay_quarantine(
            result, strict_rules(), "passengers", str(tmp_path / "next")
        )

    assert values(changes_df, "row_index", "movement") == [
        (0, "readmitted"),
        (1, "displaced"),
    ]
    scanned_df = repeated_keys_spy.call_args.args[0]
    assert values(scanned_df, "row_index") == [0, 1]
    scanned_df.explain("formatted")
    assert len(re.findall(r"PartitionFilters: .*shares_", capsys.readouterr().out)) == 2


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_replay_with_duplicate_flags_matches_full_recompute(
    spark, tmp_path, monkeypatch, max_broadcast_rows
):
    violations = [
        {"passenger_count": None},
        {"trip_distance": 0},
        {},
        {"total_amount": -1},
    ]
    keys = [
        {},
        {"vendorid": None},
        {"source_file": None},
        {"tpep_pickup_datetime": None},
    ]
    rows = [trip(0, **key, **violation) for key in keys for violation in violations]
    rows += [trip(1, **violation) for violation in reversed(violations)]
    rows += [trip(start, **violation) for start, violation in enumerate(violations, 2)]
    rows += [
        trip(6, passenger_count=0),
        trip(7, row_index=99),
        trip(8, row_index=None),
    ] * 2
    trips = create_trips_df(spark, rows)
    columns = (
        "source_file",
        "row_index",
        "reason",
        "duplicate_of",
        "duplicate_of_file",
    )
    steps = [
        (strict_rules(), name) for name in ("passengers", "missing_pickup", "amount")
    ]
    steps.append((lenient_rules(), "passengers"))
    expected = [
        values(add_drop_reason(trips, rules.without(name)), *columns)
        for rules, name in steps
    ]

    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    result = quarantine(
        trips, strict_rules(), str(tmp_path / "first"), mark_copies=True
    )
    for step, (rules, removed_rule) in enumerate(steps):
        result, _ = replay_quarantine(
            result, rules, removed_rule, str(tmp_path / str(step))
        )
        combined_df = result.quarantined.unionByName(
            result.kept, allowMissingColumns=True
        )
        assert values(combined_df, *columns) == expected[step]


def test_audit_counts_rule_violations_and_duplicate_keys(spark):
    trips = [
        trip(0),
        trip(0),
        trip(0, total_amount=-1),
        trip(1, trip_distance=None),
        trip(2),
    ]
    report = audit(create_trips_df(spark, trips), strict_rules())
    assert values(report, "rows_checked", "violations") == [(5, 3)]


@pytest.mark.parametrize("bad_row", [trip(1), trip(2, trip_distance=120)])
def test_failed_audit_publishes_nothing(spark, tmp_path, bad_row):
    table = VersionedTable(spark, str(tmp_path), TRIPS_SCHEMA)
    write_audit_publish(
        create_trips_df(spark, [trip(row_index=7)]), strict_rules(), table
    )
    with pytest.raises(AuditError, match="a.parquet has 1 bad rows"):
        write_audit_publish(
            create_trips_df(spark, [trip(1), bad_row]), strict_rules(), table
        )
    assert values(table.read(), "row_index") == [7]
