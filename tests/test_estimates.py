"""Tests that approximate aggregates and samples stay within their error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, xxhash64

from cabstand.plans.queries import approx_distinct_trips
from cabstand.reports.profiles import sample_per_file
from cabstand.reports.queries import approx_duration_quantiles, review_sample_per_file
from cabstand.schemas import RECORD_ID
from cabstand.sources.tables import read_table
from tests.builders import values
from tests.comparing import database


def test_approx_distinct_trips_is_within_five_percent(spark, data_dir):
    exact = database(data_dir).sql("""
        SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, count(*),
               count(DISTINCT row(vendorid, tpep_pickup_datetime, pulocationid, dolocationid))
        FROM trips
        WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid + dolocationid IS NOT NULL
        GROUP BY ROLLUP (pickup_month)
        """)
    expected = {
        month: (row_count, pytest.approx(trip_count, rel=0.05, abs=2))
        for month, row_count, trip_count in exact.fetchall()
    }
    actual = approx_distinct_trips(spark, data_dir).collect()
    assert {
        month: (row_count, trip_count) for month, row_count, trip_count in actual
    } == expected


def test_duration_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact = database(data_dir).sql("""
        SELECT pulocationid, list(seconds ORDER BY seconds)
        FROM (SELECT *, floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))
                            AS seconds FROM trips)
        WHERE seconds > 0 AND pulocationid BETWEEN 1 AND 263
        GROUP BY 1
        """)
    durations = dict(exact.fetchall())
    actual = sorted(approx_duration_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [
        (z, p) for z in sorted(durations) for p in (50, 90, 99)
    ]
    for zone, percentile, count, seconds in actual:
        sorted_durations = durations[zone]
        assert count == len(sorted_durations)
        min_rank = max((percentile - 1) * count // 100, 1)
        max_rank = -(-(percentile + 1) * count // 100)
        assert seconds in sorted_durations[min_rank - 1 : max_rank]


def test_sample_is_uniform_within_each_file(spark, data_dir):
    sample_df = review_sample_per_file(spark, data_dir)
    samples_by_file = (
        sample_df.toPandas().sort_values("row_index").groupby("source_file")
    )
    file_stats = database(data_dir).sql(
        "SELECT source_file, count(*), median(row_index) FROM trips GROUP BY 1"
    )
    assert len(samples_by_file) == len(file_stats)
    for name, row_count, median_index in file_stats.fetchall():
        file_sample = samples_by_file.get_group(name)
        assert list(file_sample.draw_no) == list(range(1, min(row_count, 100) + 1))
        assert set(file_sample.file_rows) == {row_count}
        assert file_sample.sample_weight.sum() == pytest.approx(row_count)
        assert 0.25 <= (file_sample.row_index < median_index).mean() <= 0.75

    raw_df = sample_df.select(
        "source_file", "row_index", "trip_distance", "total_amount"
    )
    assert raw_df.exceptAll(
        read_table(spark, data_dir, "trips").select(raw_df.columns)
    ).isEmpty()


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    trips = read_table(spark, awkward_dir, "trips")
    sampled_indices = values(sample_per_file(trips), "row_index")
    assert values(sample_per_file(trips.repartition(5)), "row_index") == sampled_indices
    assert values(sample_per_file(trips, seed=1), "row_index") != sampled_indices


@pytest.mark.parametrize("size", [1, 100, 900])
def test_sample_selects_rows_with_smallest_hashes_per_file(spark, awkward_dir, size):
    trips = read_table(spark, awkward_dir, "trips")
    hashes = trips.select(
        *RECORD_ID, xxhash64(lit(0), *RECORD_ID).alias("hash")
    ).toPandas()
    sorted_hashes = hashes.assign(
        hash=hashes["hash"].to_numpy().view("uint64")
    ).sort_values("hash")
    expected = sorted_hashes.groupby("source_file").head(size)
    assert values(sample_per_file(trips, size), "row_index") == sorted(
        expected.row_index
    )
