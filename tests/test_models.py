"""Tests for model accuracy on held-out trips and behaviour on edge cases."""

from __future__ import annotations

import math
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import desc

from cabstand.functions.times import DAY, HOUR
from cabstand.models import queries
from cabstand.models.anomalies import AnomalyModel
from cabstand.models.duration import DurationModel
from cabstand.models.forecast import forecast_demand
from cabstand.models.rhythms import cluster_zones
from cabstand.models.tariff import Tariff
from cabstand.reports.demand import daily_pickups
from tests.builders import trip, create_trips_df, values
from tests.comparing import database


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def scaled_dir(request, sample_root):
    return str(sample_root / request.param)


def load_usable_trips(data_dir):
    usable_trips = database(data_dir).sql("""
        SELECT source_file, row_index, tpep_pickup_datetime < '2024-04-01' AS is_early,
               (floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60
                   AS took,
               if(fare_amount > 0 AND fare_amount <= 1000, fare_amount, NULL) AS fare
        FROM trips
        WHERE took BETWEEN 1 AND 180 AND trip_distance > 0 AND trip_distance <= 100
        """)
    return usable_trips.df().set_index(["source_file", "row_index"]).sort_index()


def to_indexed_pandas(df):
    return df.toPandas().set_index(["source_file", "row_index"]).sort_index()


def make_metered_trips(count=1500):
    """Yield trips at about 12 mph, with a fare of 3 plus 2 per mile plus 0.5 per minute."""
    rng = Random(7)
    for _ in range(count):
        destination = rng.randint(1, 12)
        miles = destination * rng.uniform(0.9, 1.1)
        seconds = round(miles * 300 * rng.uniform(0.7, 1.3))
        fare = 3 + 2 * miles + 0.5 * seconds / 60
        yield trip(
            rng.randrange(28 * DAY),
            seconds,
            dolocationid=destination,
            trip_distance=miles,
            fare_amount=fare,
            total_amount=fare * rng.uniform(1, 1.3),
            passenger_count=rng.choice([1, 1, 1, 2, 4]),
        )


def test_duration_predictions_beat_median_baseline(spark, scaled_dir):
    trips = load_usable_trips(scaled_dir)
    result = to_indexed_pandas(queries.predict_trip_duration(spark, scaled_dir))
    assert result.actual_minutes.equals(trips.took[~trips.is_early])
    baseline_mae = (
        (result.actual_minutes - trips.took[trips.is_early].median()).abs().mean()
    )
    assert (
        result.actual_minutes - result.predicted_minutes
    ).abs().mean() <= 0.4 * baseline_mae
    assert result.predicted_minutes.between(1, 180).all()


def test_fare_estimates_beat_median_baseline(spark, scaled_dir):
    trips = load_usable_trips(scaled_dir)
    is_training = trips.is_early & trips.fare.notna()
    result = to_indexed_pandas(queries.estimate_missing_fares(spark, scaled_dir))
    assert result.known_fare.equals(trips.fare[~is_training])
    baseline_mae = (result.known_fare - trips.fare[is_training].median()).abs().mean()
    assert (result.known_fare - result.expected_fare).abs().mean() <= 0.2 * baseline_mae
    assert result.expected_fare.between(0.01, 1000).all()


def test_edge_case_trips_get_finite_estimates(spark, awkward_dir):
    for query, estimate_column in [
        (queries.predict_trip_duration, "predicted_minutes"),
        (queries.estimate_missing_fares, "expected_fare"),
        (queries.forecast_zone_demand, "forecast_trips"),
        (queries.trip_anomaly_scores, "anomaly_score"),
    ]:
        estimates = values(query(spark, awkward_dir), estimate_column)
        assert estimates
        assert all(math.isfinite(estimate) and estimate >= 0 for estimate in estimates)


def test_tariff_fit_is_robust_to_fare_outliers_and_repeated_trips(spark, tmp_path):
    valid_trips = list(make_metered_trips())
    outliers = [
        row | {"fare_amount": row["fare_amount"] * 10} for row in valid_trips[:50]
    ]
    repeated_trips = [trip(fare_amount=90)] * 800
    tariff = Tariff.fit(create_trips_df(spark, valid_trips + outliers + repeated_trips))
    coefficients = tariff.base_fare, tariff.per_mile, tariff.per_minute
    assert coefficients == pytest.approx((3, 2, 0.5), 1e-3)

    tariff.save(spark, str(tmp_path / "tariff.json"))
    assert Tariff.load(spark, str(tmp_path / "tariff.json")) == tariff


def test_duration_model_needs_only_features_known_at_pickup(spark):
    model = DurationModel.fit(
        create_trips_df(spark, [*make_metered_trips(), *[trip(0, 9000)] * 800])
    )
    trips_df = create_trips_df(
        spark, [trip(pulocationid=zone) for zone in (1, None, -4, 200, 2**40)]
    )
    features_df = trips_df.select(
        "tpep_pickup_datetime", "pulocationid", "dolocationid", "trip_distance"
    )
    predicted = values(features_df.withColumn("minutes", model.minutes()), "minutes")
    assert predicted == pytest.approx([25] * 5, rel=0.2)


def test_anomalous_trips_that_pass_validation_score_highest(spark):
    normal = {
        "seconds": 1500,
        "dolocationid": 5,
        "fare_amount": 25.5,
        "total_amount": 29,
    }
    overrides = {
        "duration": {"seconds": 0},
        "fare": {"fare_amount": 255, "total_amount": 290},
        "total": {"total_amount": 2900},
        "distance": {"dolocationid": 1},
        "passengers": {"passenger_count": 208},
        "date": {"start": 6000 * DAY},
    }
    anomalies = [
        trip(source_file=signal, **normal | fields)
        for signal, fields in overrides.items()
    ]
    anomalies[0] |= {"fare_amount": 13, "total_amount": 15}
    trips_df = create_trips_df(spark, [*make_metered_trips(), *anomalies])

    scores_df = AnomalyModel.fit(trips_df).score(trips_df)
    top_scores_df = scores_df.orderBy(desc("anomaly_score")).limit(len(anomalies))
    assert values(top_scores_df, "source_file", "main_signal", "passes_rules") == [
        (signal, signal, True) for signal in sorted(overrides)
    ]
    assert scores_df.count() == trips_df.count()


def test_forecast_beats_seasonal_naive_baseline(spark, scaled_dir):
    daily_counts = database(scaled_dir).sql("""
        SELECT pulocationid, tpep_pickup_datetime::DATE,
               count(DISTINCT row(vendorid, tpep_pickup_datetime, dolocationid))
        FROM trips
        WHERE pulocationid BETWEEN 1 AND 263 AND tpep_pickup_datetime IS NOT NULL
        GROUP BY ALL
        """)
    counts = {
        (zone, day): trip_count for zone, day, trip_count in daily_counts.fetchall()
    }
    expected = [
        (
            zone,
            day,
            counts.get((zone, day), 0),
            counts.get((zone, date(2024, 3, 25 + n % 7)), 0),
        )
        for zone in sorted({zone for zone, day in counts if day < date(2024, 4, 1)})
        for n, day in enumerate(
            date(2024, 4, day_of_month) for day_of_month in range(1, 29)
        )
    ]
    forecast_df = queries.forecast_zone_demand(spark, scaled_dir)
    assert values(forecast_df, *forecast_df.columns[:4]) == expected

    actual, naive, predicted = np.array(values(forecast_df, *forecast_df.columns[2:])).T
    assert np.linalg.norm(actual - predicted) < 0.9 * np.linalg.norm(actual - naive)


def test_forecast_reproduces_weekly_seasonality_without_data_leakage(spark):
    weekday_counts = [3, 3, 3, 3, 6, 1, 0]
    history = [
        trip(day * DAY + n) for day in range(28) for n in range(weekday_counts[day % 7])
    ]
    surge = [trip(28 * DAY + n) for n in range(50)]
    daily_df = daily_pickups(create_trips_df(spark, history + surge))
    forecast = (
        forecast_demand(daily_df, date(2024, 1, 29), days=7)
        .orderBy("pickup_date")
        .toPandas()
    )
    assert list(forecast.forecast_trips) == pytest.approx(weekday_counts)
    assert list(forecast.actual_trips) == [50, 0, 0, 0, 0, 0, 0]


def test_zone_clusters_are_compact_and_converged(spark, scaled_dir):
    pickups = database(scaled_dir).sql("""
        SELECT pulocationid AS id, hour(tpep_pickup_datetime) AS clock
        FROM trips
        WHERE pulocationid BETWEEN 1 AND 263 AND tpep_pickup_datetime IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY pulocationid) >= 30
        """)
    counts = pickups.df().groupby(["id", "clock"]).size().unstack(fill_value=0)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = queries.cluster_zones_by_hours(spark, scaled_dir).toPandas()
    result = result.set_index("pulocationid").sort_index()

    assert result.trip_count.to_dict() == counts.sum(axis=1).to_dict()
    assert result.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict()
    centroids = profiles.groupby(result.cluster_id).mean()
    assert list(centroids.index) == [
        zones.index.min() for _, zones in result.groupby("cluster_id")
    ]
    assert len(centroids) == 4
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(result.centre_distance) == pytest.approx(distances.min(axis=1))
    total_sum_of_squares = np.square(profiles - profiles.mean()).to_numpy().sum()
    assert np.square(result.centre_distance).sum() <= total_sum_of_squares / 2


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    hour_by_zone = {1: 0, 2: 5, 3: 0, 4: 5, 5: 0}
    trips = [
        trip(hour * HOUR, pulocationid=zone) for zone, hour in hour_by_zone.items()
    ] * 30
    clusters_df = cluster_zones(create_trips_df(spark, [*trips, trip(pulocationid=6)]))
    assert dict(values(clusters_df, "pulocationid", "cluster_id")) == {
        1: 1,
        2: 2,
        3: 1,
        4: 2,
        5: 1,
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_trip_duration,
        queries.estimate_missing_fares,
        queries.trip_anomaly_scores,
    ],
)
def test_empty_input_returns_empty_result_with_same_schema(
    spark, empty_dir, sample_root, query
):
    scores_df = query(spark, empty_dir)
    assert scores_df.isEmpty()
    assert scores_df.dtypes == query(spark, str(sample_root / "sf0.001")).dtypes
