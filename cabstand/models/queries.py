"""Queries that fit the models and apply them to the tables in a data directory.

Trips on or after ``cutoff`` are held out of training, so the results show out-of-sample
performance. Scoring always uses the saved and reloaded model. If there are no trips to score,
fitting is skipped and the result is empty.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cabstand.functions.trips import trip_minutes
from cabstand.models.anomalies import SCORE_SCHEMA, AnomalyModel
from cabstand.models.duration import DurationModel
from cabstand.models.fitting import is_in_training_range
from cabstand.models.forecast import forecast_demand
from cabstand.models.rhythms import cluster_zones
from cabstand.models.tariff import Tariff, known_fare
from cabstand.reports.demand import daily_pickups
from cabstand.schemas import PICKUP, RECORD_ID
from cabstand.scratch import materialize, new_scratch_path
from cabstand.sources import files
from cabstand.sources.tables import read_table, small_table

CUTOFF = date(2024, 4, 1)


def predict_trip_duration(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return actual and predicted minutes for trips on or after ``cutoff``."""
    trips = read_table(spark, data_dir, "trips").filter(is_in_training_range())
    holdout_df = trips.filter(~_is_before(cutoff))
    predicted_minutes = lit(None).cast("double")
    if not holdout_df.isEmpty():
        model_path = files.join(new_scratch_path(spark, "model"), "duration.json")
        DurationModel.fit(trips.filter(_is_before(cutoff))).save(spark, model_path)
        predicted_minutes = DurationModel.load(spark, model_path).minutes()
    return holdout_df.select(
        *RECORD_ID,
        trip_minutes().alias("actual_minutes"),
        predicted_minutes.alias("predicted_minutes"),
    )


def estimate_missing_fares(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Estimate fares for trips on or after ``cutoff`` and earlier trips without a valid fare."""
    trips = read_table(spark, data_dir, "trips").filter(is_in_training_range())
    scoring_df = trips.filter(~_is_before(cutoff) | known_fare().isNull())
    expected_fare = lit(None).cast("double")
    if not scoring_df.isEmpty():
        model_path = files.join(new_scratch_path(spark, "model"), "tariff.json")
        Tariff.fit(trips.filter(_is_before(cutoff))).save(spark, model_path)
        expected_fare = Tariff.load(spark, model_path).fare()
    return scoring_df.select(
        *RECORD_ID,
        known_fare().alias("known_fare"),
        expected_fare.alias("expected_fare"),
    )


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return forecast, actual and naive baseline pickups per zone for four weeks from ``cutoff``."""
    daily_counts = materialize(
        daily_pickups(read_table(spark, data_dir, "trips")), "daily-pickups"
    )
    return forecast_demand(daily_counts, cutoff)


def cluster_zones_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the zones into four clusters with similar hourly pickup profiles."""
    return cluster_zones(read_table(spark, data_dir, "trips"))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's anomaly score, its main signal, and whether it passes the strict rules."""
    trips = read_table(spark, data_dir, "trips")
    if trips.isEmpty():
        return small_table(spark, [], SCORE_SCHEMA)
    model_dir = new_scratch_path(spark, "model")
    AnomalyModel.fit(trips).save(spark, model_dir)
    return AnomalyModel.load(spark, model_dir).score(trips)


def _is_before(cutoff: date) -> Column:
    return col(PICKUP) < lit(cutoff)
