"""Forecast daily pickups per zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    lit,
    sequence,
    try_divide,
    zeroifnull,
)

from cabstand.functions.times import iso_weekday
from cabstand.schemas import PICKUP_LOCATION

HALF_LIFE_DAYS = 56

# A zone's own weekly pattern outweighs the citywide prior once it has this many trips per weekday.
_WEEKDAY_PRIOR_TRIPS = 20


def forecast_demand(
    daily_counts: DataFrame,
    start_date: date,
    days: int = 28,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast ``days`` days of pickups per zone from the ``daily_counts`` before ``start_date``.

    Returns ``forecast_trips`` along with ``actual_trips``, where ``daily_counts`` has them, and
    ``naive_trips``, a seasonal naive baseline that repeats the last week of history.
    """
    pickup_date = col("pickup_date")
    daily_counts = daily_counts.withColumn("weekday", iso_weekday(pickup_date))
    history = daily_counts.filter(pickup_date < lit(start_date))
    horizon = sequence(lit(start_date), lit(start_date + timedelta(days - 1)))
    date_spine = (
        history.select(PICKUP_LOCATION)
        .distinct()
        .withColumn("pickup_date", explode(horizon))
        .withColumn("weekday", iso_weekday(pickup_date))
    )
    actuals = daily_counts.filter(pickup_date >= lit(start_date)).select(
        PICKUP_LOCATION, pickup_date, col("trip_count").alias("actual_trips")
    )
    baseline = history.filter(pickup_date >= lit(start_date - timedelta(7))).select(
        PICKUP_LOCATION, "weekday", col("trip_count").alias("naive_trips")
    )
    return (
        date_spine.join(actuals, [PICKUP_LOCATION, "pickup_date"], "left")
        .join(baseline, [PICKUP_LOCATION, "weekday"], "left")
        .join(
            _estimate_weekday_rates(history, start_date, half_life_days),
            [PICKUP_LOCATION, "weekday"],
            "left",
        )
        .select(
            PICKUP_LOCATION,
            pickup_date,
            "actual_trips",
            "naive_trips",
            "forecast_trips",
        )
        .fillna(0)
    )


def _estimate_weekday_rates(
    history: DataFrame, start_date: date, half_life_days: float
) -> DataFrame:
    """Estimate trips per zone and weekday, weighting the history by exponential decay.

    The prior for a zone is its share of citywide trips on each weekday. It is then adjusted toward
    the zone's observed count for that weekday, more strongly for zones with more trips.
    """
    weight = F.pow(0.5, datediff(lit(start_date), "pickup_date") / half_life_days)
    weighted_trips = F.sum(weight * col("trip_count"))
    city_totals = (
        history.groupBy("pickup_date", "weekday")
        .agg(F.sum("trip_count").alias("trip_count"))
        .groupBy("weekday")
        .agg(F.sum(weight).alias("days"), weighted_trips.alias("city_trips"))
    )
    zone_totals = (
        history.groupBy(PICKUP_LOCATION)
        .agg(weighted_trips.alias("zone_trips"))
        .withColumn("weekday", explode(sequence(lit(1), lit(7))))
    )
    observed = history.groupBy(PICKUP_LOCATION, "weekday").agg(
        weighted_trips.alias("seen")
    )

    zone_share = try_divide(
        "zone_trips", F.sum("zone_trips").over(Window.partitionBy("weekday"))
    )
    expected = col("expected")
    correction = (zeroifnull("seen") + _WEEKDAY_PRIOR_TRIPS) / (
        expected + _WEEKDAY_PRIOR_TRIPS
    )
    return (
        zone_totals.join(city_totals, "weekday")
        .join(observed, [PICKUP_LOCATION, "weekday"], "left")
        .withColumn("expected", zone_share * col("city_trips"))
        .withColumn("forecast_trips", try_divide(expected * correction, "days"))
        .select(PICKUP_LOCATION, "weekday", "forecast_trips")
    )
