"""Row-level metrics and predicates for trip records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, to_date, trunc, unix_seconds, when

from cabstand.functions.logic import all_of, is_true, is_finite
from cabstand.functions.times import HOUR, MINUTE
from cabstand.schemas import (
    DROPOFF_LOCATION,
    DROPOFF,
    MIN_ZONE_ID,
    MAX_ZONE_ID,
    PICKUP_LOCATION,
    PICKUP,
)

MAX_SPEED_MPH = 100


def trip_seconds() -> Column:
    """Return dropoff minus pickup, each truncated to whole seconds. May be zero or negative."""
    return unix_seconds(DROPOFF) - unix_seconds(PICKUP)


def trip_minutes() -> Column:
    """Return :func:`trip_seconds` in minutes, unrounded."""
    return trip_seconds() / MINUTE


def rounded_trip_minutes() -> Column:
    """Return :func:`trip_minutes` rounded to two decimal places.

    Whole seconds never fall halfway between two hundredths of a minute, so ``rint`` gives the same
    result as ``round`` without allocating a decimal for every row.
    """
    return rint(trip_minutes() * 100) / 100


def speed_mph() -> Column:
    """Return the average speed in mph; null unless the trip duration is positive.

    Compare speed limits against this value. Multiplying the limit by the duration instead would
    classify some trips at exactly the limit differently.
    """
    seconds = trip_seconds()
    return when(seconds > 0, col("trip_distance") / (seconds / HOUR))


def exceeds_speed_limit(limit_mph: float = MAX_SPEED_MPH) -> Column:
    """Check whether the speed exceeds the limit; true for NaN and false for null."""
    return is_true(speed_mph() > limit_mph)


def has_negative_amount() -> Column:
    """Check whether the total amount is negative; false if it is null."""
    return is_true(col("total_amount") < 0)


def has_revenue() -> Column:
    """Check whether the total amount counts as revenue: it is finite and not a refund."""
    return (col("total_amount") >= 0) & is_finite("total_amount")


def is_valid_zone(location_col: str) -> Column:
    """Check whether a location ID is within the valid zone range."""
    return col(location_col).between(MIN_ZONE_ID, MAX_ZONE_ID)


def has_valid_zones() -> Column:
    """Check whether the pickup and dropoff locations are both valid zones."""
    return is_valid_zone(PICKUP_LOCATION) & is_valid_zone(DROPOFF_LOCATION)


def has_trip_key() -> Column:
    """Check whether the required trip key columns are non-null. The vendor may be null."""
    return all_of(
        col(name).isNotNull() for name in (PICKUP, PICKUP_LOCATION, DROPOFF_LOCATION)
    )


def pickup_date() -> Column:
    """Return the pickup date in UTC."""
    return to_date(PICKUP).alias("pickup_date")


def pickup_month() -> Column:
    """Return the first day of the pickup month in UTC."""
    return trunc(PICKUP, "month").alias("pickup_month")


def as_int(name: str) -> Column:
    """Cast an already range-checked location ID or passenger count to a 32-bit integer."""
    return col(name).try_cast("int").alias(name)
