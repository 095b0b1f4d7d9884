"""Reports on taxi demand by time and location.

Trips are aggregated by hour or day before any window function is applied, so window partition
sizes depend on the date range rather than on the trip volume of a busy zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    hour,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    to_date,
    unix_date,
    when,
)

from cabstand.functions.logic import is_finite
from cabstand.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    iso_weekday,
    seconds_between,
    floor_timestamp,
)
from cabstand.functions.trips import as_int, has_valid_zones, is_valid_zone, pickup_date
from cabstand.operators.dedup import top_n_per_group
from cabstand.operators.enrich import ZoneLookup
from cabstand.schemas import (
    DROPOFF_LOCATION,
    DROPOFF,
    PICKUP_LOCATION,
    PICKUP,
    RECORD_ID,
    TRIP_KEY,
)


def peak_hours(
    cleaned_trips: DataFrame, zones: ZoneLookup, top_n: int = 3
) -> DataFrame:
    """Rank pickup hours by cleaned trip count within each borough and weekday."""
    rank_window = Window.partitionBy("pickup_borough", "iso_weekday").orderBy(
        desc("trip_count"), "pickup_hour"
    )
    return (
        zones.describe(cleaned_trips, PICKUP_LOCATION, pickup_borough="borough")
        .groupBy(
            "pickup_borough",
            iso_weekday(PICKUP).alias("iso_weekday"),
            hour(PICKUP).alias("pickup_hour"),
        )
        .agg(
            count("*").alias("trip_count"),
            F.sum(as_int("passenger_count")).alias("passengers"),
        )
        .withColumn("hour_rank", row_number().over(rank_window))
        .withColumn("is_peak", col("hour_rank") <= top_n)
    )


def high_value_trips(
    cleaned_trips: DataFrame, zones: ZoneLookup, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` cleaned trips by total amount for each pickup date."""
    priced_trips = cleaned_trips.filter(is_finite("total_amount")).withColumn(
        "pickup_date", pickup_date()
    )
    order_by = [desc("total_amount"), *RECORD_ID]
    top_trips = top_n_per_group(
        priced_trips, ["pickup_date"], order_by, top_n, "value_rank"
    )
    return zones.with_zones(top_trips).select(
        "pickup_date",
        "value_rank",
        *RECORD_ID,
        "pickup_zone",
        "dropoff_zone",
        "trip_distance",
        "total_amount",
    )


def hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per zone and hour, with a daily running total."""

    def build_event(location_col: str, time_col: str, is_arrival: bool) -> Column:
        return struct(
            col(location_col).cast("int").alias("locationid"),
            floor_timestamp(time_col, HOUR).alias("hour_start"),
            lit(is_arrival).alias("arrives"),
        )

    events = array(
        build_event(PICKUP_LOCATION, PICKUP, False),
        build_event(DROPOFF_LOCATION, DROPOFF, True),
    )
    daily_window = Window.partitionBy("locationid", to_date("hour_start")).orderBy(
        "hour_start"
    )
    return (
        trips.filter(has_valid_zones() & (col(PICKUP) <= col(DROPOFF)))
        .select(inline(events))
        .groupBy("locationid", "hour_start")
        .agg(
            count_if(~col("arrives")).alias("departures"),
            count_if("arrives").alias("arrivals"),
        )
        .withColumn("net_flow", col("arrivals") - col("departures"))
        .withColumn("day_balance", F.sum("net_flow").over(daily_window))
    )


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Return the peak concurrent trip count and its timestamp for each hour with pickups.

    Computes a running sum over the pickup and dropoff events of trips lasting up to a day, without
    a global sort. A trip that crosses midnight gets an extra start event at midnight, so each
    day's sum starts from zero. Within a day, events are rolled up to five-minute periods and then
    to hours. Each period stores its net change and its peak relative to its own start.
    """
    duration_seconds = seconds_between(PICKUP, DROPOFF)
    midnight = floor_timestamp(DROPOFF, DAY)
    events = array(PICKUP, DROPOFF, when(midnight > col(PICKUP), midnight))
    is_pickup = col("event") == 0
    is_dropoff = col("event") == 1
    timestamp_stats = (
        trips.filter((duration_seconds > 0) & (duration_seconds <= DAY))
        .select(*TRIP_KEY, DROPOFF)
        .distinct()
        .select(posexplode(events).alias("event", "start"))
        .dropna(subset="start")
        .groupBy("start")
        .agg(
            count_if(is_pickup).alias("pickups"),
            F.sum(when(is_dropoff, -1).otherwise(1)).alias("change"),
        )
        .withColumn("peak", when(col("pickups") > 0, col("change")))
        .withColumn("peak_at", col("start"))
    )
    hourly_stats = _roll_up_periods(_roll_up_periods(timestamp_stats, 5 * MINUTE), HOUR)
    return hourly_stats.select(
        col("start").alias("hour_start"),
        col("pickups").alias("trips_started"),
        _peak_within(to_date("start")).alias("peak_trips"),
        "peak_at",
    ).filter(col("trips_started") > 0)


def _peak_within(parent_period: Column | str) -> Column:
    """Return a period's peak relative to the start of its parent period."""
    running_window = Window.partitionBy(parent_period).orderBy("start")
    return F.sum("change").over(running_window) - col("change") + col("peak")


def _roll_up_periods(periods: DataFrame, period_seconds: int) -> DataFrame:
    peak_sort_key = when(col("peak").isNotNull(), struct(-col("peak"), "peak_at"))
    return (
        periods.withColumn("enclosing", floor_timestamp("start", period_seconds))
        .withColumn("peak", _peak_within("enclosing"))
        .groupBy(col("enclosing").alias("start"))
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("change").alias("change"),
            F.max("peak").alias("peak"),
            F.min(peak_sort_key).peak_at.alias("peak_at"),
        )
    )


def daily_pickups(trips: DataFrame) -> DataFrame:
    """Count distinct trips per pickup zone and date as ``trip_count``."""
    return (
        trips.filter(is_valid_zone(PICKUP_LOCATION) & col(PICKUP).isNotNull())
        .select(*TRIP_KEY)
        .distinct()
        .groupBy(as_int(PICKUP_LOCATION), pickup_date())
        .agg(count("*").alias("trip_count"))
    )


def demand_trend(
    trips: DataFrame, surge_factor: int = 3, min_surge_trips: int = 5
) -> DataFrame:
    """Compare each zone's daily pickups with the prior week. Days without trips count as zero."""
    zone_window = Window.partitionBy(PICKUP_LOCATION).orderBy(unix_date("pickup_date"))

    def sum_trips_between(start_offset: int, end_offset: int) -> Column:
        return coalesce(
            F.sum("trip_count").over(
                zone_window.rangeBetween(start_offset, end_offset)
            ),
            lit(0),
        )

    daily_count = col("trip_count")
    prior_week_count = sum_trips_between(-7, -1)
    return daily_pickups(trips).withColumns(
        {
            "week_ago_count": sum_trips_between(-7, -7),
            "prior_week_mean": prior_week_count / 7,
            "is_surge": (daily_count >= min_surge_trips)
            & (7 * daily_count > surge_factor * prior_week_count),
        }
    )
