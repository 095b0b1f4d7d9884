"""Reports on trip volume, duration and fares between zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    grouping_id,
    lit,
    percentile_approx,
    posexplode,
    row_number,
)

from cabstand.functions.logic import is_finite
from cabstand.functions.times import month_index
from cabstand.functions.trips import (
    as_int,
    has_revenue,
    has_valid_zones,
    is_valid_zone,
    pickup_month,
    trip_seconds,
)
from cabstand.operators.enrich import ZoneLookup
from cabstand.operators.percentiles import exact_percentiles
from cabstand.operators.skew import broadcast_if_small
from cabstand.schemas import (
    MAX_ROUTES,
    PICKUP_LOCATION,
    PICKUP,
    RECORD_ID,
    ROUTE_KEY,
    TRIP_KEY,
)
from cabstand.scratch import materialize

# Indexed by the grouping ID of a cube over pickup and dropoff borough.
_GRAINS = ["pair", "from", "to", "all"]


def borough_flow_totals(trips: DataFrame, zones: ZoneLookup) -> DataFrame:
    """Aggregate trips and revenue by pickup and dropoff borough, with subtotals and grand total."""
    route_totals = (
        trips.filter(has_revenue())
        .groupBy(*ROUTE_KEY)
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("amount"))
    )
    return (
        zones.with_zones_and_boroughs(route_totals)
        .cube("pickup_borough", "dropoff_borough")
        .agg(
            get(lit(_GRAINS), grouping_id().cast("int")).alias("grain"),
            F.sum("trips").alias("trip_count"),
            F.sum("amount").alias("revenue"),
        )
        .select("grain", "pickup_borough", "dropoff_borough", "trip_count", "revenue")
    )


def top_routes_per_month(
    trips: DataFrame, zones: ZoneLookup, top_n: int = 20
) -> DataFrame:
    """Return each month's top routes by trip count, with their prior-month rank among all routes."""
    rank_window = Window.partitionBy("pickup_month").orderBy(
        desc("trip_count"), *ROUTE_KEY
    )
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy(month_index("pickup_month"))
    top_routes = (
        trips.filter(has_valid_zones() & col(PICKUP).isNotNull())
        .select(*TRIP_KEY)
        .distinct()
        .groupBy(pickup_month(), *map(as_int, ROUTE_KEY))
        .agg(count("*").alias("trip_count"))
        .withColumn("route_rank", row_number().over(rank_window))
        .withColumn(
            "previous_rank", F.min("route_rank").over(route_window.rangeBetween(-1, -1))
        )
        .filter(col("route_rank") <= top_n)
    )
    return zones.with_zones(top_routes).select(
        "pickup_month",
        "route_rank",
        *ROUTE_KEY,
        "pickup_zone",
        "dropoff_zone",
        "trip_count",
        "previous_rank",
    )


def route_durations(trips: DataFrame) -> DataFrame:
    """Return the route and ``seconds`` of each trip with valid zones and a positive duration."""
    valid_trips = trips.filter(has_valid_zones() & (trip_seconds() > 0))
    return valid_trips.select(*map(as_int, ROUTE_KEY), trip_seconds().alias("seconds"))


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile trip duration per route."""
    durations = route_durations(trips)
    percentiles = exact_percentiles(
        durations,
        ROUTE_KEY,
        "seconds",
        "trip_count",
        MAX_ROUTES,
        p50_seconds=50,
        p90_seconds=90,
    )
    return percentiles.withColumn(
        "delay_ratio", col("p90_seconds") / col("p50_seconds")
    )


def fare_outliers(
    trips: DataFrame, iqr_multiplier: float = 3, min_route_trips: int = 8
) -> DataFrame:
    """Return trips whose fare exceeds ``Q3 + iqr_multiplier * IQR`` for their route."""
    fare = col("fare_amount")
    q1 = col("q1_fare")
    q3 = col("q3_fare")
    fares = trips.filter(has_valid_zones() & (fare > 0) & is_finite(fare)).select(
        *RECORD_ID, *map(as_int, ROUTE_KEY), fare
    )
    quartiles = exact_percentiles(
        fares,
        ROUTE_KEY,
        "fare_amount",
        "route_trips",
        MAX_ROUTES,
        q1_fare=25,
        q3_fare=75,
    ).filter(col("route_trips") >= min_route_trips)
    return (
        fares.join(
            broadcast_if_small(materialize(quartiles, "quartiles"), MAX_ROUTES),
            list(ROUTE_KEY),
        )
        .filter(fare > q3 + iqr_multiplier * (q3 - q1))
        .select(*fares.columns, q1, q3, "route_trips")
    )


def approx_duration_quantiles(
    trips: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate duration percentiles per pickup zone with sketches, in one pass over few columns."""
    estimates = percentile_approx(
        trip_seconds(),
        [percentile / 100 for percentile in percentiles],
        round(1 / rank_error),
    )
    return (
        trips.filter(is_valid_zone(PICKUP_LOCATION) & (trip_seconds() > 0))
        .groupBy(as_int(PICKUP_LOCATION))
        .agg(count("*").alias("trip_count"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("position", "duration_seconds"))
        .withColumn("pct", get(lit(list(percentiles)), "position"))
        .select(PICKUP_LOCATION, "pct", "trip_count", "duration_seconds")
    )


def frequent_routes(trips: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return routes, valid or not, with at least ``min_share`` of the rows with a non-null route.

    Route cardinality is low relative to trip volume, so each task's partial aggregates are already
    as small as a frequent-items sketch would be. ``estimated_rows`` is therefore exact.
    """
    trips_with_route = trips.dropna(subset=list(ROUTE_KEY))
    return (
        trips_with_route.groupBy(*ROUTE_KEY)
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", trips_with_route.select(count("*")).scalar())
        .filter(col("estimated_rows") >= min_share * col("total_rows"))
    )
