"""All-pairs shortest travel times between zones, including pairs with no direct trips."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, nullifzero

from cabstand.graphs.matrix import collect_zone_matrix
from cabstand.operators.percentiles import exact_percentiles
from cabstand.reports.routes import route_durations
from cabstand.schemas import (
    BIGINT,
    DROPOFF_LOCATION,
    INT,
    MAX_ROUTES,
    PICKUP_LOCATION,
    ROUTE_KEY,
    build_schema,
)
from cabstand.sources.tables import from_arrays

_PATH_SCHEMA = build_schema(
    from_location=INT,
    to_location=INT,
    path_seconds=BIGINT,
    legs=INT,
    direct_seconds=BIGINT,
)
_UNREACHABLE = np.iinfo(np.int64).max // 2


def find_fastest_paths(trips: DataFrame, min_leg_trips: int = 3) -> DataFrame:
    """Find the shortest travel time from each zone to every other reachable zone.

    A path can have any number of legs. A leg is a route with at least ``min_leg_trips`` trips,
    weighted by their median duration. Ties are broken by the fewest legs.
    """
    durations = route_durations(trips).filter(
        col(PICKUP_LOCATION) != col(DROPOFF_LOCATION)
    )
    medians = exact_percentiles(
        durations, ROUTE_KEY, "seconds", "trips", MAX_ROUTES, median=50
    )
    zones, direct = collect_zone_matrix(
        medians.filter(col("trips") >= min_leg_trips), "median"
    )

    # A path has fewer legs than there are zones, so one integer can encode the (time, legs) order.
    scale = len(zones)
    costs = _floyd_warshall(
        np.where(direct > 0, direct.astype(np.int64) * scale + 1, _UNREACHABLE)
    )
    np.fill_diagonal(costs, _UNREACHABLE)
    src, dst = np.nonzero(costs < _UNREACHABLE)
    seconds, legs = np.divmod(costs[src, dst], scale)

    columns = [zones[src], zones[dst], seconds, legs, direct[src, dst]]
    paths = from_arrays(trips.sparkSession, columns, _PATH_SCHEMA)
    return paths.withColumn("direct_seconds", nullifzero("direct_seconds"))


def _floyd_warshall(costs: np.ndarray) -> np.ndarray:
    """Compute all-pairs shortest path costs with the Floyd-Warshall algorithm."""
    for via in range(len(costs)):
        costs = np.minimum(costs, costs[:, [via]] + costs[[via], :])
    return costs
