"""Aggregation of trips into a zone-by-zone adjacency matrix."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cabstand.functions.trips import has_valid_zones
from cabstand.schemas import MAX_ROUTES, ROUTE_KEY


class ZoneMatrix(NamedTuple):
    """``values[i, j]`` is the weight of the route from ``zones[i]`` to ``zones[j]``; 0 if none."""

    zones: np.ndarray
    values: np.ndarray


def collect_zone_matrix(routes: DataFrame, value_col: str) -> ZoneMatrix:
    """Collect a DataFrame with one row per route to the driver as a matrix of at most 263 x 263."""
    table = routes.select(*ROUTE_KEY, value_col).limit(MAX_ROUTES + 1).toArrow()
    if table.num_rows > MAX_ROUTES:
        raise ValueError("There are more rows than routes between zones.")
    origins, destinations, weights = (column.to_numpy() for column in table.columns)
    zones = np.union1d(origins, destinations)
    values = np.zeros((len(zones), len(zones)))
    values[zones.searchsorted(origins), zones.searchsorted(destinations)] = weights
    return ZoneMatrix(zones, values)


def build_traffic_matrix(trips: DataFrame) -> ZoneMatrix:
    """Build a matrix of row counts per route between valid zones."""
    return collect_zone_matrix(
        trips.filter(has_valid_zones()).groupBy(*ROUTE_KEY).count(), "count"
    )


def relabel_by_min_zone(zones: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Replace each label with the lowest zone ID in its group. ``zones`` must be sorted."""
    _, first_indices, group_ids = np.unique(
        labels, return_index=True, return_inverse=True
    )
    return zones[first_indices[group_ids]]
