"""Cluster zones by hourly pickup profile, e.g. into commuter, office and nightlife zones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour

from cabstand.functions.trips import is_valid_zone
from cabstand.graphs.matrix import relabel_by_min_zone
from cabstand.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    MAX_ZONE_ID,
    PICKUP_LOCATION,
    PICKUP,
    build_schema,
)
from cabstand.sources.tables import from_arrays, small_table

_CLUSTER_SCHEMA = build_schema(
    pulocationid=INT,
    trip_count=BIGINT,
    peak_hour=INT,
    cluster_id=INT,
    centre_distance=DOUBLE,
)
_MIN_GAIN = 1e-15


def cluster_zones(
    trips: DataFrame, n_clusters: int = 4, min_trips: int = 30, n_init: int = 10
) -> DataFrame:
    """Cluster zones with k-means on their share of pickups per hour.

    Spark aggregates the trips to 24 counts for each of at most 263 zones. These profiles are
    clustered from ``n_init`` seeded initializations, and the lowest-inertia result is kept.
    """
    counts = _collect_hourly_pickups(trips)
    zones = np.flatnonzero(counts.sum(axis=1) >= max(min_trips, 1))
    if not len(zones):
        return small_table(trips.sparkSession, [], _CLUSTER_SCHEMA)
    totals = counts[zones].sum(axis=1)
    profiles = counts[zones] / totals[:, None]

    def centroid_distances(labels: np.ndarray) -> np.ndarray:
        return np.linalg.norm(
            profiles - _compute_centroids(profiles, labels)[labels], axis=1
        )

    initializations = (
        _init_kmeans_plus_plus(profiles, n_clusters, np.random.default_rng(seed))
        for seed in range(n_init)
    )
    clusterings = (
        _refine_clusters(profiles, initial_labels) for initial_labels in initializations
    )
    best_labels = min(
        clusterings, key=lambda labels: np.square(centroid_distances(labels)).sum()
    )
    columns = [
        zones,
        totals,
        profiles.argmax(axis=1),
        relabel_by_min_zone(zones, best_labels),
        centroid_distances(best_labels),
    ]
    return from_arrays(trips.sparkSession, columns, _CLUSTER_SCHEMA)


def _collect_hourly_pickups(trips: DataFrame) -> np.ndarray:
    valid_df = trips.filter(is_valid_zone(PICKUP_LOCATION) & col(PICKUP).isNotNull())
    table = valid_df.groupBy(PICKUP_LOCATION, hour(PICKUP)).count().toArrow()
    zones, hours, pickups = (column.to_numpy() for column in table.columns)
    counts = np.zeros((MAX_ZONE_ID + 1, 24), dtype=np.int64)
    counts[zones, hours] = pickups
    return counts


def _compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return initial k-means++ labels, with fewer clusters if there are too few distinct points."""
    sq_distances = [np.square(points - rng.choice(points)).sum(axis=1)]
    while (
        len(sq_distances) < n_clusters
        and (min_sq_distances := np.min(sq_distances, axis=0)).any()
    ):
        centroid = rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
        sq_distances.append(np.square(points - centroid).sum(axis=1))
    return np.argmin(sq_distances, axis=0)


def _refine_clusters(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Reassign one point at a time while that reduces the inertia (Hartigan's method).

    No cluster ever becomes empty, and each point ends up closest to its own cluster's centroid.
    """
    labels = labels.copy()
    point_indices = np.arange(len(points))
    while True:
        sizes = np.bincount(labels)
        sq_distances = np.square(
            points[:, None] - _compute_centroids(points, labels)
        ).sum(axis=2)
        removal_gains = (sq_distances * sizes / np.maximum(sizes - 1, 1))[
            point_indices, labels
        ]
        gains = removal_gains[:, None] - sq_distances * sizes / (sizes + 1)
        gains[point_indices, labels] = 0
        point, cluster = np.unravel_index(gains.argmax(), gains.shape)
        if gains[point, cluster] <= _MIN_GAIN:
            return labels
        labels[point] = cluster
