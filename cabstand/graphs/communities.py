"""Community detection for service areas: groups of zones that most trips stay within.

Communities maximise modularity using the Louvain method of Blondel et al., "Fast unfolding of
communities in large networks" (2008).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabstand.graphs.matrix import relabel_by_min_zone, build_traffic_matrix
from cabstand.operators.enrich import ZoneLookup
from cabstand.schemas import (
    BIGINT,
    DROPOFF_LOCATION,
    INT,
    PICKUP_LOCATION,
    build_schema,
)
from cabstand.sources.tables import from_arrays

_COMMUNITY_SCHEMA = build_schema(locationid=INT, trip_ends=BIGINT, community=INT)
_MIN_GAIN = 1e-12


def detect_communities(
    trips: DataFrame, zones: ZoneLookup, attempts: int = 8
) -> DataFrame:
    """Assign each zone to a ``community``, labelled by its lowest zone ID.

    Runs Louvain ``attempts`` times with fixed seeds and keeps the highest-modularity result.
    """
    ids, traffic = build_traffic_matrix(
        trips.filter(col(PICKUP_LOCATION) != col(DROPOFF_LOCATION))
    )
    weights = traffic + traffic.T
    degrees = weights.sum(axis=1)
    # Modularity matrix: observed traffic between two zones minus that expected from their degrees.
    modularity = (weights - np.outer(degrees, degrees) / weights.sum()) / weights.sum()

    candidates = [
        _louvain(modularity, np.random.default_rng(seed)) for seed in range(attempts)
    ]
    best = max(
        candidates, key=lambda labels: modularity[labels[:, None] == labels].sum()
    )

    communities = from_arrays(
        trips.sparkSession,
        [ids, degrees, relabel_by_min_zone(ids, best)],
        _COMMUNITY_SCHEMA,
    )
    enriched = zones.describe(communities, "locationid", borough="borough")
    return enriched.select("locationid", "borough", "trip_ends", "community")


def _louvain(modularity: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Alternate between moving nodes and merging communities until modularity stops improving."""
    labels = np.arange(len(modularity))
    while True:
        communities, labels = np.unique(
            _move_nodes(modularity, labels, rng), return_inverse=True
        )
        membership = np.eye(len(communities))[labels]
        singletons = np.arange(len(communities))
        merged = _move_nodes(membership.T @ modularity @ membership, singletons, rng)
        if np.array_equal(merged, singletons):
            return labels
        labels = merged[labels]


def _move_nodes(
    modularity: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each node to the community with the highest modularity gain, until convergence."""
    labels = labels.copy()
    off_diagonal = modularity - np.diag(modularity.diagonal())
    moved = True
    while moved:
        moved = False
        for node in rng.permutation(len(labels)):
            gains = np.bincount(labels, off_diagonal[node], minlength=len(labels))
            if gains.max() > gains[labels[node]] + _MIN_GAIN:
                labels[node] = gains.argmax()
                moved = True
    return labels
