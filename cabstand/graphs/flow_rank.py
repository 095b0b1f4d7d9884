"""Zone PageRank: the stationary distribution of a random walk over the observed trips."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from cabstand.graphs.matrix import build_traffic_matrix
from cabstand.operators.enrich import ZoneLookup
from cabstand.schemas import DOUBLE, INT, build_schema
from cabstand.sources.tables import from_arrays

_SCORE_SCHEMA = build_schema(locationid=INT, flow_score=DOUBLE)


def compute_flow_rank(
    trips: DataFrame, zones: ZoneLookup, damping: float = 0.85
) -> DataFrame:
    """Compute each zone's PageRank, weighting routes by row count. Scores sum to 1."""
    traffic = build_traffic_matrix(trips)
    columns = [traffic.zones, _solve_pagerank(traffic.values, damping)]
    scores = from_arrays(trips.sparkSession, columns, _SCORE_SCHEMA)
    enriched = zones.describe(scores, "locationid", zone_name="zone_name")
    return enriched.select("locationid", "zone_name", "flow_score")


def _solve_pagerank(weights: np.ndarray, damping: float) -> np.ndarray:
    """Solve the PageRank equations exactly. Dangling nodes link uniformly to all nodes."""
    num_nodes = len(weights)
    weights = np.where(weights.any(axis=1, keepdims=True), weights, 1.0)
    transitions = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions.T, np.ones(num_nodes)
    )
    return scores / scores.sum()
