"""Zone graph queries that run against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.graphs.communities import detect_communities
from cabstand.graphs.flow_rank import compute_flow_rank
from cabstand.graphs.paths import find_fastest_paths
from cabstand.operators.enrich import ZoneLookup
from cabstand.sources.tables import read_table, read_tables


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank over the observed trips."""
    trips, zones = read_tables(spark, data_dir, "trips", "zones")
    return compute_flow_rank(trips, ZoneLookup(zones))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel times between zones, using multi-leg paths where faster."""
    return find_fastest_paths(read_table(spark, data_dir, "trips"))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into service areas that most trips stay within."""
    trips, zones = read_tables(spark, data_dir, "trips", "zones")
    return detect_communities(trips, ZoneLookup(zones))
