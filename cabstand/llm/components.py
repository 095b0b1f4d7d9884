"""Connected components for graphs of any size, diameter and degree skew.

Each iteration makes every node's smallest neighbour its parent, shortcuts one level of that tree
and rewires the remaining edges to the parents of their endpoints (Liu and Tarjan, "Simple
Concurrent Labeling Algorithms for Connected Components", 2019). The edge count never grows, and
path lengths halve in each iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from cabstand.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in the two-column ``edges`` to the minimum id it is connected to.

    That id is returned as ``component`` and has no ``doc_id`` row of its own.
    """
    edges = _stored(edges.toDF("one", "other"), col("one"), col("other"))
    while not _is_star_forest(edges):
        parents = aggregate_for_skew_join(edges, "high", F.min("low"))
        edges_with_parents = edges.join(
            parents.toDF("high", "high_parent"), "high"
        ).join(parents.toDF("low", "low_parent"), "low", "left")
        is_tree_edge = col("low") == col("high_parent")
        new_src = when(is_tree_edge, col("high")).otherwise(col("high_parent"))
        edges = _stored(edges_with_parents, new_src, coalesce("low_parent", "low"))
    return edges.toDF("doc_id", "component")


def aggregate_for_skew_join(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Aggregate by ``key`` so the result can be joined back to a DataFrame skewed on that key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle. Returning the key as an aggregate forces Spark to plan that shuffle.
    """
    return (
        df.groupBy(col(key).alias("_key"))
        .agg(F.max(key).alias(key), *agg_exprs)
        .drop("_key")
    )


def _stored(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = [greatest(src, dst).alias("high"), least(src, dst).alias("low")]
    return materialize(df.filter(src != dst).select(*endpoints).distinct(), "links")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether the higher endpoint of every edge has degree one."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).isEmpty()
