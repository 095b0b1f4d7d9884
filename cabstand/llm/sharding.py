"""Sharding by vector bin packing, balancing bytes, tokens and rows simultaneously.

Each group of documents is represented as a vector of its fractions of the corpus's bytes, tokens
and rows. Groups are processed in descending size order, and each is assigned to the shard whose
residual capacity has the highest dot product with it (Panigrahy et al., "Heuristics for Vector
Bin Packing", 2011).

This heuristic is sequential, so only the few groups heavy enough to skew a shard are packed on the
driver. The rest are hash-partitioned into lanes (buckets of similarly sized groups). Lanes are
packed in parallel, each into its own share of the capacity left by the heavy groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cabstand.llm.columns import pack_row, text_or_empty, word_count
from cabstand.llm.ordering import add_running_totals
from cabstand.scratch import materialize

LOAD_DIMENSIONS = ("bytes", "tokens", "rows")
# Groups that fill at least this fraction of a shard are heavy, so at most 3 * 1024 exist per shard.
HEAVY_PART = 1 / 1024
LANE_GROUPS_PER_SHARD = 256
LANE_WAVES = 12

_ASSIGNMENT_SCHEMA = "group long, shard int"


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus a separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: Column | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` (its position within the shard), both zero-based.

    Rows with the same ``group`` (default: the text) go to the same shard. ``tokens`` is a row's
    token count (default: its word count). Shard sizes in bytes differ by at most about the size of
    the largest group. An oversized group is never split; the remaining data is balanced across the
    other shards. Slots are ordered pseudo-randomly, which spreads duplicate texts across their
    shard. The result does not depend on how ``docs`` is partitioned.

    Every input row is returned exactly once. Null texts form one group and, like empty texts, have
    size 1. Rows with a null or duplicate ``doc_id`` still get unique slots. Empty input produces
    empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    # Hash collisions are harmless: the colliding groups just end up in the same shard.
    group_hash = xxhash64(col("text") if group is None else group)
    join_key = struct(group_hash.alias("group"), "doc_id").alias("identity")
    token_count = word_count(col("text")) if tokens is None else zeroifnull(tokens)

    doc_sizes = docs.select(
        join_key, stored_size().alias("bytes"), token_count.alias("tokens")
    )
    doc_loads = _aggregate_loads(doc_sizes.withColumn("rows", lit(1)), "identity")
    doc_loads = materialize(doc_loads, "shard-entries").withColumn(
        "group", col("identity.group")
    )
    assignments = _assign_groups_to_shards(
        materialize(_aggregate_loads(doc_loads, "group"), "shard-groups"), num_shards
    )

    assigned_docs = doc_loads.join(materialize(assignments, "placements"), "group")
    slots = add_running_totals(
        assigned_docs.select("identity", "shard", "rows"),
        ["shard"],
        [xxhash64("identity"), "identity"],
        slots_used=col("rows"),
    )
    # Cast to the exact materialized type so that the window can reuse the join's partitioning.
    join_key = join_key.cast(slots.schema["identity"].dataType).alias("identity")
    duplicate_rank = row_number().over(
        Window.partitionBy("identity").orderBy("identity")
    )
    return (
        docs.select(pack_row(docs, "shard", "slot"), join_key)
        .join(slots, "identity")
        .select("row.*", "shard", (col("slots_used") - duplicate_rank).alias("slot"))
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with file names in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def pack(loads: np.ndarray, capacity: np.ndarray, num_passes: int = 1) -> np.ndarray:
    """Assign each row of ``loads`` to a shard, given each shard's ``capacity`` share per dimension.

    Loads are processed in ``num_passes`` interleaved passes, each in descending size order, and
    capacity is released in proportion to the load processed. This lets a shard that needs rows
    rather than bytes receive small loads before large ones fill it. Only shards with enough free
    bytes for a load are eligible; if there are none, the shard with the most free bytes is used.
    """
    size_order = np.argsort(-loads.sum(axis=1), kind="stable")
    residual = np.zeros_like(capacity)
    free_bytes = capacity[:, 0] * loads[:, 0].sum()
    shard_ids = np.zeros(len(loads), np.int32)
    for index in np.concatenate(
        [size_order[offset::num_passes] for offset in range(num_passes)]
    ):
        load = loads[index]
        residual += capacity * load
        eligible = free_bytes >= min(load[0], free_bytes.max())
        shard_ids[index] = shard = np.where(eligible, residual @ load, -np.inf).argmax()
        residual[shard] -= load
        free_bytes[shard] -= load[0]
    return shard_ids


def _aggregate_loads(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in LOAD_DIMENSIONS)
    )


def _assign_groups_to_shards(groups: DataFrame, num_shards: int) -> DataFrame:
    totals = _aggregate_loads(groups).first()
    normalized_loads = groups.select(
        "group",
        *(
            (col(name) / float(totals[name] or 1)).alias(name)
            for name in LOAD_DIMENSIONS
        ),
    )
    is_heavy = greatest(*LOAD_DIMENSIONS) >= HEAVY_PART / num_shards

    heavy_groups = normalized_loads.filter(is_heavy).toArrow().sort_by("group")
    capacity = np.full((num_shards, len(LOAD_DIMENSIONS)), 1 / num_shards)
    shard_ids = pack(_to_load_vectors(heavy_groups), capacity)
    np.subtract.at(capacity, shard_ids, _to_load_vectors(heavy_groups))
    capacity = np.maximum(capacity, np.finfo(float).eps)
    capacity /= capacity.sum(axis=0)

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("group")
        return pa.table(
            {
                "group": lane["group"],
                "shard": pack(_to_load_vectors(lane), capacity, LANE_WAVES),
            }
        )

    lanes = _assign_lanes(
        normalized_loads.filter(~is_heavy), LANE_GROUPS_PER_SHARD * num_shards
    )
    light_assignments = lanes.groupBy("size_class", "lane").applyInArrow(
        pack_lane, _ASSIGNMENT_SCHEMA
    )
    heavy_assignments = pa.table(
        {"group": heavy_groups["group"].to_numpy(), "shard": shard_ids}
    )
    return light_assignments.union(
        groups.sparkSession.createDataFrame(heavy_assignments, _ASSIGNMENT_SCHEMA)
    )


def _assign_lanes(normalized_loads: DataFrame, groups_per_lane: int) -> DataFrame:
    """Hash-partition groups into lanes by size class, so that no single group skews its lane."""
    bucketed = normalized_loads.withColumn(
        "size_class", floor(log(4.0, greatest(*LOAD_DIMENSIONS)))
    )
    lane_count = lit(1)
    for size_class, count in bucketed.groupBy("size_class").count().collect():
        in_size_class = col("size_class") == size_class
        lane_count = when(in_size_class, math.ceil(count / groups_per_lane)).otherwise(
            lane_count
        )
    return bucketed.withColumn("lane", pmod("group", lane_count))


def _to_load_vectors(groups: pa.Table) -> np.ndarray:
    return np.column_stack([groups[name].to_numpy() for name in LOAD_DIMENSIONS])
