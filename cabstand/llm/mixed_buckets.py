"""Find the remaining near-duplicates in LSH buckets that span multiple connected components.

Members that share too few shingles with other components cannot have a cross-component edge and
are pruned, which removes texts that only share boilerplate. The rest are compared across
components in tiles. Each tile pairs two size-bounded blocks and returns at most one edge per
member.

A bucket's hub is the component with the most members in that bucket. Buckets with the same hub
are searched together, so a large cluster of near-duplicates is processed once rather than once per
band. When many members are outside their hub, they are first compared with only a few blocks. That
merges most of them into the hub, so only true outliers are compared with every block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cabstand.llm import batches
from cabstand.llm.components import connected_components, aggregate_for_skew_join
from cabstand.llm.odd_sketch import Similarity
from cabstand.scratch import materialize

# Expected size of each of a tile's two blocks.
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 500_000
# Growth factor for the number of blocks searched in each successive pass.
WIDENING = 8

_TILE_KEYS = ("hub", "row", "column")


def merge_mixed_buckets(
    components: DataFrame,
    members: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Merge ``components`` until all near-duplicate ``members`` of a bucket share a component."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, similarity)

    block_limit = 1
    while not (pending := _find_mixed_bucket_members(members, components)).isEmpty():
        candidates = _build_candidates(pending, signatures, texts, similarity)
        block_counts = _count_blocks(candidates)
        is_last_pass = block_counts.filter(
            col("outer") > WIDENING * block_limit
        ).isEmpty()
        tiles = _in_tiles(
            candidates.join(block_counts, "hub"), None if is_last_pass else block_limit
        )
        # Repartition, or Spark reuses the join's partitioning and runs a hub's tiles in one task.
        grouped_tiles = tiles.repartition(*_TILE_KEYS).groupBy(*_TILE_KEYS)
        edges = grouped_tiles.applyInArrow(compare_tile, "one long, other long")
        components = connected_components(components.union(edges))
        if is_last_pass:
            break
        block_limit *= WIDENING
    return components


def _find_mixed_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return each member of a multi-component bucket with its ``component``, once per ``hub``."""
    labelled = members.join(components, "doc_id", "left").select(
        "bucket", "doc_id", coalesce("component", "doc_id").alias("component")
    )
    hub = min_by("component", struct(-col("count"), "component")).alias("hub")
    component_sizes = labelled.groupBy("bucket", "component").count()
    buckets = aggregate_for_skew_join(
        component_sizes, "bucket", hub, count("*").alias("components")
    )
    pending = labelled.join(buckets.filter(col("components") > 1), "bucket")
    return materialize(
        pending.select("hub", "doc_id", "component").distinct(), "pending"
    )


def _build_candidates(
    pending: DataFrame, signatures: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``pending`` rows that may have an edge, with their shingles and signatures."""
    shingle_udf = batches.make_text_udf(similarity.shingles, "array<long>")
    shingle_sets = texts.join(
        pending.select("doc_id", "component").distinct(), "doc_id"
    )
    shingle_sets = materialize(
        shingle_sets.select("doc_id", "component", shingle_udf("text").alias("set")),
        "sets",
    )
    candidates = (
        shingle_sets.join(
            _filter_by_shingle_overlap(shingle_sets, similarity), "doc_id", "semi"
        )
        .join(signatures.select("doc_id", "n_shingles", "bands", "sketch"), "doc_id")
        .join(pending.drop("component"), "doc_id")
    )
    return materialize(candidates, "contenders")


def _filter_by_shingle_overlap(
    shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep documents that share enough shingles with other components to reach the threshold."""
    size = F.size("set").cast("long").alias("size")
    exploded = shingle_sets.select("doc_id", "component", size, "set").withColumn(
        "shingle", explode("set")
    )
    is_shared = F.min("component") < F.max("component")
    shared = aggregate_for_skew_join(
        exploded, "shingle", is_shared.alias("is_shared")
    ).filter("is_shared")
    overlap_counts = (
        exploded.join(shared, "shingle", "semi").groupBy("doc_id", "size").count()
    )
    return overlap_counts.filter(similarity.is_reached(col("count"), col("size")))


def _count_blocks(contenders: DataFrame) -> DataFrame:
    """Count the blocks per hub: ``inner`` for its own members and ``outer`` for the rest."""
    is_inner = col("component") == col("hub")
    weight = greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_TEXTS))
    n_inner, n_outer = (
        ceil(F.sum(when(condition, weight).otherwise(0)) / BLOCK_SHINGLES)
        for condition in (is_inner, ~is_inner)
    )
    counts = aggregate_for_skew_join(
        contenders, "hub", n_inner.alias("inner"), n_outer.alias("outer")
    )
    return counts.filter(col("outer") > 0)


def _in_tiles(contenders: DataFrame, block_limit: int | None) -> DataFrame:
    """Replicate each candidate to every tile (``hub``, ``row``, ``column``) of its ``block``.

    Inner blocks have negative ids and need not be compared with each other. If ``block_limit`` is
    set, only that many inner and outer blocks are used as columns.
    """
    is_inner = col("component") == col("hub")
    doc_hash = xxhash64("doc_id")
    block = when(is_inner, -1 - pmod(doc_hash, "inner")).otherwise(
        pmod(doc_hash, "outer")
    )
    first_column = -least("inner", lit(block_limit))
    last_column = least("outer", lit(block_limit)) - 1
    partner_blocks = sequence(
        when(is_inner, 0).otherwise(first_column),
        when(block <= last_column, col("outer") - 1).otherwise(last_column),
    )
    return (
        contenders.withColumn("block", block)
        .filter(block >= first_column)
        .withColumn("partner", explode(partner_blocks))
        .withColumns(
            {"row": greatest("block", "partner"), "column": least("block", "partner")}
        )
    )


def _find_tile_edges(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return component edges with the same connectivity as all the tile's near-duplicate pairs."""
    bands = batches.flatten_list_array(tile["bands"])[0].reshape(len(tile), -1)
    sketches = (
        batches.flatten_list_array(tile["sketch"])[0]
        .view(np.uint64)
        .reshape(len(tile), -1)
    )
    shingles, offsets = batches.flatten_list_array(tile["set"])
    shingles = pa.array(shingles).dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)
    blocks = tile["block"].to_numpy()
    column_docs = np.flatnonzero(blocks == tile["column"][0].as_py())
    components = tile["component"].to_numpy().astype(np.int64)
    max_distance = similarity.max_sketch_distance

    edges = []
    shingle_mask = np.zeros(len(shingles), bool)
    for doc in np.flatnonzero(blocks == tile["row"][0].as_py()):
        candidates = column_docs[components[column_docs] != components[doc]]
        candidates = candidates[(bands[candidates] == bands[doc]).any(axis=1)]
        candidates = candidates[
            np.bitwise_count(sketches[candidates] ^ sketches[doc]).sum(1)
            <= max_distance
        ]
        if not len(candidates):
            continue
        doc_shingles = shingles[offsets[doc] : offsets[doc + 1]]
        shingle_mask[doc_shingles] = True
        is_shared = shingle_mask[
            shingles[batches.ranges(offsets[candidates], sizes[candidates])]
        ]
        shingle_mask[doc_shingles] = False
        n_shared = batches.sum_segments(
            is_shared, batches.lengths_to_offsets(sizes[candidates]), np.int64
        )
        matches = candidates[
            similarity.is_reached(n_shared, sizes[doc] + sizes[candidates] - n_shared)
        ]
        matched_components = batches.distinct(components[matches])
        edges.extend((components[doc], other) for other in matched_components)
        components[np.isin(components, matched_components)] = components[doc]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["one", "other"]
    )
