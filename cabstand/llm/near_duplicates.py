"""Near-duplicate removal using MinHash LSH, with odd sketches to verify candidate pairs.

Texts that share a band key are candidates. The XOR of their odd sketches eliminates most false
positives without shuffling any text, and the remaining pairs are verified on full shingle sets.
Buckets are neither capped nor expanded into all pairs:

1. Texts with identical shingle sets are deduplicated to the one with the minimum id.
2. Each bucket member is compared with the bucket's minimum id. This links almost all
   near-duplicates, however many there are, in linear time.
3. The few buckets that still span multiple components are searched exhaustively, as described in
   ``mixed_buckets``.

Skewed digests, buckets and shingles use partial aggregation, and every join back to them is
structured so that adaptive query execution (AQE) can split the skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    min_by,
    struct,
    zip_with,
)

from cabstand.llm import batches
from cabstand.llm.columns import pack_row, total
from cabstand.llm.components import connected_components, aggregate_for_skew_join
from cabstand.llm.mixed_buckets import merge_mixed_buckets
from cabstand.llm.odd_sketch import SIGNATURE_SCHEMA, Similarity
from cabstand.operators.skew import broadcast_if_small
from cabstand.scratch import materialize

# Small enough that MinHash sampling for one slice of text fits in the CPU cache.
_SIGNATURE_SLICE_BYTES = 2**19


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id among transitively connected near-duplicates, and only that
    id is kept. Null, empty and blank texts never match. Neither do rows with a null id, which are
    kept and have a null component. Rows with the same id are treated as one document. Empty input
    gives an empty result.
    """
    signature_udf = batches.make_text_udf(
        similarity.sign, SIGNATURE_SCHEMA, _SIGNATURE_SLICE_BYTES
    )
    all_signatures = docs.select(
        "doc_id", signature_udf("text").alias("signature")
    ).select("doc_id", "signature.*")
    all_signatures = materialize(all_signatures, "signatures")
    eligible = all_signatures.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )

    exact_dups = _link_to_min_id(eligible, "digest").select("doc_id", "least")
    deduped = eligible.join(
        _count_and_maybe_broadcast(exact_dups.select("doc_id")), "doc_id", "left_anti"
    )
    members = _link_to_min_id(
        deduped.select("doc_id", explode("bands").alias("bucket")), "bucket"
    )

    pairs = materialize(members.select("doc_id", "least").distinct(), "candidates")
    candidate_ids = pairs.select(
        explode(array("doc_id", "least")).alias("doc_id")
    ).distinct()
    candidate_ids = _count_and_maybe_broadcast(
        materialize(candidate_ids, "candidate-ids")
    )
    texts = materialize(
        docs.select("doc_id", "text").join(candidate_ids, "doc_id", "semi"), "texts"
    )
    signatures = deduped.join(candidate_ids, "doc_id", "semi")

    components = connected_components(
        _verify_pairs(pairs, signatures, texts, similarity)
    )
    components = merge_mixed_buckets(components, members, signatures, texts, similarity)

    component = coalesce("component", "original")
    return (
        all_signatures.join(
            aggregate_for_skew_join(
                exact_dups, "doc_id", F.min("least").alias("least")
            ),
            "doc_id",
            "left",
        )
        .withColumn("original", coalesce("least", "doc_id"))
        .join(components.toDF("original", "component"), "original", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each cluster of near-duplicates.

    Among rows with the same id, the one whose text sorts first is kept. All rows with a null id
    are kept.
    """
    id_counts = find_near_duplicates(docs, similarity).groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(
        id_counts.filter(~col("kept") | (col("count") > 1)), "duplicates"
    )
    packed = docs.select(pack_row(docs), "doc_id")
    unique_rows = packed.join(
        _count_and_maybe_broadcast(duplicate_ids), "doc_id", "left_anti"
    )
    repeated_rows = packed.join(
        _count_and_maybe_broadcast(duplicate_ids.filter("kept")), "doc_id", "semi"
    )
    deduped_rows = repeated_rows.groupBy("doc_id").agg(
        min_by("row", struct("row.text")).alias("row")
    )
    return unique_rows.unionByName(deduped_rows).select("row.*")


def sketch_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance (popcount of the XOR) between two odd sketches."""
    return total(zip_with(left, right, lambda x, y: bit_count(x.bitwiseXOR(y))))


def _count_and_maybe_broadcast(df: DataFrame) -> DataFrame:
    return broadcast_if_small(df, df.count())


def _link_to_min_id(df: DataFrame, key: str) -> DataFrame:
    """Pair each ``doc_id`` with the minimum id (``least``) for its ``key``, omitting self-pairs."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest")
    )
    shared_keys = id_ranges.filter(col("least") < col("greatest")).drop("greatest")
    joined = df.select(key, "doc_id").join(
        _count_and_maybe_broadcast(materialize(shared_keys, f"shared-{key}s")), key
    )
    return materialize(joined.filter(col("doc_id") != col("least")), f"{key}-members")


def _verify_pairs(
    pairs: DataFrame, signatures: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``pairs`` that pass both the sketch filter and the full shingle comparison."""

    def join_both_sides(pairs_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        with_left = pairs_df.select("doc_id", "least").join(
            lookup_df.toDF("doc_id", "one"), "doc_id"
        )
        return with_left.join(lookup_df.toDF("least", "other"), "least")

    likely_pairs = join_both_sides(pairs, signatures.select("doc_id", "sketch")).filter(
        sketch_distance(col("one"), col("other")) <= similarity.max_sketch_distance
    )
    confirm_udf = batches.make_text_udf(similarity.confirm, "boolean")
    return (
        join_both_sides(likely_pairs, texts)
        .filter(confirm_udf("one", "other"))
        .select("doc_id", "least")
    )
