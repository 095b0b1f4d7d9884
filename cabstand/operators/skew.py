"""Join group aggregates back to their rows when a skewed key may hold a third of the table.

A window would send the whole group to one task. Instead, the aggregates are computed first, using
Spark's partial aggregation, and then joined back with a broadcast or salted join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from cabstand.functions.logic import all_of
from cabstand.schemas import RECORD_ID
from cabstand.scratch import materialize

# Assumes narrow rows (a few numbers and file names), so tens of megabytes at most.
MAX_BROADCAST_ROWS = 250_000
KEY_BUCKETS = 65_536
MIN_SLICE_ROWS = 20_000
# A 16 MB blocked Bloom filter stored as a table: a key hashes to one row and sets one bit per word.
_BLOOM_FILTER_ROWS = 249_989
_BLOOM_FILTER_WORDS = 8


def is_broadcastable(row_count: int) -> bool:
    """Return whether a narrow table with this many rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its known row count is small enough."""
    return broadcast(rows) if is_broadcastable(row_count) else rows


def repeated_keys(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per duplicate key, with its row count in ``_rows`` and the ``aggregates``."""
    agg_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = rows.groupBy(*keys).agg(count("*").alias("_rows"), *agg_cols)
    return groups.filter(col("_rows") > 1)


def join_groups(
    records: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    among: Column | bool = True,
) -> DataFrame:
    """Join each record to the matching row of ``groups``, if any, handling skewed keys.

    The join is null-safe, and ``how`` is 'inner' or 'left'. ``groups`` is counted and broadcast if
    it is small. Otherwise a Bloom filter selects the records that may match, and only those are
    shuffled. Records with a skewed key are salted, and their group row is replicated for each salt
    value. If ``groups`` has a ``_rows`` column, skew is detected without an extra scan of
    ``records``. The predicate ``among`` narrows the scan for the records to shuffle; it must never
    be null and must be true for every record that has a matching group.
    """
    observation = Observation()
    materialized = materialize(
        groups.observe(observation, count("*").alias("groups")), "groups"
    )
    groups = materialized.drop("_rows")
    if is_broadcastable(observation.get["groups"]):
        return join_null_safe(records, broadcast(groups), keys, how)

    bucket = pmod(xxhash64(*keys), lit(KEY_BUCKETS))
    row_counts = (
        materialized
        if "_rows" in materialized.columns
        else records.withColumn("_rows", lit(1))
    )
    skewed_buckets = broadcast(_find_skewed_buckets(row_counts, bucket))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.join(skewed_buckets, bucket == col("_bucket"), "left")
            .fillna(1, "_slices")
            .withColumn("_slice", salt)
            .drop("_bucket", "_slices")
        )

    candidates, unmatched = _split_by_bloom_filter(records, groups, keys, among)
    salted_records = add_salt(candidates, pmod(xxhash64(*RECORD_ID), col("_slices")))
    replicated_groups = add_salt(groups, explode(sequence(lit(0), col("_slices") - 1)))
    joined = join_null_safe(
        salted_records, replicated_groups, [*keys, "_slice"], how
    ).drop("_slice")
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns of ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def _split_by_bloom_filter(
    records: DataFrame, groups: DataFrame, keys: Sequence[str], among: Column | bool
) -> tuple[DataFrame, DataFrame]:
    """Split records into those whose key may be in ``groups`` and those whose key definitely is not.

    The filter has a fixed size, so its false positive rate climbs beyond about ten million groups.
    This affects performance but not correctness.
    """
    key_hash = xxhash64(*keys)
    block_id = pmod(key_hash, lit(_BLOOM_FILTER_ROWS))
    bit_positions = {
        f"_word_{i}": shiftrightunsigned(key_hash, 58 - 6 * i)
        .bitwiseAND(63)
        .cast("int")
        for i in range(_BLOOM_FILTER_WORDS)
    }
    one = lit(1).cast("bigint")
    words = groups.groupBy(block_id.alias("_block")).agg(
        *(
            bit_or(call_function("shiftleft", one, bit_positions[word])).alias(word)
            for word in bit_positions
        )
    )
    bloom_filter = broadcast(materialize(words, "key-filter"))
    probed = records.join(bloom_filter, block_id == col("_block"), "left")
    may_match = (
        all_of(getbit(word, bit).eqNullSafe(1) for word, bit in bit_positions.items())
        & among
    )
    candidates = probed.filter(may_match)
    unmatched = probed.filter(~may_match)
    return candidates.drop(*bloom_filter.columns), unmatched.drop(*bloom_filter.columns)


def _find_skewed_buckets(row_counts: DataFrame, bucket: Column) -> DataFrame:
    """Return the skewed hash buckets, with the number of salt values each needs in ``_slices``.

    Counting buckets instead of keys bounds both the result and the shuffle that produces it. Each
    salt value covers at least twice the average bucket size, so replication grows the groups table
    by about 50% at worst.
    """
    bucket_sizes = row_counts.groupBy(bucket.alias("_bucket")).agg(
        F.sum("_rows").alias("count")
    )
    bucket_sizes = materialize(bucket_sizes, "bucket-sizes")
    total_rows = bucket_sizes.agg(F.sum("count")).first()[0] or 0
    rows_per_salt = max(2 * total_rows // KEY_BUCKETS, MIN_SLICE_ROWS)
    num_salts = ceil(col("count") / rows_per_salt)
    return bucket_sizes.filter(num_salts > 1).select(
        "_bucket", num_salts.alias("_slices")
    )
