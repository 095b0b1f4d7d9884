"""Reports on duplicate trip records.

A stuck meter can emit an unbounded number of duplicates of one trip. To handle this skew,
duplicates are always aggregated before any sort or join, and records are never compared pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_union,
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    inline,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_seconds,
    when,
)

from cabstand.functions.logic import is_finite
from cabstand.functions.times import seconds_between
from cabstand.functions.trips import has_trip_key
from cabstand.operators.ordered import add_row_number
from cabstand.operators.skew import join_groups, repeated_keys
from cabstand.schemas import (
    CHARGE_KEY,
    DROPOFF,
    PICKUP,
    RECORD_ID,
    ROUTE_KEY,
    TRIP_KEY,
    TRIP_KEY_COLUMNS,
    TRIP_VALUE_COLUMNS,
)
from cabstand.scratch import materialize
from cabstand.session import tasks_per_wave

_SHIFTS_PER_SLOT = 10
_FILES_PER_TILE = 128


def _min_record_id() -> Column:
    return F.min(struct(*RECORD_ID))


def duplicate_trip_groups(trips: DataFrame) -> DataFrame:
    """Count the records, source files and distinct variants of each duplicated trip."""
    keyed_trips = trips.filter(has_trip_key())
    aggregations = {
        "copies": F.sum("copies"),
        "file_count": count_distinct("source_file"),
        "variants": count_distinct(struct(*TRIP_VALUE_COLUMNS)),
        "first_file": _min_record_id().source_file,
        "first_row_index": _min_record_id().row_index,
    }
    # Distinct counts expand and sort their input, so restrict it to duplicated trips and
    # pre-aggregate identical records.
    return (
        join_groups(keyed_trips, repeated_keys(keyed_trips, TRIP_KEY), TRIP_KEY)
        .groupBy(*TRIP_KEY, *TRIP_VALUE_COLUMNS, "source_file")
        .agg(count("*").alias("copies"), F.min("row_index").alias("row_index"))
        .groupBy(*TRIP_KEY)
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
        .select(*TRIP_KEY_COLUMNS, *aggregations)
    )


def file_overlap(trips: DataFrame) -> DataFrame:
    """Return the pairs of files that share trips, with overlap metrics.

    Trips are first counted by the set of files that contain them. Pairs are generated once per
    distinct set, so the pair count depends on the files rather than on the trip volume. Large sets
    are split into tiles of pairs, which are repartitioned across tasks before being exploded.
    """
    file_sets = (
        trips.filter(has_trip_key())
        .groupBy(*TRIP_KEY)
        .agg(sort_array(collect_set("source_file")).alias("files"))
        .groupBy("files")
        .agg(count("*").alias("keys"))
    )
    block_starts = sequence(lit(1), size("files"), lit(_FILES_PER_TILE))
    blocks = transform(
        block_starts, lambda start: F.slice("files", start, _FILES_PER_TILE)
    )
    remaining_blocks = F.slice("blocks", col("position") + 1, size("blocks"))
    # Each file is also paired with itself; the self-pair provides the file's total key count.
    file_pairs = (
        file_sets.select("keys", blocks.alias("blocks"))
        .select("*", posexplode("blocks").alias("position", "files_a"))
        .select("keys", "files_a", explode(remaining_blocks).alias("files_b"))
        .repartition(tasks_per_wave(trips.sparkSession), "files_a", "files_b")
        .withColumn("file_a", explode("files_a"))
        .withColumn("file_b", explode("files_b"))
        .filter(col("file_a") <= col("file_b"))
        .groupBy("file_a", "file_b")
        .agg(F.sum("keys").alias("shared_keys"))
    )
    shared_keys = col("shared_keys")
    keys_a = col("keys_a")
    keys_b = col("keys_b")
    return (
        file_pairs.withColumn(
            "keys_a", F.max(shared_keys).over(Window.partitionBy("file_a"))
        )
        .withColumn("keys_b", F.max(shared_keys).over(Window.partitionBy("file_b")))
        .filter(col("file_a") != col("file_b"))
        .select("file_a", "file_b", keys_a, keys_b, shared_keys)
        .withColumn("jaccard", shared_keys / (keys_a + keys_b - shared_keys))
        .withColumn("containment", shared_keys / least(keys_a, keys_b))
    )


def near_duplicates(trips: DataFrame, max_shift_seconds: int = 90) -> DataFrame:
    """Return records that match a slightly earlier record on vendor, route, distance and total.

    Matching records are ordered within short time slots, so that a popular flat-fare route does not
    end up in a single window partition. Records near the end of a slot are replicated into the
    next one so that no preceding record is missed.
    """
    match_cols = (*ROUTE_KEY, "vendorid", "trip_distance", "total_amount")
    is_comparable = (
        has_trip_key() & is_finite("trip_distance") & is_finite("total_amount")
    )
    records = trips.filter(is_comparable).select(*RECORD_ID, PICKUP, *match_cols)

    slot_seconds = max_shift_seconds * _SHIFTS_PER_SLOT
    pickup_slot = floor(unix_seconds(PICKUP) / slot_seconds)
    last_slot = floor((unix_seconds(PICKUP) + max_shift_seconds) / slot_seconds)
    slot_window = Window.partitionBy("_slot", *match_cols).orderBy(PICKUP)
    near_duplicate_keys = (
        records.select(PICKUP, *match_cols)
        .distinct()
        .withColumn("_slot", explode(sequence(pickup_slot, last_slot)))
        .withColumn("earlier_pickup", lag(PICKUP).over(slot_window))
        .filter(col("_slot") == pickup_slot)
        .withColumn("shift_seconds", seconds_between("earlier_pickup", PICKUP))
        .filter(col("shift_seconds") <= max_shift_seconds)
        .drop("_slot")
    )
    return join_groups(records, near_duplicate_keys, (PICKUP, *match_cols)).select(
        *RECORD_ID, PICKUP, "earlier_pickup", "shift_seconds"
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Match each refund to the charge it reverses in the same file, if any.

    Among records with the same trip and amount, the k-th refund is matched to the k-th charge.
    """
    payment_key = (*TRIP_KEY, DROPOFF, "source_file", "refund_amount")
    total = col("total_amount")
    is_refund = col("is_refund")
    row_index = col("row_index")
    records = (
        trips.filter(is_finite(total) & (total != 0))
        .withColumns({"refund_amount": F.abs(total), "is_refund": total < 0})
        .select(*payment_key, is_refund, row_index)
    )
    refund_groups = (
        records.filter(is_refund)
        .groupBy(*payment_key)
        .agg(count("*").alias("refunds"), F.min(row_index).alias("first_refund"))
    )
    # Use the record ID of the payment's first refund as a surrogate key from here on.
    payment_id = ("first_refund", "source_file")
    candidates = join_groups(records, refund_groups, payment_key).select(
        *payment_id, is_refund, row_index, "refunds", "refund_amount"
    )
    return (
        add_row_number(
            materialize(candidates, "payments"),
            (*payment_id, "is_refund"),
            "row_index",
            "k",
        )
        .filter(col("k") <= col("refunds"))
        .groupBy(*payment_id, "refund_amount", "k")
        .agg(
            F.min(when(is_refund, row_index)).alias("row_index"),
            F.min(when(~is_refund, row_index)).alias("charge_row_index"),
        )
        .select(*RECORD_ID, "refund_amount", "charge_row_index")
        .withColumn("refund_first", row_index < col("charge_row_index"))
    )


def link_records(trips: DataFrame) -> DataFrame:
    """Group records of the same trip by matching transitively on both jobs' deduplication keys.

    Both keys include the pickup time and route, so those columns serve as a blocking key. Within a
    block, each group is a set of vendors, and sets are merged when their vendors reported the same
    charge. Only a block's distinct vendor sets are collected, regardless of its record count.
    """
    blocking_key = (PICKUP, *ROUTE_KEY)
    keyed_trips = trips.filter(has_trip_key()).select(
        *RECORD_ID, *CHARGE_KEY, "vendorid"
    )
    candidates = materialize(
        join_groups(
            keyed_trips, repeated_keys(keyed_trips, blocking_key), blocking_key
        ),
        "repeats",
    )

    # Wrap vendorid in a struct so that collect_set keeps null vendors.
    vendors = sort_array(collect_set(struct("vendorid"))).alias("vendors")
    group_members = (
        candidates.groupBy(*CHARGE_KEY)
        .agg(vendors, count("*").alias("size"), _min_record_id().alias("first"))
        .groupBy(*blocking_key, "vendors")
        .agg(F.sum("size").alias("size"), F.min("first").alias("first"))
        .groupBy(*blocking_key)
        .agg(collect_list(struct("vendors", "size", "first")).alias("sets"))
        .select(*blocking_key, inline(_merge_overlapping_sets(col("sets"))))
        .filter(col("size") > 1)
        .select(
            *blocking_key,
            inline("vendors"),
            col("first.source_file").alias("group_file"),
            col("first.row_index").alias("group_row_index"),
            col("size").alias("group_size"),
        )
    )
    return join_groups(candidates, group_members, TRIP_KEY).select(
        *RECORD_ID, "group_file", "group_row_index", "group_size"
    )


def _merge_overlapping_sets(vendor_sets: Column) -> Column:
    """Transitively merge sets that share a vendor, summing their record counts."""

    def merge_pair(left: Column, right: Column) -> Column:
        return (
            left.withField("vendors", array_union(left["vendors"], right["vendors"]))
            .withField("size", left["size"] + right["size"])
            .withField("first", least(left["first"], right["first"]))
        )

    def add_set(disjoint_sets: Column, new_set: Column) -> Column:
        def overlaps(existing: Column) -> Column:
            return arrays_overlap(existing["vendors"], new_set["vendors"])

        non_overlapping = F.filter(disjoint_sets, lambda existing: ~overlaps(existing))
        return array_append(
            non_overlapping,
            aggregate(F.filter(disjoint_sets, overlaps), new_set, merge_pair),
        )

    return aggregate(vendor_sets, F.slice(vendor_sets, 1, 0), add_set)
