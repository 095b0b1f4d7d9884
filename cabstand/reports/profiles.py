"""Data profiling of raw trip files to detect faulty meters, clock errors and missing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    get,
    lag,
    least,
    lit,
    log,
    log1p,
    posexplode,
    regexp_substr,
    row_number,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from cabstand.functions.logic import count_true, finite_or_null, is_finite
from cabstand.functions.times import HOUR, month_index, seconds_between, floor_timestamp
from cabstand.functions.trips import pickup_month
from cabstand.operators.dedup import top_n_per_group
from cabstand.operators.skew import broadcast_if_small
from cabstand.schemas import PICKUP, RECORD_ID
from cabstand.scratch import materialize

MEASURED_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)
DISTANCE_BIN_EDGES = (0, 1, 2, 5, 10, 20)

_FILENAME_MONTH_PATTERN = r"20[0-9]{2}-(?:0[1-9]|1[0-2])"


def column_profile(
    trips: DataFrame, columns: Sequence[str] = MEASURED_COLUMNS
) -> DataFrame:
    """Count null, non-finite and finite values per file and column.

    The distinct count, minimum, maximum and mean cover finite values only.
    """
    value_counts = (
        trips.select(
            "source_file", posexplode(array(*columns)).alias("position", "value")
        )
        .groupBy("source_file", "position", "value")
        .agg(count("*").alias("rows"))
        .withColumn("finite_value", finite_or_null("value"))
    )
    count_conditions = {
        "null_count": col("value").isNull(),
        "nonfinite_count": ~is_finite("value"),
        "finite_count": is_finite("value"),
    }
    column_name = get(lit(list(columns)), "position").alias("column_name")
    return (
        value_counts.groupBy("source_file", column_name)
        .agg(
            *(
                F.sum(when(condition, col("rows")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ),
            count("finite_value").alias("distinct_count"),
            F.min("finite_value").alias("min_value"),
            F.max("finite_value").alias("max_value"),
            F.sum(col("finite_value") * col("rows")).alias("total"),
        )
        .withColumn("mean_value", try_divide("total", "finite_count"))
        .drop("total")
    )


def late_arrivals(trips: DataFrame) -> DataFrame:
    """Compare the pickup months in each file with the month in its filename."""
    filename_month = regexp_substr("source_file", lit(_FILENAME_MONTH_PATTERN))
    file_rows = F.sum("trip_count").over(Window.partitionBy("source_file"))
    return (
        trips.groupBy("source_file", pickup_month())
        .agg(count("*").alias("trip_count"))
        .withColumn("file_month", filename_month.cast("date"))
        .select(
            "source_file",
            "pickup_month",
            "file_month",
            (month_index("file_month") - month_index("pickup_month")).alias(
                "months_late"
            ),
            "trip_count",
            (col("trip_count") / file_rows).alias("file_share"),
        )
    )


def vendor_reporting_gaps(
    trips: DataFrame, min_gap_seconds: int = 3 * HOUR
) -> DataFrame:
    """Find gaps longer than ``min_gap_seconds`` between a vendor's consecutive pickups.

    Such a gap cannot fit inside a time slot of that length, so only the first and last pickup of
    each slot are needed. Window partition size therefore depends on the date range rather than on
    the vendor's trip volume.
    """
    slots = (
        trips.dropna(subset=["vendorid", PICKUP])
        .groupBy("vendorid", floor_timestamp(PICKUP, min_gap_seconds))
        .agg(F.min(PICKUP).alias("gap_end"), F.max(PICKUP).alias("last_pickup"))
    )
    previous_pickup = lag("last_pickup").over(
        Window.partitionBy("vendorid").orderBy("gap_end")
    )
    gap_seconds = seconds_between("gap_start", "gap_end")
    return (
        slots.select("vendorid", previous_pickup.alias("gap_start"), "gap_end")
        .filter(gap_seconds > min_gap_seconds)
        .withColumn("gap_hours", gap_seconds / HOUR)
    )


def distance_drift(
    trips: DataFrame, bin_edges: Sequence[float] = DISTANCE_BIN_EDGES
) -> DataFrame:
    """Compute the population stability index of each file's distances against all other files.

    ``bin_edges`` are inclusive upper bounds, and an extra bin holds null and non-finite distances.
    Add-one smoothing keeps the score finite when a bin is empty.
    """
    num_bins = len(bin_edges) + 2
    edges_exceeded = count_true(col("trip_distance") > edge for edge in bin_edges)
    bin_index = when(is_finite("trip_distance"), edges_exceeded).otherwise(num_bins - 1)
    histogram = array([count_if(col("bin") == i) for i in range(num_bins)])
    bin_counts = (
        trips.select("source_file", bin_index.alias("bin"))
        .groupBy("source_file")
        .agg(count("*").alias("file_rows"), histogram.alias("histogram"))
        .select(
            "source_file", "file_rows", posexplode("histogram").alias("bin", "rows")
        )
    )
    bin_window = Window.partitionBy("bin")
    bin_rows = col("rows")
    file_rows = col("file_rows")
    baseline_bin_rows = F.sum(bin_rows).over(bin_window) - bin_rows
    baseline_total = F.sum(file_rows).over(bin_window) - file_rows
    file_share = col("own")
    baseline_share = col("others")
    return (
        bin_counts.withColumn("own", (bin_rows + 1) / (file_rows + num_bins))
        .withColumn("others", (baseline_bin_rows + 1) / (baseline_total + num_bins))
        .groupBy("source_file", "file_rows")
        .agg(
            F.sum(
                (file_share - baseline_share) * log(file_share / baseline_share)
            ).alias("drift_score")
        )
    )


def sample_per_file(
    trips: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` rows per file, adding ``draw_no``, ``file_rows`` and ``sample_weight``.

    The rows with the lowest record ID hashes are selected, so the sample is independent of
    partitioning and row order. A column's weighted sum over the sample estimates its file total.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(seed), *RECORD_ID), 1)
    hashed_trips = trips.withColumn("_ticket", row_hash)
    cutoffs = materialize(_sample_hash_cutoffs(hashed_trips, sample_size), "cutoffs")
    candidates = hashed_trips.join(
        broadcast_if_small(cutoffs, cutoffs.count()), "source_file"
    ).filter(col("_ticket") <= col("_cutoff"))
    file_window = Window.partitionBy("source_file").orderBy("row_index")
    return (
        top_n_per_group(
            candidates,
            ["source_file"],
            ["_ticket", "row_index"],
            sample_size,
            "draw_no",
        )
        .withColumn("draw_no", row_number().over(file_window))
        .withColumn(
            "sample_weight", col("file_rows") / least("file_rows", lit(sample_size))
        )
        .drop("_ticket", "_cutoff")
    )


def _sample_hash_cutoffs(hashed_trips: DataFrame, sample_size: int) -> DataFrame:
    """Return each file's row count and an upper bound on its ``sample_size`` lowest hashes.

    The bound comes from a log-scale histogram of the hashes, so only a few rows need sorting.
    """
    bucket_window = Window.partitionBy("source_file").orderBy("highest")
    return (
        hashed_trips.groupBy("source_file", floor(log1p("_ticket")))
        .agg(count("*").alias("tickets"), F.max("_ticket").alias("highest"))
        .withColumn(
            "lower_tickets", F.sum("tickets").over(bucket_window) - col("tickets")
        )
        .groupBy("source_file")
        .agg(
            F.sum("tickets").alias("file_rows"),
            F.max(when(col("lower_tickets") < sample_size, col("highest"))).alias(
                "_cutoff"
            ),
        )
    )
