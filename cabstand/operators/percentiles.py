"""Compute exact percentiles without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p, rint, signum, when

from cabstand.functions.logic import any_of
from cabstand.operators.skew import broadcast_if_small, join_null_safe

# Each bin spans about 6% of its values' magnitude.
_BINS_PER_LOG_UNIT = 16


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    count: str,
    max_groups: int | None = None,
    **percentiles: int,
) -> DataFrame:
    """Return each group's number n of non-null values as ``count``, plus one column per percentile.

    Uses the nearest-rank method: percentile p is the k-th smallest value, where k = ceil(p*n/100).
    Value counts are assigned to logarithmic bins. The cumulative bin totals identify the bin that
    contains rank k, and only that bin's distinct values are sorted. If ``max_groups`` is given and
    small enough, the target bins are broadcast, which avoids a second shuffle of the other counts.
    """
    value_counts = (
        rows.filter(col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_bin", _log_bin(value))
    )
    bin_key = [*keys, "_bin"]

    group_window = Window.partitionBy(*keys)
    contains_rank = (
        _reaches_percentile("_through", p) & ~_reaches_percentile("_before", p)
        for p in percentiles.values()
    )
    target_bins = (
        value_counts.groupBy(*bin_key)
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_through", F.sum("_rows").over(group_window.orderBy("_bin")))
        .withColumn("_before", col("_through") - col("_rows"))
        .withColumn("_total", F.sum("_rows").over(group_window))
        .filter(any_of(contains_rank))
        .select(*bin_key, "_before", "_total")
    )
    if max_groups is not None:
        target_bins = broadcast_if_small(target_bins, max_groups * len(percentiles))

    rank_in_bin = F.sum("_rows").over(Window.partitionBy(*bin_key).orderBy(value))
    percentile_cols = [
        F.min(when(_reaches_percentile("_rank", percentile), col(value))).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        join_null_safe(value_counts, target_bins, bin_key, "inner")
        .withColumn("_rank", col("_before") + rank_in_bin)
        .groupBy(*keys)
        .agg(F.max("_total").alias(count), *percentile_cols)
    )


def _log_bin(value: str) -> Column:
    """Return a logarithmic bin number that is monotonically non-decreasing in the value."""
    magnitude = rint(log1p(F.abs(col(value).cast("double"))) * _BINS_PER_LOG_UNIT)
    return signum(value) * magnitude


def _reaches_percentile(rank_col: str, percentile: int) -> Column:
    return col(rank_col) * 100 >= col("_total") * percentile
