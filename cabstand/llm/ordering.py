"""Globally ordered running totals that avoid shuffling a whole group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id, zeroifnull

from cabstand.operators.skew import join_null_safe
from cabstand.scratch import materialize


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add an inclusive running total per key for each of the non-null ``amounts``.

    Rows are range-partitioned by ``keys`` and ``order_by``, which spreads a skewed key over many
    partitions. Each partition computes local running totals and adds the same key's total from
    preceding partitions. Only the first key in a partition can have such a carry-over, so the
    broadcast has at most one row per shuffle partition. ``order_by`` must have no ties for the
    result to be deterministic.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both reads below the same partitioning.
    partitioned_df = materialize(partitioned_df, "ranges")

    carry_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(
            *(F.sum(amount).alias(f"_carry_{name}") for name, amount in amounts.items())
        )
        .withColumns(
            {
                f"_carry_{name}": F.sum(f"_carry_{name}").over(carry_window)
                for name in amounts
            }
        )
        .dropna(subset=[f"_carry_{name}" for name in amounts])
    )
    partition_window = Window.partitionBy("_range", *keys).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return join_null_safe(
        partitioned_df, broadcast(carry_df), [*keys, "_range"], "left"
    ).select(
        *df.columns,
        *(
            (zeroifnull(f"_carry_{name}") + F.sum(amount).over(running_window)).alias(
                name
            )
            for name, amount in amounts.items()
        ),
    )
