"""Deduplication and top-N per group. In all keys, null equals null and NaN equals NaN."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from cabstand.schemas import RECORD_ID

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default) Spark also
    applies the limit before the shuffle, so a skewed group shuffles only ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder = RECORD_ID
) -> DataFrame:
    """Keep the first row per key. Ordering makes the result deterministic across runs and retries."""
    return top_n_per_group(df, keys, order_by, 1, "_copy_no").drop("_copy_no")


def deduplicate_against_stored(
    candidates: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the first candidate for each key that is not already in ``stored``.

    Stored keys are unioned with the candidates and take precedence in the deduplication. This takes
    one shuffle where an anti-join would need two, and prunes duplicates on both sides before it.
    """
    stored_keys = stored.select(*keys, lit(True).alias("_stored"))
    incoming = candidates.withColumn("_stored", lit(False))
    combined = incoming.unionByName(stored_keys, allowMissingColumns=True)
    deduplicated = deduplicate(combined, keys, [desc("_stored"), *RECORD_ID])
    return deduplicated.filter(~col("_stored")).drop("_stored")
