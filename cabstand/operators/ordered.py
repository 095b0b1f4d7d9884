"""Window functions over groups that may be too large for one task.

Each group is split into blocks by ranges of a unique integer column, which bounds the block size.
Only a small amount of data per block is then combined across the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, row_number, struct, when

BLOCK_SIZE = 16_384


def add_row_number(
    rows: DataFrame, keys: Sequence[str], order_col: str, name: str
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group. Scans ``rows`` twice."""
    with_blocks = _assign_blocks(rows, keys, order_col)
    group_window = Window.partitionBy("_group").orderBy("_block")
    offsets = (
        with_blocks.groupBy("_group", "_block")
        .count()
        .withColumn("_offset", F.sum("count").over(group_window) - col("count"))
        .drop("count")
    )
    block_row_number = row_number().over(
        Window.partitionBy("_block", "_group").orderBy(order_col)
    )
    return with_blocks.join(offsets, ["_block", "_group"]).select(
        *rows.columns, (col("_offset") + block_row_number).alias(name)
    )


def aggregate_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    lookback: int,
    **aggregates: Column,
) -> DataFrame:
    """Add ``aggregates`` over up to ``lookback`` rows preceding each row in its group.

    For most rows the window frame lies within one block. The first rows of a block are computed
    with a second window over only the first and last ``lookback`` rows of every block.
    """
    block_window = Window.partitionBy("_group", "_block")
    ranked = _assign_blocks(rows, keys, order_col).withColumns(
        {
            "_position": row_number().over(block_window.orderBy(order_col)),
            "_block_rows": count("*").over(block_window),
            **{
                name: aggregate.over(
                    block_window.orderBy(order_col).rowsBetween(-lookback, -1)
                )
                for name, aggregate in aggregates.items()
            },
        }
    )
    is_head = col("_position") <= lookback
    is_tail = col("_position") > col("_block_rows") - lookback
    interior_block = when(~is_head & ~is_tail, col("_block"))
    boundary_window = (
        Window.partitionBy("_group", interior_block)
        .orderBy(order_col)
        .rowsBetween(-lookback, -1)
    )
    return ranked.select(
        *rows.columns,
        *(
            when(is_head, aggregate.over(boundary_window))
            .otherwise(col(name))
            .alias(name)
            for name, aggregate in aggregates.items()
        ),
    )


def _assign_blocks(rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add ``_group`` and ``_block``. Packing the keys into a struct makes joins on them null-safe."""
    block_id = floor(col(order_col) / BLOCK_SIZE)
    return rows.withColumns({"_group": struct(*keys), "_block": block_id})
