"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    greatest,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    when,
)

# Java's regex engine matches explicitly listed characters faster than character ranges.
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace; 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to ``fold``; false for a null ID."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as a cumulative sum.

    The stride doubles on each pass (Hillis-Steele), so the cost is O(n log n) rather than O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def stride_exponents(array: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))

    return bind_once(
        values, lambda array: aggregate(stride_exponents(array), array, scan_step)
    )


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def pack_row(docs: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except ``excluded_cols`` into a ``row`` struct to avoid name collisions."""
    quoted_names = (
        "`" + name.replace("`", "``") + "`"
        for name in docs.drop(*excluded_cols).columns
    )
    return struct(*quoted_names).alias("row")
