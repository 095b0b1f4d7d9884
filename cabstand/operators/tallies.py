"""Count rows per source file across multiple tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count


def add_file_row_counts(files: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add one column per table to ``files`` with its row count for each ``filename``, or 0 if none.

    Each table must have a ``source_file`` or ``filename`` column. Rows are aggregated before the
    join, so large files do not skew it.
    """
    for name, df in tables.items():
        file_col = col("source_file" if "source_file" in df.columns else "filename")
        counts = df.groupBy(file_col.alias("filename")).agg(count("*").alias(name))
        files = files.join(counts, "filename", "left")
    return files.fillna(0, list(tables))
