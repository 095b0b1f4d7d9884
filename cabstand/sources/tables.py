"""Helpers for reading the standard tables from a data folder and building small file metadata tables."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabstand import schemas
from cabstand.session import configure_session
from cabstand.sources import files

# A declared schema skips schema inference from the footers and reads timezone-naive timestamps
# as UTC without a cast, so predicate pushdown still works on them.
_DECLARED_SCHEMAS = {
    "trips": schemas.TRIPS_SCHEMA,
    "zones": schemas.ZONES_SCHEMA,
    "inbox_files": schemas.INBOX_FILES_SCHEMA,
    "processed_files": schemas.MANIFEST_SCHEMA,
    "validation_log": schemas.VALIDATION_LOG_SCHEMA,
    "run_log": schemas.RUN_LOG_SCHEMA,
    "state_files": schemas.STATE_DOCUMENTS_SCHEMA,
}

_JOB_ATTEMPT_ID_CONF = "mapreduce.job.application.attempt.id"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, inferring the schema if none is declared.

    Assumes all of a table's files share one schema. Files with decimals are read with their stored
    types and then cast, because scanning a decimal as another type would give its unscaled integer.
    """
    path = files.escape_glob(table_path(data_dir, name))
    if name not in _DECLARED_SCHEMAS:
        return configure_session(spark).read.parquet(path)
    declared_schema = _DECLARED_SCHEMAS[name]
    df = configure_session(spark).read.schema(declared_schema).parquet(path)
    sample_url = max(files.list_scanned_urls(df), default=None)
    if (
        sample_url is None
        or "(DECIMAL(" not in files.read_footer(spark, unquote(sample_url))[0]
    ):
        return df
    return spark.read.parquet(path).to(declared_schema)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet folder, or return an empty DataFrame if it is missing. Corrupt data is an error."""
    if not files.exists(configure_session(spark), path):
        return small_table(spark, [], schema)
    return (
        spark.read.schema(schema).parquet(files.escape_glob(path)).select(schema.names)
    )


def isolated_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer for ``rows`` with its own staging directory.

    By default, all appends to a folder share a staging directory, so an append would also commit
    any files left there by a killed job. A random attempt ID keeps each append separate.
    """
    return rows.write.mode("append").option(
        _JOB_ATTEMPT_ID_CONF, secrets.randbelow(2**31 - 1) + 1
    )


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid running a Python task."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def from_arrays(
    spark: SparkSession, columns: Sequence[np.ndarray], schema: StructType
) -> DataFrame:
    """Create a DataFrame from equal-length arrays, one per column of ``schema``."""
    return spark.createDataFrame(
        pa.table(list(columns), schema=to_arrow_schema(schema)), schema
    )


def count_rows_by_partition(rows: DataFrame, column: Column | str) -> dict[str, int]:
    """Return the row count for each value of a partition column, such as a date or source file.

    Values are returned as strings because a faulty clock can produce dates outside Python's range.
    """
    counts = rows.groupBy(column).count().toDF("value", "rows")
    return dict(counts.select(col("value").cast("string"), "rows").collect())
