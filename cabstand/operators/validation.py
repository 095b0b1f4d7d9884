"""Find new trip files in the inbox and validate their schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    format_string,
    get,
    lit,
    regexp_like,
    transform,
    try_element_at,
    when,
    zip_with,
)

from cabstand.functions.text import lower_case
from cabstand.schemas import CHARGE_KEY

_TIMESTAMP_TYPES = r"timestamp|timestamp_ntz"
_FRACTIONAL_TYPES = r"double|float|decimal(\(\d+(, ?-?\d+)?\))?"
_INTEGER_TYPES = r"tinyint|smallint|int|bigint"
_ANY_TYPE = r"(?s).*"
_CONVERTIBLE_TYPES = "|".join(
    [_TIMESTAMP_TYPES, _FRACTIONAL_TYPES, _INTEGER_TYPES, "date", "string"]
)

# Required columns, as spelled in the source files, mapped to a regex of their accepted types.
# They are checked in this order, and only the first failure is reported.
REQUIRED_COLUMNS = {
    "tpep_pickup_datetime": _TIMESTAMP_TYPES,
    "fare_amount": _FRACTIONAL_TYPES,
    "trip_distance": _FRACTIONAL_TYPES,
    "PULocationID": _INTEGER_TYPES,
    "DOLocationID": _INTEGER_TYPES,
    "VendorID": _ANY_TYPE,
    "tpep_dropoff_datetime": _ANY_TYPE,
    "passenger_count": _ANY_TYPE,
    "total_amount": _ANY_TYPE,
}


def is_trip_file(filename_col: str = "filename") -> Column:
    """Return whether a filename is a top-level ``.parquet`` entry in the inbox (case-sensitive)."""
    filename = col(filename_col)
    return filename.endswith(".parquet") & ~filename.contains("/")


def find_new_files(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the trip files in ``listing`` that are not in the manifest, matching on name only."""
    return listing.filter(is_trip_file()).join(manifest, "filename", "left_anti")


def validate_schemas(entries: DataFrame) -> DataFrame:
    """Validate ``file_columns``, returning ``filename``, ``is_valid`` and the first failure ``reason``."""
    validated = entries.select("filename", strict_schema_error().alias("reason"))
    return validated.select(
        "filename", col("reason").isNull().alias("is_valid"), "reason"
    )


def strict_schema_error() -> Column:
    """Return the first schema error in ``file_columns`` for the incremental job, or null if valid."""
    return _first_schema_error(REQUIRED_COLUMNS, col("file_columns"))


def lenient_schema_error() -> Column:
    """Return the first schema error in the columns the full job's rules use, ignoring case, or null."""
    required = dict.fromkeys(
        [*CHARGE_KEY, "passenger_count", "trip_distance"], _CONVERTIBLE_TYPES
    )
    columns = transform(
        "file_columns",
        lambda column: column.withField("column_name", lower_case(column.column_name)),
    )
    return _first_schema_error(required, columns)


def _first_schema_error(required: Mapping[str, str], columns: Column) -> Column:
    patterns = lit([rf"\A({types})\z" for types in required.values()])
    errors = zip_with(
        lit(list(required)),
        patterns,
        lambda name, pattern: _column_error(columns, name, pattern),
    )
    return get(array_compact(errors), 0)


def _column_error(columns: Column, name: Column, type_pattern: Column) -> Column:
    """Return the error for one required column, or null. For duplicate names, checks the last one."""
    matches = F.filter(columns, lambda column: column.column_name == name)
    column = try_element_at(matches, lit(-1))
    actual_type = coalesce(lower_case(column.column_type), lit(""))
    return when(
        column.isNull(), format_string("Missing required column: %s", name)
    ).when(
        ~regexp_like(actual_type, type_pattern),
        format_string("Column %s has invalid type: %s", name, actual_type),
    )
