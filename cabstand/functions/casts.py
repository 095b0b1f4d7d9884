"""Safe casts that return null for invalid values instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    lit,
    nullif,
    shiftrightunsigned,
    substring_index,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Spark's built-in casts also accept strings such as 'now', '12:30', 'nan' and '1e3', which indicate
# corrupt data in a trip record. Only the formats below are considered valid.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?)?\z"
)
_DECIMAL_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"
# Large numbers that were stored as doubles are formatted in scientific notation.
_FORMATTED_NUMBER_PATTERN = r"\A[+-]?(\d+(\.0+)?|\d\.\d+E\d\d?)\z"

_TIME_TYPES = (TimestampType, TimestampNTZType, DateType)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, as UTC unless it has an offset. Surrounding spaces are ignored."""
    trimmed = trim(text)
    return when(trimmed.rlike(_ISO_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp"))


def parse_number(text: Column, target: DataType) -> Column:
    """Parse a plain decimal number, truncating toward zero if ``target`` is an integer type."""
    trimmed = trim(text)
    digits = (
        substring_index(trimmed, ".", 1)
        if isinstance(target, IntegralType)
        else trimmed
    )
    return when(trimmed.rlike(_DECIMAL_PATTERN), digits.try_cast(target))


def safe_cast(value: Column, source: DataType, target: DataType) -> Column:
    """Cast ``value`` from its ``source`` type to a string, numeric or timestamp type."""
    if source == target:
        return value
    if isinstance(target, StringType):
        return value.cast(target)
    is_timestamp_target = isinstance(target, TimestampType)
    if isinstance(source, StringType):
        return (
            parse_timestamp(value)
            if is_timestamp_target
            else parse_number(value, target)
        )
    if isinstance(source, NumericType) or (
        is_timestamp_target and isinstance(source, _TIME_TYPES)
    ):
        return value.try_cast(target)
    return lit(None).cast(target)


def normalize_vendor_id(value: Column, source: DataType) -> Column:
    """Convert a vendor column of any type to a bigint while keeping vendors distinct.

    Non-integer codes, such as company initials, are mapped to a deterministic negative hash.
    Casting them to null would make trips from different vendors look like duplicates.
    """
    if isinstance(source, IntegralType):
        return value.cast("bigint")
    code = nullif(trim(value.cast("string")), lit(""))
    negative_hash = bitwise_not(shiftrightunsigned(xxhash64(code), 1))
    return when(code.isNotNull(), coalesce(parse_whole_number(code), negative_hash))


def parse_whole_number(text: Column) -> Column:
    """Parse an integer such as '12', '12.0' or '1.2E7'. Non-integer values become null."""
    number = when(
        text.rlike(_FORMATTED_NUMBER_PATTERN), text.try_cast("decimal(38,19)")
    )
    return when(number % 1 == 0, number.try_cast("bigint"))
