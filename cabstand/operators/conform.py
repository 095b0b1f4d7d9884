"""Conform trips from any source schema to the standard column names and types."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
)

from cabstand.functions.casts import safe_cast, normalize_vendor_id
from cabstand.functions.logic import count_true
from cabstand.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    RECORD_ID,
    STRING,
    TIMESTAMP,
    TRIPS_SCHEMA,
    build_schema,
)

_OUTPUT_SCHEMA = build_schema(
    tpep_pickup_datetime=TIMESTAMP,
    tpep_dropoff_datetime=TIMESTAMP,
    passenger_count=INT,
    trip_distance=DOUBLE,
    pulocationid=INT,
    dolocationid=INT,
)


def conform_to_schema(trips: DataFrame, schema: StructType = TRIPS_SCHEMA) -> DataFrame:
    """Select and cast the columns of ``schema`` from ``trips``, matching names case-insensitively.

    Missing columns and values that cannot be cast become null, so bad data never fails a run.
    """
    source_fields = _fields_by_lowercase_name(trips)
    return trips.select(
        [
            _cast_to_target_field(source_fields.get(field.name), field)
            for field in schema
        ]
    )


def conform_and_union(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union trips with different schemas, keeping extra columns after the standard ones."""
    extra_types = defaultdict(set)
    for df in dfs:
        for name, field in _fields_by_lowercase_name(df).items():
            if name not in TRIPS_SCHEMA.names:
                extra_types[name].add(field.dataType)
    schema = build_schema(
        *TRIPS_SCHEMA,
        **{name: _common_type(extra_types[name]) for name in sorted(extra_types)},
    )
    return reduce(DataFrame.union, [conform_to_schema(df, schema) for df in dfs])


def cast_with_loss_count(trips: DataFrame) -> DataFrame:
    """Cast rows to the outbox types, counting the values that became null in ``lost_values``."""
    source_fields = _fields_by_lowercase_name(trips)
    converted = trips.select(
        *RECORD_ID,
        *(
            _cast_to_target_field(source_fields[field.name], field)
            for field in _OUTPUT_SCHEMA
        ),
        count_true(col(name).isNotNull() for name in _OUTPUT_SCHEMA.names).alias(
            "_filled"
        ),
    )
    non_null_after_cast = count_true(
        col(name).isNotNull() for name in _OUTPUT_SCHEMA.names
    )
    return converted.withColumn(
        "lost_values", col("_filled") - non_null_after_cast
    ).drop("_filled")


def _fields_by_lowercase_name(trips: DataFrame) -> dict[str, StructField]:
    return {field.name.lower(): field for field in trips.schema}


# Cached because source schemas share most columns, and building a cast takes many JVM calls.
@lru_cache(maxsize=1024)
def _cast_to_target_field(source: StructField | None, target: StructField) -> Column:
    if source is None:
        return lit(None).cast(target.dataType).alias(target.name)
    value = col("`" + source.name.replace("`", "``") + "`")
    if target.name == "vendorid":
        return normalize_vendor_id(value, source.dataType).alias(target.name)
    return safe_cast(value, source.dataType, target.dataType).alias(target.name)


def _common_type(types: Collection[DataType]) -> DataType:
    if len(types) == 1:
        return next(iter(types))
    if all(isinstance(data_type, IntegralType) for data_type in types):
        return BIGINT
    return (
        DOUBLE
        if all(isinstance(data_type, NumericType) for data_type in types)
        else STRING
    )
