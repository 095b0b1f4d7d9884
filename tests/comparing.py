"""Helpers for comparing a query's result against its reference SQL in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cabstand.equivalent_sql import load_sql
from tests.awkward_tables import SCHEMAS


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection loaded with the tables in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.from_arrow(pq.read_table(Path(data_dir) / f"{name}.parquet")).create(
            name
        )
    return connection


def assert_matches_sql(
    result_df: DataFrame,
    query: Callable,
    data_dir: str,
    ignore_columns: Collection[str] = (),
) -> None:
    """Assert schemas and rows match, excluding ``ignore_columns``, which SQL cannot reproduce."""
    actual = _strip_timezones(result_df.drop(*ignore_columns).toArrow())
    expected = database(data_dir).sql(load_sql(query)).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _strip_timezones(table: pa.Table) -> pa.Table:
    ntz_type = pa.timestamp("us")
    fields = [
        f.with_type(ntz_type) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
