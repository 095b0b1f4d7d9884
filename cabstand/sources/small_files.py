"""Bulk reader for small Parquet files, where per-file scan overhead outweighs reading the rows.

Tasks decode these files with Arrow. This applies only to files that Arrow can read in full and
with exactly the same types as Spark. All other files fall back to Spark's native scan.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from cabstand.schemas import BIGINT, STRING, build_schema
from cabstand.sources import files
from cabstand.sources.tables import small_table

# A file counts as small if it is within both limits, compressed as well as uncompressed.
MAX_BYTES = 2**20
MAX_SMALL_FILE_ROWS = 10_000

PART_COLUMN = "_small_file"
POSITION_COLUMN = "_small_file_row"

_MIN_PARTS_PER_TASK = 256
_BATCH_BYTES = 2**20

Decoder = Callable[[pa.Buffer], tuple[pa.Table, str]]


def to_arrow_url(spark: SparkSession, folder: str) -> str:
    """Return the Arrow-compatible URL of ``folder``."""
    return re.sub(r"\As3a:", "s3:", files.to_url(spark, folder))


def distribute_parts(spark: SparkSession, parts: Sequence[str]) -> DataFrame:
    """Return one row per ``part``, coalesced to amortize task startup overhead."""
    parts_df = small_table(
        spark, [(part,) for part in parts], build_schema(part=STRING)
    )
    return parts_df.coalesce(len(parts) // _MIN_PARTS_PER_TASK + 1)


def make_decoder() -> Decoder:
    """Build a function that decodes Parquet bytes into a table with Spark's types and a schema string.

    The function is nested so that it is serialized with the tasks and executors don't need this package.
    """
    schema_cache: dict[tuple, tuple[pa.Schema, str]] = {}

    def resolve_schema(
        arrow_schema: pa.Schema, parquet_schema: pq.ParquetSchema
    ) -> tuple[pa.Schema, str]:
        int96_columns = {
            column.path for column in parquet_schema if column.physical_type == "INT96"
        }
        fields = []
        for field in arrow_schema:
            if field.name in int96_columns:
                field = field.with_type(pa.timestamp("us", "UTC"))
            elif pa.types.is_timestamp(field.type) and field.type.unit == "ns":
                field = field.with_type(pa.int64())
            fields.append(field)
        spark_schema = from_arrow_schema(
            pa.schema(fields), prefer_timestamp_ntz=True
        ).toNullable()
        return to_arrow_schema(spark_schema), spark_schema.simpleString()

    def decode(content: pa.Buffer) -> tuple[pa.Table, str]:
        file = pq.ParquetFile(
            pa.BufferReader(content), coerce_int96_timestamp_unit="us"
        )
        metadata = file.metadata.metadata or {}
        is_legacy_spark = metadata.get(b"org.apache.spark.version", b"").startswith(
            (b"2.", b"3.0")
        )
        if is_legacy_spark or any(
            key.startswith(b"org.apache.spark.legacy") for key in metadata
        ):
            raise ValueError("Only Spark converts times from its former calendar.")
        table = file.read(use_threads=False)
        table.validate(full=True)
        cache_key = str(file.schema).partition("\n")[2], metadata.get(b"ARROW:schema")
        if cache_key not in schema_cache:
            schema_cache[cache_key] = resolve_schema(table.schema, file.schema)
        schema, schema_string = schema_cache[cache_key]
        return pa.Table.from_arrays(table.columns, schema=schema), schema_string

    return decode


def read_small_files(
    spark: SparkSession, url: str, parts: Sequence[str], schema: StructType
) -> DataFrame:
    """Read small files that share ``schema``, adding ``PART_COLUMN`` and a per-file ``POSITION_COLUMN``."""
    decode = make_decoder()
    expected_schema = schema.simpleString()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(url)
        buffer, buffered_bytes = [], 0

        def build_batches() -> list[pa.RecordBatch]:
            names, tables = zip(*buffer, strict=True)
            counts = [len(table) for table in tables]
            source_parts = pa.array(names).take(
                np.repeat(np.arange(len(names)), counts)
            )
            positions = pa.array(np.concatenate([np.arange(count) for count in counts]))
            combined = pa.concat_tables(tables).combine_chunks()
            return (
                combined.append_column(PART_COLUMN, source_parts)
                .append_column(POSITION_COLUMN, positions)
                .to_batches()
            )

        for batch in batches:
            for part in batch["part"].to_pylist():
                with filesystem.open_input_file(f"{root}/{part}") as file:
                    part_table, actual_schema = decode(file.read_buffer())
                if actual_schema != expected_schema:
                    raise ValueError(f"{part} has changed since it was checked.")
                buffer.append((part, part_table))
                buffered_bytes += part_table.get_total_buffer_size()
                if buffered_bytes >= _BATCH_BYTES:
                    yield from build_batches()
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield from build_batches()

    output_schema = build_schema(
        *schema, **{PART_COLUMN: STRING, POSITION_COLUMN: BIGINT}
    )
    return distribute_parts(spark, parts).mapInArrow(read_files, output_schema)
