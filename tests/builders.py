"""Test data builders and a temporary pipeline environment for running jobs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cabstand.plans.incremental import LoadReport, run_incremental
from cabstand.schemas import TRIPS_SCHEMA
from cabstand.sources.outbox import file_outbox
from cabstand.sources.state import Manifest, ValidationLog
from cabstand.sources.tables import small_table
from tests.awkward_tables import SCHEMAS

NOON = datetime(2024, 1, 1, 12)
ZONE_ROWS = [(1, "East", "Pier"), (2, "West", "Market"), (3, None, "Hill")]
SOURCE_COLUMN_NAMES = {
    "vendorid": "VendorID",
    "pulocationid": "PULocationID",
    "dolocationid": "DOLocationID",
}


def trip(start: float = 0, seconds: float = 1800, **overrides: object) -> dict:
    """Build a valid trip starting ``start`` seconds after noon, with optional field overrides."""
    pickup = NOON + timedelta(seconds=start)
    return {
        "source_file": "a.parquet",
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(seconds=seconds),
        "passenger_count": 1.0,
        "trip_distance": 5.0,
        "pulocationid": 1,
        "dolocationid": 2,
        "fare_amount": 15.0,
        "total_amount": 18.0,
        **overrides,
    }


def add_row_index(trips: Iterable[dict]) -> list[dict]:
    """Default each trip's ``row_index`` to its position in the input."""
    return [{"row_index": index, **record} for index, record in enumerate(trips)]


def create_trips_df(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of trips with the standard schema."""
    rows = [
        [record.get(name) for name in TRIPS_SCHEMA.names]
        for record in add_row_index(trips)
    ]
    return small_table(spark, rows, TRIPS_SCHEMA)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or tuples for multiple columns. Nulls sort last."""
    rows = sorted(
        df.select(*columns).collect(), key=lambda row: [(v is None, v) for v in row]
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def get_parquet_mtimes(folder: str | Path) -> dict[str, int]:
    """Map the relative path of each Parquet file under ``folder`` to its modification time."""
    paths = (path for path in Path(folder).rglob("*.parquet") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in paths}


def count_parquet_rows(folder: str | Path) -> int:
    """Count the rows in all Parquet files under ``folder``, including superseded rows."""
    return sum(
        pq.read_metadata(Path(folder) / name).num_rows
        for name in get_parquet_mtimes(folder)
    )


def corrupt_column(path: Path, name: str) -> None:
    """Simulate corruption by overwriting one column's pages, leaving the footer intact."""
    footer = pq.read_metadata(path)
    content = bytearray(path.read_bytes())
    chunk = footer.row_group(0).column(footer.schema.names.index(name))
    start = chunk.dictionary_page_offset or chunk.data_page_offset
    content[start : start + chunk.total_compressed_size] = (
        b"\xff" * chunk.total_compressed_size
    )
    path.write_bytes(content)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at(
    target_cls: type, method_name: str, call_number: int = 1, *, after: bool = False
) -> Iterator[None]:
    """Raise :class:`SimulatedCrash` just before, or just ``after``, the nth call to a method."""
    original = getattr(target_cls, method_name)
    call_counter = count(1)

    def wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    with patch.object(target_cls, method_name, wrapper):
        yield


class PipelineEnv:
    """A test environment with an inbox, a zone lookup, an outbox and a state folder."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.spark = spark
        self.inbox = str(root / "in box+%")
        self.lookup = str(root / "lookup.parquet")
        self.outbox_path = str(root / "outbox")
        self.state = str(root / "state")
        self.outbox = file_outbox(spark, self.outbox_path)
        self.manifest = Manifest(spark, self.state)
        self.validation_log = ValidationLog(spark, self.state)
        write_lookup(self.lookup)

    def deliver(
        self,
        name: str,
        trips: Iterable[dict],
        without: Iterable[str] = (),
        columns: Mapping[str, pa.Array] | None = None,
    ) -> Path:
        """Write a source file to the inbox, optionally dropping, replacing or adding columns."""
        table = pa.Table.from_pylist(list(trips), SCHEMAS["trips"])
        table = table.drop_columns(["source_file", "row_index", *without])
        column_data = dict(zip(table.column_names, table.columns, strict=True)) | dict(
            columns or {}
        )
        path = Path(self.inbox) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        source_columns = {
            SOURCE_COLUMN_NAMES.get(name, name): data
            for name, data in column_data.items()
        }
        with path.open("wb") as file:
            pq.write_table(pa.table(source_columns), file)
        return path

    def ingest(self, **options: object) -> LoadReport:
        """Run the incremental job."""
        paths = self.inbox, self.lookup, self.outbox_path, self.state
        return run_incremental(self.spark, *paths, **options)


def write_lookup(path: str | Path, rows: Iterable[tuple] = ZONE_ROWS) -> None:
    """Write a zone lookup using the published dataset's column names."""
    pq.write_table(
        pa.table(list(zip(*rows, strict=True)), ["LocationID", "Borough", "Zone"]), path
    )
