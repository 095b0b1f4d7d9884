"""Small input tables in which nearly every row is an edge case.

Values are sampled from short lists of boundary values, nulls and NaNs, so keys often collide.
All data is synthetic, including the malformed strings and documents.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, FloatType

from cabstand import schemas

_LEGACY_TRIPS_SCHEMA = schemas.build_schema(
    *schemas.TRIPS_SCHEMA[:4],
    tpep_dropoff_datetime=schemas.STRING,
    passenger_count=schemas.STRING,
    trip_distance=DecimalType(10, 2),
    pulocationid=schemas.BIGINT,
    dolocationid=schemas.BIGINT,
    fare_amount=FloatType(),
    total_amount=DecimalType(10, 2),
)
SCHEMAS = {
    name: to_arrow_schema(schema, timestamp_utc=False)
    for name, schema in {
        "trips": schemas.TRIPS_SCHEMA,
        "legacy_trips": _LEGACY_TRIPS_SCHEMA,
        "zones": schemas.ZONES_SCHEMA,
        "inbox_files": schemas.INBOX_FILES_SCHEMA,
        "processed_files": schemas.MANIFEST_SCHEMA,
        "validation_log": schemas.VALIDATION_LOG_SCHEMA,
        "run_log": schemas.RUN_LOG_SCHEMA,
        "state_files": schemas.STATE_DOCUMENTS_SCHEMA,
    }.items()
}

NAN, INF = math.nan, math.inf
_FILE_NAMES = [
    "a_2024-01.parquet",
    "A_2024-01.parquet",
    "b [2024-13] {2024-02}.parquet",
    "late+held 100%.parquet",
    "x%20y=z#1?.parquet",
    "märz_2024-03.parquet",
    "unlisted*.parquet",
]
_OTHER_FILE_NAMES = [
    "empty.parquet",
    "gone.parquet",
    "X.PARQUET",
    "sub/x.parquet",
    "notes.txt",
]
_ZONES = [
    (1, "East", "Pier"),
    (2, None, " Pier "),
    (3, "West", None),
    (264, "West", "Far"),
]
_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2024, 1, 31, 23, 45),
    datetime(2024, 2, 1, 2, 45),
    datetime(2024, 2, 7, 23, 59),
    datetime(2024, 3, 10, 1, 59),
    datetime(2024, 3, 31, 23, 58, 30),
    datetime(2041, 6, 9),
]
_VALID_COLUMNS = {
    "VendorID": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "string",
    "passenger_count": "double",
    "trip_distance": "DOUBLE",
    "PULocationID": "smallint",
    "DOLocationID": "int",
    "fare_amount": "decimal(10,2)",
    "total_amount": "double",
}


def write_edge_case_tables(folder: Path, seed: int = 1, *, empty: bool = False) -> None:
    """Write one Parquet file per input table. If ``empty`` is set, write schemas without rows."""
    rng = Random(seed)
    tables = {
        "trips": _generate_trips(rng),
        "legacy_trips": _generate_legacy_trips(rng),
        "zones": _ZONES,
        "inbox_files": _generate_inbox_files(rng),
        "processed_files": _generate_processed_files(rng),
        "validation_log": _generate_validation_log(rng),
        "run_log": _generate_run_log(rng),
        "state_files": _generate_state_files(rng),
    }
    for name, rows in tables.items():
        records = [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows]
        table = pa.Table.from_pylist([] if empty else records, SCHEMAS[name])
        pq.write_table(table, folder / f"{name}.parquet")


def _choose_with_outliers(rng: Random, typical_values: list, outliers: list) -> object:
    return rng.choice(outliers if rng.random() < 0.15 else typical_values)


def _random_location_id(rng: Random) -> int | None:
    return _choose_with_outliers(rng, [1, 2, 3, 263], [None, 0, -1, 264, 2**32 + 1])


def _random_date(rng: Random) -> datetime:
    return datetime(2024, 5, rng.randint(1, 4))


def _generate_trips(rng: Random) -> Iterator[tuple]:
    for row_index in rng.sample(range(100_000), 3000):
        offset = rng.choice(
            [0, 0, 0.25, 90, 90.000001, 900, 900.000001, rng.randrange(9999)]
        )
        pickup = rng.choice(_TIMESTAMPS) + timedelta(seconds=offset)
        duration = _choose_with_outliers(
            rng, [36, 900, 1800], [0, 0.5, -60, 86_400, 86_400.000001, 10**8]
        )
        yield (
            rng.choice(_FILE_NAMES),
            row_index,
            rng.choice([None, 0, 1, 2]),
            _choose_with_outliers(rng, [pickup], [pickup, None]),
            _choose_with_outliers(
                rng, [pickup + timedelta(seconds=duration)], [pickup, None]
            ),
            _choose_with_outliers(
                rng, [1, 1.9], [None, NAN, INF, 0, 0.5, -1, 2**31 - 0.5, 2**31]
            ),
            _choose_with_outliers(
                rng, [1, 2, 25], [None, NAN, INF, -INF, 0, -0.0, -1, 25.000000000000004]
            ),
            rng.choice(["Y", "N", "", None]),
            _random_location_id(rng),
            _random_location_id(rng),
            rng.choice([None, 1, 2]),
            _choose_with_outliers(
                rng, [8, 9.5, 10, 10.5], [None, NAN, INF, 0, -10, 13.5, 500]
            ),
            _choose_with_outliers(rng, [0, 0.5], [None, NAN, INF]),
            _choose_with_outliers(rng, [0, 2], [None, NAN, -INF]),
            _choose_with_outliers(rng, [0], [None, 0.004, 0.006]),
            _choose_with_outliers(
                rng, [10, 10, 10, 12.5, -10], [None, NAN, INF, -INF, 0, -0.0, -12.5]
            ),
        )


def _generate_legacy_trips(rng: Random) -> Iterator[tuple]:
    valid_times = [
        "2023-08-01 10:20:00",
        "2023-08-01T10:20:00.75Z",
        " 2023-08-01T12:30:00+02:00 ",
    ]
    bad_times = [None, "", "now", "10:20:00", "01/08/2023 10:20", "2023-02-30 10:20:00"]
    bad_counts = [
        None,
        "",
        "two",
        "nan",
        "1+1",
        "1e1",
        "0.5",
        "-1.5",
        "2147483648",
        "٢",
        "1\n",
    ]
    for row_index in range(300):
        yield (
            rng.choice(["archive_1.parquet", "archive_2.parquet"]),
            row_index,
            rng.choice([None, 1]),
            _choose_with_outliers(
                rng, [datetime(2023, 8, 1, 10, rng.randrange(5))], [None]
            ),
            _choose_with_outliers(rng, valid_times, bad_times),
            _choose_with_outliers(
                rng, ["1", "2.0", " 03 ", "+4", "2147483647.9"], bad_counts
            ),
            _choose_with_outliers(
                rng, [Decimal("1.10")], [None, Decimal(0), Decimal("99.99")]
            ),
            _random_location_id(rng),
            _random_location_id(rng),
            rng.choice([None, 9.3]),
            _choose_with_outliers(rng, [Decimal("12.30")], [None, Decimal("-12.30")]),
        )


def _generate_inbox_files(rng: Random) -> Iterator[tuple]:
    edge_case_types = [
        None,
        "array<int>",
        "interval day",
        "Date",
        "float",
        "decimal",
        "tinyint",
    ]
    for name in _FILE_NAMES[:-2] + _OTHER_FILE_NAMES[:1] + _OTHER_FILE_NAMES[2:]:
        yield name, _random_date(rng), list(_VALID_COLUMNS.items())
    yield _FILE_NAMES[-2], _random_date(rng), None
    yield "no_columns.parquet", _random_date(rng), []
    for i in range(40):
        columns = [column for column in _VALID_COLUMNS.items() if rng.random() > 0.05]
        extra_name = rng.choice([*_VALID_COLUMNS, None, "pulocationid", "fare_amount "])
        for extra in (None, (extra_name, rng.choice(edge_case_types))):
            columns.insert(rng.randint(0, len(columns)), extra)
        yield f"depot_{i}.parquet", _random_date(rng), columns


def _generate_processed_files(rng: Random) -> Iterator[tuple]:
    for name in [
        _FILE_NAMES[0],
        _FILE_NAMES[0],
        _FILE_NAMES[2],
        *_OTHER_FILE_NAMES,
        "depot_1.parquet",
    ] * 2:
        yield name, rng.choice([0, 0, 7]), _random_date(rng) - timedelta(days=1)


def _generate_validation_log(rng: Random) -> Iterator[tuple]:
    for _ in range(60):
        name = rng.choice([*_FILE_NAMES, *_OTHER_FILE_NAMES])
        yield name, rng.choice(["bad", "Bad", ""]), _random_date(rng) - timedelta(
            days=2
        )


def _generate_run_log(rng: Random) -> Iterator[tuple]:
    for run_seq in rng.sample(range(50_000), 200):
        stages = [
            (
                _choose_with_outliers(
                    rng, ["read", "write"], [None, "", "TOTAL", "Read"]
                ),
                _choose_with_outliers(rng, [1, 1, 1.5, 2, 8], [None, NAN, INF, 0, -1]),
                rng.choice([None, 0, 100]),
                rng.choice([None, ""]),
            )
            for _ in range(rng.randrange(6))
        ]
        run_type = _choose_with_outliers(
            rng, ["initial", "incremental"], ["", "Initial", "initial "]
        )
        padded_stages = stages + _choose_with_outliers(rng, [[]], [[None]])
        yield run_seq, "20240131T235900Z", run_type, rng.choice(
            [3.5, NAN]
        ), padded_stages


def _generate_state_files(rng: Random) -> Iterator[tuple]:
    def sample_fields(**fields: object) -> dict:
        return {name: value for name, value in fields.items() if rng.random() > 0.1}

    def random_list(factory: object) -> list:
        return [
            _choose_with_outliers(rng, [factory()], [None, 7, {}])
            for _ in range(rng.randrange(4))
        ]

    def random_timestamp() -> object:
        valid_times = ["2024-01-02T03:04:05", "2024-01-02T03:04:05.678901"]
        return _choose_with_outliers(rng, valid_times, [None, "soon"])

    def random_row_count() -> object:
        return _choose_with_outliers(rng, [0, 2**40], [None, "many", [1], 2**70])

    def make_manifest_entry() -> dict:
        return sample_fields(
            filename='ü "1"\n',
            row_count=random_row_count(),
            processed_at=random_timestamp(),
            more={"a": 1},
        )

    def make_stage() -> dict:
        return sample_fields(
            stage="read", elapsed_seconds=0.125, row_count=random_row_count(), notes=""
        )

    def make_run() -> dict:
        return sample_fields(
            run_id="1",
            run_type=" x",
            total_elapsed_seconds=2,
            stages=random_list(make_stage),
        )

    for doc_id in range(150):
        name, content = rng.choice(
            [
                (
                    "manifest.json",
                    sample_fields(
                        processed_files=random_list(make_manifest_entry),
                        last_update=random_timestamp(),
                    ),
                ),
                ("manifest.json", {"last_processed": "a", "processed_files": "none"}),
                (
                    "validation_log.json",
                    random_list(
                        lambda: sample_fields(reason="\\", timestamp=random_timestamp())
                    ),
                ),
                ("performance_log.json", random_list(make_run)),
            ]
        )
        text = json.dumps(content, indent=rng.choice([None, 2]))
        malformed_texts = [
            None,
            "",
            "disk full",
            "null",
            "{}",
            "[{}]",
            text[:-1],
            text + "]",
            text * 2,
        ]
        yield doc_id, name, _random_date(rng), rng.choice([text] * 15 + malformed_texts)
