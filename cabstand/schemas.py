"""Column names, keys and table schemas shared by all jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable ``columns``."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PICKUP_LOCATION = "pulocationid"
DROPOFF_LOCATION = "dolocationid"

# Location ID range of valid zones. Higher IDs denote unknown or out-of-town locations.
MIN_ZONE_ID = 1
MAX_ZONE_ID = 263

ROUTE_KEY = (PICKUP_LOCATION, DROPOFF_LOCATION)
MAX_ROUTES = MAX_ZONE_ID * MAX_ZONE_ID

# A record is identified by its source file and its row index in that file.
RECORD_ID = ("source_file", "row_index")

# Trips have no ID, so these columns form the natural key. The pickup time comes first
# because it resolves nearly every comparison when rows are sorted by the key.
TRIP_KEY = (PICKUP, PICKUP_LOCATION, DROPOFF_LOCATION, "vendorid")

# Identifies a charge regardless of which vendor reported it.
CHARGE_KEY = (PICKUP, DROPOFF, PICKUP_LOCATION, DROPOFF_LOCATION, "total_amount")

# Metered values, which a later source file may update.
TRIP_VALUE_COLUMNS = (DROPOFF, "passenger_count", "trip_distance", "total_amount")

# The trip key columns in report display order.
TRIP_KEY_COLUMNS = ("vendorid", PICKUP, PICKUP_LOCATION, DROPOFF_LOCATION)

# The columns required by the cleaning rules and the trip-level tables.
TRIP_COLUMNS = (*TRIP_KEY_COLUMNS, *TRIP_VALUE_COLUMNS, *RECORD_ID)

TRIPS_SCHEMA = build_schema(
    source_file=STRING,
    row_index=BIGINT,
    vendorid=BIGINT,
    tpep_pickup_datetime=TIMESTAMP,
    tpep_dropoff_datetime=TIMESTAMP,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    store_and_fwd_flag=STRING,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    total_amount=DOUBLE,
)

ZONES_SCHEMA = build_schema(locationid=BIGINT, borough=STRING, zone_name=STRING)

FILE_COLUMNS_TYPE = ArrayType(build_schema(column_name=STRING, column_type=STRING))
INBOX_FILES_SCHEMA = build_schema(
    filename=STRING, modified_at=TIMESTAMP, file_columns=FILE_COLUMNS_TYPE
)

MANIFEST_SCHEMA = build_schema(
    filename=STRING, row_count=BIGINT, processed_at=TIMESTAMP
)

VALIDATION_LOG_SCHEMA = build_schema(
    filename=STRING, reason=STRING, logged_at=TIMESTAMP
)

RUN_STAGE_SCHEMA = build_schema(
    stage=STRING, elapsed_seconds=DOUBLE, row_count=BIGINT, notes=STRING
)
RUN_LOG_SCHEMA = build_schema(
    run_seq=BIGINT,
    run_id=STRING,
    run_type=STRING,
    total_elapsed_seconds=DOUBLE,
    stages=ArrayType(RUN_STAGE_SCHEMA),
)

STATE_DOCUMENTS_SCHEMA = build_schema(
    doc_id=BIGINT, doc_name=STRING, saved_at=TIMESTAMP, body=STRING
)

# Output schema of the incremental job, partitioned by source file.
FILE_OUTBOX_SCHEMA = build_schema(
    tpep_pickup_datetime=TIMESTAMP,
    tpep_dropoff_datetime=TIMESTAMP,
    pulocationid=INT,
    dolocationid=INT,
    pickup_zone=STRING,
    dropoff_zone=STRING,
    passenger_count=INT,
    trip_distance=DOUBLE,
    trip_duration_minutes=DOUBLE,
    pickup_date=DATE,
    source_file=STRING,
    ingested_at=TIMESTAMP,
)

# Output schema of the full job, partitioned by pickup date.
DATE_OUTBOX_SCHEMA = build_schema(
    *TRIPS_SCHEMA,
    pickup_zone=STRING,
    pickup_borough=STRING,
    dropoff_zone=STRING,
    dropoff_borough=STRING,
    trip_duration_minutes=DOUBLE,
    pickup_date=DATE,
    ingested_at=STRING,
)
