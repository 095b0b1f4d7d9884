"""Copy a deployment's raw input and state into a data directory for reporting."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import exists, lower

from cabstand.plans.rebuild import list_trip_files
from cabstand.schemas import TRIPS_SCHEMA
from cabstand.sources.inbox import FolderInbox
from cabstand.sources.lookup import read_zones
from cabstand.sources.state import Manifest, RunLog, ValidationLog
from cabstand.sources.tables import table_path


def land_tables(
    spark: SparkSession,
    inbox_path: str,
    lookup_path: str,
    state_path: str,
    data_dir: str,
) -> None:
    """Write the inbox, zone lookup and state as the standard tables of a new data directory.

    No cleaning is applied, and files with an invalid schema are included: missing columns become
    null, and mismatched types are cast. Files without any trip column are listed but contribute
    no rows.
    """
    inbox = FolderInbox(spark, inbox_path)
    file_schemas = inbox.describe(list_trip_files(inbox, lookup_path))
    has_trip_columns = exists(
        "file_columns.column_name", lambda name: lower(name).isin(TRIPS_SCHEMA.names)
    )
    filenames = [
        name
        for (name,) in file_schemas.filter(has_trip_columns)
        .select("filename")
        .collect()
    ]
    tables = {
        "trips": inbox.read(filenames).select(TRIPS_SCHEMA.names),
        "zones": read_zones(spark, lookup_path),
        "inbox_files": inbox.listing()
        .join(file_schemas, "filename", "left")
        .drop("read_error"),
        "processed_files": Manifest(spark, state_path).entries(),
        "validation_log": ValidationLog(spark, state_path).entries(),
        "run_log": RunLog(spark, state_path).entries(),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))
