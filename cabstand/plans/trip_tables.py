"""Tables keyed by trip, for fleets that resend or amend trips.

The trip key is vendor, pickup time and both locations; rows missing the time or a location are
skipped. The tables are partitioned by pickup date, which is derived from the key, so a delivery
is only compared against the partitions for its own dates.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    broadcast,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from cabstand.functions.trips import has_trip_key, pickup_date
from cabstand.operators.dedup import deduplicate_against_stored, deduplicate
from cabstand.operators.deliveries import with_delivery_time
from cabstand.operators.skew import is_broadcastable
from cabstand.schemas import (
    BOOLEAN,
    DATE,
    PICKUP,
    RECORD_ID,
    TIMESTAMP,
    TRIP_COLUMNS,
    TRIP_KEY,
    TRIP_KEY_COLUMNS,
    TRIP_VALUE_COLUMNS,
    TRIPS_SCHEMA,
    build_schema,
)
from cabstand.scratch import computed_once
from cabstand.sources.keyed import MergeOnReadTable
from cabstand.sources.partitioned import PartitionedTable
from cabstand.sources.tables import count_rows_by_partition
from cabstand.sources.versioned import VersionedTable

_TRIP_FIELDS = [TRIPS_SCHEMA[name] for name in TRIP_COLUMNS]
_FIRST_SEEN_SCHEMA = build_schema(
    *_TRIP_FIELDS, ingested_at=TIMESTAMP, pickup_date=DATE
)
_LATEST_SCHEMA = build_schema(
    *_TRIP_FIELDS, delivered_at=TIMESTAMP, is_new=BOOLEAN, pickup_date=DATE
)


def select_keyed_trips(trips: DataFrame) -> DataFrame:
    """Filter to rows with a trip key and select the trip columns plus the pickup date."""
    return trips.filter(has_trip_key()).select(*TRIP_COLUMNS, pickup_date())


def read_candidate_duplicates(
    table: PartitionedTable | VersionedTable,
    incoming_df: DataFrame,
    rows_per_date: Mapping[str, int] | None = None,
) -> DataFrame:
    """Read the rows of a date-partitioned table that may match trips in ``incoming_df``.

    Only the partitions for the incoming pickup dates are read. If ``incoming_df`` is small enough
    to broadcast, as most streaming micro-batches are, a semi join on pickup time also drops
    non-matching rows before they are shuffled.
    """
    if rows_per_date is None:
        rows_per_date = count_rows_by_partition(incoming_df, pickup_date())
    existing_df = table.read(rows_per_date)
    if not is_broadcastable(sum(rows_per_date.values())):
        return existing_df
    return existing_df.join(broadcast(incoming_df.select(PICKUP)), PICKUP, "semi")


class FirstSeenTrips:
    """An append-only table that deduplicates trips across files, keeping the first record seen."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedTable(spark, path, _FIRST_SEEN_SCHEMA, "pickup_date")

    def read(self, appended_at: datetime | None = None) -> DataFrame:
        """Return all stored trips, or only those written at ``appended_at``."""
        df = self.table.read()
        if appended_at:
            df = df.filter(col("ingested_at") == lit(appended_at))
        return df.select(*TRIP_COLUMNS)

    def adopt(self, trips: DataFrame) -> None:
        """Seed the table with historical trips, without deduplicating them."""
        self.table.append(
            select_keyed_trips(trips).withColumn("ingested_at", lit(datetime.now(UTC)))
        )

    def append_unseen(self, trips: DataFrame) -> datetime:
        """Append the first record of each trip not yet stored, and return the load timestamp."""
        loaded_at = datetime.now(UTC)
        incoming_df = select_keyed_trips(trips)
        new_df = deduplicate_against_stored(
            incoming_df, read_candidate_duplicates(self.table, incoming_df), TRIP_KEY
        )
        self.table.append(new_df.withColumn("ingested_at", lit(loaded_at)))
        return loaded_at


class LatestTrips:
    """A table that holds the most recently delivered record for each trip.

    Precedence is by delivery time, then filename; within a file the first row wins. It does not
    depend on when rows are merged, so upserts are idempotent and can be applied in any order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeOnReadTable(
            spark, path, _LATEST_SCHEMA, TRIP_KEY, "pickup_date"
        )

    def read(self) -> DataFrame:
        """Return the latest record for each trip."""
        return self.table.read().select(*TRIP_COLUMNS)

    def read_with_actions(self) -> DataFrame:
        """Return one row per trip with the last merge's action: 'inserted', 'updated' or 'kept'."""
        version = self.table.layers.current()
        action = (
            when(col("written_in") < version.number, "kept")
            .when(col("is_new"), "inserted")
            .otherwise("updated")
        )
        return self.table.read(version).select(
            *TRIP_COLUMNS, action.alias("merge_action")
        )

    def upsert(self, trips: DataFrame, inbox_files: DataFrame) -> None:
        """Atomically upsert the rows from the files listed in ``inbox_files``.

        Only the key and precedence columns of existing rows are read, and only incoming rows that
        take precedence are written. Superseded rows rank below their replacements, so they need
        not be filtered out first. The source of ``trips`` is scanned once.
        """
        incoming_df = with_delivery_time(select_keyed_trips(trips), inbox_files)
        layers = self.table.layers
        if layers.current().folders:
            with computed_once(incoming_df):
                self._put_winners(
                    incoming_df, read_candidate_duplicates(layers, incoming_df)
                )
        else:
            # An empty table has no partitions to prune, so only the merge reads the incoming rows.
            self._put_winners(incoming_df, layers.read())

    def _put_winners(self, incoming_df: DataFrame, existing_df: DataFrame) -> None:
        existing_keys_df = existing_df.select(
            *TRIP_KEY, *RECORD_ID, "delivered_at", lit(True).alias("_stored")
        )
        self.table.put(
            incoming_df.withColumn("_stored", lit(False))
            .unionByName(existing_keys_df, allowMissingColumns=True)
            .groupBy(*TRIP_KEY)
            .agg(
                F.max(_precedence_struct()).alias("winner"),
                (~bool_or("_stored")).alias("is_new"),
            )
            .select(*TRIP_KEY, "winner.*", "is_new", pickup_date())
            .filter(~col("_stored"))
        )


def _precedence_struct() -> Column:
    """Build a struct whose maximum is the highest-precedence row. Stored rows win ties."""
    row_index_desc = bitwise_not("row_index").alias("_earlier_in_file")
    order_cols = ("delivered_at", "source_file", row_index_desc, "_stored")
    return struct(*order_cols, "row_index", *TRIP_VALUE_COLUMNS)


def revision_history(trips: DataFrame, inbox_files: DataFrame) -> DataFrame:
    """Return every version of each trip with its validity interval (SCD Type 2).

    A delivery starts a new version if its value columns differ from the previous delivery's.
    Each file is deduplicated first, so a trip's window contains at most one row per file.
    """
    deduped_df = deduplicate(select_keyed_trips(trips), (*TRIP_KEY, "source_file"))
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("delivered_at", "source_file")
    value_struct = struct(*TRIP_VALUE_COLUMNS)
    return (
        with_delivery_time(deduped_df, inbox_files)
        .withColumn(
            "_unchanged", value_struct.eqNullSafe(lag(value_struct).over(trip_window))
        )
        .filter(~col("_unchanged"))
        .select(
            *TRIP_KEY_COLUMNS,
            row_number().over(trip_window).alias("version_no"),
            *TRIP_VALUE_COLUMNS,
            "source_file",
            col("delivered_at").alias("valid_from"),
            lead("delivered_at").over(trip_window).alias("valid_to"),
        )
    )


def write_revision_history(
    trips: DataFrame, inbox_files: DataFrame, path: str
) -> VersionedTable:
    """Write :func:`revision_history` to ``path``, overwriting any existing history."""
    history_df = revision_history(trips, inbox_files)
    table = VersionedTable(trips.sparkSession, path, history_df.schema.toNullable())
    table.replace_all(history_df)
    return table
