"""Enrich trips with zone names and derived columns."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    octet_length,
)

from cabstand.functions.trips import (
    as_int,
    pickup_date,
    rounded_trip_minutes,
    trip_minutes,
)
from cabstand.schemas import DROPOFF_LOCATION, FILE_OUTBOX_SCHEMA, PICKUP_LOCATION

MAX_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_ROW = 64


class ZoneLookup:
    """A zone lookup table with a validated, unique join key.

    A duplicate location ID would fan out trips in the join, so it raises an error. The table is
    broadcast if its measured size is within the limit; otherwise it is joined without a hint.
    """

    def __init__(
        self, zones: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> None:
        row_bytes = octet_length(concat_ws("", "zone_name", "borough")) + _BYTES_PER_ROW
        duplicate_count_expr = count("locationid") - count_distinct("locationid")
        # Read one row more than could fit, so a lookup within the limit is fully measured in one task.
        head = zones.coalesce(1).limit(max_broadcast_bytes // _BYTES_PER_ROW + 1)
        size_bytes, duplicate_count = head.agg(
            F.sum(row_bytes), duplicate_count_expr
        ).collect()[0]
        self.table = zones
        self._broadcast = (size_bytes or 0) <= max_broadcast_bytes
        if not self._broadcast:
            duplicate_count = zones.agg(duplicate_count_expr).first()[0]
        if duplicate_count:
            raise ValueError(
                f"The zone lookup repeats a location id ({duplicate_count} rows)."
            )

    def describe(self, df: DataFrame, location_col: str, **columns: str) -> DataFrame:
        """Left-join lookup columns on ``location_col``, given as ``new_name="lookup_column"``.

        Rows with a null or unknown location ID are kept and get nulls in these columns.
        """
        aliased_cols = [col(source).alias(name) for name, source in columns.items()]
        lookup = self.table.select(col("locationid").alias("_zone_id"), *aliased_cols)
        if self._broadcast:
            lookup = broadcast(lookup)
        join_condition = col(location_col) == col("_zone_id")
        return df.drop(*columns).join(lookup, join_condition, "left").drop("_zone_id")

    def with_zones(self, trips: DataFrame) -> DataFrame:
        """Add ``pickup_zone`` and ``dropoff_zone``."""
        trips = self.describe(trips, PICKUP_LOCATION, pickup_zone="zone_name")
        return self.describe(trips, DROPOFF_LOCATION, dropoff_zone="zone_name")

    def with_zones_and_boroughs(self, trips: DataFrame) -> DataFrame:
        """Add the zone and borough of each trip's pickup and dropoff locations."""
        trips = self.describe(
            trips, PICKUP_LOCATION, pickup_zone="zone_name", pickup_borough="borough"
        )
        return self.describe(
            trips, DROPOFF_LOCATION, dropoff_zone="zone_name", dropoff_borough="borough"
        )


def to_file_outbox_rows(
    trips: DataFrame, zones: ZoneLookup, loaded_at: datetime | None = None
) -> DataFrame:
    """Enrich cleaned trips and project them to the incremental job's outbox schema.

    An existing ``ingested_at`` column is preserved; otherwise it is set to ``loaded_at``, which
    defaults to the current time. Outbox columns that cannot be derived from ``trips`` are omitted.
    """
    input_cols = set(trips.columns)
    derived_cols = {
        **{
            name: as_int(name)
            for name in input_cols
            & {PICKUP_LOCATION, DROPOFF_LOCATION, "passenger_count"}
        },
        "trip_duration_minutes": rounded_trip_minutes(),
        "pickup_date": pickup_date(),
    }
    if "ingested_at" not in input_cols:
        derived_cols["ingested_at"] = lit(loaded_at or datetime.now(UTC))
    enriched = zones.with_zones(trips).withColumns(derived_cols)
    available_cols = set(enriched.columns)
    return enriched.select(
        [name for name in FILE_OUTBOX_SCHEMA.names if name in available_cols]
    )


def add_date_outbox_columns(trips: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the full job's derived columns: unrounded duration, pickup date and load time string."""
    return trips.withColumns(
        {
            "trip_duration_minutes": trip_minutes(),
            "pickup_date": pickup_date(),
            "ingested_at": lit(format_load_time(loaded_at)),
        }
    )


def format_load_time(loaded_at: datetime) -> str:
    """Format a load time as the full job stores it: ISO 8601 in UTC, without an offset."""
    return (
        loaded_at.astimezone(UTC)
        .replace(tzinfo=None)
        .isoformat(timespec="microseconds")
    )
