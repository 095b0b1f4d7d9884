"""Streaming aggregations per time window that are updated as late data arrives."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, trunc, window
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions.logic import is_true
from cabstand.functions.times import HOUR, MINUTE, seconds_between, floor_timestamp
from cabstand.functions.trips import (
    as_int,
    has_negative_amount,
    has_revenue,
    exceeds_speed_limit,
    is_valid_zone,
)
from cabstand.operators.enrich import ZoneLookup
from cabstand.schemas import DATE, PICKUP_LOCATION, PICKUP, TRIPS_SCHEMA, build_schema
from cabstand.session import tasks_per_wave, temporary_setting
from cabstand.sources.keyed import MergeOnReadTable
from cabstand.sources.tables import small_table
from cabstand.streaming.runner import Schedule


class StreamingAggregation(ABC):
    """A streaming aggregation grouped by ``subject`` and ``period`` and persisted to a table.

    Spark holds the running aggregates in state and emits only those changed by a micro-batch.
    These rows are upserted into the table, so replaying a batch is idempotent.
    """

    subject: ClassVar[str]
    period: ClassVar[str]

    def __init__(self, spark: SparkSession, path: str) -> None:
        agg_schema = self.aggregate(
            small_table(spark, [], TRIPS_SCHEMA)
        ).schema.toNullable()
        key_columns = (self.period, self.subject)
        self.table = MergeOnReadTable(
            spark, path, build_schema(*agg_schema, month=DATE), key_columns, "month"
        )

    @abstractmethod
    def aggregate(self, trips: DataFrame) -> DataFrame:
        """Aggregate ``trips``, all of which have a non-null pickup time."""

    def start(self, trips: DataFrame, config: Schedule) -> StreamingQuery:
        """Start or resume the query that updates the table from a stream of trips."""
        agg_df = self.aggregate(trips.filter(col(PICKUP).isNotNull()))
        # Use few state partitions: each one writes files in every batch, and the state is small.
        spark = trips.sparkSession
        with temporary_setting(
            spark, "spark.sql.shuffle.partitions", str(tasks_per_wave(spark))
        ):
            return config.start(agg_df, self._store, "update")

    def totals(self) -> DataFrame:
        """Return the stored aggregates."""
        return self.table.read().drop("month", "written_in")

    def _store(self, updates_df: DataFrame) -> None:
        self.table.put(updates_df.withColumn("month", trunc(self.period, "month")))


class HourlyDemand(StreamingAggregation):
    """Pickups and revenue per zone and hour."""

    subject = PICKUP_LOCATION
    period = "hour_start"

    def aggregate(self, trips: DataFrame) -> DataFrame:
        return (
            trips.filter(is_valid_zone(PICKUP_LOCATION) & has_revenue())
            .groupBy(
                as_int(PICKUP_LOCATION),
                floor_timestamp(PICKUP, HOUR).alias(self.period),
            )
            .agg(count("*").alias("trip_count"), F.sum("total_amount").alias("revenue"))
        )

    def read(self, zones: ZoneLookup) -> DataFrame:
        """Return the current aggregates, enriched with the current zone names."""
        enriched_df = zones.describe(
            self.totals(), PICKUP_LOCATION, pickup_zone="zone_name"
        )
        return enriched_df.select(
            PICKUP_LOCATION, self.period, "pickup_zone", "trip_count", "revenue"
        )


class VendorQuality(StreamingAggregation):
    """Invalid trip metrics per vendor over 24-hour windows that slide every six hours."""

    subject = "vendorid"
    period = "period_start"

    def aggregate(self, trips: DataFrame) -> DataFrame:
        flagged_df = trips.select(
            self.subject,
            PICKUP,
            has_negative_amount().alias("negative"),
            exceeds_speed_limit().alias("fast"),
        )
        invalid_count = count_if(col("negative") | col("fast"))
        return (
            flagged_df.withColumn(
                self.period, window(PICKUP, "24 hours", "6 hours").start
            )
            .groupBy(self.subject, self.period)
            .agg(
                count("*").alias("trip_count"),
                count_if("negative").alias("negative_amounts"),
                count_if("fast").alias("too_fast"),
                (invalid_count / count("*")).alias("impossible_share"),
            )
        )


class ZoneActivitySessions(StreamingAggregation):
    """Sessions of a zone's pickups with gaps of at most ``max_gap_seconds``.

    Pickups in one time bucket of that length always share a session, so the state only needs each
    bucket's first and last pickup. A late row updates one bucket, which may merge sessions.
    """

    subject = PICKUP_LOCATION
    period = "slot_start"

    def __init__(
        self, spark: SparkSession, path: str, max_gap_seconds: int = 15 * MINUTE
    ) -> None:
        self.max_gap_seconds = max_gap_seconds
        super().__init__(spark, path)

    def aggregate(self, trips: DataFrame) -> DataFrame:
        return (
            trips.filter(is_valid_zone(PICKUP_LOCATION))
            .groupBy(
                as_int(PICKUP_LOCATION),
                floor_timestamp(PICKUP, self.max_gap_seconds).alias(self.period),
            )
            .agg(
                F.min(PICKUP).alias("first_pickup"),
                F.max(PICKUP).alias("last_pickup"),
                count("*").alias("trip_count"),
            )
        )

    def read(self) -> DataFrame:
        """Return the current sessions, including each zone's latest, which may still be open."""
        zone_window = Window.partitionBy(PICKUP_LOCATION).orderBy(self.period)
        gap = seconds_between(lag("last_pickup").over(zone_window), "first_pickup")
        return (
            self.totals()
            .withColumn("_opens", ~is_true(gap <= self.max_gap_seconds))
            .withColumn("_spell", count_if("_opens").over(zone_window))
            .groupBy(PICKUP_LOCATION, "_spell")
            .agg(
                F.min("first_pickup").alias("first_pickup"),
                F.max("last_pickup").alias("last_pickup"),
                F.sum("trip_count").alias("trip_count"),
            )
            .drop("_spell")
        )
