"""Trip-level streaming jobs: deduplication, upserts and refund matching."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions.logic import is_finite
from cabstand.functions.trips import has_trip_key, pickup_date
from cabstand.plans.trip_tables import (
    FirstSeenTrips,
    LatestTrips,
    select_keyed_trips,
    read_candidate_duplicates,
)
from cabstand.schemas import (
    DATE,
    DOUBLE,
    INT,
    TRIP_KEY,
    TRIP_KEY_COLUMNS,
    TRIPS_SCHEMA,
    build_schema,
)
from cabstand.sources.partitioned import PartitionedTable
from cabstand.streaming.runner import Schedule

_CHARGE_FLAG = 1
_REVERSAL_FLAG = 2
_MATCHED_FLAGS = _CHARGE_FLAG | _REVERSAL_FLAG
_LEDGER_SCHEMA = build_schema(
    *(TRIPS_SCHEMA[name] for name in TRIP_KEY_COLUMNS),
    amount=DOUBLE,
    sides=INT,
    pickup_date=DATE,
)


def start_dedup(
    trips: DataFrame, output: FirstSeenTrips, config: Schedule
) -> StreamingQuery:
    """Deduplicate trips, appending each to ``output`` in the first micro-batch that contains it."""
    return config.start(select_keyed_trips(trips), output.append_unseen)


def start_upsert(
    trips: DataFrame,
    list_inbox_files: Callable[[], DataFrame],
    output: LatestTrips,
    config: Schedule,
) -> StreamingQuery:
    """Upsert each trip's latest delivered values into ``output``, regardless of arrival order.

    ``list_inbox_files`` is called in every micro-batch so the listing includes newly arrived files.
    """
    return config.start(
        select_keyed_trips(trips),
        lambda batch_df: output.upsert(batch_df, list_inbox_files()),
    )


class RefundLedger:
    """An append-only ledger of the charges and reversals seen for each trip and amount.

    ``sides`` is a bitmask of the charge and reversal flags seen so far, and a row is appended only
    when it changes. A payment thus has at most two rows, and the one with both flags is its refund.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedTable(spark, path, _LEDGER_SCHEMA, "pickup_date")

    def refunded_trips(self) -> DataFrame:
        """Return one row per trip and amount that has both a charge and a matching reversal."""
        matched_df = self.table.read().filter(col("sides") == _MATCHED_FLAGS)
        return matched_df.select(
            *TRIP_KEY_COLUMNS, col("amount").alias("refunded_amount")
        )

    def add(self, trips: DataFrame) -> None:
        """Record the charges and reversals in ``trips``, ignoring duplicates."""
        total = col("total_amount")
        incoming_df = trips.filter(
            has_trip_key() & is_finite(total) & (total != 0)
        ).select(
            *TRIP_KEY,
            F.abs(total).alias("amount"),
            when(total > 0, _CHARGE_FLAG).otherwise(_REVERSAL_FLAG).alias("sides"),
            lit(0).alias("known"),
            pickup_date(),
        )
        self.table.append(
            read_candidate_duplicates(self.table, incoming_df)
            .withColumn("known", col("sides"))
            .unionByName(incoming_df)
            .groupBy(*TRIP_KEY, "amount")
            .agg(bit_or("sides").alias("sides"), bit_or("known").alias("known"))
            .filter(col("sides") != col("known"))
            .select(*TRIP_KEY_COLUMNS, "amount", "sides", pickup_date())
        )


def start_refunds(
    trips: DataFrame, ledger: RefundLedger, config: Schedule
) -> StreamingQuery:
    """Record a refund in ``ledger`` as soon as both a trip's charge and reversal have arrived."""
    return config.start(trips.select(*TRIP_KEY, "total_amount"), ledger.add)
