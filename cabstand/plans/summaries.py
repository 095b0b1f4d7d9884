"""Small pre-aggregated tables that serve reporting queries without rescanning the trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from cabstand.functions.logic import finite_or_zero
from cabstand.functions.trips import (
    as_int,
    has_trip_key,
    pickup_date,
    pickup_month,
    trip_minutes,
)
from cabstand.operators.enrich import ZoneLookup
from cabstand.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    PICKUP_LOCATION,
    STRING,
    TRIP_KEY,
    build_schema,
)
from cabstand.sources.by_file import FilePartitionedTable
from cabstand.sources.partitioned import PartitionedTable

_DAILY_SUMMARY_SCHEMA = build_schema(
    pickup_date=DATE,
    pulocationid=INT,
    pickup_zone=STRING,
    trip_count=BIGINT,
    passengers=BIGINT,
    miles=DOUBLE,
    revenue=DOUBLE,
    mean_minutes=DOUBLE,
)
_SKETCH_SCHEMA = build_schema(
    source_file=STRING, pickup_month=DATE, records=BIGINT, sketch=BinaryType()
)

# 2^14 registers: about 8 KB per sketch, with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def write_daily_zone_summary(
    cleaned_df: DataFrame, zones: ZoneLookup, path: str
) -> PartitionedTable:
    """Aggregate cleaned trips by date and pickup zone, overwriting the affected date partitions."""
    minutes = trip_minutes()
    summary_df = cleaned_df.groupBy(pickup_date(), as_int(PICKUP_LOCATION)).agg(
        count("*").alias("trip_count"),
        F.sum(as_int("passenger_count")).alias("passengers"),
        F.sum(finite_or_zero("trip_distance")).alias("miles"),
        F.sum(finite_or_zero("total_amount")).alias("revenue"),
        avg(when(minutes > 0, minutes)).alias("mean_minutes"),
    )
    table = PartitionedTable(
        cleaned_df.sparkSession, path, _DAILY_SUMMARY_SCHEMA, "pickup_date"
    )
    table.replace_partitions(
        zones.describe(summary_df, PICKUP_LOCATION, pickup_zone="zone_name")
    )
    return table


class DistinctTripCounter:
    """Approximate distinct trip counts from HyperLogLog sketches stored per file and month.

    Adding a file scans only that file. Merging sketches counts a trip once even if it appears in
    several files, so historical data never needs to be deduplicated.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = FilePartitionedTable(spark, path, _SKETCH_SCHEMA)

    def add_files(self, trips: DataFrame) -> None:
        """Write sketches for complete files, overwriting any existing sketches for those files."""
        self.table.replace_files(
            trips.filter(has_trip_key())
            .groupBy("source_file", pickup_month())
            .agg(
                count("*").alias("records"),
                hll_sketch_agg(xxhash64(*TRIP_KEY), _SKETCH_PRECISION).alias("sketch"),
            )
        )

    def estimates(self) -> DataFrame:
        """Return record counts and distinct trip estimates per month, plus a null-month total."""
        sketches_df = self.table.read()
        agg_exprs = (
            coalesce(F.sum("records"), lit(0)).alias("record_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_trips"),
        )
        monthly_df = sketches_df.groupBy("pickup_month").agg(*agg_exprs)
        return monthly_df.unionByName(
            sketches_df.agg(*agg_exprs), allowMissingColumns=True
        )
