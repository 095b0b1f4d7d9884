"""Reader for the zone lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cabstand.schemas import ZONES_SCHEMA
from cabstand.session import configure_session
from cabstand.sources import files


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet lookup table with ``LocationID``, ``Zone`` and optionally ``Borough``.

    Column names are case-insensitive, and ``zone_name`` is accepted in place of ``Zone``.
    """
    raw_df = configure_session(spark).read.parquet(files.escape_glob(path))
    zones = raw_df.toDF(*(name.lower() for name in raw_df.columns))
    if "zone_name" not in zones.columns:
        zones = zones.withColumnRenamed("zone", "zone_name")
    if "borough" not in zones.columns:
        zones = zones.withColumn("borough", lit(None))
    return zones.select(
        [col(field.name).cast(field.dataType) for field in ZONES_SCHEMA]
    )
