"""Reports on the rows dropped by the cleaning rules and the impact of alternative rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from cabstand.functions.logic import (
    all_of,
    count_true,
    finite_or_zero,
    is_true,
    is_finite,
)
from cabstand.functions.trips import (
    has_negative_amount,
    exceeds_speed_limit,
    is_valid_zone,
    pickup_date,
    speed_mph,
    trip_seconds,
)
from cabstand.operators.cleaning import clean
from cabstand.operators.enrich import ZoneLookup
from cabstand.operators.rules import RuleSet
from cabstand.schemas import PICKUP_LOCATION, RECORD_ID, ROUTE_KEY

SWEEP_LIMITS_MPH = (40, 60, 80, 100, 120, 150)
AMOUNT_TOLERANCE = 0.005


def rule_violation_counts(trips: DataFrame, rules: RuleSet) -> DataFrame:
    """Count, per file and rule, the raw rows violating the rule and those violating no other."""
    conditions = rules.conditions
    flag_cols = {name: f"_breaks_{i}" for i, name in enumerate(conditions)}
    flagged_df = trips.select(
        "source_file",
        *((~is_true(conditions[name])).alias(flag) for name, flag in flag_cols.items()),
    ).withColumn("_breaks_one", count_true(map(col, flag_cols.values())) == 1)
    rule_counts = [
        struct(
            lit(name).alias("rule_name"),
            count_if(flag).alias("violations"),
            count_if(col(flag) & col("_breaks_one")).alias("sole_violations"),
        )
        for name, flag in flag_cols.items()
    ]
    return (
        flagged_df.groupBy("source_file")
        .agg(array(rule_counts).alias("rules"), count("*").alias("file_rows"))
        .select("source_file", inline("rules"), "file_rows")
    )


def cleaning_funnel(trips: DataFrame, rules: RuleSet) -> DataFrame:
    """Count rows per file left after the basic rules, deduplication and each plausibility rule.

    All stages are computed in one scan: rows that fail a basic rule are grouped under a null key.
    """
    passes_basic = col("_complete")
    plausibility_rules = list(rules.plausibility.items())
    stage_conditions = {
        f"after_{name}": all_of(
            condition for _, condition in plausibility_rules[: i + 1]
        )
        for i, (name, _) in enumerate(plausibility_rules)
    }
    key_cols = [
        when(passes_basic, col(name)) for name in rules.key if name != "source_file"
    ]
    deduped_df = (
        trips.withColumn("_complete", is_true(all_of(rules.basic.values())))
        .groupBy("source_file", "_complete", *key_cols)
        .agg(
            count("*").alias("_rows"),
            *(
                min_by(passes, "row_index").alias(stage)
                for stage, passes in stage_conditions.items()
            ),
        )
    )
    funnel_df = deduped_df.groupBy("source_file").agg(
        F.sum("_rows").alias("raw_rows"),
        F.sum(when(passes_basic, col("_rows")).otherwise(0)).alias("after_basic"),
        count_if(passes_basic).alias("after_dedup"),
        *(
            count_if(passes_basic & col(stage)).alias(stage)
            for stage in stage_conditions
        ),
    )
    return funnel_df.withColumn(
        "kept_share", col(funnel_df.columns[-1]) / col("raw_rows")
    )


def compare_rule_sets(trips: DataFrame, strict: RuleSet, lenient: RuleSet) -> DataFrame:
    """Count, per pickup date, the raw rows and the rows retained by each of two rule sets."""
    dfs_by_measure = {
        "raw_rows": trips,
        "strict_rows": clean(trips, strict),
        "lenient_rows": clean(trips, lenient),
    }
    count_dfs = [
        df.groupBy(pickup_date()).count().withColumn("measure", lit(name))
        for name, df in dfs_by_measure.items()
    ]
    return (
        reduce(DataFrame.union, count_dfs)
        .groupBy("pickup_date")
        .agg(
            *(
                F.sum(when(col("measure") == name, col("count")).otherwise(0)).alias(
                    name
                )
                for name in dfs_by_measure
            )
        )
        .withColumn("difference", col("lenient_rows") - col("strict_rows"))
    )


def impossible_trips(trips: DataFrame, zones: ZoneLookup) -> DataFrame:
    """Return the raw rows with a negative total or an average speed above the limit."""
    invalid_df = trips.filter(has_negative_amount() | exceeds_speed_limit())
    return zones.describe(invalid_df, PICKUP_LOCATION, pickup_zone="zone_name").select(
        *RECORD_ID,
        "pickup_zone",
        "total_amount",
        speed_mph().alias("speed_mph"),
        has_negative_amount().alias("negative_amount"),
        exceeds_speed_limit().alias("too_fast"),
    )


def speed_limit_sweep(
    trips: DataFrame, limits_mph: Sequence[int] = SWEEP_LIMITS_MPH
) -> DataFrame:
    """Count, per vendor, the trips with a measurable speed that each limit would drop."""
    has_speed = (
        (trip_seconds() > 0) & (col("trip_distance") > 0) & is_finite("trip_distance")
    )
    limit_counts = [
        struct(
            lit(limit).alias("limit_mph"), count_if(col("mph") > limit).alias("removed")
        )
        for limit in limits_mph
    ]
    return (
        trips.filter(has_speed)
        .select("vendorid", speed_mph().alias("mph"))
        .groupBy("vendorid")
        .agg(count("*").alias("checked"), array(limit_counts).alias("limits"))
        .select("vendorid", "checked", inline("limits"))
        .select("vendorid", "limit_mph", "checked", "removed")
        .withColumn("removed_share", col("removed") / col("checked"))
    )


def zone_lookup_coverage(trips: DataFrame, zones: ZoneLookup) -> DataFrame:
    """Report usage, lookup membership and validity for each location ID in the trips or lookup."""
    usage_df = (
        trips.select(posexplode(array(*ROUTE_KEY)).alias("end", "locationid"))
        .groupBy("locationid")
        .agg(
            count_if(col("end") == 0).alias("pickups"),
            count_if(col("end") == 1).alias("dropoffs"),
        )
    )
    return (
        usage_df.join(
            zones.table.withColumn("in_lookup", lit(True)), "locationid", "full"
        )
        .withColumn("in_range", is_valid_zone("locationid"))
        .fillna({"in_lookup": False, "in_range": False, "pickups": 0, "dropoffs": 0})
        .select(
            "locationid", "zone_name", "in_lookup", "in_range", "pickups", "dropoffs"
        )
    )


def total_amount_mismatches(
    trips: DataFrame, tolerance: float = AMOUNT_TOLERANCE
) -> DataFrame:
    """Count, per file and vendor, trips whose total differs from fare + extra + tip + tolls."""
    surcharges = map(finite_or_zero, ("extra", "tip_amount", "tolls_amount"))
    diff = col("gap")
    return (
        trips.filter(is_finite("fare_amount") & is_finite("total_amount"))
        .withColumn("gap", col("total_amount") - sum(surcharges, col("fare_amount")))
        .groupBy("source_file", "vendorid")
        .agg(
            count("*").alias("checked"),
            count_if(diff > tolerance).alias("too_high"),
            count_if(diff < -tolerance).alias("too_low"),
            F.sum(when(F.abs(diff) > tolerance, F.abs(diff)).otherwise(0.0)).alias(
                "gap_amount"
            ),
        )
    )
