"""Tests that compare the skew-safe operators with brute-force reference implementations."""

from __future__ import annotations

import math
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, spark_partition_id, when

from cabstand.operators import ordered, skew
from cabstand.operators.percentiles import exact_percentiles
from cabstand.reports.duplicates import file_overlap, link_records
from cabstand.schemas import BIGINT, DOUBLE, STRING, build_schema
from cabstand.session import temporary_setting
from cabstand.sources.tables import small_table
from tests.builders import trip, create_trips_df, values


@pytest.fixture(scope="module")
def readings(spark):
    """Return rows with a hot key, a null key and many rare keys, at unevenly spaced positions."""
    rng = Random(3)
    positions = [*range(-200, 400), *rng.sample(range(400, 20_000), 300), 2**60]
    edge_case_values = [
        None,
        0.0,
        -0.0,
        70.0,
        70.000001,
        1e-300,
        -1e300,
        math.inf,
        -math.inf,
    ]
    rows = [
        (
            rng.choice(["large", "large", None, f"tiny {rng.randrange(60)}"]),
            position,
            rng.choice([rng.choice(edge_case_values), float(rng.randrange(-50, 5000))]),
        )
        for position in positions
    ]
    return small_table(
        spark, rows, build_schema(key=STRING, position=BIGINT, value=DOUBLE)
    )


@pytest.mark.parametrize("max_groups", [None, 100])
def test_exact_percentiles_match_nearest_rank(readings, max_groups):
    percents = {f"p{percent}": percent for percent in (1, 25, 50, 95, 100)}
    groups = defaultdict(list)
    for key, value in values(readings.dropna(subset="value"), "key", "value"):
        groups[key].append(value)
    expected = {
        key: (
            len(ranked),
            *(ranked[-(-p * len(ranked) // 100) - 1] for p in percents.values()),
        )
        for key, ranked in groups.items()
    }
    actual = exact_percentiles(
        readings, ["key"], "value", "n", max_groups, **percents
    ).collect()
    assert {row.key: tuple(row[1:]) for row in actual} == expected


@pytest.mark.parametrize("block_size", [1, 7, 100])
def test_blockwise_windows_match_native_windows(readings, monkeypatch, block_size):
    monkeypatch.setattr(ordered, "BLOCK_SIZE", block_size)
    window = Window.partitionBy("key").orderBy("position")

    actual_numbers = ordered.add_row_number(readings, ["key"], "position", "n")
    expected_numbers = readings.withColumn("n", row_number().over(window))
    assert values(actual_numbers, "position", "n") == values(
        expected_numbers, "position", "n"
    )

    actual_sums = ordered.aggregate_preceding_rows(
        readings, ["key"], "position", 4, n=F.sum("position")
    )
    expected_sums = readings.withColumn(
        "n", F.sum("position").over(window.rowsBetween(-4, -1))
    )
    assert values(actual_sums, "position", "n") == values(
        expected_sums, "position", "n"
    )


@pytest.mark.parametrize("hot_group_is_wanted", [True, False])
def test_join_groups_distributes_hot_key_across_partitions(
    spark, monkeypatch, hot_group_is_wanted
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 50)
    df = spark.range(20_000).select(
        lit("a").alias("source_file"),
        col("id").alias("row_index"),
        when(col("id") < 10_000, col("id")).alias("key"),
    )
    key_filter = col("key").isNotNull() | lit(hot_group_is_wanted)
    groups_df = (
        df.filter(key_filter).groupBy("key").agg(F.min("row_index").alias("first"))
    )
    with (
        temporary_setting(spark, "spark.sql.adaptive.enabled", "false"),
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        joined_df = skew.join_groups(df, groups_df, ["key"], "left")
        counts = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), count("first"))
            .collect()
        )

    assert sum(row_count for _, row_count, _ in counts) == 20_000
    assert sum(matched for *_, matched in counts) == (
        20_000 if hot_group_is_wanted else 10_000
    )
    assert max(row_count for _, row_count, _ in counts) < 4000


def test_join_groups_does_not_shuffle_unmatched_records(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    edge_case_keys = lit([None, math.nan, 0.0, -0.0, 0.5])[col("id") % 5]
    df = spark.range(5_000, numPartitions=1).select(
        lit("a").alias("source_file"),
        col("id").alias("row_index"),
        when(col("id") < 100, edge_case_keys).otherwise(col("id")).alias("key"),
    )
    groups_df = skew.repeated_keys(df, ["key"], first=F.min("row_index"))
    with (
        temporary_setting(spark, "spark.sql.adaptive.enabled", "false"),
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        joined_df = skew.join_groups(df, groups_df, ["key"], "left")
        actual = values(joined_df, "row_index", "first", spark_partition_id())
        matched_indices = values(skew.join_groups(df, groups_df, ["key"]), "row_index")

    assert [first for _, first, _ in actual] == [0, 1, 2, 2, 4] * 20 + [None] * 4_900
    assert (
        len({partition_id for _, first, partition_id in actual if first is None}) == 1
    )
    assert matched_indices == list(range(100))


def test_link_records_finds_connected_components_in_chain_star_and_random_graphs(spark):
    rng = Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((299, leaf) for leaf in range(200, 299)),
        *((rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)),
        (None, 777),
        (None, 778),
    ]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    vendors = [vendor for edge in edges for vendor in edge]
    groups = [
        [i for i, dst in enumerate(vendors) if dst in components[src]]
        for src in vendors
    ]

    trips = [
        trip(vendorid=vendor, total_amount=i // 2) for i, vendor in enumerate(vendors)
    ]
    spark.sparkContext.setJobGroup("linking", "")
    linked_df = link_records(create_trips_df(spark, trips))
    actual = values(linked_df, "row_index", "group_row_index", "group_size")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert actual == [(i, group[0], len(group)) for i, group in enumerate(groups)]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("linking")) <= 16


def test_file_overlap_repartitions_before_exploding_file_pairs(spark, capsys):
    pairs_df = file_overlap(
        create_trips_df(spark, [trip(source_file=str(n)) for n in range(1000)])
    )
    assert pairs_df.filter("jaccard = 1 AND file_a < file_b").count() == 1000 * 999 // 2
    pairs_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate explode(files_a") < plan.index(
        "Exchange hashpartitioning(files_a"
    )
