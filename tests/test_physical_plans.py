"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from cabstand.catalog import collect_queries
from cabstand.operators.enrich import ZoneLookup
from cabstand.plans.queries import trips_enriched
from cabstand.reports import queries as reports
from cabstand.session import temporary_setting
from cabstand.sources.tables import read_tables

REPORT_QUERIES = list(collect_queries(reports).values())


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return capture_plan


def test_cleaning_and_enrichment_use_one_pruned_scan_and_one_shuffle(
    spark, sample_dir, plan_of
):
    df = trips_enriched(spark, sample_dir)
    plan = plan_of(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("BroadcastHashJoin") == 2
    assert re.search(r"WindowGroupLimit .*Partial", plan)

    formatted_plan = plan_of(df, "formatted")
    assert "GreaterThanOrEqual(passenger_count,1.0)" in formatted_plan
    assert "LessThanOrEqual(pulocationid,263)" in formatted_plan
    assert "tip_amount" not in formatted_plan


def test_lookup_above_size_limit_is_not_broadcast(spark, sample_dir, plan_of):
    trips_df, zones_df = read_tables(spark, sample_dir, "trips", "zones")
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "Broadcast" in plan_of(ZoneLookup(zones_df).with_zones(trips_df))
        assert "Broadcast" not in plan_of(
            ZoneLookup(zones_df, 100).with_zones(trips_df)
        )


def test_exact_percentiles_scan_trips_once(spark, sample_dir, plan_of):
    df = reports.route_duration_percentiles(spark, sample_dir)
    df.collect()
    assert plan_of(df).count("FileScan") == 1


@pytest.mark.parametrize("report", REPORT_QUERIES)
def test_reports_avoid_python_workers_and_joins_without_keys(
    spark, awkward_dir, plan_of, report
):
    plan = plan_of(report(spark, awkward_dir))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)
