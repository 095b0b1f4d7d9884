"""Tests that each query with equivalent SQL matches it on typical, edge-case and empty tables."""

from __future__ import annotations

import pytest

from cabstand import catalog
from cabstand.equivalent_sql import get_sql_path
from cabstand.operators import ordered, skew
from cabstand.plans import queries as plans
from cabstand.reports import queries as reports
from tests.comparing import assert_matches_sql

QUERIES = [query for query in catalog.QUERIES.values() if get_sql_path(query).exists()]

NONDETERMINISTIC_COLUMNS = {
    plans.ingest_new_files: ["ingested_at"],
    plans.ingest_manifest_update: ["processed_at"],
    plans.rebuild_run_metrics: ["run_id", "elapsed_seconds", "total_elapsed_seconds"],
    plans.compact_outbox: ["data_files"],
}

QUERIES_THAT_SPLIT_GROUPS = [
    plans.quarantine_dropped_trips,
    plans.trip_revision_history,
    reports.duplicate_trip_groups,
    reports.link_duplicate_records,
    reports.near_duplicate_trips,
    reports.rebuild_dropped_trips,
    reports.refund_matching,
    reports.slow_stage_alerts,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_equivalent_sql(spark, query, data_dir):
    assert_matches_sql(
        query(spark, data_dir), query, data_dir, NONDETERMINISTIC_COLUMNS.get(query, ())
    )


@pytest.mark.parametrize("query", QUERIES_THAT_SPLIT_GROUPS)
def test_large_input_code_path_matches_equivalent_sql(
    spark, query, awkward_dir, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 2)
    monkeypatch.setattr(skew, "KEY_BUCKETS", 2048)
    monkeypatch.setattr(ordered, "BLOCK_SIZE", 1000)
    assert_matches_sql(query(spark, awkward_dir), query, awkward_dir)
