"""End-to-end CLI tests covering the lifecycle of a small deployment."""

from __future__ import annotations

import pytest

from cabstand.cli import main
from cabstand.plans.incremental import run_incremental
from cabstand.sources.outbox import compacted_outbox
from tests.builders import trip, values, write_lookup


@pytest.fixture
def run(depot, capsys):
    """Provide a CLI runner that passes the named ``depot`` paths as options and returns stdout."""
    paths = {
        "inbox": depot.inbox,
        "lookup": depot.lookup,
        "outbox": depot.outbox_path,
        "state": depot.state,
    }

    def run_command(command, path_options="inbox lookup outbox state", *extra_args):
        main(
            [
                command,
                *(f"--{name}={paths[name]}" for name in path_options.split()),
                *extra_args,
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_ingest_roll_back_refresh_zones_and_compact(spark, depot, run, tmp_path):
    depot.deliver("a.parquet", [trip()])
    depot.deliver("b.parquet", [trip()], without=["fare_amount"])
    assert "1 loaded, 1 rejected" in run("ingest")
    assert "Missing required column: fare_amount" in run("status", "outbox state")

    depot.deliver("a.parquet", [trip(0), trip(1)])
    depot.deliver("b.parquet", [trip()])
    assert "rolled back a.parquet" in run("roll-back", "inbox outbox state")
    run("stream", "inbox lookup outbox state", f"--checkpoint={tmp_path / 'progress'}")

    write_lookup(depot.lookup, [(1, "East", "New Pier")])
    run("refresh-zones", "lookup outbox")
    run("compact", "outbox", f"--target={tmp_path / 'compacted'}")
    compacted_df = compacted_outbox(spark, str(tmp_path / "compacted")).read()
    assert values(compacted_df, "pickup_zone") == ["New Pier"] * 3
    target_option = f"--target={tmp_path / 'compacted'}"
    assert (
        spark.read.parquet(*run("folders", "", target_option).splitlines()).count() == 3
    )
    assert run("folders", "", target_option, "--stale") == ""


def test_rebuild_prints_summary_and_run_comparison(depot, run):
    assert "No run has been logged yet." in run("runs", "state")
    depot.deliver("a.parquet", [trip()])
    output = run("rebuild")
    assert all(
        word in output for word in ("clean_and_dedup", "TOTAL", "incremental_seconds")
    )


def test_late_arriving_files_are_merged_into_rebuilt_outbox(spark, depot, run):
    depot.deliver("a.parquet", [trip(0)])
    assert "BroadcastHashJoin" in run(
        "rebuild", "inbox lookup outbox state", "--explain"
    )
    depot.deliver("b.parquet", [trip(0), trip(1)])
    depot.deliver("bad.parquet", [trip(2)], without=["total_amount"])
    with pytest.raises(SystemExit, match="bad.parquet"):
        run("merge-late", "inbox lookup outbox", "b.parquet", "bad.parquet")

    run("merge-late", "inbox lookup outbox", "b.parquet")
    outbox_df = spark.read.parquet(depot.outbox_path)
    assert values(outbox_df, "source_file", "row_index") == [
        ("a.parquet", 0),
        ("b.parquet", 1),
    ]


@pytest.mark.parametrize("command", ["ingest", "stream"])
def test_custom_rules_apply_and_outbox_is_readable_as_plain_parquet(
    spark, depot, run, command
):
    trips = [
        trip(0, tip_amount=2),
        trip(1, tip_amount=0),
        trip(2, tip_amount=2, trip_distance=40),
    ]
    depot.deliver("a.parquet", trips)
    options = ["--max-speed-mph=60", "--require=tipped: tip_amount > 0"]
    if command == "stream":
        options.append(f"--checkpoint={depot.state}/progress")
    run(command, "inbox lookup outbox state", *options)
    assert values(spark.read.parquet(depot.outbox_path), "trip_distance") == [5]


def test_recover_migrates_appended_outbox_without_manifest(depot, run, tmp_path):
    depot.deliver("a.parquet", [trip(0), trip(0)])
    legacy_paths = [str(tmp_path / name) for name in ("old outbox", "lost state")]
    run_incremental(depot.spark, depot.inbox, depot.lookup, *legacy_paths)
    run("recover", "inbox outbox state", f"--appended={legacy_paths[0]}")
    assert values(depot.manifest.entries(), "filename", "row_count") == [
        ("a.parquet", 2)
    ]
    assert "0 loaded" in run("ingest")
    assert depot.outbox.read().count() == 1


def test_reports_run_on_landed_tables(spark, depot, run, tmp_path):
    depot.deliver("a.parquet", [trip(0), trip(0)])
    depot.deliver("b.parquet", [trip(1)], without=["fare_amount"])
    write_lookup(f"{depot.inbox}/stray.parquet")
    run("ingest")
    data_option = f"--data={tmp_path / 'data'}"
    run("land", "inbox lookup state", data_option)

    assert "Missing required column: fare_amount" in run(
        "report", "", "rejection_history", data_option
    )
    run(
        "report",
        "",
        "manifest_reconciliation",
        data_option,
        f"--output={tmp_path / 'result'}",
    )
    result = spark.read.parquet(str(tmp_path / "result"))
    assert values(result, "filename", "current_rows", "finding") == [
        ("a.parquet", 2, "ok"),
        ("b.parquet", 1, "not_loaded"),
        ("stray.parquet", 0, "not_loaded"),
    ]
