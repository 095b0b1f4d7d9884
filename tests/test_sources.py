"""Tests for versioned tables, scratch paths, string conversions and JSON state migration."""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from cabstand.functions.casts import (
    parse_number,
    parse_timestamp,
    parse_whole_number,
    normalize_vendor_id,
)
from cabstand.functions.json_text import json_list
from cabstand.functions.text import lower_case
from cabstand.plans.migration import migrate_json_state
from cabstand.schemas import INT, STRING, ZONES_SCHEMA, build_schema
from cabstand.scratch import new_scratch_path
from cabstand.sources import keyed
from cabstand.sources.json_state import read_documents
from cabstand.sources.state import RunLog
from cabstand.sources.tables import read_table, small_table
from cabstand.sources.versioned import VersionedTable
from tests.builders import get_parquet_mtimes, trip, values


def apply_conversion(spark, texts, convert):
    df = small_table(spark, [(text,) for text in texts], build_schema(text=STRING))
    return dict(df.select("text", convert(col("text"))).collect())


def test_parse_timestamp_accepts_only_iso_format(spark):
    expected = {
        "2023-08-01 10:20:30": "2023-08-01 10:20:30",
        "  2023-08-01T10:20:30.25Z ": "2023-08-01 10:20:30.25",
        "2023-08-01T00:20:30+02:00": "2023-07-31 22:20:30",
        "2023-08-01T23:20:30.123456789-01:30": "2023-08-02 00:50:30.123456",
        "2023-02-29 10:20:30": None,
        "2023-08-01 25:00:00": None,
        "2023-08-01 10:20:30 or so": None,
        "01/08/2023 10:20": None,
        "10:20:30": None,
        "now": None,
        "2023": None,
        "": None,
    }
    assert (
        apply_conversion(
            spark, expected, lambda text: parse_timestamp(text).cast("string")
        )
        == expected
    )


def test_parse_number_accepts_only_plain_decimals(spark):
    valid_cases = {
        " 03 ": 3,
        "2.0": 2,
        "-1.9": -1,
        "-0.5": 0,
        "+7": 7,
        "0." + "9" * 30: 0,
    }
    boundary_cases = {
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
        "2147483648": None,
    }
    expected = (
        valid_cases
        | boundary_cases
        | dict.fromkeys(["", "nan", "1e2", "1+1", "1 1", "٣", "1\n"])
    )
    assert (
        apply_conversion(spark, expected, lambda text: parse_number(text, INT))
        == expected
    )


def test_parse_whole_number_accepts_integer_decimal_and_scientific_notation(spark):
    valid_cases = {
        "12": 12,
        "-12.0": -12,
        "1.2345678E7": 12_345_678,
        str(2**63 - 1): 2**63 - 1,
    }
    expected = valid_cases | dict.fromkeys(
        ["12.5", "1.23456785E7", str(2**63), "1.0E99", "x", ""]
    )
    assert apply_conversion(spark, expected, parse_whole_number) == expected
    parsed = apply_conversion(
        spark, ["[12345678.0]"], lambda text: parse_whole_number(json_list(text)[0])
    )
    assert list(parsed.values()) == [12_345_678]


def test_read_table_casts_decimal_columns_correctly(spark, tmp_path):
    decimal_df = spark.createDataFrame(
        [(Decimal("0.40"),)], "trip_distance decimal(8,2)"
    )
    decimal_df.write.parquet(str(tmp_path / "trips.parquet"))
    assert values(read_table(spark, str(tmp_path), "trips"), "trip_distance") == [0.4]


def test_distinct_vendor_codes_map_to_distinct_ids(spark):
    codes = ["2", " 2.0", "AAA", "AAA ", "BBB", "", None]
    ids = apply_conversion(spark, codes, lambda code: normalize_vendor_id(code, STRING))
    assert (ids["2"], ids[" 2.0"], ids[""], ids[None]) == (2, 2, None, None)
    assert 0 > ids["AAA"] == ids["AAA "] != ids["BBB"]


def test_lower_case_handles_non_ascii_characters(spark):
    expected = {
        "DECIMAL(9,2)": "decimal(9,2)",
        "STRUCT<ÄZ:INT>": "struct<äz:int>",
        None: None,
    }
    assert apply_conversion(spark, expected, lower_case) == expected


def test_json_list_requires_exactly_one_valid_array(spark):
    # Synthetic invalid inputs.
    invalid = [
        "[1",
        "[1]]",
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1,]",
        "['a']",
        '"[1]"',
        "{}",
        "",
        None,
    ]
    invalid += ["[1],null] junk", '[1],["end"]]', "[1],[2]] junk"]
    expected = {
        ' \n[1, "\\u00e9", null]\t': ["1", "é", None],
        "[]": [],
    } | dict.fromkeys(invalid)
    assert apply_conversion(spark, expected, json_list) == expected


def test_versioned_table_replaces_partitions_and_keeps_old_versions_readable(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path / "a [table]"), ZONES_SCHEMA, "borough")
    table.replace_all(
        small_table(spark, [(1, "01", ""), (2, "a/b", ""), (3, "c", "")], ZONES_SCHEMA)
    )
    first_version = table.current()
    mtimes_before = get_parquet_mtimes(tmp_path)

    table.replace_partitions(
        small_table(spark, [(4, "a/b", ""), (5, "d", "")], ZONES_SCHEMA), clear=["c"]
    )
    assert values(table.read(), "locationid", "borough") == [
        (1, "01"),
        (4, "a/b"),
        (5, "d"),
    ]
    table.replace_partitions(
        small_table(spark, [], ZONES_SCHEMA), clear=["01", "absent"]
    )
    assert values(table.read(), "locationid") == [4, 5]
    assert values(table.read(["d", "absent"]), "locationid") == [5]
    assert [Path(folder).name for folder in table.data_folders()] == [
        "borough=a%2Fb",
        "borough=d",
    ]

    assert values(table.read_version(first_version), "locationid") == [1, 2, 3]
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()


def test_direct_read_of_versioned_table_fails_instead_of_returning_stale_rows(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), ZONES_SCHEMA)
    for version in range(1, 6):
        table.replace_all(small_table(spark, [(version, "", "")], ZONES_SCHEMA))
        assert table.current().number == version
    assert values(spark.read.parquet(*table.data_folders()), "locationid") == [5]
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path))


def test_merge_on_read_table_upserts_rows_and_compacts_layers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 2)
    table = keyed.MergeOnReadTable(
        spark, str(tmp_path), ZONES_SCHEMA, ["locationid"], "borough"
    )
    table.put(
        small_table(
            spark,
            [(1, "a", "first"), (2, "a", "first"), (3, "b", "first")],
            ZONES_SCHEMA,
        )
    )
    for name in ("second", "third", "fourth", "fifth"):
        table.put(small_table(spark, [(1, "a", name)], ZONES_SCHEMA))
        assert values(table.read(), "locationid", "zone_name") == [
            (1, name),
            (2, "first"),
            (3, "first"),
        ]
        assert len(table.layers.current().folders["a"]) <= 3


def test_stale_folders_exclude_retained_and_staged_versions(spark, tmp_path):
    def create_zones_df(*boroughs):
        return small_table(
            spark, [(1, borough, "") for borough in boroughs], ZONES_SCHEMA
        )

    table = VersionedTable(spark, str(tmp_path), ZONES_SCHEMA, "borough")
    assert table.stale_folders() == []
    table.replace_all(create_zones_df("a", "b"))
    first_b_partition = table.data_folders()[1]
    table.replace_partitions(create_zones_df("b"))
    second_write_dir = str(Path(table.data_folders()[1]).parent)
    table.replace_partitions(create_zones_df("b"))
    table.stage(create_zones_df("c"))

    assert table.stale_folders() == [first_b_partition, second_write_dir]
    assert table.stale_folders(keep_versions=2) == [first_b_partition]
    assert table.stale_folders(keep_versions=9) == []


def test_publish_fails_on_concurrent_write_conflict(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ZONES_SCHEMA)
    staged_version = table.stage(small_table(spark, [(1, "", "")], ZONES_SCHEMA))
    table.replace_all(small_table(spark, [(2, "", "")], ZONES_SCHEMA))
    with pytest.raises(FileExistsError):
        table.publish(staged_version)
    assert values(table.read(), "locationid") == [2]


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "x").startswith("hdfs:///shared/x-")
    assert new_scratch_path(session, "x") != new_scratch_path(session, "x")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session({}), "x")


def test_migrated_json_state_prevents_reingestion(spark, depot, tmp_path):
    entry = {
        "filename": "a.parquet",
        "row_count": 9,
        "processed_at": "2024-02-01T10:00:00.5",
    }
    stages = [{"stage": name, "elapsed_seconds": 1} for name in ("write", "read")]
    documents = {
        "manifest.json": {"last_processed": "a.parquet", "processed_files": [entry]},
        "validation_log.json": [{"filename": "x.parquet", "reason": "bad"}],
        "performance_log.json": [{"run_id": "r1", "stages": stages}, {"run_id": "r2"}],
    }
    for name, content in documents.items():
        (tmp_path / name).write_text(json.dumps(content, indent=2))
    json_state = read_documents(spark, *(str(tmp_path / name) for name in documents))
    for _ in range(2):
        migrate_json_state(json_state, depot.state)

    assert values(depot.validation_log.entries(), "filename", "reason") == [
        ("x.parquet", "bad")
    ]
    assert values(
        RunLog(spark, depot.state).entries(), "run_seq", "run_id", "stages.stage"
    ) == [
        (1, "r1", ["write", "read"]),
        (2, "r2", []),
    ]
    depot.deliver("a.parquet", [trip()])
    depot.deliver("b.parquet", [trip()])
    assert depot.ingest().loaded == {"b.parquet": 1}


def test_migration_rejects_corrupt_json_manifest(spark, depot, tmp_path):
    # Simulate a truncated manifest.
    (tmp_path / "manifest.json").write_text('{"processed_files": [')
    with pytest.raises(ValueError, match="damaged"):
        migrate_json_state(
            read_documents(spark, str(tmp_path / "manifest.json")), depot.state
        )
