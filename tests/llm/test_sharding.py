"""Tests for shard assignment by vector bin packing."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from cabstand.llm import queries, sharding
from cabstand.llm.sharding import assign_shards, write_shards
from cabstand.session import temporary_setting
from tests.builders import values
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
    read_table_rows,
    with_extra_columns,
    tokenize,
)


def get_shard_totals(rows, metric):
    totals = Counter()
    for row in rows:
        totals[row.shard] += metric(row)
    return sorted(totals.values())


def assert_contiguous_slots_and_unsplit_groups(rows, group_column="text"):
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[row[group_column]].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())


def test_sample_corpus_shards_are_balanced(spark, sample_dir):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert_contiguous_slots_and_unsplit_groups(rows, "text_crc32")
    shard_sizes = get_shard_totals(rows, lambda row: row.size)
    assert (
        len(shard_sizes) == queries.NUM_SHARDS
        and shard_sizes[-1] < 1.002 * shard_sizes[0]
    )


def test_balances_bytes_tokens_and_rows_across_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "HEAVY_PART", 1 / 64)
    rng = Random(1)
    # Vary word lengths widely so that byte count does not predict token count.
    texts = [
        f"{n} " + ("x" * rng.choice([1, 4, 30]) + " ") * int(rng.lognormvariate(2.5, 1))
        for n in range(6000)
    ]
    docs_df = create_documents_df(spark, texts + texts[:1] * 100)
    rows = assign_shards(docs_df, 4).collect()

    assert_contiguous_slots_and_unsplit_groups(rows)
    shard_sizes = get_shard_totals(rows, lambda row: len(row.text) + 1)
    assert shard_sizes[-1] - shard_sizes[0] <= max(map(len, texts))
    for metric in (lambda row: len(tokenize(row.text)), lambda row: 1):
        assert (
            get_shard_totals(rows, metric)[-1]
            < 1.06 * get_shard_totals(rows, metric)[0]
        )
    assert sorted(assign_shards(docs_df.repartition(3), 4).collect()) == sorted(rows)


def test_oversized_group_is_not_split_and_remaining_shards_are_balanced(spark):
    texts = [f"text {n:04}" for n in range(700)] + ["copy copy"] * 350
    rows = assign_shards(create_documents_df(spark, texts), 8).collect()
    assert_contiguous_slots_and_unsplit_groups(rows)
    assert get_shard_totals(rows, lambda row: 1) == [100] * 7 + [350]


def test_assigns_slots_to_edge_case_rows_and_writes_shards_in_slot_order(
    spark, tmp_path
):
    extra_columns = ("identity", "group", "bytes", "rows", "slots_used")
    docs_df = with_extra_columns(
        create_documents_df(spark, make_edge_case_documents()), "shard", *extra_columns
    )
    write_shards(
        assign_shards(docs_df, 3, tokens=length("text")), str(tmp_path / "shards")
    )

    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(written_df, "doc_id", "text") == values(docs_df, "doc_id", "text")
    assert_contiguous_slots_and_unsplit_groups(written_df.collect())
    assert_extra_columns_preserved(written_df, *extra_columns)
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        parts = (
            pq.ParquetFile(path).read() for path in sorted(shard_dir.glob("*.parquet"))
        )
        slots = [slot for part in parts for slot in part["slot"].to_pylist()]
        assert slots == list(range(len(slots)))


def test_texts_are_shuffled_only_once(spark, capsys):
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assign_shards(create_documents_df(spark, ["a", "b"]), 2).explain()
    assert "Exchange" not in capsys.readouterr().out.partition("SortMergeJoin")[0]


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(create_documents_df(spark, []), 8).isEmpty()
    with pytest.raises(ValueError, match="one shard"):
        assign_shards(create_documents_df(spark, []), 0)
