"""Tests for source mixing by weighted fair queueing and the running totals it relies on."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import cycle
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cabstand.llm import queries
from cabstand.llm.mixing import weights_by_name, plan_mix, cyclic_weights
from cabstand.llm.ordering import add_running_totals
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


def brute_force_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    budget = sum(source_sizes.values())
    while weights:
        budget_per_weight = Fraction(budget, sum(weights.values()))
        allocations = {
            source: budget_per_weight * weight for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in weights
            if allocations[source] > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source], budget = (
                3 * source_sizes[source],
                budget - 3 * source_sizes[source],
            )
            del weights[source]
    return targets


def assert_mix_meets_targets(rows, docs):
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc in docs:
        source_sizes[doc.get("source")] += len(tokenize(doc["text"]))
    targets = brute_force_targets(source_sizes)
    expected = Counter((doc["doc_id"], len(tokenize(doc["text"]))) for doc in docs)
    assert Counter((row.doc_id, row.size) for row in rows) == expected
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert row.taken in {copies * row.size for copies in range(4)}
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes.total() <= source_sizes.total()
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            row.size for row in rows if row.source == source
        )


def test_sample_corpus_mix_meets_targets(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert_mix_meets_targets(rows, read_table_rows(sample_dir, "documents"))


def test_caps_small_sources_at_three_epochs_and_reports_edge_case_rows(spark):
    doc_counts = {"Z": 3, "a": 400, "b": 30, "é": 40, "\uffff": 100, "\U0001f600": 5}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = [
        {"doc_id": n, "text": "word " * 100, "source": source}
        for n, source in enumerate(sources)
    ]
    docs += [
        *make_edge_case_documents(),
        {"doc_id": -50, "text": None, "source": "without words"},
    ]
    extra_columns = ("identity", "size", "target", "weight")
    docs_df = with_extra_columns(
        create_documents_df(spark, docs), "position", *extra_columns
    )
    mix = plan_mix(docs_df, cyclic_weights([5, 2, 1]))

    rows = mix.report().collect()
    mixed_df = mix.apply(docs_df)
    assert_mix_meets_targets(rows, docs)
    assert {row.copies for row in rows if row.source == "Z"} <= {2, 3}
    copy_counts = Counter(row.doc_id for row in rows for _ in range(row.copies))
    assert Counter(values(mixed_df, "doc_id")) == copy_counts
    assert_extra_columns_preserved(mixed_df, *extra_columns)


def test_interleaves_sources_in_target_proportions_regardless_of_partitioning(spark):
    docs_df = create_documents_df(
        spark, [{"text": "two words", "source": "abc"[n % 3]} for n in range(600)]
    )

    def collect_ordered_mix(df):
        mix = plan_mix(df, weights_by_name({"a": 3, "b": 1}), budget=800)
        return values(mix.apply(df), "position", "source", "doc_id", "epoch")

    mixed_rows = collect_ordered_mix(docs_df)
    assert [row[0] for row in mixed_rows] == list(range(400))
    for start in range(0, 400, 40):
        assert Counter(row[1] for row in mixed_rows[start : start + 40]) == {
            "a": 30,
            "b": 10,
        }
    first_epoch_ids = [doc_id for _, source, doc_id, _ in mixed_rows if source == "a"][
        :200
    ]
    assert first_epoch_ids != sorted(first_epoch_ids) == list(range(0, 600, 3))
    assert collect_ordered_mix(docs_df.repartition(5)) == mixed_rows


def test_empty_input_returns_empty_mix_and_negative_weight_raises(spark):
    assert (
        plan_mix(create_documents_df(spark, []), cyclic_weights([1])).report().isEmpty()
    )
    with pytest.raises(ValueError, match="Weights"):
        weights_by_name({"a": -1})


def test_running_totals_handle_skewed_key_spanning_range_partitions(spark):
    rng = Random(2)
    keys = rng.choices(["hot", None, "a", "b", "c"], [8, 4, 1, 1, 1], k=500)
    docs_df = create_documents_df(spark, [{"source": key} for key in keys])
    window = Window.partitionBy("source").orderBy("doc_id")
    expected_df = docs_df.withColumn("total", F.sum("doc_id").over(window))
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        actual_df = add_running_totals(
            docs_df, ["source"], ["doc_id"], total=col("doc_id")
        )
    assert values(actual_df, "doc_id", "total") == values(
        expected_df, "doc_id", "total"
    )
