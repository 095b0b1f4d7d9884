"""Tests for odd sketches, connected components and near-duplicate groups against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, md5, when

from cabstand.llm import mixed_buckets, queries
from cabstand.llm.components import connected_components, aggregate_for_skew_join
from cabstand.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from cabstand.llm.odd_sketch import Similarity
from cabstand.schemas import BIGINT, build_schema
from cabstand.session import temporary_setting
from cabstand.sources.tables import small_table
from tests.builders import values
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    find_connected_components,
    make_edge_case_documents,
    generate_random_text,
    read_table_rows,
    with_extra_columns,
    tokenize,
)


def brute_force_groups(docs, shingle_size):
    def extract_shingles(text):
        words = tokenize(text, lower=True)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {" ".join(words[start : start + shingle_size]) for start in starts}

    def meets_jaccard_threshold(left, right):
        num_shared = (
            len(left & right) if 0.7 * len(left) < len(right) < 1.3 * len(left) else 0
        )
        return num_shared and 100 * num_shared >= 80 * (
            len(left) + len(right) - num_shared
        )

    shingles_by_id = {doc["doc_id"]: extract_shingles(doc["text"]) for doc in docs}
    pairs = combinations(shingles_by_id.keys() - {None}, 2)
    component_by_id = find_connected_components(
        pair
        for pair in pairs
        if meets_jaccard_threshold(*map(shingles_by_id.get, pair))
    )
    doc_ids = (doc["doc_id"] for doc in docs)
    return Counter(
        (
            n,
            len(shingles_by_id[n]),
            component_by_id.get(n, n),
            component_by_id.get(n, n) == n,
        )
        for n in doc_ids
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_random_text(rng, 1)
    return " ".join(words)


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    rows = queries.near_duplicate_groups(spark, sample_dir).collect()
    assert Counter(map(tuple, rows)) == brute_force_groups(
        read_table_rows(sample_dir, "documents"), 4
    )


def test_finds_all_near_duplicates_in_clusters_chains_boilerplate_and_at_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(mixed_buckets, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(mixed_buckets, "WIDENING", 4)
    rng = Random(8)
    cluster = [generate_random_text(rng, 100)]
    chain = [generate_random_text(rng, 100)]
    boilerplate = generate_random_text(rng, 60)
    for _ in range(200):
        cluster.append(
            apply_random_edits(rng, rng.choice(cluster[:20]), rng.randint(1, 3))
        )
    for _ in range(20):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    boilerplate_texts = [
        f"{boilerplate} {generate_random_text(rng, rng.randint(4, 40))}"
        for _ in range(100)
    ]
    words = generate_random_text(rng, 104).split()
    # The first text has 100 shingles; the second shares 80 of them and the third shares 79.
    threshold_texts = [
        " ".join(words),
        " ".join(words[:84]).upper(),
        " ".join(words[21:]),
    ]
    texts = [
        *cluster,
        *chain,
        *boilerplate_texts,
        *threshold_texts,
        *cluster[:1] * 50,
        "ONE",
        "one two",
        "one\ttwo",
    ]
    rng.shuffle(texts)
    docs = [
        {"doc_id": n, "text": text} for n, text in enumerate(texts)
    ] + make_edge_case_documents()

    with patch.object(
        mixed_buckets, "_in_tiles", wraps=mixed_buckets._in_tiles
    ) as in_tiles_spy:
        rows = find_near_duplicates(create_documents_df(spark, docs)).collect()
    assert in_tiles_spy.call_count > 1
    assert Counter(map(tuple, rows)) == brute_force_groups(docs, 5)


@pytest.mark.parametrize(("shared", "error"), [(380, 0.02), (320, 0.035), (160, 0.06)])
def test_odd_sketches_estimate_high_similarities_most_precisely(shared, error):
    similarity = Similarity(shingle_words=1)
    num_unshared = (400 - shared) // 2
    texts = [
        " ".join(
            f"{pair}-{word}" for word in range(start, start + shared + num_unshared)
        )
        for pair in range(300)
        for start in (0, num_unshared)
    ]
    signatures = similarity.sign(pa.array(texts))
    sketches, bands = (
        np.array(signatures.field(name).to_pylist()) for name in ("sketch", "bands")
    )
    distances = np.bitwise_count((sketches[::2] ^ sketches[1::2]).view(np.uint64)).sum(
        axis=1
    )
    estimates = np.array([similarity.estimate(int(distance)) for distance in distances])

    assert np.sqrt(np.mean((estimates - shared / 400) ** 2)) < error
    assert set(distances <= similarity.max_sketch_distance) == {shared >= 320}
    assert np.mean(bands[::2] == bands[1::2]) == pytest.approx(
        (shared / 400) ** 5, abs=0.02
    )


def test_connected_components_handles_chains_stars_and_random_edges(spark):
    rng = Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((299, leaf) for leaf in range(200, 299)),
        *((rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)),
        (777, 777),
    ]
    components_df = connected_components(
        small_table(spark, edges, build_schema(one=BIGINT, other=BIGINT))
    )
    expected = sorted(
        pair for pair in find_connected_components(edges).items() if pair[0] != pair[1]
    )
    assert values(components_df, "doc_id", "component") == expected


def test_joining_aggregates_on_hot_key_uses_aqe_skew_join(spark, capsys):
    join_key = when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key")
    skewed_df = spark.range(90_000, numPartitions=8).select(
        join_key, md5(F.hex("id")).alias("load")
    )
    aqe_prefix = "spark.sql.adaptive"
    with (
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        temporary_setting(spark, f"{aqe_prefix}.advisoryPartitionSizeInBytes", "64k"),
        temporary_setting(
            spark, f"{aqe_prefix}.skewJoin.skewedPartitionThresholdInBytes", "64k"
        ),
        temporary_setting(spark, f"{aqe_prefix}.skewJoin.skewedPartitionFactor", "2"),
    ):
        joined_df = skewed_df.join(
            aggregate_for_skew_join(skewed_df, "key", count("*")), "key"
        )
        assert len(joined_df.collect()) == 90_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    docs_df = with_extra_columns(
        create_documents_df(spark, make_edge_case_documents()),
        "kept",
        "component",
        "signature",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert values(deduplicated_df, "doc_id") == [
        -99,
        -8,
        -7,
        -6,
        -5,
        -3,
        -2,
        -1,
        None,
        None,
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert_extra_columns_preserved(deduplicated_df, "kept", "component", "signature")


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
