"""Tests for suffix array search and contamination detection against brute-force references."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from cabstand.llm import queries
from cabstand.llm.decontamination import find_contamination, remove_contaminated
from cabstand.llm.suffix_array import SENTINEL, SuffixArray
from tests.builders import values
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
    generate_random_text,
    read_table_rows,
    with_extra_columns,
    tokenize,
)


def tokenize_normalized(text):
    return tuple(tokenize(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower=True))


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_overlap(docs, items, ngram_size=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_normalized(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[words[start : start + ngram_size]].add(str(item_id))
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc in docs:
        words = tokenize_normalized(doc["text"])
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + length]]
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc["doc_id"], len(words), len(matched_positions), tuple(
            sorted(matched_item_ids)
        ), is_contaminated


@pytest.mark.parametrize("seed", range(20))
def test_suffix_array_search_finds_all_prefix_matches(seed):
    rng = Random(seed)
    weights = [1, 30, rng.choice([0, 3, 30])]
    words, patterns = (
        [*rng.choices([SENTINEL, 1, 2], weights, k=n), SENTINEL]
        for n in (10 * seed, 30)
    )
    index = SuffixArray(np.array(words))
    matches = {
        (offset, start, length)
        for length, *ranges in index.search(
            np.array(patterns), np.arange(len(patterns))
        )
        for offset, low, high in zip(*ranges, strict=True)
        for start in index.starts[low:high]
    }
    assert matches == {
        (offset, start, length)
        for offset in range(len(patterns))
        for length in range(1, patterns.index(SENTINEL, offset) - offset + 1)
        for start in range(len(words))
        if words[start : start + length] == patterns[offset : offset + length]
    }


def test_sample_corpus_overlap_matches_brute_force(spark, sample_dir):
    items = [
        (item["item_id"], item["text"])
        for item in read_table_rows(sample_dir, "benchmark")
    ]
    overlaps = brute_force_overlap(read_table_rows(sample_dir, "documents"), items)
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, item_ids, is_contaminated in overlaps
    ]
    rows = queries.benchmark_overlap(spark, sample_dir).collect()
    assert sorted(row[:6] for row in rows) == sorted(expected)
    assert any(row.contaminated for row in rows)


def test_overlap_on_repetitive_and_edge_case_texts_is_independent_of_block_size(spark):
    rng = Random(6)

    def generate_repetitive_text(num_words):
        return "".join(rng.choices(["a ", "A,", "b-", "é\n", "É ", "7_"], k=num_words))

    items = [
        *(generate_repetitive_text(rng.randint(3, 25)) for _ in range(25)),
        "",
        None,
        "?!",
        "ONE",
        "a " * 40,
    ]
    texts = [*(generate_repetitive_text(n) for n in range(120)), "a " * 5000, *items]
    docs = [
        {"doc_id": n, "text": text} for n, text in enumerate(texts)
    ] + make_edge_case_documents()
    columns = ("doc_id", "n_words", "n_hit", "items", "contaminated", "matches")

    def collect_overlap(**options):
        overlap_df = find_contamination(
            create_documents_df(spark, docs),
            create_benchmark_df(spark, items),
            5,
            **options,
        )
        return values(overlap_df, *columns)

    rows = collect_overlap()
    actual = Counter((*row[:3], tuple(row[3]), row[4]) for row in rows)
    assert actual == Counter(brute_force_overlap(docs, enumerate(items), 5))
    assert collect_overlap(block_bytes=400) == rows


def test_matches_are_maximal_and_do_not_cross_document_boundaries(spark):
    words = generate_random_text(Random(7), 40).split()
    item = " ".join(words)
    fragments = [" ".join(words[:12]), " ".join(words[12:24])]
    contaminated_text = (
        f"so it goes: {' '.join(words[5:35]).upper()}, and {' '.join(words[:13])}"
    )
    single_partition_df = create_documents_df(
        spark, [contaminated_text, *fragments]
    ).coalesce(1)
    overlap_df = find_contamination(
        single_partition_df, create_benchmark_df(spark, [item])
    )
    assert values(overlap_df, "doc_id", "matches") == [
        (0, [(3, 30), (34, 13)]),
        (1, []),
        (2, []),
    ]


def test_removes_documents_with_at_least_five_percent_overlap(spark):
    docs_df = create_documents_df(
        spark, ["leak " + "word " * 19, "leak " + "word " * 20, None]
    )
    docs_df = with_extra_columns(docs_df, "contaminated", "matches", "n_words")
    clean_df = remove_contaminated(
        docs_df, create_benchmark_df(spark, [{"doc_id": None, "text": "Leak"}])
    )
    assert (values(clean_df, "doc_id"), clean_df.columns) == ([1, 2], docs_df.columns)
    assert_extra_columns_preserved(clean_df, "contaminated", "matches", "n_words")


def test_empty_tables(spark):
    assert (
        remove_contaminated(
            create_documents_df(spark, ["a"]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, ["a"])
    ).isEmpty()
