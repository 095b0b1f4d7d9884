"""Tests for text statistics against a brute-force reference, and for rule accuracy estimation."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from cabstand.llm import queries
from cabstand.llm.quality_rules import (
    PROSE_RULES,
    QualityRule,
    drop_low_quality,
    fit_vote_model,
    score_quality,
)
from cabstand.schemas import INT, build_schema
from cabstand.sources.tables import small_table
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

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_counts(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def assert_counts_match_brute_force(rows, docs):
    actual = Counter(
        (row.doc_id, *(row[name] for name in COUNT_COLUMNS)) for row in rows
    )
    assert actual == Counter(
        (doc["doc_id"], *brute_force_counts(doc["text"])) for doc in docs
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_sample_corpus_votes_agree_with_unseen_labels(spark, sample_dir):
    rows = queries.quality_votes(spark, sample_dir).collect()
    assert_counts_match_brute_force(rows, read_table_rows(sample_dir, "documents"))
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert sum(row.kept == labels[row.doc_id] for row in eval_rows) >= 0.99 * len(
        eval_rows
    )


def test_counts_match_brute_force_on_repetitive_and_edge_case_texts(spark):
    rng = Random(3)
    fragments = ["a ", "a ", "b\t", "A ", "\n", "é# ", " \n", "\r\n"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(2, 8)], k=n % 60))
        for n in range(300)
    ]
    docs = [
        {"doc_id": n, "text": text} for n, text in enumerate([*texts, "a " * 30_000])
    ]
    docs += make_edge_case_documents()
    scored_df = score_quality(
        with_extra_columns(
            create_documents_df(spark, docs), "n_words", "kept", "pattern"
        )
    )
    assert_counts_match_brute_force(scored_df.collect(), docs)
    assert_extra_columns_preserved(scored_df, "pattern")


def test_vote_model_estimates_accuracies_without_labels_and_overrides_majority_vote(
    spark,
):
    rng = Random(4)
    accuracies = [0.97, 0.9, 0.65, 0.6, 0.6]

    def simulate_votes(true_label):
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        return [vote if rng.random() < 0.8 else None for vote in votes]

    schema = build_schema(**{f"vote{n}": INT for n in range(5)})
    rules = [QualityRule(name, f"{name} > 0", f"{name} < 0") for name in schema.names]
    true_labels = rng.choices([1, -1], [7, 3], k=20_000)
    model = fit_vote_model(
        small_table(spark, map(simulate_votes, true_labels), schema), rules
    )

    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)
    conflicting_votes_df = small_table(
        spark, [(1, 1, -1, -1, -1), (-1, -1, 1, 1, 1)], schema
    )
    assert values(conflicting_votes_df, "vote0", model.probability() > 0.5) == [
        (-1, False),
        (1, True),
    ]


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = Random(5)
    texts = [generate_random_text(rng, rng.randint(10, 300)) for _ in range(300)]
    assert set(values(score_quality(create_documents_df(spark, texts)), "kept")) == {
        True
    }


def test_drops_low_quality_documents_but_keeps_those_failing_one_weak_rule(spark):
    rng = Random(6)
    good_texts = [generate_random_text(rng, 100) for _ in range(200)]
    low_quality_texts = [
        generate_random_text(rng, 100).replace(" ", "### ") for _ in range(40)
    ]
    docs_df = with_extra_columns(
        create_documents_df(spark, [*good_texts, *low_quality_texts, None, ""]),
        "identity",
        "kept",
    )
    weak_rule = QualityRule("odd_length", "word_chars % 2 = 0", "word_chars % 2 = 1")
    filtered_df = drop_low_quality(docs_df, [*PROSE_RULES, weak_rule])
    assert (values(filtered_df, "doc_id"), filtered_df.columns) == (
        list(range(200)),
        docs_df.columns,
    )


def test_empty_input_returns_no_rows(spark):
    assert score_quality(create_documents_df(spark, [])).isEmpty()
