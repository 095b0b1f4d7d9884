"""Tests for the toxicity and quality classifiers and for training data sampling."""

from __future__ import annotations

import zlib
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cabstand.llm import quality_classifier, queries
from cabstand.llm.quality_classifier import QualityModel, describe, fit_quality_model
from cabstand.llm.toxicity import (
    NGRAM_LENGTHS,
    fit_toxicity_model,
    extract_ngram_features,
)
from cabstand.llm.training import SampleLimits, sample_labelled_docs
from cabstand.schemas import BIGINT, INT, build_schema
from cabstand.sources.tables import read_tables, small_table
from tests.builders import values
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_random_text,
    read_table_rows,
    with_extra_columns,
)


def create_labels_df(spark, labels):
    return small_table(spark, labels, build_schema(doc_id=BIGINT, label=INT))


def score_texts(spark, model, texts):
    return [
        score
        for _, score in values(
            create_documents_df(spark, texts), "doc_id", model.score("text")
        )
    ]


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 0, 5, 0.96),
        (queries.quality_scores, "quality", 1, 3, 0.99),
    ],
)
def test_predicts_both_classes_without_leaking_held_out_labels(
    spark, sample_root, tmp_path, query, label, fold, folds, accuracy
):
    def is_held_out(doc_id):
        return zlib.crc32(b"%d" % doc_id) % folds == fold

    labels = read_table_rows(sample_root / "sf0.1", "labels")
    true_labels = {row["doc_id"]: row[label] for row in labels}
    # Some low-quality documents are labelled toxic even though no toxic words remain in the text.
    ambiguous_ids = {
        row["doc_id"] for row in labels if row[label] and not row["quality"]
    }
    flipped_labels = [
        true_label ^ is_held_out(doc_id) for doc_id, true_label in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), label: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(
        sample_root / "sf0.1" / "documents.parquet"
    )
    rows = query(spark, str(tmp_path)).collect()

    assert len(rows) == pq.read_metadata(tmp_path / "documents.parquet").num_rows
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    for expected in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == expected
        ]
        unambiguous_rows = [
            row for row in held_out_rows if row.doc_id not in ambiguous_ids
        ]
        assert sum(
            row.predicted == expected for row in unambiguous_rows
        ) >= accuracy * len(unambiguous_rows)
        assert sum(row.predicted == expected for row in held_out_rows) >= 0.85 * len(
            held_out_rows
        )


def test_toxicity_model_generalizes_from_small_training_set(
    spark, sample_root, sample_dir
):
    docs_df, labels_df = read_tables(spark, sample_dir, "documents", "labels")
    model = fit_toxicity_model(docs_df, labels_df.withColumnRenamed("toxic", "label"))
    eval_docs_df, eval_labels_df = read_tables(
        spark, str(sample_root / "sf0.1"), "documents", "labels"
    )
    unseen_df = eval_docs_df.join(docs_df, "text", "anti").join(
        eval_labels_df, "doc_id"
    )
    predictions_df = unseen_df.select(
        "toxic", (model.score("text") >= 0.5).cast("int").alias("flagged")
    )
    flag_rates = dict(predictions_df.groupBy("toxic").avg("flagged").collect())
    assert flag_rates[1] >= 0.8 and flag_rates[0] <= 0.01


@pytest.mark.parametrize("fit", [fit_toxicity_model, fit_quality_model])
def test_fits_and_scores_edge_case_rows(spark, fit):
    extra_columns = ("label", "weight", "digest", "features")
    docs_df = with_extra_columns(
        create_documents_df(spark, make_edge_case_documents()), *extra_columns
    )
    labels = [
        (-1, 0),
        (-2, None),
        (-4, 1),
        (-5, 0),
        (-6, 7),
        (-8, 1),
        (None, 1),
        *[(-99, 0)] * 2,
    ]
    model = fit(docs_df, create_labels_df(spark, labels))
    scores = values(docs_df, "doc_id", model.score("text"))
    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[-1] == dict(scores)[-2] and dict(scores)[-4] == dict(scores)[-5]


@pytest.mark.parametrize("fit", [fit_toxicity_model, fit_quality_model])
def test_scores_default_to_half_without_labels(spark, fit):
    model = fit(create_documents_df(spark, []), create_labels_df(spark, []))
    assert score_texts(spark, model, ["some words", None]) == [0.5, 0.5]
    assert score_texts(spark, model, []) == []


def test_features_are_capped_at_three_per_ngram_across_distinct_words():
    texts = ["Abc abc ABCD é", "", "aaaaaa", "abc, (abc) a*c ?! abcd abce abcf"]
    _, offsets = extract_ngram_features(pa.array(texts))
    for text, count in zip(texts, np.diff(offsets), strict=True):
        words = {f" {word.strip('(),?!')} " for word in text.lower().split()}
        ngrams = [
            word[start : start + length]
            for word in words
            for length in NGRAM_LENGTHS
            for start in range(len(word) - length + 1)
        ]
        assert count == sum(min(ngrams.count(ngram), 3) for ngram in set(ngrams))


def test_detects_insult_in_unseen_forms_and_at_end_of_long_text(spark):
    rng = Random(12)
    # The insult is made up for the test.
    texts = [
        generate_random_text(rng, 30) + (" snorfwit" if n % 5 == 0 else "")
        for n in range(300)
    ]
    labels_df = create_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    model = fit_toxicity_model(create_documents_df(spark, texts), labels_df)
    long_text = generate_random_text(rng, 500, "abcdeghjklm") * 200
    scores = score_texts(
        spark, model, ["SNORFWITTED!", f"{long_text} snorfwit", long_text, ""]
    )
    assert [score > 0.5 for score in scores] == [True, True, False, False]
    assert model.ratios.max() == pytest.approx(np.log(61 / 62) - np.log(1 / 242))


def test_factorization_machine_margins_match_explicit_pairwise_sum():
    rng = np.random.default_rng(13)
    num_features = quality_classifier.NUM_FEATURES
    model = QualityModel(
        0.3, rng.normal(size=num_features), rng.normal(size=(num_features, 4))
    )
    rows = describe(
        pa.array(["A b b, c!", None, "x\ny | z"]), pa.array([[1, 2], [], [3]])
    )
    for row_index, margin in enumerate(model.margins(rows)[0]):
        row = rows.take(np.array([row_index]))
        vectors = model.factors[row.features] * row.values[:, None]
        pairwise_sum = sum(left @ right for left, right in combinations(vectors, 2))
        assert margin == pytest.approx(
            0.3 + model.weights[row.features] @ row.values + pairwise_sum
        )


def test_quality_model_learns_nonlinear_word_metadata_interaction(spark):
    rng = Random(14)
    word_source_pairs = [(word, source) for word in "xy" for source in "xy"] * 150
    docs = [
        {"text": f"{word} {generate_random_text(rng, 1)}", "source": source}
        for word, source in word_source_pairs
    ]
    expected = [word == source for word, source in word_source_pairs]
    labels_df = create_labels_df(spark, enumerate(map(int, expected[:500])))
    model = fit_quality_model(
        create_documents_df(spark, docs), labels_df, [col("source")]
    )
    predictions = values(
        create_documents_df(spark, docs),
        "doc_id",
        model.score("text", [col("source")]) > 0.5,
    )
    assert [is_good for _, is_good in predictions[500:]] == expected[500:]


def test_sample_respects_limits_and_weights_restore_class_proportions(spark):
    docs_df = create_documents_df(
        spark, [f"{n:010}" if n < 90 else f"{n:0100}" for n in range(100)]
    )
    labels_df = create_labels_df(spark, [(n, int(n >= 90)) for n in range(100)])
    sample_df = sample_labelled_docs(
        docs_df, labels_df, SampleLimits(rows=20, text_bytes=500)
    )
    totals_df = sample_df.groupBy("label").agg(F.count("*"), F.sum("weight"))
    assert sorted(totals_df.collect()) == [(0, 20, 22.5), (1, 5, 2.5)]
