"""Tests for language identification, and for Viterbi decoding against a sequential reference."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest

from cabstand.llm import batches, queries
from cabstand.llm.language import fit_language_model
from cabstand.llm.viterbi import decode_best_paths
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    read_table_rows,
    with_extra_columns,
)

# Alphabets of four synthetic languages, two of which share a script and most of its letters.
ALPHABETS = {
    "aa": "aaeeiklmnst",
    "bb": "oouuiklmrdz",
    "el": "αβγδεζηθ",
    "zh": "山水火木金土",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(9)
    docs = [
        {"text": generate_random_text(rng, 2000, alphabet), "lang": lang}
        for lang, alphabet in ALPHABETS.items()
    ]
    docs += [{"text": "unlabelled", "lang": None}, {"text": None, "lang": "aa"}]
    return fit_language_model(
        with_extra_columns(create_documents_df(spark, docs), "cell")
    )


def identify(spark, model, texts, **options):
    rows = values(
        create_documents_df(spark, texts), "doc_id", model.identify("text", **options)
    )
    return [prediction for _, prediction in rows]


@pytest.mark.parametrize("penalty", [0, 3, 40, 2000])
def test_block_parallel_viterbi_matches_sequential_path_scores(penalty):
    rng = np.random.default_rng(penalty)
    offsets = batches.lengths_to_offsets([0, 1, 700, 0, 64, 2, 130, 0])
    scores = rng.integers(-9, 1, (offsets[-1], 3), np.int32)
    run_starts, states = decode_best_paths(scores, offsets, penalty)
    path = np.repeat(states, np.diff(run_starts, append=len(scores)))

    for start, end in zip(offsets, offsets[1:], strict=False):
        best_scores = np.zeros(3)
        sequence_path = path[start:end]
        for step_scores in scores[start:end]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + step_scores
            )
        path_score = scores[
            np.arange(start, end), sequence_path
        ].sum() - penalty * np.count_nonzero(np.diff(sequence_path))
        assert path_score == best_scores.max()


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    languages = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    held_out_rows = [row for row in rows if row.held_out]
    assert len(rows) == len(languages) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert sum(
        row.lang_pred == languages[row.doc_id] for row in held_out_rows
    ) >= 0.98 * len(held_out_rows)


def test_segments_multilingual_text_at_language_boundaries(spark, model):
    rng = Random(10)
    text = "\U0001f600 1. "
    expected_spans = []
    for lang, num_words in [("aa", 15), ("bb", 60), ("el", 1), ("zh", 3), ("aa", 15)]:
        segment = generate_random_text(rng, num_words, ALPHABETS[lang])
        expected_spans.append((len(text), len(text) + len(segment), lang))
        text += segment + ("" if lang == "el" else ". ")
    (prediction,) = identify(spark, model, [text])
    assert (prediction.lang, prediction.spans) == ("bb", expected_spans)
    assert 0.5 < prediction.score < 0.75


def test_switch_penalty_prevents_separate_span_for_loanword(spark, model):
    sentence = generate_random_text(Random(11), 10, ALPHABETS["aa"])
    texts = [f"{sentence} ZOUR {sentence}"]
    assert [span.lang for span in identify(spark, model, texts)[0].spans] == ["aa"]
    low_penalty_prediction = identify(spark, model, texts, switch_penalty=1)[0]
    assert [span.lang for span in low_penalty_prediction.spans] == ["aa", "bb", "aa"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = ½ \U0001f600", "привет"]
    for text, prediction in zip(texts, identify(spark, model, texts), strict=True):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in ALPHABETS and 0 < prediction.score <= 1
        else:
            assert tuple(prediction) == ("und", 0, [])
    assert prediction.score == pytest.approx(1 / len(ALPHABETS), abs=0.2)


def test_empty_tables(spark, model):
    assert identify(spark, model, []) == []
    untrained_model = fit_language_model(create_documents_df(spark, []))
    assert identify(spark, untrained_model, ["words"]) == [("und", 0, [])]
