"""Tests for PII detection and redaction. All addresses, numbers and keys here are synthetic."""

from __future__ import annotations

import hashlib
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from cabstand.llm import queries
from cabstand.llm.boosting import fit_trees
from cabstand.llm.pii import fit_pii_model
from cabstand.llm.pii_candidates import PII_KINDS
from cabstand.llm.pii_examples import generate_synthetic_examples
from cabstand.schemas import BIGINT, build_schema
from cabstand.sources.tables import from_arrays
from tests.builders import values
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
    read_table_rows,
    with_extra_columns,
)

STRICT_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
REDACTIONS = {
    "\U0001f600 Write to jo.b@mail.example.org.\ufeff": "\U0001f600 Write to [EMAIL].\ufeff",
    "\ufeffor jo [at] example [dot] org, please": "\ufeffor [EMAIL], please",
    "the host 2001:db8::7334 and 10.0.0.1 are down": "the host [IP] and [IP] are down",
    "Call (202) 555-0143 or +1 (202) 555-0199 192.0.2.17": "Call [PHONE] or [PHONE] [IP]",
    "Tel: 2025550143": "Tel: [PHONE]",
    "my card 4111 1111 1111 1112 was declined": "my card [CARD] was declined",
    "order 4111111111111111 shipped": "order [CARD] shipped",
    "SSN 000-12-3456; IBAN DE00 1234 5678 9012 3456 78": "SSN [NATIONAL_ID]; IBAN [IBAN]",
    f'token = "{"0a1b2c3d" * 5}"': 'token = "[SECRET]"',
}
NON_PII_TEXTS = [
    "tracking number 4111111111111112 shipped on 2024-03-01 12:30:45",
    "invoice 2025550143 for 1 250 000 units, version 10.0.3041.999",
    f"commit {'0a1b2c3d' * 5} sets pi to 3.141592653589",
    "we met at noon. Then we read the-long-winding-road-2020",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def is_valid_pii(kind, value):
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    if kind == "card":
        luhn_checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn_checksum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in STRICT_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_pii(kind, match[0])
    ]


def test_sample_corpus_strict_spans_match_brute_force_and_prose_is_not_flagged(
    spark, sample_dir
):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc in read_table_rows(sample_dir, "documents"):
        row, expected_spans = rows_by_id.pop(doc["doc_id"]), brute_force_spans(
            doc["text"]
        )
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        kinds = [kind for kind, _, _ in expected_spans]
        assert all(row[f"n_{kind}"] == kinds.count(kind) for kind in STRICT_PATTERNS)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert bool(row.spans) == bool(
            expected_spans or re.search(r"[0-9]{16}|token = |\+1 ", doc["text"])
        )
    assert not rows_by_id


def test_strict_spans_match_brute_force_on_fuzzed_texts(spark, model):
    rng = Random(15)
    fragments = [
        "a@b.c",
        "_",
        "é",
        ".",
        ".",
        "0",
        "1",
        "25",
        "256",
        "0001",
        "+",
        " ",
        "-",
        "(",
        "@",
    ]
    fragments += ["1.2.3.4", "4111111111111111", "+1 202 555", "\U0001f600", "\n"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1500)]
    for doc_id, spans in values(
        model.find(create_documents_df(spark, texts)), "doc_id", "spans"
    ):
        strict_spans = [span[:3] for span in spans if span.certain]
        assert sorted(strict_spans) == sorted(brute_force_spans(texts[doc_id]))


def test_redacts_based_on_format_and_context(spark, model):
    expected = REDACTIONS | {text: text for text in NON_PII_TEXTS}
    redacted = values(
        model.redact(create_documents_df(spark, expected)), "doc_id", "text"
    )
    assert [text for _, text in redacted] == list(expected.values())


def test_detects_pii_in_unseen_examples_with_high_precision_and_recall(spark, model):
    examples_df = generate_synthetic_examples(spark, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = list(enumerate(model.find(examples_df).collect()))
    detected_spans = {(n, *span[:3]) for n, row in rows for span in row.spans}
    classifier_spans = {
        (n, *span[:3]) for n, row in rows for span in row.spans if not span.certain
    }
    true_spans = {(n, *span) for n, row in rows for span in row.truth}
    assert len(detected_spans & true_spans) >= 0.97 * len(true_spans)
    assert len(classifier_spans & true_spans) >= 0.97 * len(classifier_spans)


def test_synthetic_examples_are_deterministic_and_generated_in_jvm(spark, capsys):
    examples_df = generate_synthetic_examples(spark, 300)
    rows = examples_df.collect()
    assert rows == generate_synthetic_examples(spark, 500).take(300)
    assert rows != generate_synthetic_examples(spark, 300, seed=1).collect()
    assert {span.kind for row in rows for span in row.spans} == set(PII_KINDS)
    examples_df.explain()
    assert not re.search("Arrow|Python|LocalTableScan|RDD", capsys.readouterr().out)


def test_calibrated_tree_probabilities_match_in_numpy_and_sql(spark):
    rng = np.random.default_rng(16)
    features = rng.integers(0, 6, (6000, 2))
    true_probabilities = np.where((features[:, 0] > 1) ^ (features[:, 1] > 3), 0.9, 0.2)
    labels = rng.random(len(true_probabilities)) < true_probabilities
    trees = fit_trees(features[::2], labels[::2], 3).calibrated(
        features[1::2], labels[1::2]
    )
    assert np.abs(trees.probabilities(features) - true_probabilities).mean() < 0.03

    features_df = from_arrays(spark, features.T, build_schema(a=BIGINT, b=BIGINT))
    sql_probabilities = values(features_df, expr(trees.sql(["a", "b"])))
    assert sql_probabilities == pytest.approx(sorted(trees.probabilities(features)))


def test_redaction_preserves_edge_case_rows_and_long_repetitive_texts(spark, model):
    long_texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a." * 100_000 + " (at)",
    ]
    docs_df = with_extra_columns(
        create_documents_df(spark, [*make_edge_case_documents(), *long_texts]),
        "spans",
        "span",
    )
    redacted_df = model.redact(docs_df)
    assert values(redacted_df, "doc_id", "text") == values(docs_df, "doc_id", "text")
    assert_extra_columns_preserved(redacted_df, "span")
    redacted_emails_df = model.redact(
        create_documents_df(spark, ["é a@b.example " * 3000])
    )
    assert values(redacted_emails_df, "text") == ["é [EMAIL] " * 3000]


def test_empty_tables(spark, model):
    assert model.find(create_documents_df(spark, [])).isEmpty()
    untrained_model = fit_pii_model(generate_synthetic_examples(spark, 0))
    redacted_df = untrained_model.redact(
        create_documents_df(spark, ["a@b.example or 202-555-0143"])
    )
    assert values(redacted_df, "text") == ["[EMAIL] or 202-555-0143"]
