"""PII detection and redaction with boosted trees, using only built-in DataFrame functions.

High-recall generators produce overlapping candidate spans, boosted trees score each on its format
and context, and per-kind thresholds select the spans to redact. The trees are compiled to SQL
expressions, so a corpus is scanned in one pass inside the JVM, without a shuffle.
"""

from __future__ import annotations

import codecs
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    concat_ws,
    create_map,
    decode,
    encode,
    exists,
    expr,
    format_string,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from cabstand.llm.boosting import BoostedTrees, fit_trees
from cabstand.llm.columns import bind_once, prefix_scan, text_or_empty
from cabstand.llm.pii_candidates import PII_KINDS, generate_candidates

# One in this many annotated texts is held out from training for calibration.
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class PiiModel:
    """Calibrated boosted trees over ``feature_count`` features, with a threshold per PII kind."""

    trees: BoostedTrees
    feature_count: int
    thresholds: Mapping[str, float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a ``spans`` column with the PII detected in each full text, ordered by position.

        A span has ``kind``, ``start`` and exclusive ``end`` in code points, ``probability`` and
        ``certain``. Spans marked ``certain`` pass strict format validation and are always included.
        Others are included if they meet their threshold and are not nested in another selected
        span; among spans with equal offsets, the most probable is kept. Rows are processed
        independently, and a null or empty text has no spans.
        """
        features = [f"span.features[{index}]" for index in range(self.feature_count)]
        scored_sql = f"""transform(spans, span -> struct(
            span.kind AS kind, span.start AS start, span.end AS end,
            {self.trees.sql(features)} AS probability, span.certain AS certain))"""
        thresholds = create_map(*map(lit, chain.from_iterable(self.thresholds.items())))
        selected = F.filter(
            expr(scored_sql),
            lambda span: span["certain"]
            | (span["probability"] >= thresholds[span["kind"]]),
        )
        candidates_df = docs.withColumn("spans", generate_candidates(text_or_empty()))
        return candidates_df.withColumn("spans", _drop_nested_spans(selected))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Add ``spans`` as in ``find`` and replace each in ``text`` with a tag such as [EMAIL].

        Offsets refer to the original text. A null text stays null.
        """
        text, spans = col("text"), col("spans")
        redacted = when(size(spans) > 0, _redact_spans(text, spans)).otherwise(text)
        return self.find(docs).withColumn("text", redacted)


def fit_pii_model(
    annotated_df: DataFrame,
    false_negative_cost: float = 2.0,
    max_candidates: int = 100_000,
) -> PiiModel:
    """Train a PII model on ``text`` and its ground-truth ``spans`` (``kind``, ``start``, ``end``).

    Uses at most ``max_candidates`` candidates, sampled by hash. Each kind's threshold minimises
    the misclassification cost on held-out texts, where a missed span costs ``false_negative_cost``
    times as much as a false positive. Null texts and spans are treated as empty. If there are no
    candidates, the model detects only spans marked ``certain``.
    """
    text = text_or_empty()
    candidates_df = annotated_df.select(
        xxhash64(text).alias("draw"), "spans", inline_outer(generate_candidates(text))
    ).filter(col("kind").isNotNull())
    matches_annotation = exists(
        "spans",
        lambda span: (span["kind"] == col("kind"))
        & (span["start"] == col("start"))
        & (span["end"] == col("end")),
    )
    rows = (
        candidates_df.select(
            "draw", "start", "kind", "features", matches_annotation.alias("label")
        )
        .orderBy("draw", "start", "features", "label")
        .take(max_candidates)
    )
    if not rows:
        return PiiModel(BoostedTrees((0.0,)), 0, dict.fromkeys(PII_KINDS, 1.0))

    text_hashes, _, kinds, features, labels = map(np.array, zip(*rows, strict=True))
    labels, held_out = labels.astype(bool), text_hashes % _CALIBRATION_FOLDS == 0
    trees = fit_trees(features[~held_out], labels[~held_out])
    kinds, features, labels = kinds[held_out], features[held_out], labels[held_out]
    trees = trees.calibrated(features, labels)
    probabilities = trees.probabilities(features)
    thresholds = {
        kind: _select_min_cost_threshold(
            probabilities[kinds == kind], labels[kinds == kind], false_negative_cost
        )
        for kind in PII_KINDS
    }
    return PiiModel(trees, features.shape[1], thresholds)


def _select_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties towards the perfect-calibration optimum."""
    thresholds = np.arange(1, 100) / 100
    thresholds = thresholds[
        np.argsort(np.abs(thresholds - 1 / (1 + false_negative_cost)), kind="stable")
    ]
    predicted = probabilities >= thresholds[:, None]
    costs = (predicted & ~labels).sum(axis=1) + false_negative_cost * (
        ~predicted & labels
    ).sum(axis=1)
    return float(thresholds[costs.argmin()])


def _drop_nested_spans(spans: Column) -> Column:
    def sort_key(span: Column) -> Column:
        keys = [span["start"], -span["end"], ~span["certain"], -span["probability"]]
        return struct(
            *(key.alias(f"key{n}") for n, key in enumerate(keys)), span.alias("span")
        )

    def should_keep(span: Column, prev_max_end: Column) -> Column:
        return span["certain"] | (span["end"] > zeroifnull(prev_max_end))

    def keep_outermost(sorted_spans: Column) -> Column:
        return bind_once(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: should_keep(span, get(max_ends, i - 1))
            ),
        )

    return bind_once(sort_array(transform(spans, sort_key))["span"], keep_outermost)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags, slicing fixed-width UTF-32 for constant-time offset lookups."""

    def assemble(encoded: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any in the text itself.
            bom = lit(codecs.BOM_UTF32_BE)
            return decode(
                concat(bom, encoded.substr(4 * start + 1, 4 * (end - start))), "UTF-32"
            )

        def redact_segment(span: Column, i: Column) -> Column:
            prev_max_end = zeroifnull(get(max_ends, i - 1))
            tag = format_string("[%s]", upper(span["kind"]))
            return when(
                span["end"] > prev_max_end,
                concat(slice_text(prev_max_end, span["start"]), tag),
            )

        suffix = slice_text(array_max(max_ends), length(text))
        return concat_ws("", transform(spans, redact_segment), suffix)

    return bind_once(
        encode(text, "UTF-32"),
        lambda encoded: bind_once(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: assemble(encoded, max_ends),
        ),
    )
