"""Toxicity scoring with a linear classifier over character n-grams with naive Bayes scaling.

A text's features are the n-grams in its words, each scaled by its log-count ratio between toxic
and clean texts (Wang and Manning, "Baselines and Bigrams", 2012). The scaling lowers the effective
regularisation penalty on discriminative n-grams, and character n-grams also match inflected and
misspelt insults. An n-gram that occurs in a second and third distinct word of a text produces
additional features, which distinguish a recurring stem from a coincidental match.

With few labels, many n-grams appear discriminative by chance and would cause overfitting, so
n-grams with weaker statistical evidence are shrunk more strongly.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, log, when

from cabstand.llm import batches, gradients
from cabstand.llm.training import SampleLimits, sample_labelled_docs
from cabstand.llm.words import character_ngrams, split_words

NGRAM_LENGTHS = range(3, 7)
HASH_BITS = 21
OCCURRENCE_LEVELS = 3
MAX_FEATURES = 4_096
# Minimum G-test statistic for an n-gram's association with the label to count as significant.
MIN_EVIDENCE = 8.0

_SMOOTHING = 1.0
_STEPS, _RATE, _PENALTY = 2_000, 0.2, 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """The selected hashed n-grams, with their log-count ratios and regression weights."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score a full text's toxicity from 0 to 1. Null and empty texts use only the bias term."""
        return batches.make_text_udf(self.score_batch, "double")(text)

    def score_batch(self, texts: pa.Array) -> pa.Array:
        """Compute ``score`` for an Arrow array of texts."""
        features, bounds = extract_ngram_features(texts, self.ngrams)
        margins = (
            batches.sum_segments((self.ratios * self.weights)[features], bounds)
            + self.bias
        )
        return pa.array(gradients.sigmoid(margins))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    false_negative_cost: float = 3.0,
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> ToxicityModel:
    """Train on a sample, capped by ``limits``, of the ``docs`` labelled 0 or 1 in ``labels``.

    Spark counts the n-grams and selects the ``MAX_FEATURES`` most discriminative. Only those are
    collected for the regression, which weights toxic texts by ``false_negative_cost`` relative to
    clean ones. See ``sample_labelled_docs`` for how null, duplicate and conflicting rows are
    handled. With no labels every score is 0.5; with a single class all scores are biased toward it.
    """
    sample = sample_labelled_docs(docs.select("doc_id", "text"), labels, limits)
    top_ngrams = _select_top_ngrams(sample).toArrow().sort_by("ngram")
    ngrams = top_ngrams["ngram"].to_numpy()
    ratios = top_ngrams["ratio"].to_numpy()

    def featurize(texts: pa.Array) -> pa.Array:
        features, bounds = extract_ngram_features(texts, ngrams)
        return batches.to_list_array(features.astype(np.int16), bounds)

    features = batches.make_text_udf(featurize, "array<short>")("text").alias(
        "features"
    )
    weight = (col("weight") * F.pow(lit(false_negative_cost), "label")).alias("weight")
    examples = (
        sample.select("digest", "label", weight, features).toArrow().sort_by("digest")
    )
    shrinkage = 1 - MIN_EVIDENCE / top_ngrams["evidence"].to_numpy()
    weights, bias = _fit_logistic_regression(
        examples, ratios * shrinkage, np.random.default_rng(seed)
    )
    return ToxicityModel(ngrams, ratios, weights * shrinkage, bias)


def extract_ngram_features(
    texts: pa.Array, vocab: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature IDs as a flat array, with per-text offsets.

    If ``vocab`` is given, only features in it are returned, as indices into ``vocab``. Each n-gram
    has ``OCCURRENCE_LEVELS`` consecutive feature IDs, for its first, second and later occurrences
    in a text's distinct words. Leading and trailing punctuation is stripped from words.
    """
    words, text_bounds = split_words(texts)
    raw_encoded = words.dictionary_encode()
    stripped = [
        word.strip(string.punctuation)
        for word in batches.decode_strings(raw_encoded.dictionary)
    ]
    encoded = (
        pa.array(stripped, pa.large_string())
        .dictionary_encode()
        .take(raw_encoded.indices)
    )
    ngrams, bounds = character_ngrams(
        batches.decode_strings(encoded.dictionary), NGRAM_LENGTHS, HASH_BITS
    )
    if vocab is not None:
        ngrams, bounds = _filter_segments(vocab // OCCURRENCE_LEVELS, ngrams, bounds)

    text_word_keys = batches.distinct(
        batches.offsets_to_segment_ids(text_bounds) << 32 | encoded.indices.to_numpy()
    )
    word_ids = text_word_keys & 0xFFFFFFFF
    counts = np.diff(bounds)[word_ids]
    word_ngrams = ngrams[batches.ranges(bounds[word_ids], counts)]
    pairs = np.sort(
        np.repeat(text_word_keys - word_ids, counts) | OCCURRENCE_LEVELS * word_ngrams
    )
    for _ in range(1, OCCURRENCE_LEVELS):
        pairs += ~batches.is_run_start(pairs)
    pairs = pairs[batches.is_run_start(pairs)]
    features = pairs & 0xFFFFFFFF
    bounds = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    if vocab is None:
        return features, bounds
    features, bounds = _filter_segments(vocab, features, bounds)
    return np.searchsorted(vocab, features), bounds


def _filter_segments(
    allowed: np.ndarray, values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    indices = np.flatnonzero(np.isin(values, allowed, kind="table"))
    return values[indices], np.searchsorted(indices, bounds)


def _count_ngrams(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each n-gram's document frequency in the clean and toxic texts of a partition."""
    counts = np.zeros((OCCURRENCE_LEVELS * 2**HASH_BITS, 2), np.int32)
    for batch in record_batches:
        for rows in batches.iter_slices(batch["text"]):
            ngrams, bounds = extract_ngram_features(batch["text"][rows])
            labels = np.repeat(batch["label"][rows].to_numpy(), np.diff(bounds))
            np.add.at(counts.ravel(), 2 * ngrams + labels, np.int32(1))
    seen = np.flatnonzero(counts.view(np.int64))
    yield pa.record_batch(
        {"ngram": seen, "clean": counts[seen, 0], "toxic": counts[seen, 1]}
    )


def _select_top_ngrams(sample: DataFrame) -> DataFrame:
    """Select the n-grams most associated with toxicity by G-test, with their log-count ratios."""
    batches.limit_batch_bytes(sample.sparkSession)
    label_counts = dict(sample.groupBy("label").count().collect())
    total_clean = lit(label_counts.get(0, 0))
    total_toxic = lit(label_counts.get(1, 0))
    texts = sample.select("text", "label")
    counts = texts.mapInArrow(_count_ngrams, "ngram long, clean int, toxic int")
    n_clean, n_toxic = F.sum("clean"), F.sum("toxic")

    def log_likelihood(*cells: Column) -> Column:
        return sum(when(n > 0, n * log(n / sum(cells))).otherwise(0) for n in cells)

    g_statistic = 2 * (
        log_likelihood(n_clean, n_toxic)
        + log_likelihood(total_clean - n_clean, total_toxic - n_toxic)
        - log_likelihood(total_clean, total_toxic)
    )
    ratio = log((n_toxic + _SMOOTHING) / (total_toxic + 2 * _SMOOTHING)) - log(
        (n_clean + _SMOOTHING) / (total_clean + 2 * _SMOOTHING)
    )
    return (
        counts.groupBy("ngram")
        .agg(g_statistic.alias("evidence"), ratio.alias("ratio"))
        .filter((col("evidence") >= MIN_EVIDENCE) & (col("ratio") > 0))
        .orderBy(desc("evidence"), "ngram")
        .limit(MAX_FEATURES)
    )


def _fit_logistic_regression(
    examples: pa.Table, ratios: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression on the scaled features."""
    features, bounds = batches.flatten_list_array(examples["features"])
    labels = examples["label"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    decay = _PENALTY * min(1, gradients.BATCH_SIZE / max(len(labels), 1))
    weights = gradients.Adagrad(np.zeros(len(ratios)), _RATE, decay)
    bias = gradients.Adagrad(
        np.array([gradients.prior_log_odds(labels, sample_weights)]), _RATE
    )
    lengths = np.diff(bounds)
    for rows in gradients.iter_minibatches(len(labels), _STEPS, rng):
        batch_features = features[batches.ranges(bounds[rows], lengths[rows])]
        terms = (ratios * weights.values)[batch_features]
        margins = (
            batches.sum_segments(terms, batches.lengths_to_offsets(lengths[rows]))
            + bias.values
        )
        errors = (gradients.sigmoid(margins) - labels[rows]) * sample_weights[rows]
        weights.step(
            ratios
            * np.bincount(batch_features, np.repeat(errors, lengths[rows]), len(ratios))
        )
        bias.step(errors.sum())
    return weights.values, float(bias.values[0])
