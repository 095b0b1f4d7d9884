"""Quality scoring with a factorisation machine over word, structure and metadata features.

Every feature has a linear weight and a latent vector, and the interaction of two features is the
dot product of their vectors (Rendle, "Factorization Machines", 2010). This lets the model learn,
for example, that a low ratio of distinct words is normal in a long text but not in a short one. The
pairwise term is half the difference between the vectors' squared sum and their sum of squares, so
it can be computed in linear time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    floor,
    lit,
    log2,
    octet_length,
    right,
    rtrim,
    xxhash64,
)

from cabstand.llm import batches, gradients
from cabstand.llm.columns import text_or_empty
from cabstand.llm.training import SampleLimits, sample_labelled_docs
from cabstand.llm.words import hash_buckets, hash_words, byte_mask, split_words

WORD_BITS = 16
METADATA_BITS = 12
# Character classes whose per-word frequencies are used as structural features.
CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#$%&*+<=>@\\^_{}~",
    b"|",
    b"!?",
    b".",
    b",;:",
    b"\n",
)

# Each statistic is interpolated between two adjacent knots, so its effect can be non-linear.
_NUM_KNOTS = 12
_NUM_STATISTICS = len(CHARACTER_CLASSES) + 5
_METADATA_OFFSET = 2**WORD_BITS
_KNOT_OFFSET = _METADATA_OFFSET + 2**METADATA_BITS
NUM_FEATURES = _KNOT_OFFSET + _NUM_STATISTICS * _NUM_KNOTS

_STEPS = 400
_RATE = 0.1
_DECAY = 0.02
_INITIAL_SPREAD = 0.02
_FEATURE_SCHEMA = "features array<int>, values array<float>"


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: row ``i`` has distinct ``features[bounds[i]:bounds[i + 1]]`` and their values."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_ids: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        lengths = self.bounds[row_ids + 1] - self.bounds[row_ids]
        indices = batches.ranges(self.bounds[row_ids], lengths)
        return SparseRows(
            self.features[indices],
            self.values[indices],
            batches.lengths_to_offsets(lengths),
        )


@dataclass(frozen=True)
class QualityModel:
    """Factorisation machine with a global bias and per-feature weights and latent factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: Column | str, metadata: Sequence[Column] = ()) -> Column:
        """Return the probability that the full text is high quality.

        ``metadata`` must match the expressions used in training. A null text is treated as empty,
        and a null metadata value as its own category.
        """
        return batches.make_text_udf(self.score_batch, "double")(
            text, _hash_metadata(metadata)
        )

    def score_batch(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        """Compute ``score`` for Arrow arrays of texts and their hashed metadata."""
        return pa.array(gradients.sigmoid(self.margins(describe(texts, metadata))[0]))

    def margins(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds, and its summed scaled latent vectors as (factor, row)."""
        scaled_factors = (
            np.ascontiguousarray(self.factors.take(rows.features, axis=0).T)
            * rows.values
        )
        factor_sums = batches.sum_segments(scaled_factors, rows.bounds)
        linear_term = batches.sum_segments(
            self.weights[rows.features] * rows.values, rows.bounds
        )
        sum_of_squares = batches.sum_segments(
            (scaled_factors**2).sum(axis=0), rows.bounds
        )
        return (
            self.bias
            + linear_term
            + ((factor_sums**2).sum(axis=0) - sum_of_squares) / 2,
            factor_sums,
        )


def text_metadata() -> list[Column]:
    """Return metadata available in any corpus: a size bucket and a terminal punctuation flag."""
    text = text_or_empty()
    last_char = right(rtrim(text), lit(1))
    return [floor(log2(octet_length(text) + 1)), last_char.isin(".", "!", "?")]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    rank: int = 8,
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> QualityModel:
    """Train on a sample, capped by ``limits``, of the ``docs`` labelled 1 or 0 in ``labels``.

    ``metadata`` holds categorical expressions on ``docs``, such as a media type. See
    ``sample_labelled_docs`` for how null, duplicate and conflicting rows are handled. With no
    labels every score is 0.5, and with a single class all scores are biased towards it.
    """
    docs = docs.select("doc_id", "text", _hash_metadata(metadata).alias("metadata"))
    features = batches.make_text_udf(_extract_features, _FEATURE_SCHEMA)(
        "text", "metadata"
    )
    examples_df = (
        sample_labelled_docs(docs, labels, limits)
        .withColumn("described", features)
        .select("digest", "label", "weight", "described.*")
    )
    return fit_factorization_machine(
        examples_df.toArrow(), rank, np.random.default_rng(seed)
    )


def fit_factorization_machine(
    examples: pa.Table, rank: int, rng: np.random.Generator
) -> QualityModel:
    """Minimise the weighted logistic loss on featurised ``examples`` with mini-batch Adagrad."""
    features, offsets = batches.flatten_list_array(examples["features"])
    matrix = SparseRows(
        features, batches.flatten_list_array(examples["values"])[0], offsets
    )
    labels = examples["label"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    digest_order = np.argsort(examples["digest"].to_numpy())

    # Features absent from the training data keep a zero vector, and so have no effect.
    initial_factors = np.zeros((NUM_FEATURES, rank), np.float32)
    seen_features = batches.distinct(features)
    initial_factors[seen_features] = rng.normal(
        0, _INITIAL_SPREAD, (len(seen_features), rank)
    )
    factors = gradients.Adagrad(initial_factors, _RATE, _DECAY)
    weights = gradients.Adagrad(np.zeros(NUM_FEATURES, np.float32), _RATE, _DECAY)
    bias = gradients.prior_log_odds(labels, sample_weights)
    model = QualityModel(bias, weights.values, factors.values)

    for batch_indices in gradients.iter_minibatches(len(labels), _STEPS, rng):
        example_ids = digest_order[batch_indices]
        batch = matrix.take(example_ids)
        margins, factor_sums = model.margins(batch)
        errors = (gradients.sigmoid(margins) - labels[example_ids]) * sample_weights[
            example_ids
        ]
        active_features, inverse = np.unique(batch.features, return_inverse=True)
        row_ids = batches.offsets_to_segment_ids(batch.bounds)
        linear_grads = errors[row_ids] * batch.values
        # A latent vector's gradient is proportional to the sum of the row's other scaled vectors.
        other_sums = (
            factor_sums[:, row_ids] - factors.values[batch.features].T * batch.values
        )
        factors.step(
            np.column_stack(
                [np.bincount(inverse, linear_grads * sums) for sums in other_sums]
            ),
            active_features,
        )
        weights.step(np.bincount(inverse, linear_grads), active_features)
    return model


def describe(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Featurise full texts into an L2-normalised hashed bag of words, structure and metadata."""
    words, word_offsets = split_words(texts)
    word_counts = np.maximum(np.diff(word_offsets), 1)
    token_keys = batches.offsets_to_segment_ids(word_offsets) << 32 | hash_buckets(
        hash_words(words), WORD_BITS
    )
    word_keys, counts = np.unique(token_keys, return_counts=True)
    word_rows = word_keys >> 32
    term_freqs = counts / word_counts[word_rows]

    data, byte_offsets = batches.to_byte_buffer(texts)
    class_positions = (
        np.flatnonzero(byte_mask(data, char_class)) for char_class in CHARACTER_CLASSES
    )
    rates = [
        np.diff(np.searchsorted(positions, byte_offsets)) / word_counts
        for positions in class_positions
    ]
    statistics = np.column_stack(
        [
            *(np.sqrt(rate / (1 + rate)) for rate in rates),
            np.log2(1 + np.diff(word_offsets)) / 14,
            np.diff(byte_offsets) / word_counts / 16,
            np.bincount(word_rows, minlength=len(texts)) / word_counts,
            np.sqrt(np.bincount(word_rows, term_freqs**2, len(texts))),
            np.sqrt(
                batches.sum_segments(~batches.is_run_start(token_keys), word_offsets)
                / word_counts
            ),
        ]
    )
    knots, fractions = np.divmod(np.minimum(statistics, 1 - 1e-9) * (_NUM_KNOTS - 1), 1)
    knots = (
        _KNOT_OFFSET + _NUM_KNOTS * np.arange(_NUM_STATISTICS) + knots.astype(np.int64)
    )
    knot_keys = (np.arange(len(texts))[:, None] << 32 | knots).ravel()

    metadata_features, metadata_offsets = batches.flatten_list_array(metadata)
    metadata_features = _METADATA_OFFSET + hash_buckets(
        metadata_features.view(np.uint64), METADATA_BITS
    )
    metadata_keys = batches.distinct(
        batches.offsets_to_segment_ids(metadata_offsets) << 32 | metadata_features
    )

    keys = np.concatenate([word_keys, knot_keys, knot_keys + 1, metadata_keys])
    values = [
        np.sqrt(term_freqs),
        1 - fractions.ravel(),
        fractions.ravel(),
        np.ones(len(metadata_keys)),
    ]
    sort_order = np.argsort(keys, kind="stable")
    return SparseRows(
        (keys[sort_order] & 0xFFFFFFFF).astype(np.int32),
        np.concatenate(values, dtype=np.float32)[sort_order],
        np.searchsorted(keys[sort_order], np.arange(len(texts) + 1) << 32),
    )


def _extract_features(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    rows = describe(texts, metadata)
    return batches.to_struct_array(
        features=batches.to_list_array(rows.features, rows.bounds),
        values=batches.to_list_array(rows.values, rows.bounds),
    )


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = (xxhash64(lit(index), value) for index, value in enumerate(metadata))
    return array(*hashes).cast("array<long>")
