"""Language identification with span-level labels for mixed-language texts.

A word's candidate languages are those written in its script. Each candidate scores the word by
its character n-grams, and the Viterbi algorithm finds the best label sequence for the whole text,
with a penalty for every language switch. As a result, a loanword takes the language of its
sentence, while a quoted sentence gets its own span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cabstand.llm import batches
from cabstand.llm.scripts import SCRIPT_COUNT, TokenizedBatch, tokenize_by_script
from cabstand.llm.viterbi import decode_best_paths
from cabstand.llm.words import character_ngrams

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NGRAM_LENGTHS = range(1, 5)
HASH_BITS = 16
# A language is a candidate for a script if at least this fraction of its letters use that script.
MIN_SCRIPT_SHARE = 0.02
SWITCH_PENALTY = 12.0

# Fixed-point units per nat. Integer scores keep path scores exact and the model small.
_SCORE_SCALE = 64
_EXCLUDED_SCORE = -(2**24)
_POOLED_WEIGHT = 0.01
_NGRAM_BUCKETS = 2**HASH_BITS
_RESULT_SCHEMA = "lang string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language scores for hashed n-grams, and a mask of candidate languages per script."""

    languages: tuple[str, ...]
    ngram_scores: np.ndarray
    candidates: np.ndarray

    def identify(
        self, text: Column | str, switch_penalty: float = SWITCH_PENALTY
    ) -> Column:
        """Return a struct column with the ``lang``, ``score`` and ``spans`` of each full text.

        Spans are half-open code point ranges covering their first through last letter. ``lang`` is
        the language with the most letters, with ties broken by name. ``score`` is its fraction of
        the letters, each weighted by the probability of its span's language. ``switch_penalty`` is
        in nats. Null texts and texts without letters return ``und`` with score 0 and no spans.
        """
        kernel = partial(
            self.identify_batch, penalty=round(switch_penalty * _SCORE_SCALE)
        )
        slice_bytes = 4 * batches.SLICE_BYTES // max(len(self.languages), 4)
        return batches.make_text_udf(kernel, _RESULT_SCHEMA, slice_bytes)(text)

    def identify_batch(self, texts: pa.Array, penalty: int) -> pa.StructArray:
        """Compute the ``identify`` result for an Arrow array of texts."""
        words = tokenize_by_script(
            texts if self.languages else pa.nulls(len(texts), pa.string())
        )
        scores = self._word_scores(words).take(words.entries, axis=0)
        span_starts, labels = decode_best_paths(scores, words.bounds, penalty)
        word_offsets = np.append(span_starts, len(scores))
        span_offsets = span_starts.searchsorted(words.bounds)

        span_scores = batches.sum_segments(scores.T, word_offsets) / _SCORE_SCALE
        confidence = 1 / np.exp(span_scores - span_scores.max(axis=0)).sum(axis=0)
        letter_counts = batches.sum_segments(words.ends - words.starts, word_offsets)
        lang_totals = np.zeros((len(texts), scores.shape[1], 2))
        indices = batches.offsets_to_segment_ids(span_offsets), labels
        np.add.at(
            lang_totals,
            indices,
            np.column_stack([letter_counts, letter_counts * confidence]),
        )
        total_letters = lang_totals[..., 0].sum(axis=1)
        best_lang = lang_totals[..., 0].argmax(axis=1)

        names = pa.array([*self.languages, UNDETERMINED])
        spans = batches.to_struct_array(
            start=words.starts[span_starts],
            end=words.ends[word_offsets[1:] - 1],
            lang=names.take(labels),
        )
        return batches.to_struct_array(
            lang=names.take(
                np.where(total_letters > 0, best_lang, len(self.languages))
            ),
            score=lang_totals[np.arange(len(texts)), best_lang, 1]
            / np.maximum(total_letters, 1),
            spans=batches.to_list_array(spans, span_offsets),
        )

    def _word_scores(self, words: TokenizedBatch) -> np.ndarray:
        """Return scores by distinct word and language, relative to the word's best candidate.

        A word whose script has no candidate language scores zero for every language.
        """
        ngrams, offsets = character_ngrams(words.spellings, NGRAM_LENGTHS, HASH_BITS)
        scores = batches.sum_segments(self.ngram_scores.take(ngrams, axis=1), offsets)
        is_candidate = self.candidates.take(words.scripts, axis=1)
        scores -= scores.max(axis=0, where=is_candidate, initial=-np.inf)
        masked_scores = np.where(
            is_candidate, np.maximum(scores, _EXCLUDED_SCORE), _EXCLUDED_SCORE
        )
        return np.ascontiguousarray(
            (masked_scores * is_candidate.any(axis=0)).T, np.int32
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram and script counts of every ``text`` with a non-null ``lang``.

    Counts are pre-aggregated in each task, so only a fixed-size table per language is shuffled.
    Duplicate rows are counted each time. A model with no languages labels every text ``und``.
    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages, which bounds the model size.
    """
    labelled = docs.select("text", "lang").filter(col("lang").isNotNull())
    language_rows = labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    languages = sorted(row.lang for row in language_rows)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")

    batches.limit_batch_bytes(docs.sparkSession)
    partial_counts = labelled.mapInArrow(
        partial(_count_features, languages), "cell long, count double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((max(len(languages), 1), _NGRAM_BUCKETS + SCRIPT_COUNT))
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    # Smooth with the pooled frequencies so that an unseen n-gram does not favour any language.
    frequencies = _normalize_rows(counts[:, :_NGRAM_BUCKETS])
    pooled = frequencies.mean(axis=0) + 1 / _NGRAM_BUCKETS
    scores = (
        _SCORE_SCALE
        * np.log(frequencies / pooled + _POOLED_WEIGHT)
        / len(NGRAM_LENGTHS)
    )
    candidates = _normalize_rows(counts[:, _NGRAM_BUCKETS:]) >= MIN_SCRIPT_SHARE
    return LanguageModel(tuple(languages), scores.round().astype(np.int16), candidates)


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _count_features(
    languages: list[str], record_batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram and per-script letter counts as a sparse matrix by language."""
    counts = np.zeros((len(languages), _NGRAM_BUCKETS + SCRIPT_COUNT))
    for batch in record_batches:
        for language in batch["lang"].unique():
            lang_counts = counts[languages.index(language.as_py())]
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in batches.iter_slices(texts):
                words = tokenize_by_script(texts[row_slice])
                ngrams, offsets = character_ngrams(
                    words.spellings, NGRAM_LENGTHS, HASH_BITS
                )
                ngram_weights = np.repeat(np.bincount(words.entries), np.diff(offsets))
                letter_counts = np.bincount(words.entries, words.ends - words.starts)
                lang_counts[:_NGRAM_BUCKETS] += np.bincount(
                    ngrams, ngram_weights, _NGRAM_BUCKETS
                )
                lang_counts[_NGRAM_BUCKETS:] += np.bincount(
                    words.scripts, letter_counts, SCRIPT_COUNT
                )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": nonzero_indices, "count": counts.ravel()[nonzero_indices]}
    )
