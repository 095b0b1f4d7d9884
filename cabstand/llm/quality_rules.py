"""Quality filtering by weak supervision, using only DataFrame functions.

Each rule checks one text statistic and votes good or bad, or abstains. No labels are needed:
expectation-maximisation (EM) estimates each rule's accuracy on good and bad texts from the
agreement between rules (Dawid and Skene, 1979). A text is kept if its posterior probability of
being good is high enough, so a single unreliable rule cannot filter it out.

Spark counts how often each vote pattern occurs in the corpus. These counts, at most
``3 ** len(rules)`` of them, are sufficient statistics for the estimate.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    exp,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cabstand.llm.columns import WORD_PATTERN, bind_once, pack_row, text_or_empty, total
from cabstand.operators.skew import broadcast_if_small
from cabstand.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

_START_BITS = 32
# Matches from a word's first digit, symbol or pair of !/? characters to the end of the word.
_NOISY_WORD_SUFFIX_PATTERN = r"[0123456789#$%&*+/<=>@\\^_{|}~!?](?:(?<![!?])|[!?])\S*+"

# Priors for the EM estimates, each weighted as this many observed texts.
_PRIOR_PSEUDOCOUNT = 10
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.5
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class QualityRule:
    """SQL predicates on the ``add_text_statistics`` columns. The rule abstains if neither holds."""

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        """Return the rule's vote for each row. ``BAD`` takes precedence if both predicates hold."""
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


PROSE_RULES = (
    QualityRule("length", "n_words >= 50", "n_words < 10"),
    QualityRule(
        "word_length",
        "word_chars > 3 * n_words AND word_chars < 8 * n_words",
        "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    ),
    QualityRule(
        "symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words + 2"
    ),
    QualityRule(
        "letters", "n_letters > 0.9 * word_chars", "n_letters < 0.8 * word_chars - 40"
    ),
    QualityRule(
        "plain_words", "n_odd_words < 0.1 * n_words", "n_odd_words > 0.2 * n_words + 4"
    ),
    QualityRule(
        "capitals", "n_capitals < 0.15 * n_letters", "n_capitals > 0.3 * n_letters + 5"
    ),
    QualityRule(
        "exclamations",
        "n_exclamations < 0.05 * n_words",
        "n_exclamations > 0.2 * n_words + 2",
    ),
    QualityRule(
        "distinct_lines",
        "n_lines > 1 AND n_dup_lines = 0",
        "n_dup_lines > 0.4 * n_lines",
    ),
    QualityRule(
        "echoes", "n_echo_words < 0.05 * n_words", "n_echo_words > 0.2 * n_words + 2"
    ),
    QualityRule(
        "repetition",
        "n_repeat_words < 0.05 * n_words",
        "n_repeat_words > 0.5 * n_words",
    ),
    QualityRule(
        "vocabulary",
        "n_distinct_words > 3 * sqrt(n_words)",
        "n_distinct_words < 1.5 * sqrt(n_words)",
    ),
)


@dataclass(frozen=True)
class VoteModel:
    """The estimated fraction of good texts and each rule's accuracy on good and bad texts."""

    rules: tuple[QualityRule, ...]
    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def probability(self) -> Column:
        """Return the posterior probability that a text is good. Abstentions are ignored."""
        log_odds = lit(math.log(self.good_share / (1 - self.good_share)))
        weights = _vote_log_odds(
            np.array(self.accuracy_on_good), np.array(self.accuracy_on_bad)
        )
        for rule, good_weight, bad_weight in zip(self.rules, *weights, strict=True):
            log_odds += lit([float(bad_weight), 0.0, float(good_weight)])[
                rule.vote() - BAD
            ]
        return 1 / (1 + exp(-log_odds))

    def judge(self, stats_df: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Add the ``base_failed``, ``kept``, ``quality_probability`` and ``objections`` columns.

        ``objections`` lists the names of the rules that voted bad. A text that is too short or too
        repetitive is rejected regardless of the votes.
        """
        n_words = col("n_words")
        probability = self.probability()
        failed = (n_words < MIN_WORDS) | (
            100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
        )
        violated_rules = (when(rule.vote() == BAD, rule.name) for rule in self.rules)
        return stats_df.withColumns(
            {
                "base_failed": failed,
                "kept": ~failed & (probability >= min_probability),
                "quality_probability": probability,
                "objections": concat_ws(",", *violated_rules),
            }
        )


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Compute text statistics in one pass, fit the vote model on them and score each document.

    Returns every row, including duplicates, without ``text`` and with the columns added by
    ``add_text_statistics`` and ``VoteModel.judge``. Null and empty texts have no words and are
    rejected. Empty input produces empty output.
    """
    stats_df = materialize(add_text_statistics(docs).drop("text"), "text-statistics")
    return fit_vote_model(stats_df, rules).judge(stats_df, min_probability)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` marks as ``kept``, unchanged."""
    join_key = struct("doc_id", xxhash64("text").alias("content")).alias("identity")
    scored = score_quality(docs.select(join_key, "text"), rules, min_probability)
    rejected = scored.filter(~col("kept")).select("identity")
    rejected = broadcast_if_small(rejected, rejected.count())
    return (
        docs.select(pack_row(docs), join_key)
        .join(rejected, "identity", "anti")
        .select("row.*")
    )


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add count columns computed over each full text. All counts are 0 for a null text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_odd_words`` counts words with a digit, a symbol or consecutive ``!``/``?`` characters, and
    ``n_echo_words`` counts words equal to the previous word. Blank lines are ignored, and
    ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words`` counts words
    covered by a five-word window that occurs at least twice in the text.
    """
    text = text_or_empty()
    # Project intermediates as columns so that they are evaluated once, by generated code. Each
    # temporarily uses the name of an output column to avoid name collisions.
    words, lines, stripped, windows = map(
        col, ["n_words", "n_lines", "n_letters", "n_repeat_words"]
    )
    temp_cols = {
        "n_words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
        "n_lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        "n_letters": regexp_replace(text, f"[{string.ascii_lowercase} ]++", ""),
    }
    prepared = docs.withColumns(temp_cols).withColumn(
        "n_repeat_words", _sorted_window_hashes(words)
    )
    counts = _build_count_columns(text, words, lines, stripped, windows)
    counts_struct = struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    with_counts = prepared.withColumn("n_words", counts_struct)
    return with_counts.withColumns({name: col("n_words")[name] for name in counts})


def fit_vote_model(
    stats_df: DataFrame, rules: Sequence[QualityRule] = PROSE_RULES
) -> VoteModel:
    """Estimate the rules' accuracies from their votes on all rows of ``stats_df``."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"There must be 1 to {MAX_RULES} rules.")
    pattern = sum((rule.vote() - BAD) * 3**i for i, rule in enumerate(rules))
    pattern_counts = sorted(
        stats_df.groupBy(pattern.alias("pattern")).count().collect()
    )
    patterns, counts = np.array(pattern_counts, np.int64).reshape(-1, 2).T
    votes = patterns[:, None] // 3 ** np.arange(len(rules)) % 3 + BAD
    good_share, good_accuracy, bad_accuracy = _maximise_likelihood(votes, counts)
    return VoteModel(
        tuple(rules),
        good_share,
        tuple(good_accuracy.tolist()),
        tuple(bad_accuracy.tolist()),
    )


def _build_count_columns(
    text: Column, words: Column, lines: Column, stripped: Column, windows: Column
) -> dict[str, Column]:
    """Build the expression for each text statistic, keyed by output column name.

    ``stripped`` is the text with a-z and spaces removed, so the slow regexes scan less input.
    """

    def count_matches(pattern: str) -> Column:
        return regexp_count(stripped, lit(pattern))

    word_chars = length(concat_ws("", words))
    return {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_window_words(words, windows),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_echo_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_odd_words": regexp_count(text, lit(_NOISY_WORD_SUFFIX_PATTERN)),
        "n_letters": word_chars - count_matches(r"[^\p{L}\p{M}\s]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_exclamations": count_matches("!"),
    }


def _sorted_window_hashes(words: Column) -> Column:
    """Return a sorted array with one 64-bit key per word window.

    The high 32 bits are a hash of three of the window's words; the low 32 are its start index.
    """

    def encode_window(word: Column, i: Column) -> Column:
        window_hash = F.hash(
            word, words[i + WINDOW_WORDS // 2], words[i + (WINDOW_WORDS - 1)]
        )
        return shiftleft(window_hash.cast("long"), _START_BITS).bitwiseOR(i)

    first_words = F.slice(words, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0)))
    return sort_array(transform(first_words, encode_window))


def _count_repeated_window_words(words: Column, windows: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Only windows with matching hashes are expanded to text and re-sorted for exact comparison.
    """

    def has_duplicate_hash(window: Column, i: Column) -> Column:
        prev_xor, next_xor = (
            window.bitwiseXOR(get(windows, i + offset)) for offset in (-1, 1)
        )
        return (shiftright(prev_xor, _START_BITS) == 0) | (
            shiftright(next_xor, _START_BITS) == 0
        )

    def decode_window(window: Column) -> Column:
        start = window.bitwiseAND(2**_START_BITS - 1).cast("int")
        text = concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )
        return struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_window = get(sorted_windows, i - 1)
            next_window = get(sorted_windows, i + 1)
            return (window["text"] == prev_window["text"]) | (
                window["text"] == next_window["text"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return total(new_word_counts)

    candidates = transform(F.filter(windows, has_duplicate_hash), decode_window)
    return bind_once(
        bind_once(sort_array(candidates), find_duplicate_starts), count_covered_words
    )


def _vote_log_odds(
    good_accuracy: np.ndarray, bad_accuracy: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-odds contribution of each rule's good and bad votes.

    Contributions are clipped at 0 so that a vote never supports the opposite class.
    """
    good_weights = np.log(good_accuracy / (1 - bad_accuracy))
    bad_weights = np.log((1 - good_accuracy) / bad_accuracy)
    return np.maximum(good_weights, 0), np.minimum(bad_weights, 0)


def _maximise_likelihood(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    def smoothed_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_PSEUDOCOUNT * prior) / (trials + _PRIOR_PSEUDOCOUNT)

    voted_good = votes == GOOD
    voted_bad = votes == BAD
    voted = votes != ABSTAIN
    n_good = n_bad = np.zeros(len(counts))
    for _ in range(_MAX_ITERATIONS):
        good_share = smoothed_rate(
            n_good.sum(), n_good.sum() + n_bad.sum(), _PRIOR_GOOD_SHARE
        )
        good_accuracy = smoothed_rate(
            n_good @ voted_good, n_good @ voted, _PRIOR_ON_GOOD
        )
        bad_accuracy = smoothed_rate(n_bad @ voted_bad, n_bad @ voted, _PRIOR_ON_BAD)

        good_weights, bad_weights = _vote_log_odds(good_accuracy, bad_accuracy)
        log_odds = (
            np.log(good_share / (1 - good_share))
            + voted_good @ good_weights
            + voted_bad @ bad_weights
        )
        expected_good = counts / (1 + np.exp(-log_odds))
        if np.abs(expected_good - n_good).sum() <= _TOLERANCE * expected_good.sum():
            break
        n_good = expected_good
        n_bad = counts - expected_good
    return float(good_share), good_accuracy, bad_accuracy
