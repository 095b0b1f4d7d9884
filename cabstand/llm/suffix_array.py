"""A suffix array over one shard of word IDs, with vectorized multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cabstand.llm.batches import is_run_start

# Terminates a text and replaces words not found in any pattern. Never matches, not even itself.
SENTINEL = 0


class SuffixArray:
    """The suffixes of ``words`` in lexicographic order. ``words`` must end with ``SENTINEL``."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.starts = _sort_suffixes(words)

    def search(self, patterns: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Binary-search for the suffixes of ``patterns`` at ``offsets``, one word at a time.

        Yields ``(length, offsets, low, high)`` for each match length, starting at 1:
        the first ``length`` words of suffix ``offsets[i]`` occur at ``starts[low[i]:high[i]]``.
        """
        low = np.zeros(len(offsets), np.int64)
        high = np.full(len(offsets), len(self.starts))
        length = 0
        while True:
            targets = patterns[offsets + length]
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            matched = (low < high) & (targets != SENTINEL)
            if not matched.any():
                return
            offsets = offsets[matched]
            low = low[matched]
            high = high[matched]
            length = length + 1
            yield length, offsets, low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_less = self.words[self.starts[mid] + depth] < targets[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007).

    Sentinels are ranked by position, so no comparison reads past the end of a text.
    """
    n_words = len(words)
    order = np.sort(words.astype(np.int64) << 32 | np.arange(n_words)) & 0xFFFFFFFF
    active = np.arange(n_words)
    rank = np.empty(n_words, np.int64)
    is_group_start = is_run_start(words[order]) | (words[order] == SENTINEL)
    prefix_length = 1
    while len(active):
        rank[order[active]] = np.maximum.accumulate(np.where(is_group_start, active, 0))
        active = active[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = order[active]
        keys = rank[tied] * n_words + rank[tied + prefix_length]
        key_order = np.argsort(keys)
        order[active], is_group_start = tied[key_order], is_run_start(keys[key_order])
        prefix_length *= 2
    return order
