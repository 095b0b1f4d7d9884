"""Batched Viterbi decoding with a constant penalty for every state change."""

from __future__ import annotations

import numpy as np

BLOCK_STEPS = 64


def decode_best_paths(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's best path, run-length encoded as sorted start steps and their states.

    ``scores`` is an integer array of shape (steps, states), and ``bounds`` holds the offsets that
    delimit the sequences. A path's score is the sum of its step scores minus ``penalty`` for each
    state change. Ties prefer the current state, then the lowest state index.
    """
    non_empty = np.flatnonzero(np.diff(bounds))
    first_steps = bounds[non_empty]
    last_steps = bounds[non_empty + 1] - 1
    gaps = _compute_score_gaps(scores, first_steps, penalty)
    # A path switches into a state from the best-scoring state one step after the last time that
    # the former trailed by more than the penalty.
    steps = np.arange(1, len(scores) + 1, dtype=np.int32)
    entry_steps = np.maximum.accumulate((gaps < -penalty) * steps, axis=1)

    runs = [np.empty((2, 0), np.int64)]
    while len(last_steps):
        states = gaps[:, last_steps].argmax(axis=0)
        starts = np.maximum(entry_steps[states, last_steps], first_steps)
        runs.append(np.stack([starts, states]))
        first_steps, last_steps = (
            first_steps[starts > first_steps],
            starts[starts > first_steps] - 1,
        )
    starts, states = np.concatenate(runs, axis=1)
    order = np.argsort(starts)
    return starts[order], states[order]


def _compute_score_gaps(
    scores: np.ndarray, first_steps: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the best path score for each state and step, minus the best score at that step.

    Steps are split into blocks that are processed together from guessed initial gaps. A block is
    recomputed until its initial gaps match the previous block's final gaps. Switching state caps
    the gap carried forward at the penalty, so a wrong guess has only a short-lived effect and two
    passes are usually enough.
    """
    n_steps, n_states = scores.shape
    n_blocks = n_steps // BLOCK_STEPS + 1
    padded = np.zeros((n_blocks * BLOCK_STEPS, n_states), np.int32)
    padded[:n_steps] = scores
    block_scores = np.ascontiguousarray(
        padded.reshape(n_blocks, BLOCK_STEPS, n_states).transpose(1, 2, 0)
    )
    carry_mask = np.ones(n_blocks * BLOCK_STEPS, np.int32)
    carry_mask[first_steps] = 0
    carry_mask = np.ascontiguousarray(carry_mask.reshape(n_blocks, BLOCK_STEPS).T)

    gaps = np.empty_like(block_scores)
    initial_gaps = np.zeros((n_states, n_blocks), np.int32)
    stale_blocks = np.arange(n_blocks)
    while len(stale_blocks):
        totals = block_scores.take(stale_blocks, axis=2)
        masks = carry_mask.take(stale_blocks, axis=1)
        prev_gaps = initial_gaps.take(stale_blocks, axis=1)
        for total, mask in zip(totals, masks, strict=True):
            total += np.maximum(prev_gaps, -penalty) * mask
            total -= total.max(axis=0)
            prev_gaps = total
        gaps[:, :, stale_blocks] = totals
        final_gaps = np.maximum(gaps[-1, :, :-1], -penalty)
        stale_blocks = (
            np.flatnonzero((final_gaps != initial_gaps[:, 1:]).any(axis=0)) + 1
        )
        initial_gaps[:, 1:] = final_gaps
    return gaps.transpose(1, 2, 0).reshape(n_states, -1)[:, :n_steps]
