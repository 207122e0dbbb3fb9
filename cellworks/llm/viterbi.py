"""Vectorized Viterbi decoding over a batch of sequences."""

from __future__ import annotations

import numpy as np

from cellworks.llm.batches import sizes_to_offsets


class TimeMajorLayout:
    """A packed layout that groups the items of variable-length sequences by time step.

    Longer sequences come first within a step, so those still active always form a prefix.

    Attributes:
        place: the time-major index of each item in the concatenated sequences.
        moves: the slices of predecessor items and current items for each step after the first.
    """

    def __init__(self, lengths: np.ndarray):
        rank = np.empty(len(lengths), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        bounds = sizes_to_offsets(len(lengths) - np.cumsum(np.bincount(lengths))[:-1])
        step = np.arange(bounds[-1]) - np.repeat(
            sizes_to_offsets(lengths)[:-1], lengths
        )
        self.place = bounds[step] + np.repeat(rank, lengths)
        self.bounds = bounds.tolist()
        self.moves = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(
                self.bounds, self.bounds[1:], self.bounds[2:]
            )
        ]

    def arrange(self, scores: np.ndarray) -> np.ndarray:
        """Transpose ``(items, states)`` scores to ``(states, items)`` in time-major order."""
        item_indices = np.empty_like(self.place)
        item_indices[self.place] = np.arange(len(item_indices))
        return np.ascontiguousarray(scores.take(item_indices, axis=0).T)


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray | float
) -> np.ndarray:
    """Return each item's state on the best path through its sequence; ties go to the lower state.

    ``scores`` has one row per item and one column per state. ``transitions[i, j]`` scores the
    transition from state ``i`` to state ``j``. A scalar is a uniform penalty for changing state,
    which makes decoding linear instead of quadratic in the number of states.
    """
    layout = TimeMajorLayout(lengths)
    is_penalty = np.isscalar(transitions)
    trellis = layout.arrange(scores)
    trellis -= trellis.max(axis=0)
    transition_matrix = (
        (np.eye(len(trellis)) - 1) * transitions if is_penalty else transitions
    )
    transition_matrix = transition_matrix.astype(trellis.dtype)
    for prev, curr in layout.moves:
        prev_scores = trellis[:, prev]
        if is_penalty:
            trellis[:, curr] += np.maximum(
                prev_scores - prev_scores.max(axis=0), -transitions
            )
        else:
            trellis[:, curr] += (
                prev_scores[:, None] + transition_matrix[:, :, None]
            ).max(axis=0)
    states = np.empty(len(scores), np.intp)
    for prev, curr in reversed(layout.moves):
        states[curr] = trellis[:, curr].argmax(axis=0)
        trellis[:, prev] += transition_matrix.take(states[curr], axis=1)
    first_step = slice(*layout.bounds[:2])
    states[first_step] = trellis[:, first_step].argmax(axis=0)
    return states[layout.place]
