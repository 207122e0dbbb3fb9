"""A linear-chain conditional random field (CRF) that tags text spans using word shape features.

A token is a run of letters and digits, or any other non-whitespace character. Each line is one
sequence. See Lafferty, McCallum and Pereira, "Conditional Random Fields".
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from cellworks.llm.batches import to_code_points, sizes_to_offsets, run_bounds
from cellworks.llm.fitting import minimise_adam, softmax, sum_rows_by
from cellworks.llm.viterbi import TimeMajorLayout, viterbi_decode

TRAINING_STEPS = 60
LEARNING_RATE = 0.4
WEIGHT_DECAY = 0.1
MIN_OCCURRENCES = 3

# Entities are far rarer in a corpus than in the training data, so boost the non-entity score.
NON_ENTITY_BIAS = 1.5

# The context window for each token attribute: the relative positions used as features.
FEATURE_WINDOWS = {
    "shape": (-1, 0, 1),
    "sized_shape": (-2, -1, 0, 1, 2),
    "shape_run": (-2, 0, 2),
    "word": (-4, -3, -2, -1, 0, 1, 2),
}

_MAX_WINDOW_OFFSET = max(
    abs(offset) for window in FEATURE_WINDOWS.values() for offset in window
)
_SIZE_CLASSES = np.digitize(np.arange(64), [*range(1, 13), 16, 20, 32])
_UPPER, _LOWER, _DIGIT, _SYMBOL = 1, 2, 4, 8
_BEYOND_LINE, _RARE = 0, 1


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class CrfTagger:
    """Sequence tagger trained on texts with labelled spans."""

    def __init__(self, texts: list[str], spans: Sequence[Sequence[Span]]):
        """Fit by maximising regularised conditional likelihood. With no examples, tag nothing."""
        self.kinds = sorted({span.kind for text_spans in spans for span in text_spans})
        self._classes = _build_character_classes()
        tokens = _Tokens(texts, self._classes)
        self._known = {}
        for name, values in tokens.attributes.items():
            unique_values, counts = np.unique(values, return_counts=True)
            self._known[name] = pd.Index(unique_values[counts >= MIN_OCCURRENCES])
        states = np.zeros(len(tokens.start), np.intp)
        for text_start, text_spans in zip(tokens.text_starts, spans):
            for kind, start, end in text_spans:
                start_token, end_token = np.searchsorted(
                    tokens.start, text_start + [start, end]
                )
                states[start_token:end_token] = self.kinds.index(kind) + 1
        self._weights = self._fit(tokens, states).astype(np.float32)

    def tag(self, texts: list[str]) -> list[list[Span]]:
        """Return each text's predicted spans in order, using Viterbi decoding on each line."""
        tokens = _Tokens(texts, self._classes)
        spans = [[] for _ in texts]
        scores = _compute_emissions(self._weights, self._features(tokens))
        scores[:, 0] += NON_ENTITY_BIAS
        states = viterbi_decode(
            scores, tokens.per_line, self._weights[: len(self.kinds) + 1]
        )
        bounds = run_bounds(tokens.line, states)
        is_entity = states[bounds[:-1]] > 0
        for start_token, end_token in zip(
            bounds[:-1][is_entity], bounds[1:][is_entity]
        ):
            text_index = (
                np.searchsorted(tokens.text_starts, tokens.start[start_token], "right")
                - 1
            )
            offsets = [
                tokens.start[start_token],
                tokens.end[end_token - 1],
            ] - tokens.text_starts[text_index]
            spans[text_index].append(
                Span(self.kinds[states[start_token] - 1], *offsets.tolist())
            )
        return spans

    def _features(self, tokens: _Tokens) -> list[np.ndarray]:
        """Return each token's row index in the weight matrix, per attribute and window offset.

        The first rows of the weight matrix are reserved for transition weights.
        """
        positions = np.arange(len(tokens.line)) + _MAX_WINDOW_OFFSET * (tokens.line + 1)
        features, row_offset = [], len(self.kinds) + 1
        for name, window in FEATURE_WINDOWS.items():
            padded = np.full(
                positions.max(initial=0) + _MAX_WINDOW_OFFSET + 1,
                _BEYOND_LINE,
                np.int32,
            )
            padded[positions] = (
                self._known[name].get_indexer(tokens.attributes[name]) + _RARE + 1
            )
            for offset in window:
                features.append(padded.take(positions + offset) + row_offset)
                row_offset += len(self._known[name]) + _RARE + 1
        return features

    def _fit(self, tokens: _Tokens, states: np.ndarray) -> np.ndarray:
        num_states = len(self.kinds) + 1
        features = self._features(tokens)
        cardinalities = (
            len(self._known[name]) + _RARE + 1
            for name in FEATURE_WINDOWS
            for _ in FEATURE_WINDOWS[name]
        )
        num_rows = num_states + sum(cardinalities)
        layout = TimeMajorLayout(tokens.per_line)
        targets = np.eye(num_states)[states]
        bigram_starts = np.flatnonzero(np.diff(tokens.line) == 0)
        observed_transitions = targets[bigram_starts].T @ targets[bigram_starts + 1]

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            marginals, expected_transitions = forward_backward(
                _compute_emissions(weights, features), layout, weights[:num_states]
            )
            errors = np.asfortranarray(marginals - targets)
            gradient = sum(
                sum_rows_by(feature, errors, num_rows) for feature in features
            )
            gradient[:num_states] = expected_transitions - observed_transitions
            return gradient + WEIGHT_DECAY * weights

        return minimise_adam(
            compute_gradient, (num_rows, num_states), TRAINING_STEPS, LEARNING_RATE
        )


def forward_backward(
    scores: np.ndarray, layout: TimeMajorLayout, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token state marginals and expected transition counts."""
    emissions = layout.arrange(softmax(scores))
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    transition_counts = np.zeros_like(exp_transitions)
    for previous, current in layout.moves:
        forward[:, current] *= exp_transitions.T @ forward[:, previous]
        scale = forward[:, current].sum(axis=0)
        forward[:, current] /= scale
        emissions[:, current] /= scale
    for previous, current in reversed(layout.moves):
        weighted_backward = emissions[:, current] * backward[:, current]
        backward[:, previous] = exp_transitions @ weighted_backward
        transition_counts += forward[:, previous] @ weighted_backward.T
    return (forward * backward).T[layout.place], transition_counts * exp_transitions


class _Tokens:
    """A tokenized batch of texts with integer-encoded token attributes."""

    def __init__(self, texts: list[str], character_classes: np.ndarray):
        code_points, self.text_starts = to_code_points(texts)
        classes = character_classes.take(code_points)
        is_non_space = classes > 0
        is_alphanumeric = (classes > 0) & (classes < _SYMBOL)
        is_boundary = ~(is_alphanumeric[1:] & is_alphanumeric[:-1])
        self.start = np.flatnonzero(is_non_space[1:] & is_boundary) + 1
        self.end = np.flatnonzero(is_non_space[:-1] & is_boundary) + 1
        self.per_line = np.diff(
            np.searchsorted(self.start, np.flatnonzero(code_points == ord("\n")))
        )
        self.line = np.repeat(np.arange(len(self.per_line)), self.per_line)

        lengths = self.end - self.start
        first_class = classes[self.start].astype(np.int64)
        no_space_before = is_non_space[self.start - 1]
        classes[self.start] = 0
        tail_classes = np.bitwise_or.reduceat(classes, self.start)
        shape = (
            np.where(first_class == _SYMBOL, code_points[self.start], first_class) << 4
            | tail_classes << 1
            | no_space_before
        )
        has_digit = (first_class | tail_classes) & _DIGIT > 0
        sized_shape = shape << 4 | _SIZE_CLASSES.take(lengths, mode="clip")

        # Length distinguishes numeric tokens, but would only make trigrams of other words sparser.
        shape_unigram = np.where(has_digit, sized_shape, shape << 4)
        shape_trigram = shape_unigram.copy()
        is_same_line = np.diff(self.line) == 0
        shape_trigram[1:] += shape_unigram[:-1] * is_same_line << 20
        shape_trigram[:-1] += shape_unigram[1:] * is_same_line << 40

        token_offsets = sizes_to_offsets(lengths)[:-1]
        char_positions = np.arange(lengths.sum()) - np.repeat(token_offsets, lengths)
        multipliers = (
            np.random.default_rng(0)
            .integers(1 << 62, size=64)
            .take(char_positions, mode="clip")
        )
        word_hash = np.add.reduceat(
            (code_points[is_non_space] | 0x20) * multipliers, token_offsets
        )
        self.attributes = dict(
            zip(
                FEATURE_WINDOWS,
                (shape, sized_shape, shape_trigram, word_hash * ~has_digit),
            )
        )


def _build_character_classes() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    predicates = (np.char.isspace, np.char.isdigit, np.char.isupper, np.char.isalpha)
    classes = np.select(
        [predicate(characters) for predicate in predicates],
        [0, _DIGIT, _UPPER, _LOWER],
        _SYMBOL,
    )
    return classes.astype(np.uint8)


def _compute_emissions(
    weights: np.ndarray, features: list[np.ndarray], chunk_size: int = 8192
) -> np.ndarray:
    """Sum each token's feature weights, in chunks that fit in the CPU cache."""
    scores = np.zeros((len(features[0]), weights.shape[1]), weights.dtype)
    for start in range(0, len(scores), chunk_size):
        for feature in features:
            scores[start : start + chunk_size] += weights.take(
                feature[start : start + chunk_size], axis=0
            )
    return scores
