from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellworks.llm.crf import forward_backward
from cellworks.llm.viterbi import TimeMajorLayout, viterbi_decode

NUM_STATES = 3
sequence_lengths = st.lists(st.integers(0, 5), max_size=5).map(
    lambda sizes: np.array(sizes, int)
)


def path_scores(emissions, transitions):
    return {
        path: emissions[range(len(path)), path].sum()
        + sum(transitions[transition] for transition in pairwise(path))
        for path in product(range(NUM_STATES), repeat=len(emissions))
    }


@settings(deadline=None)
@given(sequence_lengths, st.integers(0, 999), st.booleans())
def test_viterbi_returns_highest_scoring_path(lengths, seed, use_switch_penalty):
    rng = np.random.default_rng(seed)
    end_offsets = np.cumsum(lengths)
    emissions = rng.normal(size=(lengths.sum(), NUM_STATES))
    transitions = (
        (np.eye(NUM_STATES) - 1) * 0.7
        if use_switch_penalty
        else rng.normal(size=(NUM_STATES, NUM_STATES))
    )
    decoded = viterbi_decode(
        emissions, lengths, 0.7 if use_switch_penalty else transitions
    )
    for sequence_emissions, path in zip(
        np.split(emissions, end_offsets), np.split(decoded, end_offsets)
    ):
        scores_by_path = path_scores(sequence_emissions, transitions)
        assert tuple(path) == max(scores_by_path, key=scores_by_path.get)


@settings(deadline=None)
@given(sequence_lengths, st.integers(0, 999))
def test_forward_backward_matches_brute_force(lengths, seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(lengths.sum(), NUM_STATES))
    transitions = rng.normal(size=(NUM_STATES, NUM_STATES))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise([0, *np.cumsum(lengths)]):
        scores_by_path = path_scores(emissions[start:end], transitions)
        normalizer = np.exp(list(scores_by_path.values())).sum()
        for path, score in scores_by_path.items():
            marginals[range(start, end), path] += np.exp(score) / normalizer
            for transition in pairwise(path):
                transition_counts[transition] += np.exp(score) / normalizer
    actual_marginals, actual_counts = forward_backward(
        emissions, TimeMajorLayout(lengths), transitions
    )
    assert actual_marginals == pytest.approx(
        marginals
    ) and actual_counts == pytest.approx(transition_counts)
