"""A unigram language model for unsegmented text, trained by expectation maximization."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellworks.operators.dictionary import Dictionary
from cellworks.operators.segmentation import sum_word_usage, build_lattice
from cellworks.plans.joins import lookup_join
from cellworks.plans.sizing import SizedFrame, checkpoint_sized


def learn_word_weights(
    df: DataFrame, text_col: str, dictionary: Dictionary, iterations: int = 5
) -> DataFrame:
    """Estimate the ``expected_cnt`` and ``probability`` of every term and character in the text.

    Probabilities are initialized uniformly. Each iteration weights every segmentation of a run by
    its probability, so overlapping matches get fractional counts instead of being double-counted.
    The corpus is read once; the iterations reuse its lattice of deduplicated spans.
    """
    lattice = checkpoint_sized(build_lattice(df, text_col, dictionary)).frame
    model = _normalize_counts(
        lattice.select("word", F.lit(1.0).alias("uses")).distinct()
    )
    for _ in range(iterations):
        weighted_lattice = lookup_join(lattice, model, ["word"])
        model = _normalize_counts(
            sum_word_usage(weighted_lattice, _compute_piece_posteriors, "probability")
        )
    return model.frame.withColumnRenamed("uses", "expected_cnt")


def _normalize_counts(counts: DataFrame) -> SizedFrame:
    checkpointed = checkpoint_sized(counts, total=F.sum("uses"))
    return checkpointed.select(
        "*", (F.col("uses") / F.lit(checkpointed.figures["total"])).alias("probability")
    )


def _compute_piece_posteriors(lengths: pa.Array, probabilities: pa.Array) -> pa.Array:
    """Compute each piece's posterior probability using the forward-backward algorithm.

    The pieces at each position must be sorted by length, starting at one character. The computation
    is vectorized across all spans in a batch and runs in log space to avoid underflow on long ones.
    """
    piece_lengths = lengths.flatten().to_numpy()
    offsets = lengths.offsets.to_numpy() - lengths.offsets[0].as_py()
    span_ids = np.repeat(np.arange(len(lengths)), np.diff(offsets))
    with np.errstate(divide="ignore"):
        log_probs = np.log(probabilities.flatten().to_numpy())
    start = np.cumsum(piece_lengths == 1) - 1 + span_ids
    end = start + piece_lengths
    span_start = start[offsets[:-1]][span_ids]
    span_end = end[offsets[1:] - 1][span_ids]
    forward = _sum_path_weights(span_start, start, end, log_probs)
    backward = _sum_path_weights(span_end, end, start, log_probs)
    posteriors = np.exp(forward[start] + log_probs + backward[end] - forward[span_end])
    return pa.ListArray.from_arrays(offsets, posteriors)


def _sum_path_weights(
    origin: np.ndarray, source: np.ndarray, target: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """For each node, return the log of the total probability of all paths from its span's origin."""
    log_totals = np.full(max(source.max(), target.max()) + 1, -np.inf)
    log_totals[origin] = 0.0
    distance = np.abs(source - origin)
    order = np.argsort(distance, kind="stable")
    for edges in np.split(order, np.flatnonzero(np.diff(distance[order])) + 1):
        log_totals[target[edges]] = np.logaddexp(
            log_totals[target[edges]], log_totals[source[edges]] + log_probs[edges]
        )
    return log_totals
