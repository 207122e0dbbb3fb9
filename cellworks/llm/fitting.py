"""Utilities for fitting small models to a bounded sample of labelled rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


def bounded_sample(labelled_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows in content hash order, independently of partitioning."""
    return labelled_df.orderBy(F.xxhash64(*labelled_df.columns)).limit(max_rows)


def minimise_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
    steps: int,
    lr: float,
) -> np.ndarray:
    """Run Adam from zero-initialised weights, with linear learning rate decay."""
    weights, moment1, moment2 = np.zeros((3, *shape))
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        moment1 += (1 - _MOMENTUM) * (gradient - moment1)
        moment2 += (1 - _SCALE_MOMENTUM) * (gradient**2 - moment2)
        scale = np.sqrt(moment2 / (1 - _SCALE_MOMENTUM**step)) + 1e-8
        weights -= (
            lr * (1 - (step - 1) / steps) * moment1 / (1 - _MOMENTUM**step) / scale
        )
    return weights


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sum_rows_by(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows of ``values`` by ``group_ids``, returning ``num_groups`` rows."""
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T], axis=1
    )
