"""Small numpy learners and the bounded samples they are fitted on."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """The ``size`` rows whose ``key`` has the smallest hashes: the same ones however the table is split."""
    return rows.orderBy(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), key).limit(size)


def remainder(key: str, divisor: int) -> Column:
    """crc32 of the key as text, modulo ``divisor``: a fixed way to set rows aside for evaluation."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(z, np.float64)))


def logit(p: np.ndarray | float) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def descend(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam with a rate that falls to zero."""
    w, mean, square = start.astype(np.float64).copy(), np.zeros(len(start)), np.zeros(len(start))
    for t in range(1, steps + 1):
        g = gradient(w)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        w -= rate * (1 - t / (steps + 1)) * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-9)
    return w


def fit_logistic(x: np.ndarray, y: np.ndarray, start: np.ndarray | None = None, steps: int = 200,
                 rate: float = 0.1, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression, the intercept last."""
    def gradient(w: np.ndarray) -> np.ndarray:
        error = sigmoid(x @ w[:-1].astype(x.dtype) + w[-1]) - y
        return np.append(error.astype(x.dtype) @ x / len(y) + penalty * w[:-1], error.mean())

    return descend(gradient, np.zeros(x.shape[1] + 1) if start is None else start, steps, rate)
