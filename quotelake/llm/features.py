"""Hashed n-gram indicators of texts, and linear models over them.

A text's features are the distinct hashes of its byte n-grams. They are computed with
array operations on the whole text, so a text of any length takes memory in proportion
to its own size only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import ship_library

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
# Odd multipliers of a multiplicative hash, one for each n-gram length.
_MIX = {n: np.uint64(0x9E3779B97F4A7C15 + 2 * n) for n in range(1, 9)}


def _hashed(codes: np.ndarray, n: int) -> np.ndarray:
    return ((codes * _MIX[n]) >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32)


def byte_ngrams(text: str | None, lengths: tuple[int, ...]) -> np.ndarray:
    """Distinct buckets of the UTF-8 byte n-grams of the given lengths (8 at most)."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.uint64)
    found = []
    codes = data
    for n in range(1, max(lengths) + 1):
        if n > 1:
            if len(data) < n:
                break
            codes = (codes[:-1] << np.uint64(8)) | data[n - 1 :]
        if n in lengths:
            found.append(_hashed(codes, n))
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint32)


def repeat_ngrams(text: str | None) -> np.ndarray:
    """Buckets that say that a word stands twice, or four times, in a row."""
    words = (text or "").split()
    same = b"".join(b"1" if a == b else b"0" for a, b in zip(words, words[1:]))
    return np.array([i for i, run in enumerate((b"1", b"111")) if run in same], np.uint32)


def sample_by_label(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all of a label that has fewer."""
    share = {r[0]: min(1.0, per_label / r[1]) for r in rows.groupBy(label).count().collect()}
    return rows.sampleBy(label, share, seed=1)


def collect_sample(rows: DataFrame, label: str, text: str, per_label: int, features) -> tuple[list, list]:
    """Features and labels of about ``per_label`` rows of each label, for fitting a model.

    This is all that reaches the driver: its size depends on the number of labels, not on
    the table. Features are computed on the executors.
    """

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).tobytes())

    ship_library(rows.sparkSession)
    sample = sample_by_label(rows, label, per_label)
    chosen = sample.select(F.col(label).alias("label"), packed(text).alias("row")).collect()
    return [np.frombuffer(r["row"], np.uint32) for r in chosen], [r["label"] for r in chosen]


def fit_hinge(
    rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 7
) -> np.ndarray:
    """Weights of a linear support vector machine, fitted by dual coordinate descent.

    ``rows`` are feature indices; a row's vector holds ``scale`` at those indices, divided
    by its length. ``labels`` are 1 and -1. The last weight belongs to a constant feature.
    Classes count alike, however many rows they have.
    """
    weights = np.zeros(len(scale) + 1)
    values = [np.append(v / max(np.sqrt(v @ v), 1e-12), 1.0) for v in (scale[r] for r in rows)]
    index = [np.append(r, len(scale)) for r in rows]
    norms = np.array([v @ v for v in values])
    share = {s: max(1, int((labels == s).sum())) for s in (1, -1)}
    limit = np.array([cost * len(labels) / (2 * share[s]) for s in labels])
    alpha = np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            gradient = labels[i] * (weights[index[i]] @ values[i]) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), limit[i])
            if new != alpha[i]:
                weights[index[i]] += (new - alpha[i]) * labels[i] * values[i]
                alpha[i] = new
    return weights


def margin(row: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> float:
    """The row's signed distance from the border, before calibration."""
    v = scale[row]
    return float(weights[row] @ v / max(np.sqrt(v @ v), 1e-12) + weights[-1])


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray, steps: int = 400) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities of label 1.

    Both classes weigh alike. Targets are kept off 0 and 1, so that separable classes
    leave the slope finite.
    """
    share = np.where(labels > 0, 1 / max(1, (labels > 0).sum()), 1 / max(1, (labels <= 0).sum())) / 2
    target = np.where(labels > 0, 0.98, 0.02)
    a, b = 1.0, 0.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a * margins + b, -30, 30)))
        g, h = (p - target) * share, np.maximum(p * (1 - p), 1e-6) * share
        ga, gb = g @ margins, g.sum()
        haa, hab, hbb = h @ margins**2 + 1e-6, h @ margins, h.sum() + 1e-6
        det = haa * hbb - hab * hab
        a, b = a - (hbb * ga - hab * gb) / det, b - (haa * gb - hab * ga) / det
    return a, b
