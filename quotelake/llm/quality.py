"""Text quality with a naive Bayes support vector machine.

Features are indicators of hashed n-grams, scaled by the classes' log-count ratio. A
linear hinge-loss model over them is fitted by dual coordinate descent and calibrated to
a probability on rows that it has not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm import features as N
from quotelake.session import ship_library

# Labelled rows of each class that the model is fitted on.
ROWS_PER_CLASS = 3000
KEEP_SCORE = 0.7
# The score of every text when there are no labels to learn from.
NEUTRAL_SCORE = 0.5


class NothingToLearn(ValueError):
    """The labels are of one class only, or there are none."""


def text_features(text: str | None) -> np.ndarray:
    return np.unique(np.concatenate([N.byte_ngrams(text, (3,)), N.repeat_ngrams(text)]))


@dataclass
class QualityModel:
    ratio: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, text: str | None) -> float:
        m = N.margin(text_features(text), self.ratio, self.weights)
        return float(1 / (1 + np.exp(-np.clip(self.slope * m + self.offset, -30, 30))))


def training_rows(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", per_class: int = ROWS_PER_CLASS
) -> DataFrame:
    """Texts with labels to learn from: ``key``, ``text`` and ``label``.

    Labels are sampled before they meet the texts, about ``per_class`` of each class, so
    they are few enough to broadcast and no text is shuffled. Labels other than 0 and 1
    and labels without a document are left out.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(key, label)
    return docs.select(key, text).join(F.broadcast(N.sample_by_label(known, label, per_class)), key)


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality", per_class: int = ROWS_PER_CLASS) -> QualityModel:
    """Fit on rows with label 1 (good) or 0; rows with a null label are left out.

    Null texts count as empty. Without rows of both classes there is nothing to learn
    and ``NothingToLearn`` says so.
    """
    rows, labels = N.collect_sample(labelled.where(F.col(label).isin(0, 1)), label, text, per_class, text_features)
    y = np.where(np.array(labels, dtype=int) == 1, 1, -1)
    if len(set(y)) < 2:
        raise NothingToLearn("quality labels of both classes are needed")
    order = np.random.default_rng(3).permutation(len(y))
    rows, y = [rows[i] for i in order], y[order]
    ratio = np.zeros(N.BUCKETS)
    for side in (1, -1):
        count = np.ones(N.BUCKETS)
        for i in np.flatnonzero(y == side):
            count[rows[i]] += 1
        ratio += side * np.log(count / ((y == side).sum() + 2))
    # Every fifth row is kept for the calibration, of each class in turn.
    held = np.zeros(len(y), bool)
    for side in (1, -1):
        held[np.flatnonzero(y == side)[::5]] = True
    fit = np.flatnonzero(~held) if len(set(y[~held])) == 2 else np.arange(len(y))
    weights = N.fit_hinge([rows[i] for i in fit], y[fit], ratio)
    margins = np.array([N.margin(rows[i], ratio, weights) for i in np.flatnonzero(held)])
    return QualityModel(ratio.astype(np.float32), weights.astype(np.float32), *N.fit_sigmoid(margins, y[held]))


def quality_score(model: QualityModel, text: Column | str) -> Column:
    """The probability that a text is good, from 0 to 1; null texts score as empty ones."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return score(text)


def score_quality(
    docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "quality", out: str = "score"
) -> DataFrame:
    """The rows of ``docs`` with ``out`` (replaced if it exists), after fitting on
    ``labelled``. Each row is scored by its whole text alone. Without labels of both
    classes every row gets the neutral score."""
    ship_library(docs.sparkSession)
    try:
        model = fit_quality(labelled, text, label)
    except NothingToLearn:
        return docs.withColumn(out, F.lit(NEUTRAL_SCORE))
    return docs.withColumn(out, quality_score(model, text))
