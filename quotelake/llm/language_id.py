"""Language identification in two steps: the family first, then the language within it.

Languages of one family share many letters and endings. Linear support vector machines,
one for each pair of languages of the family, look at what tells those two apart. The
family is chosen in the same way from pairs of families. Features are indicators of
hashed byte n-grams.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm import features as N
from quotelake.session import ship_library

# Families of common languages, by ISO 639-1 code. Any other language is its own family.
FAMILIES = {
    "germanic": "af da de en is lb nl nb nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "uralic": "et fi hu",
    "indo_aryan": "bn gu hi mr ne pa ur",
    "semitic": "am ar he mt",
    "turkic": "az kk ky tr uz",
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}
ROWS_PER_LANGUAGE = 1500
UNDETERMINED = "und"


def text_features(text: str | None) -> np.ndarray:
    return N.byte_ngrams((text or "").lower(), (1, 2, 3))


class PairwiseModel:
    """One linear model for each pair of labels; the label that wins most is chosen."""

    def __init__(self, rows: list[np.ndarray], labels: np.ndarray):
        self.labels = sorted(set(labels))
        self.even = np.ones(N.BUCKETS, np.float32)
        self.pairs = {}
        for a, b in combinations(self.labels, 2):
            own = np.flatnonzero((labels == a) | (labels == b))
            y = np.where(labels[own] == a, 1, -1)
            pair = [rows[i] for i in own]
            fit = np.arange(len(own)) % 5 > 0
            if len(set(y[fit])) < 2 or len(set(y[~fit])) < 2:
                fit[:] = True
            weights = N.fit_hinge([r for r, f in zip(pair, fit) if f], y[fit], self.even, epochs=6)
            check = ~fit if not fit.all() else fit
            margins = np.array([N.margin(r, self.even, weights) for r, c in zip(pair, check) if c])
            self.pairs[a, b] = (weights.astype(np.float32), *N.fit_sigmoid(margins, y[check]))

    def predict(self, row: np.ndarray) -> tuple[str, float]:
        """The best label and its mean probability against each other label."""
        if len(self.labels) == 1:
            return self.labels[0], 1.0
        won = dict.fromkeys(self.labels, 0.0)
        for (a, b), (weights, slope, offset) in self.pairs.items():
            m = slope * N.margin(row, self.even, weights) + offset
            p = 1 / (1 + np.exp(-np.clip(m, -30, 30)))
            won[a] += p
            won[b] += 1 - p
        best = max(self.labels, key=won.get)
        return best, float(won[best] / (len(self.labels) - 1))


class LanguageModel:
    def __init__(self, rows: list[np.ndarray], languages: list[str]):
        order = np.random.default_rng(3).permutation(len(rows))
        rows, languages = [rows[i] for i in order], np.array(languages, dtype=object)[order]
        families = np.array([FAMILY_OF.get(language, language) for language in languages], dtype=object)
        self.family = PairwiseModel(rows, families)
        self.within = {
            f: PairwiseModel([rows[i] for i in np.flatnonzero(families == f)], languages[families == f])
            for f in self.family.labels
        }

    def predict(self, text: str | None) -> tuple[str, float]:
        if not any(c.isalpha() for c in text or ""):
            return UNDETERMINED, 0.0
        row = text_features(text)
        family, p = self.family.predict(row)
        language, q = self.within[family].predict(row)
        return language, p * q


def identify_language(
    docs: DataFrame, known: DataFrame, text: str = "text", label: str = "lang", per_language: int = ROWS_PER_LANGUAGE
) -> DataFrame:
    """The rows of ``docs`` with lang_pred and score (0 to 1), judged by whole text.

    The model learns from the rows of ``known`` that have a text and a label. A null text,
    or one without a letter, is ``und`` with score 0, and so is every text when there is no
    row to learn from. Columns named lang_pred and score are replaced.
    """
    ship_library(docs.sparkSession)
    rows, labels = N.collect_sample(known.dropna(subset=[text, label]), label, text, per_language, text_features)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    if not rows:
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = LanguageModel(rows, labels)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn("_found", predict(text)).select(*kept, "_found.lang_pred", "_found.score")
