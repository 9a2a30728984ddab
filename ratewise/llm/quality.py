"""Quality scores learned from preference pairs (Bradley-Terry).

Every good labelled document is preferred to every bad one.  The model gives a document
the strength ``w . x`` of its text features ``x`` and the preference ``a over b`` the
probability ``sigmoid(strength(a) - strength(b))``; ``w`` minimises the logistic loss on
the feature differences of sampled pairs.  Strengths alone only rank, so the cut between
rejected and kept documents is a quantile of the labelled strengths: the share of labelled
documents that are bad.  Scores are shifted so that this cut reads ``CUT_SCORE``.

Fitting reads a bounded sample of labelled rows (``max_labelled``); scoring reads every
whole text, a batch at a time, in a vectorised function.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.rows import whole_text

CUT_SCORE = 0.3
_SINGLE = (string.punctuation + " \n\t").encode()


def _byte_groups() -> np.ndarray:
    """Group of each byte: one per punctuation mark or blank, then letters, digits, the rest."""
    groups = np.full(256, len(_SINGLE) + 4)
    groups[128:] = len(_SINGLE) + 3
    for k, chars in enumerate((string.ascii_lowercase, string.ascii_uppercase, string.digits)):
        groups[list(chars.encode())] = len(_SINGLE) + k
    groups[list(_SINGLE)] = np.arange(len(_SINGLE))
    return groups


_GROUPS = _byte_groups()
_N_GROUPS = len(_SINGLE) + 5


def text_features(text: str) -> np.ndarray:
    """Shares of character groups, repetition of words and lines, word and text length.

    Features describe form only, never vocabulary, so they carry over between languages.
    An empty text has all features zero.
    """
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    out = np.zeros(_N_GROUPS + 5)
    if not len(raw):
        return out
    out[:_N_GROUPS] = np.sqrt(np.bincount(_GROUPS[raw], minlength=_N_GROUPS) / len(raw))
    words, lines = text.split(), text.splitlines()
    if words:
        out[_N_GROUPS:] = (
            sum(map(eq, words, words[1:])) / len(words),
            len(set(words)) / len(words),
            1 - len(set(lines)) / len(lines),
            np.log1p(len(text) / len(words)),
            np.log1p(len(words)) / 10,
        )
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights over :func:`text_features` and the strength at which documents are cut."""

    weights: np.ndarray
    cut: float

    def scores(self, texts: list[str]) -> np.ndarray:
        strength = np.array([text_features(t) @ self.weights for t in texts]).reshape(len(texts))
        return 1 / (1 + np.exp(-np.clip(strength - self.cut + np.log(CUT_SCORE / (1 - CUT_SCORE)), -500, 500)))

    def score(self, text_column: str = "text") -> Column:
        """Column expression: score from 0 to 1 of each whole text; null counts as empty."""
        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(self.scores(texts.tolist()))

        return scored(whole_text(text_column))


def fit_preferences(features: np.ndarray, good: np.ndarray, pairs_per_row: int = 5,
                    penalty: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit the pairwise model on labelled feature rows by Newton's method.

    Without both classes there is nothing to prefer: all weights are zero and every
    document is kept.
    """
    good = good.astype(bool)
    if good.all() or not good.any():
        return QualityModel(np.zeros(features.shape[1]), -1.0)
    spread = features.std(axis=0)
    scale = np.where(spread > 1e-9, 1 / np.maximum(spread, 1e-9), 0)
    x = features * scale
    rng = np.random.default_rng(seed)
    n = pairs_per_row * len(x)
    better, worse = rng.choice(np.flatnonzero(good), n), rng.choice(np.flatnonzero(~good), n)
    diff = x[better] - x[worse]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        lost = 1 / (1 + np.exp(np.clip(diff @ w, -500, 500)))
        gradient = penalty * w - diff.T @ lost / n
        curvature = (diff * (lost * (1 - lost))[:, None]).T @ diff / n + penalty * np.eye(len(w))
        step = np.linalg.solve(curvature, gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    strength = np.sort(x @ w)
    bad = int((~good).sum())
    return QualityModel(w * scale, float(strength[bad - 1: bad + 1].mean()))


def learn_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """Learn from at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 are ignored.  Only the sample's features reach the driver.
    """
    chosen = (labels.filter(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
              .select(id_column, F.col(label_column).alias("_label"))
              .orderBy(F.xxhash64(id_column), id_column).limit(max_labelled))

    @F.pandas_udf("array<double>")
    def featured(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])

    rows = (docs.select(id_column, whole_text(text_column).alias("_text"))
            .join(F.broadcast(chosen), id_column)  # at most max_labelled rows
            .select("_label", featured("_text").alias("_features")).toPandas())
    if rows.empty:
        return QualityModel(np.zeros(_N_GROUPS + 5), -1.0)
    return fit_preferences(np.stack(rows["_features"].to_list()), rows["_label"].to_numpy() == 1)
