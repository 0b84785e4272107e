"""Quality scores learned from trusted good documents and unlabelled ones.

Positive-unlabelled learning: no document is trusted to be bad. The model
minimises the non-negative unbiased risk, in which the loss of the unlabelled
rows as negatives is corrected by the share of positives hidden among them.
That share, the class prior, is estimated from the rows themselves.
The fitted model is a sum of steps over text features and is applied as one
Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.llm.common import bounded_sample, share_of
from plantflow.llm.text_statistics import FEATURES, text_statistics, with_features


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class StepModel:
    """A logistic model over indicators ``feature >= cut``."""

    features: list[str]
    cuts: list[np.ndarray]
    weights: np.ndarray
    bias: float
    prior: float

    @staticmethod
    def indicators(rows: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
        return np.hstack([rows[:, [i]] >= c[None, :] for i, c in enumerate(cuts)]).astype(float)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.indicators(rows, self.cuts) @ self.weights + self.bias)

    def column(self) -> Column:
        """The score as a Spark expression over the feature columns."""
        steps = [(f, float(c)) for f, cuts in zip(self.features, self.cuts) for c in cuts]
        z = F.lit(float(self.bias))
        for (f, c), w in zip(steps, self.weights):
            z = z + F.when(F.col(f) >= c, float(w)).otherwise(0.0)
        return 1 / (1 + F.exp(-z))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, delta: float = 0.1) -> float:
    """Share of positives among the unlabelled, from the scores of both groups.

    Above any score, unlabelled rows hold at least the prior times the share
    of positives found there; the smallest such ratio, with a margin for
    small counts (Dvoretzky-Kiefer-Wolfowitz), is the estimate.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.9, 91))
    above = lambda s: 1 - np.searchsorted(np.sort(s), cuts, "left") / len(s)
    margin = sum(np.sqrt(np.log(4 / delta) / (2 * len(s))) for s in (positive, unlabelled))
    p, u = above(positive), above(unlabelled)
    best = np.argmin((u + margin) / np.maximum(p, 1e-9))
    return float(np.clip(u[best] / max(p[best], 1e-9), 0.01, 0.99))


def _descend(x: np.ndarray, gradient, steps: int, rate: float, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Adam on a linear model; ``gradient`` maps scores to their derivatives."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, m, v = np.zeros(x.shape[1]), np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for t in range(1, steps + 1):
        g = x.T @ gradient(x @ w) + decay * np.r_[w[:-1], 0]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w[:-1], float(w[-1])


def fit(positive: np.ndarray, unlabelled: np.ndarray, features: list[str], bins: int = 24, steps: int = 600) -> StepModel:
    """Fit the model on feature rows of trusted positives and unlabelled documents."""
    if not len(positive) or not len(unlabelled):
        return StepModel(features, [np.array([])] * len(features), np.array([]), 0.0, 0.5)
    both, n = np.vstack([positive, unlabelled]), len(positive)
    cuts = [np.unique(np.quantile(both[:, i], np.linspace(0, 1, bins + 1)[1:-1])) for i in range(both.shape[1])]
    x = StepModel.indicators(both, cuts)
    share = np.r_[np.full(n, 1 / n), np.full(len(unlabelled), 1 / len(unlabelled))]
    label = np.r_[np.ones(n), np.zeros(len(unlabelled))]
    w, b = _descend(x, lambda z: share / 2 * (_sigmoid(z) - label), steps, 0.05)
    first = x @ w + b
    prior = estimate_prior(first[:n], first[n:])

    def risk(z: np.ndarray) -> np.ndarray:
        s = _sigmoid(z)
        loss = np.logaddexp(0, z)  # of taking a row as negative
        negative = loss[n:].mean() - prior * loss[:n].mean()
        of_negative = np.r_[-prior * s[:n] / n, s[n:] / len(unlabelled)]
        if negative < 0:  # step back rather than fit an impossible negative risk
            return -of_negative
        return np.r_[prior * (s[:n] - 1) / n, np.zeros(len(unlabelled))] + of_negative

    w, b = _descend(x, risk, steps, 0.05)
    return StepModel(features, cuts, w, b, prior)


def quality_scores(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    sample_rows: int = 15_000, threshold: float = 0.3,
) -> DataFrame:
    """Score every document between 0 and 1; higher means likelier good.

    Trusted positives are labelled 1; a fifth of all documents (by CRC-32 of
    the key) is held out from learning. Fitting takes at most about
    ``sample_rows`` positives and as many unlabelled documents. Scores depend
    on the text alone. NULL and empty texts are scored as texts without words.
    Without positives every score is 0.5.
    """
    held_out = F.pmod(F.crc32(F.col(key).cast("string")), F.lit(5)) == 0
    trusted = labels.where((F.col(label) == 1) & ~held_out).select(key).distinct()
    chosen = bounded_sample(trusted, key, sample_rows)
    known = docs.select(key, text).join(F.broadcast(chosen), key)  # sample_rows bounds the broadcast side
    total = docs.count()
    web = docs.select(key, text).where(~held_out & share_of(F.concat(F.col(key).cast("string"), F.lit("u")), min(1.0, sample_rows / max(1, total))))
    both = known.withColumn("known", F.lit(1)).unionByName(web.withColumn("known", F.lit(0)))
    both = both.select(F.struct("known", key).alias("row"), text)
    rows = with_features(text_statistics(both, "row", text)).select("row.known", *FEATURES).collect()  # about 2 x sample_rows
    values = np.array([[float(v) for v in r] for r in rows]).reshape(len(rows), 1 + len(FEATURES))
    model = fit(values[values[:, 0] == 1, 1:], values[values[:, 0] == 0, 1:], FEATURES)
    scored = with_features(text_statistics(docs, key, text)).withColumn("score", model.column())
    return scored.select(key, held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
