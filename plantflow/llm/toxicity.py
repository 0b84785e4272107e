"""Toxicity by category, predicted by a chain of linear classifiers.

The chain predicts one category after another and ``toxic`` last; each model
sees the words of a text and the probabilities of the earlier categories.
During training those probabilities come from models fitted without the row
in question, so later models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.llm.common import bounded_sample, cut_lineage
from plantflow.llm.flat import flatten, groups, slice_hashes, texts_of, words

#: Seed words that say which categories a toxic document belongs to when the chain is trained.
CATEGORIES = {
    "insult": ("idiot", "moron", "clown", "loser", "scum", "trash"),
    "contempt": ("pathetic", "worthless", "disgusting", "stupid"),
}

_BEGINNINGS = (4, 5)  # bytes


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of their beginnings, ignoring ASCII case, and where each text's start.

    Beginnings of a few bytes let inflected and compound forms count together.
    """
    data, starts = flatten(texts)
    begins, ends, first = words(data, starts)
    found = np.empty((len(begins), 1 + len(_BEGINNINGS)), np.uint64)
    found[:, 0] = slice_hashes(data, begins, ends, fold_case=True)
    for k, size in enumerate(_BEGINNINGS, 1):
        cut = slice_hashes(data, begins, np.minimum(begins + size, ends), fold_case=True)
        found[:, k] = np.where(ends - begins > size, cut + np.uint64(size), found[:, 0])
    return found.reshape(-1).view(np.int64), first * found.shape[1]


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 150, rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Weights of a linear model, the bias last."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = y.astype(x.dtype)
    w, m, v = (np.zeros(x.shape[1], x.dtype) for _ in range(3))
    for t in range(1, steps + 1):
        g = x.T @ (_sigmoid(x @ w) - y) / max(1, len(y)) + decay * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-7)
    return w


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: int = 3) -> list[np.ndarray]:
    """One model for each column of ``labels``, each fitted on the out-of-fold predictions of those before it."""
    fold, models = np.arange(len(x)) % folds, []
    for y in labels.T:
        models.append(fit_logistic(x, y))
        unseen = np.zeros((len(x), 1), x.dtype)
        for k in range(folds):
            part = fold == k
            w = fit_logistic(x[~part], y[~part])
            unseen[part, 0] = _sigmoid(x[part] @ w[:-1] + w[-1])
        x = np.hstack([x, unseen])
    return models


def apply_chain(models: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    for w in models:
        x = np.hstack([x, _sigmoid(x @ w[:-1] + w[-1])[:, None]])
    return x[:, -len(models) :]


def present(texts: list[str], vocabulary: np.ndarray) -> np.ndarray:
    """Matrix of texts by sorted word hashes: 1 where the word occurs."""
    hashes, first = word_hashes(texts)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == hashes)
    x = np.zeros((len(texts), len(vocabulary)), np.float32)
    x[np.searchsorted(first, known, "right") - 1, at[known]] = 1
    return x


def toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    categories: dict[str, tuple[str, ...]] = CATEGORIES, sample_rows: int = 10_000, vocabulary_size: int = 300, threshold: float = 0.5,
) -> DataFrame:
    """One row per document: ``key``, a probability for each category and for ``toxic``, and is_toxic.

    Trained on at most about ``sample_rows`` labelled documents (1: toxic) and
    the ``vocabulary_size`` words that tell them apart best. A labelled toxic
    document belongs to each category of which it has a seed word. A NULL text
    counts as empty. Without labels of both kinds all probabilities are 0.
    Other columns are neither read nor returned.
    """
    chosen = bounded_sample(labels.where(F.col(label).isin(0, 1)).select(key, label).dropDuplicates([key]), key, sample_rows)
    known = docs.select(key, text).join(F.broadcast(chosen), key).select(F.col(label).cast("int").alias("y"), text)  # sample_rows bounds the broadcast side

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for a, b in groups(texts):
                hashes, first = word_hashes(texts[a:b])
                own = [np.unique(hashes[i:j]) for i, j in zip(first, first[1:])]
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum([len(o) for o in own])], pa.int32()), pa.array(np.concatenate(own)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), lists], names=["y", "words"])

    bags = cut_lineage(known.mapInArrow(distinct_words, "y int, words array<bigint>"))
    totals = bags.agg(F.count_if(F.col("y") == 1), F.count_if(F.col("y") == 0)).first()
    names = [*categories, "toxic"]
    if not all(totals):
        zero = {f"p_{n}": F.lit(0.0) for n in names}
        return docs.select(key).withColumns(zero | {"is_toxic": F.lit(False)})
    counted = bags.select("y", F.explode("words").alias("word")).groupBy("word").agg(F.sum("y").alias("p"), F.count_if(F.col("y") == 0).alias("n"))
    p, n = F.col("p") / totals[0], F.col("n") / totals[1]
    share = (F.col("p") + F.col("n")) / sum(totals)
    chi_square = (p - n) ** 2 / (share * (1 - share) + 1e-9)
    best = [r.word for r in counted.orderBy(chi_square.desc(), "word").limit(vocabulary_size).collect()]
    seeds = {c: word_hashes(list(s))[0] for c, s in categories.items()}
    vocabulary = np.unique(np.r_[np.array(best, np.int64), *seeds.values()])

    wanted = F.array(*(F.lit(int(v)) for v in vocabulary))
    rows = bags.select("y", F.array_intersect("words", wanted).alias("words")).collect()  # sample_rows short lists
    x = np.zeros((len(rows), len(vocabulary)), np.float32)
    for i, r in enumerate(rows):
        x[i, np.searchsorted(vocabulary, r.words)] = 1
    toxic = np.array([r.y for r in rows], float)
    of_category = [toxic * (x[:, np.searchsorted(vocabulary, s)].max(axis=1) > 0) for s in seeds.values()]
    models = fit_chain(x, np.stack([*of_category, toxic], axis=1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for a, b in groups(texts):
                found = apply_chain(models, present(texts[a:b], vocabulary)).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), *(pa.array(c) for c in found.T), pa.array(found[:, -1] >= threshold)],
                    names=[key, *(f"p_{n}" for n in names), "is_toxic"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(score, f"`{key}` {kind}, {', '.join(f'`p_{n}` double' for n in names)}, is_toxic boolean")
