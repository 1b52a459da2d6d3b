"""Toxicity categories predicted by a chain of linear models.

The categories are predicted one after another. Each model sees which telling
words and word beginnings a text holds, and the probabilities of all categories
before it. In training these come from models that did not see the document, so
that later models learn how far to trust them.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm import labelled

WORDS = regex.compile(r"\p{L}+")
FOLDS = 3


class ToxicityModel(NamedTuple):
    categories: list[str]
    features: dict[str, int]
    weights: list[np.ndarray]  # per category: features, earlier categories, intercept


def features_of(text: str) -> set[str]:
    """The distinct words of a text, and their first four and five letters marked with ``*``."""
    words = set(WORDS.findall(text.lower()))
    return words | {w[:4] + "*" for w in words} | {w[:5] + "*" for w in words}


def _telling(found: list[set[str]], wanted: np.ndarray, most: int) -> list[str]:
    """The features whose document counts differ most between wanted and other texts."""
    inside, outside = Counter(), Counter()
    for features, yes in zip(found, wanted):
        (inside if yes else outside).update(features)
    n_in, n_out = max(1, wanted.sum()), max(1, (~wanted).sum())

    def surprise(f: str) -> float:
        a, b = inside[f] / n_in, outside[f] / n_out
        both = (inside[f] + outside[f]) / (n_in + n_out)
        return (a - b) ** 2 / (both * (1 - both) + 1e-3)

    return sorted((f for f, n in (inside + outside).items() if n > 1), key=lambda f: (-surprise(f), f))[:most]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression with an L2 penalty, by Newton's method; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], 1.0)
    ridge[-1] = 1e-3
    for _ in range(12):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (weight * (y - p)) - ridge * w)
        w += step * min(1.0, 4 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-3:
            break
    return w


def _predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return _sigmoid(x @ w[:-1] + w[-1])


def train(docs: DataFrame, labels: DataFrame, categories: list[str], per_pattern: int = 1000, per_category: int = 100,
          id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn the boolean label columns ``categories``, in this order.

    At most ``per_pattern`` documents are read for each combination of labels that
    occurs, weighted by how common it is. Each category brings its ``per_category``
    most telling features. A null label counts as false.
    """
    pattern = F.concat_ws("", *[F.coalesce(F.col(c), F.lit(False)).cast("int").cast("string") for c in categories])
    marked = labels.select(id_col, pattern.alias("_pattern"))
    counts = dict(marked.groupBy("_pattern").count().collect())
    rows = labelled.sample(docs, marked, "_pattern", per_pattern, id_col=id_col, text_col=text_col)
    found = [features_of(text) for text, _ in rows]
    y = np.array([[c == "1" for c in p] for _, p in rows], bool).reshape(len(rows), len(categories))
    taken = Counter(p for _, p in rows)
    weight = np.array([counts[p] / taken[p] for _, p in rows])
    weight = weight / weight.min() if len(rows) else weight
    names = sorted({f for c in range(len(categories)) for f in _telling(found, y[:, c], per_category)})
    features = {f: i for i, f in enumerate(names)}
    x = np.zeros((len(rows), len(names)))
    for i, has in enumerate(found):
        x[i, [features[f] for f in has if f in features]] = 1
    fold, weights = np.arange(len(rows)) % FOLDS, []
    for c in range(len(categories)):
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            unseen[fold == k] = _predict(x[fold == k], _fit(x[fold != k], y[fold != k, c], weight[fold != k]))
        weights.append(_fit(x, y[:, c], weight))
        x = np.column_stack([x, unseen])
    return ToxicityModel(categories, features, weights)


def predict(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``toxicity``: for each category, in order, how likely the whole text falls into it.

    Null and empty texts have no features and get the base rate. All rows and
    columns stay; a column named ``toxicity`` is replaced.
    """

    @F.arrow_udf("array<double>")
    def chain(texts: pa.Array) -> pa.Array:
        known, rows = model.features, []
        for t in texts:
            x = np.zeros(len(known))
            x[[known[f] for f in known.keys() & features_of(t.as_py() or "")]] = 1
            for w in model.weights:
                x = np.append(x, _sigmoid(x @ w[:-1] + w[-1]))
            rows.append(x[len(known):].tolist())
        return pa.array(rows, pa.list_(pa.float64()))

    return docs.withColumn("toxicity", chain.asNondeterministic()(F.col(text_col)))
