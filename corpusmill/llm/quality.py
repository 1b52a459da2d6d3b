"""Text quality from how well good and bad examples help to compress a text.

A zstandard dictionary is trained on good labelled texts and another on bad ones.
A text that the good dictionary shortens more than the bad one reads like the
good examples. The difference in compressed size per byte of text, put through a
logistic curve fitted on further labelled texts, is the score.

A text's own earlier words soon help more than a dictionary does. So texts are
compressed in short blocks that each start from the dictionary alone, and every
part of a long text counts as much as its start.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm import labelled

DICTIONARY_BYTES, LEVEL = 112 * 1024, 3
#: Most bytes of text that are compressed together: of 128 to 16,384, the size with the least
#: log loss in three-fold cross-validation on labelled documents that were not held out.
BLOCK_BYTES = 256


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    slope: float
    intercept: float


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, level=LEVEL, write_content_size=False, write_dict_id=False)


def _advantage(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """Bytes that the good dictionary saves over the bad one, per byte of text."""
    blocks = -(-len(text) // BLOCK_BYTES)
    cuts = [len(text) * i // blocks for i in range(blocks + 1)] if blocks else []
    saved = sum(len(bad.compress(text[a:b])) - len(good.compress(text[a:b])) for a, b in pairwise(cuts))
    return saved / len(text) if text else 0.0


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic curve, by Newton's method."""
    scale = x.std() or 1.0
    rows, w = np.column_stack([x / scale, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        step = np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2),
                               rows.T @ (weight * (y - p)) - 1e-2 * w)
        w += step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
    return float(w[0] / scale), float(w[1])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = 2500,
          id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Learn from at most ``per_label`` good (label 1) and as many bad (label 0) documents.

    Two of five train the dictionaries and the others fit the curve, weighted to
    the shares of good and bad among all given labels. Both kinds are needed, unless there
    are no documents, and so none to score.
    """
    counts = dict(labels.where(F.col(label).isin(0, 1)).groupBy(label).count().collect())
    rows = [(t.encode(), int(q)) for t, q in labelled.sample(docs, labels.where(F.col(label).isin(0, 1)), label, per_label,
                                                             id_col=id_col, text_col=text_col)]
    by_label = {q: [t for t, x in rows if x == q] for q in (0, 1)}
    if docs.isEmpty():
        return QualityModel(b"", b"", 0.0, 0.0)
    if not all(by_label.values()):
        raise ValueError("the labels must mark both good and bad documents that have a text")
    first = {q: texts[::5] + texts[1::5] for q, texts in by_label.items()}
    rest = {q: texts[2::5] + texts[3::5] + texts[4::5] or texts for q, texts in by_label.items()}
    bad, good = (_dictionary(first[q]) for q in (0, 1))
    tools = _compressor(good), _compressor(bad)
    x = np.array([_advantage(t, *tools) for q in (0, 1) for t in rest[q]])
    y = np.repeat([0.0, 1.0], [len(rest[0]), len(rest[1])])
    weight = np.repeat([counts[q] / len(rest[q]) for q in (0, 1)], [len(rest[0]), len(rest[1])])
    return QualityModel(good, bad, *_fit_logistic(x, y, weight / weight.mean()))


def _dictionary(texts: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves as the dictionary
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


def score(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col``: how likely each whole text is a good one, from 0 to 1.

    Null and empty texts compress alike with both dictionaries and get the score
    of a text without evidence. All rows and columns stay; a column that has the
    name of the score is replaced.
    """

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        tools = _compressor(model.good), _compressor(model.bad)
        x = np.array([_advantage((t.as_py() or "").encode(), *tools) for t in texts], float)
        return pa.array(1 / (1 + np.exp(-np.clip(model.slope * x + model.intercept, -30, 30))))

    return docs.withColumn(score_col, quality(F.col(text_col)))
