"""Document quality from random-indexing word vectors and a small neural network.

Every word has a sparse random index vector.  A word's vector adds up the index vectors of
its neighbours in the training texts, so words used alike get similar vectors.  Words that
the training texts do not hold take the vector of their shape (``Aa.`` for ``House.``).  A
document is the mean of its word vectors, with the mean product of neighbouring index
vectors, which shows repetition.  A network with one hidden layer scores it, and one
temperature, fitted on rows that the network did not see, calibrates the probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.labelled import in_fold, training_texts
from stockroom.llm.texts import WordTable, map_texts, read_table

SIZE = 32
#: Documents of each label that the model is fitted on, at most.
TRAINING_ROWS = 2_000
_PIECE = 65_536
_SHAPE = bytes(
    ord("9") if 48 <= c < 58 else ord("A") if 65 <= c < 91 else ord("a") if 97 <= c < 123 or c > 127 else c
    for c in range(256))


def _shape(word: bytes) -> bytes:
    return re.sub(rb"(.)\1+", rb"\1", word.translate(_SHAPE), flags=re.S)


class QualityModel:
    """Word vectors and network; small enough to be sent to every task."""

    def __init__(self, texts: list[bytes], labels: list[int], seed: int = 11):
        rng = np.random.default_rng(seed)
        y = np.array(labels, float)
        self.constant = None
        if len(set(labels)) < 2:
            self.constant = float(y.mean()) if len(y) else 0.5
            return
        self._fit_words(texts, rng)
        x = np.stack([self.pooled(t, self.table()) for t in texts])
        self.mean, self.spread = x.mean(0), x.std(0) + 1e-3
        x = (x - self.mean) / self.spread
        held = rng.random(len(y)) < 0.2
        if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
            held = np.zeros(len(y), bool)
        self._fit_network(x[~held], y[~held], rng)
        check = held if held.any() else ~held
        self._fit_temperature(x[check], y[check])

    def _fit_words(self, texts, rng):
        seen: dict[bytes, int] = {}
        for text in texts:
            for word in set(text.split()):
                seen[word] = seen.get(word, 0) + 1
        words = sorted(w for w, n in seen.items() if n >= max(3, len(texts) // 1000))
        shapes = sorted({_shape(w) for w in seen})
        self.words = {w: i + 1 for i, w in enumerate(words)}
        self.shapes = {s: i + 1 + len(words) for i, s in enumerate(shapes)}
        n = 1 + len(words) + len(shapes)
        self.index = np.zeros((n, SIZE), np.float32)
        places = rng.integers(0, SIZE, (n, 4))
        self.index[np.arange(n)[:, None], places] = rng.choice([-1, 1], (n, 4))
        table = self.table()
        # Row 0 parts the texts, so that their ends are not neighbours.
        ids = np.concatenate([np.append(self._ids(t, table), 0) for t in texts])
        context = np.empty((n, SIZE))
        for i in range(SIZE):
            index = self.index[:, i] * (np.arange(n) > 0)
            context[:, i] = np.bincount(ids[:-1], index[ids[1:]], n) + np.bincount(ids[1:], index[ids[:-1]], n)
        length = np.linalg.norm(context, axis=1, keepdims=True)
        self.vectors = (context / np.maximum(length, 1) + self.index / 2).astype(np.float32)

    def table(self) -> WordTable:
        return WordTable(lambda w: self.words.get(w) or self.shapes.get(_shape(w), 0))

    @staticmethod
    def _ids(text: bytes, table: WordTable) -> np.ndarray:
        words = text.split()
        return np.fromiter(map(table.__getitem__, words), np.int32, len(words))

    def pooled(self, text: bytes, table: WordTable) -> np.ndarray:
        ids = self._ids(text, table)
        total = np.zeros(2 * SIZE)
        for i in range(0, len(ids), _PIECE):
            part = ids[i : i + _PIECE + 1]
            index = self.index[part]
            total[:SIZE] += self.vectors[part[:_PIECE]].sum(0)
            total[SIZE:] += np.einsum("ij,ij->j", index[:-1], index[1:])
        return np.append(total / max(len(ids), 1), np.log1p(len(ids)))

    def _fit_network(self, x, y, rng, hidden: int = 24, rounds: int = 40, batch: int = 64):
        w = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
             rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
        first, second, step = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w], 0
        for _ in range(rounds):
            order = rng.permutation(len(y))
            for i in range(0, len(y), batch):
                b = order[i : i + batch]
                h = np.tanh(x[b] @ w[0] + w[1])
                error = (1 / (1 + np.exp(-(h @ w[2] + w[3]))) - y[b]) * weight[b] / len(b)
                back = np.outer(error, w[2]) * (1 - h * h)
                slopes = [x[b].T @ back + 1e-4 * w[0], back.sum(0), h.T @ error + 1e-4 * w[2], error.sum(keepdims=True)]
                step += 1
                for a, g, m, v in zip(w, slopes, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    a -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self.network = w

    def _logit(self, x):
        w = self.network
        return np.tanh(x @ w[0] + w[1]) @ w[2] + w[3][0]

    def _fit_temperature(self, x, y):
        z = self._logit(x)
        loss = lambda t: np.mean(np.logaddexp(0, -np.where(y == 1, z, -z) / t))
        self.temperature = min(np.geomspace(0.25, 8, 61), key=loss)

    def scorer(self):
        """Function from a whole UTF-8 text to the probability that its label is 1."""
        if self.constant is not None:
            return lambda text: self.constant
        table = self.table()

        def score(text: bytes) -> float:
            z = self._logit((self.pooled(text, table) - self.mean) / self.spread)
            return float(1 / (1 + np.exp(-np.clip(z / self.temperature, -50, 50))))

        return score


def quality_scores(documents: DataFrame, labels: DataFrame, held_out: Column,
                   rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every whole text: ``doc_id`` and ``score`` (0 to 1, higher is better).

    Fits a model on at most ``rows`` documents of each value of ``labels.quality`` outside
    ``held_out``.  Only texts are inputs.  NULL and empty texts get the score of a text
    without words; without labels of both kinds all scores are the labels' mean, or 0.5.
    Repeated rows are scored each.
    """
    model = QualityModel(*training_texts(documents, labels, "quality", held_out, rows))

    def start():
        score = model.scorer()
        return lambda text: (score(text),)

    return map_texts(documents, start, "score double", binary=True)


def good_documents(documents: DataFrame, labels: DataFrame, least: float = 0.5,
                   rows: int = TRAINING_ROWS) -> DataFrame:
    """Rows of ``documents`` whose quality score is ``least`` or more, with all their columns."""
    model = QualityModel(*training_texts(documents, labels, "quality", F.lit(False), rows))

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scorer()
        for texts in batches:
            yield texts.map(lambda t: score((t or "").encode())).astype(float)

    return documents.where(scores(F.coalesce(F.col("text").cast("string"), F.lit(""))) >= least)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document; every third one, by CRC-32 of its id, is never learnt from."""
    held_out = in_fold(3, 1)
    scores = quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
