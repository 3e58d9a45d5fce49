"""Toxic documents by compression distance.

Windows of running text are compressed with two zstandard dictionaries, one trained on toxic
and one on ordinary text.  A window that the toxic dictionary compresses better speaks for
toxicity.  Most of a toxic text is ordinary, so its dictionary is trained on the stretches that
recur in toxic texts and hardly occur in others: single insults, parts of words or whole
phrases made of everyday words.  Behind them it repeats the ordinary dictionary, and the
ordinary one gets filler of the same length, so that both compress neutral windows to the same
size.  A logistic curve over the savings of all windows of a text, fitted on other labelled
texts, gives the probability.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.labelled import in_fold, training_texts
from stockroom.llm.texts import map_texts, read_table

#: Documents of each label that the model is fitted on, at most.
TRAINING_ROWS = 4_000
ORDINARY_BYTES = 4_096
TOXIC_BYTES = 4_096
#: Words of a window, and words from one window's start to the next one's.
WINDOW = 6
STEP = 3
LEVEL = 7
#: Length in bytes of the runs whose frequencies tell toxic stretches from ordinary ones.
RUN = 6
FILLER = b"\x01"


def _plain(text: bytes) -> bytes:
    return b" ".join(text.lower().split())


def _runs(text: bytes) -> np.ndarray:
    """Every run of RUN bytes as a number."""
    codes = np.frombuffer(text, np.uint8).astype(np.int64)
    places = max(len(codes) - RUN + 1, 0)
    return sum((codes[i : i + places] << 8 * i for i in range(RUN)), np.zeros(places, np.int64))


def _texts_with(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs, and the number of texts that hold each."""
    return np.unique(np.concatenate([np.zeros(0, np.int64), *(np.unique(_runs(t)) for t in texts)]), return_counts=True)


def toxic_runs(toxic: list[bytes], ordinary: list[bytes]) -> np.ndarray:
    """Runs in one toxic text of fifty or more, four times as frequent there as elsewhere,
    and more so than chance explains (by a likelihood-ratio test)."""
    runs, inside = _texts_with(toxic)
    often = inside >= max(3, len(toxic) / 50)
    runs, inside = runs[often], inside[often]
    others, counts = _texts_with(ordinary)
    outside = np.zeros(len(runs), np.int64)
    _, here, there = np.intersect1d(runs, others, assume_unique=True, return_indices=True)
    outside[here] = counts[there]
    share = len(toxic) / (len(toxic) + len(ordinary))
    total = inside + outside
    ratio = 2 * (inside * np.log(inside / (total * share))
                 + outside * np.log(np.maximum(outside, 1) / (total * (1 - share))))
    return runs[(inside * len(ordinary) > 4 * (outside + 1) * len(toxic)) & (ratio >= max(16, len(toxic) / 22))]


def _stretches(text: bytes, runs: np.ndarray) -> list[bytes]:
    """The parts of a text that the given runs cover."""
    starts = np.flatnonzero(np.isin(_runs(text), runs))
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > RUN) + 1
    return [text[part[0] : part[-1] + RUN] for part in np.split(starts, cuts)]


def _dictionary(samples: list[bytes], size: int, **how) -> bytes:
    """Content of a dictionary trained on ``samples``; with too few to train on, their own end."""
    try:
        trained = zstandard.train_dictionary(size, samples, **how).as_bytes()
    except zstandard.ZstdError:
        trained = b"".join(samples)
    return trained[-size:]


class ToxicityModel:
    def __init__(self, texts: list[bytes], labels: list[int]):
        self.constant = None
        if min(labels.count(0), labels.count(1)) < 10:
            self.constant = sum(labels) / len(labels) if labels else 0.0
            return
        # Of each label, every other text trains the dictionaries, the rest the curve.
        toxic, ordinary = ([t for t, y in zip(texts, labels) if y == label] for label in (1, 0))
        self._fit_dictionaries([_plain(t) for t in toxic[::2]], [_plain(t) for t in ordinary[::2]])
        savings = self._savings()
        rest = toxic[1::2] + ordinary[1::2]
        self._fit_curve(np.array([self._signs(savings(t)) for t in rest]),
                        np.repeat([1.0, 0.0], [len(toxic[1::2]), len(ordinary[1::2])]))

    def _fit_dictionaries(self, toxic: list[bytes], ordinary: list[bytes]):
        base = _dictionary([t[i : i + 2000] for t in ordinary for i in range(0, len(t), 2000)], ORDINARY_BYTES)
        runs = toxic_runs(toxic, ordinary)
        found = [s for t in toxic for s in _stretches(t, runs)]
        # Line breaks never occur in a window, so nothing matches across two stretches.
        samples = [b"\n".join(found[i : i + 8]) + b"\n" for i in range(0, len(found), 8)]
        marks = _dictionary(samples, TOXIC_BYTES, k=16, d=6)
        self.contents = [marks + base, FILLER * len(marks) + base]

    def _savings(self):
        """Function from a text to the bytes that the toxic dictionary saves in each window."""
        kinds = [zstandard.ZstdCompressionDict(c, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for c in self.contents]
        for kind in kinds:
            kind.precompute_compress(level=LEVEL)
        toxic, ordinary = (zstandard.ZstdCompressor(
            level=LEVEL, dict_data=k, write_content_size=False, write_dict_id=False).compress for k in kinds)

        def savings(text: bytes) -> np.ndarray:
            words = text.lower().split()
            windows = (b" ".join(words[i : i + WINDOW]) for i in range(0, max(len(words) - STEP, min(len(words), 1)), STEP))
            return np.fromiter((len(ordinary(w)) - len(toxic(w)) for w in windows), np.int64)

        return savings

    @staticmethod
    def _signs(saved: np.ndarray) -> np.ndarray:
        windows = max(len(saved), 1)
        most = np.sort(np.r_[saved, 0, 0, 0])[:-4:-1]
        counts = np.array([np.count_nonzero(saved >= least) for least in range(1, 8)])
        return np.r_[saved.sum() / windows, most, np.log1p(counts), np.sqrt(counts / windows)]

    def _fit_curve(self, x: np.ndarray, y: np.ndarray):
        self.mean, self.spread = x.mean(0), x.std(0) + 1e-6
        z = np.c_[(x - self.mean) / self.spread, np.ones(len(x))]
        weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))  # both labels weigh the same
        w = np.zeros(z.shape[1])
        for _ in range(30):  # Newton steps with a small ridge
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            slope = z.T @ (weight * (y - p)) - 0.1 * w
            bend = (z * (weight * p * (1 - p))[:, None]).T @ z + 0.1 * np.eye(len(w))
            w += np.linalg.solve(bend, slope)
        self.curve = w

    def scorer(self):
        """Function from a whole UTF-8 text to the probability that it is toxic."""
        if self.constant is not None:
            return lambda text: self.constant
        savings = self._savings()

        def score(text: bytes) -> float:
            x = (self._signs(savings(text)) - self.mean) / self.spread
            return float(1 / (1 + np.exp(-np.clip(x @ self.curve[:-1] + self.curve[-1], -50, 50))))

        return score


def toxicity_scores(documents: DataFrame, labels: DataFrame, held_out: Column,
                    rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every whole text: ``doc_id`` and ``score`` (0 to 1, higher is more toxic).

    Fits a model on at most ``rows`` documents of each value of ``labels.toxic`` outside
    ``held_out``.  Only texts are inputs.  NULL and empty texts get the score of a text
    without words; with fewer than ten labels of a kind, all scores are the labels' mean.
    Repeated rows are scored each.
    """
    model = ToxicityModel(*training_texts(documents, labels, "toxic", held_out, rows))

    def start():
        score = model.scorer()
        return lambda text: (score(text),)

    return map_texts(documents, start, "score double", binary=True)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; every fifth one, by CRC-32 of its id, is never learnt from."""
    held_out = in_fold(5, 0)
    scores = toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
