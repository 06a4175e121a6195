"""Quality of documents by learning from good texts and unlabelled ones.

Trusted good texts and unlabelled web text train a small network by the
non-negative unbiased risk: the loss of unlabelled texts taken as bad, less
the part that the good ones among them cause, which the class prior gives.
Where that difference falls below zero the network has begun to remember
single texts, and the step goes the other way.  The prior is the share of
good texts among those that were labelled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaboard.llm.sampling import Adam, sample
from seaboard.llm.words import Words, buffers, slices

TRAINING_ROWS = 6000
"""Most good texts, and most unlabelled ones, that the network is trained on."""

HIDDEN = 16
GOOD = 0.7
"""Least score of a document that is taken as good."""


def features(texts: pa.Array) -> np.ndarray:
    """For each text: shares of its 256 bytes, distinct and repeated words, word length and size."""
    data, offsets = buffers(texts)
    n, size = len(texts), np.diff(offsets)
    rows = np.repeat(np.arange(n), size)
    shares = np.bincount(rows * 256 + data, minlength=256 * n).reshape(n, 256) / np.maximum(1, size)[:, None]
    words = Words(data, offsets)
    h, count = words.hashes(), np.diff(words.first)
    again = np.concatenate([[0], np.cumsum(np.concatenate([[False], h[1:] == h[:-1]]))])
    distinct = np.array([len(np.unique(h[i:j])) for i, j in zip(words.first[:-1], words.first[1:], strict=True)])
    some = np.maximum(1, count)
    return np.column_stack([np.sqrt(shares), np.diff(again[words.first]) / some, distinct / some**0.8, size / some / 10,
                            np.log1p(count) / 10]).astype(np.float32)


class Scorer:
    """A network with one hidden layer, and the scale of its inputs."""

    def __init__(self, width: int, seed: int = 4):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(width, np.float32), np.ones(width, np.float32)
        self.weights = {"in": rng.normal(0, width**-0.5, (width, HIDDEN)).astype(np.float32), "floor": np.zeros(HIDDEN, np.float32),
                        "out": rng.normal(0, HIDDEN**-0.5, HIDDEN).astype(np.float32), "bias": np.zeros(1, np.float32)}

    def _run(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(x @ self.weights["in"] + self.weights["floor"], 0)
        return hidden, hidden @ self.weights["out"] + self.weights["bias"]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of being good."""
        return 1 / (1 + np.exp(-np.clip(self._run((x - self.mean) / self.scale)[1], -30, 30).astype(float)))

    def fit(self, good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, batch: int = 256, seed: int = 4) -> Scorer:
        both = np.concatenate([good, unlabelled])
        self.mean, self.scale = both.mean(0), both.std(0) + 0.01
        good, unlabelled = (good - self.mean) / self.scale, (unlabelled - self.mean) / self.scale
        rng, w = np.random.default_rng(seed), self.weights
        adam = Adam(w, 0.001)
        for _ in range(steps):
            x = np.concatenate([good[rng.integers(0, len(good), batch)], unlabelled[rng.integers(0, len(unlabelled), batch)]])
            hidden, z = self._run(x)
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            as_bad = -np.log(1 - p + 1e-7)
            negative = as_bad[batch:].mean() - prior * as_bad[:batch].mean()
            back = np.concatenate([-prior * p[:batch], p[batch:]]) / batch
            if negative < 0:
                back = -back
            else:
                back[:batch] += prior * (p[:batch] - 1) / batch
            deep = back[:, None] * w["out"] * (hidden > 0)
            adam.step({"out": hidden.T @ back + 1e-4 * w["out"], "bias": back.sum(keepdims=True), "in": x.T @ deep + 1e-4 * w["in"], "floor": deep.sum(0)})
        return self


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array([x.tobytes() for x in features(batch.column("text"))], pa.binary())], ["doc_id", "x"])


def train(docs: DataFrame, labels: DataFrame) -> Scorer | None:
    """Fit a scorer to ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality``).

    Takes at most ``TRAINING_ROWS`` texts of quality 1 and as many without a
    label.  If every text has one, labelled texts stand in as unlabelled, as
    they hold the same share of good ones.  None if there are no good texts.
    """
    labels = labels.where("quality is not null").select("doc_id", "quality")
    prior = labels.agg(F.avg("quality")).first()[0]
    texts, ids = docs.select("doc_id", "text"), docs.select("doc_id")

    def read(chosen: DataFrame) -> np.ndarray:
        rows = sorted(sample(texts, TRAINING_ROWS, among=chosen).mapInArrow(_features, "doc_id long, x binary").collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.x))
        return np.array([np.frombuffer(r.x, np.float32) for r in rows])

    good = read(ids.join(labels.where("quality = 1"), "doc_id", "left_semi"))
    if not len(good):
        return None
    unlabelled = read(ids.join(labels, "doc_id", "left_anti"))
    if not len(unlabelled):
        unlabelled = read(ids.join(labels, "doc_id", "left_semi"))
    return Scorer(good.shape[1]).fit(good, unlabelled, prior)


def rate(docs: DataFrame, scorer: Scorer | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``, from ``text`` alone.

    A null text scores as an empty one.  Without a scorer every score is 0.5.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = scorer.score(features(batch.column("text"))) if scorer else np.full(batch.num_rows, 0.5)
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
