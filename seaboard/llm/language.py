"""Language of documents by a convolutional network over bytes.

Texts are cut into windows of 256 bytes.  Filters that span 2, 3 and 4 bytes
run over a window in steps of two bytes, each keeps its largest response, and a softmax layer
turns them into language probabilities.  A document's language is that of
all its windows together, each weighted by its length.  The network is
trained in numpy on the driver, on a bounded sample of labelled texts of each
language, so that rare languages are learnt as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from seaboard.llm.sampling import Adam, sample_each
from seaboard.llm.words import buffers, slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
"""Filters of each width."""

DEPTH = 8
"""Numbers that stand for a byte."""

UNKNOWN = "und"
TRAINING_ROWS = 1000
"""Labelled texts of each language that the network is trained on, about; all if there are fewer."""

BATCH = 32


def _cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, zero beyond a text's end; their text numbers and lengths."""
    n = -(-np.diff(offsets) // WINDOW)
    rows = np.repeat(np.arange(len(n)), n)
    starts = offsets[rows] + (np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)) * WINDOW
    lengths = np.minimum(offsets[rows + 1] - starts, WINDOW)
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts]
    return windows * (np.arange(WINDOW) < lengths[:, None]), rows, lengths


class ByteNet:
    """Weights of the network and the languages that it tells apart."""

    def __init__(self, languages: list[str], seed: int = 6):
        rng, n = np.random.default_rng(seed), FILTERS * len(WIDTHS)
        self.languages = languages
        self.spans = np.zeros((max(WIDTHS) * DEPTH, n), np.float32)  # a filter ends at its width
        for i, width in enumerate(WIDTHS):
            self.spans[: width * DEPTH, i * FILTERS : (i + 1) * FILTERS] = 1
        normal = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
        self.weights = {"bytes": 0.5 * normal(256, DEPTH), "filters": 0.2 * normal(*self.spans.shape) * self.spans,
                        "floor": np.zeros(n, np.float32), "out": 0.1 * normal(n, len(languages)), "bias": np.zeros(len(languages), np.float32)}

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of bytes, and what each filter makes of every two neighbouring pairs."""
        filters = self.weights["filters"]
        half, n = len(filters) // 2, filters.shape[1]
        pairs = np.take(self.weights["bytes"], windows, 0, mode="clip").reshape(len(windows), WINDOW // 2, half)
        parts = (pairs.reshape(-1, half) @ np.hstack([filters[:half], filters[half:]])).reshape(len(windows), -1, 2 * n)
        return pairs, parts[:, :-1, :n] + parts[:, 1:, n:]

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = []
        for i in range(0, len(windows), BATCH):
            most = np.maximum(self._responses(windows[i : i + BATCH])[1].max(1) + self.weights["floor"], 0)
            z = most @ self.weights["out"] + self.weights["bias"]
            z -= z.max(1, keepdims=True)
            out.append(z - np.log(np.exp(z).sum(1, keepdims=True)))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)), np.float32)

    def fit(self, windows: np.ndarray, labels: np.ndarray, passes: int = 4, seed: int = 6) -> ByteNet:
        rng, w = np.random.default_rng(seed), self.weights
        adam = Adam(w, 0.003)
        for _ in range(passes):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), BATCH):
                x, y = windows[order[i : i + BATCH]], labels[order[i : i + BATCH]]
                pairs, z = self._responses(x)
                at = z.argmax(1)
                top = np.take_along_axis(z, at[:, None], 1)[:, 0] + w["floor"]
                most = np.maximum(top, 0)
                p = most @ w["out"] + w["bias"]
                p = np.exp(p - p.max(1, keepdims=True))
                p /= p.sum(1, keepdims=True)
                p[np.arange(len(y)), y] -= 1
                p /= len(y)
                back = (p @ w["out"].T) * (top > 0)
                used = np.concatenate([np.take_along_axis(pairs, at[:, :, None] + k, 1) for k in (0, 1)], 2)  # what gave each response
                to_bytes = np.zeros_like(w["bytes"])
                deep = (back[:, :, None] * w["filters"].T[None]).reshape(*back.shape, max(WIDTHS), DEPTH)
                for k in range(max(WIDTHS)):
                    np.add.at(to_bytes, np.take_along_axis(x, 2 * at + k, 1), deep[:, :, k])
                adam.step({"out": most.T @ p, "bias": p.sum(0), "floor": back.sum(0), "bytes": to_bytes,
                           "filters": np.einsum("bf,bfd->df", back, used) * self.spans})
        return self


def train(labelled: DataFrame) -> ByteNet:
    """Fit the network to ``text`` and ``lang`` of about ``TRAINING_ROWS`` rows of each language, or all that it has."""
    both = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    rows = sample_each(both, "lang", TRAINING_ROWS, "doc_id", "text")
    windows, labels, rng = [], [], np.random.default_rng(6)
    cut = rows.selectExpr("doc_id", "lang", f"substring(text, 1 + pmod(xxhash64(doc_id), greatest(1, length(text) - {4 * WINDOW})), {4 * WINDOW}) as text").distinct()
    rows = sorted(cut.collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.text))
    languages = sorted({r.lang for r in rows})
    for r in rows:
        data = np.frombuffer(r.text.encode(), np.uint8)
        some = _cut(data, np.array([0, len(data)]))[0]
        if len(some):
            short = some[:1] * (np.arange(WINDOW) < rng.integers(16, WINDOW))  # short texts occur as well
            windows += [some, short]
            labels += [languages.index(r.lang)] * (len(some) + 1)
    net = ByteNet(languages)
    return net.fit(np.concatenate(windows), np.array(labels)) if windows else net


def _has_letter(text: bytes) -> bool:
    return any(c.isalpha() for c in text.decode())


def identify(docs: DataFrame, net: ByteNet) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (its probability) to every row of ``docs``.

    Reads ``text`` only; columns of these two names are replaced.  A text that
    is null or has no letter is ``und`` with a score of 1, and so is every
    text if there was nothing to learn from.
    """
    docs = docs.drop("lang_pred", "lang_score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = buffers(batch.column("text"))
            n = batch.num_rows
            lower = data | 32
            plain = np.concatenate([[0], np.cumsum((lower >= 97) & (lower <= 122))])
            letters = np.diff(plain[offsets]) > 0
            for i in np.flatnonzero(~letters & (np.diff(offsets) > 0)):
                letters[i] = _has_letter(data[offsets[i] : offsets[i + 1]].tobytes())
            names, scores = np.full(n, UNKNOWN, object), np.ones(n)
            if net.languages:
                windows, rows, lengths = _cut(data, offsets)
                sums = np.zeros((n, len(net.languages)))
                np.add.at(sums, rows, net.log_probabilities(windows) * lengths[:, None])
                mean = sums / np.maximum(1, np.diff(offsets))[:, None]
                p = np.exp(mean - mean.max(1, keepdims=True))
                p /= p.sum(1, keepdims=True)
                names = np.where(letters, np.array(net.languages, object)[p.argmax(1)], UNKNOWN)
                scores = np.where(letters, p.max(1), 1.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)], [*batch.schema.names, "lang_pred", "lang_score"])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])
    return docs.mapInArrow(predict, schema)
