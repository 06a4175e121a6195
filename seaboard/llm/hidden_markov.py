"""A hidden Markov language model over the words of a corpus.

Hidden states emit word classes: each of the most frequent words is a class
of its own, all others are grouped by their last character.  A word's
probability within its class comes from corpus counts.  Baum-Welch rounds
train the states: every task gathers expected counts over its documents,
Spark adds them up.  The scaled forward recursion then gives the exact
probability of a whole text.

Word counts of any size stay in Spark.  Tasks get the ``LEXICON`` most
frequent words only; words beyond those are joined with the table of counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaboard.llm.words import Words, buffers, slices
from seaboard.session import materialize, run_dir

STATES = 8
ROUNDS = 4
OWN = 1000
"""Words with a class of their own."""

LEXICON = 400_000
"""Words whose counts every task gets."""

ENDINGS = 64
STRETCH = 256
"""Most tokens in a row over which expected counts are gathered; scores always cover whole texts."""

END = OWN + ENDINGS
"""Class of the end of a text."""

CLASSES = END + 1
HELD = 1 << 21
UNIT = 1 << 20
"""Expected counts are added up in units of 1 / UNIT, so their sums don't depend on the order."""


def _words(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    words = Words(*buffers(batch.column("text")))
    last = words.data[words.ends - 1].astype(np.int64)
    return words, words.hashes(lower=True), (last & 31) | (last >> 7 << 5)


def _merged(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, endings, n = (np.concatenate(x) for x in zip(*held, strict=True))
    unique, first, at = np.unique(words, return_index=True, return_inverse=True)
    return unique, endings[first], np.bincount(at, n).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    names = ["word", "ending", "n"]
    for batch in slices(batches):
        _, h, endings = _words(batch)
        held.append((h, endings, np.ones(len(h))))
        size += len(h)
        if size > HELD:
            held = [_merged(held)]
            size = len(held[0][0])
            if size > HELD // 2:
                yield pa.record_batch([pa.array(x.view(np.int64)) for x in held[0]], names)
                held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(x.view(np.int64)) for x in _merged(held)], names)


class _Sequences:
    """Class sequences side by side: their first tokens, then all second ones, and so on."""

    def __init__(self, codes: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        rank = np.empty(len(lengths), np.int64)
        rank[self.order] = np.arange(len(lengths))
        self.active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
        self.first = np.concatenate([[0], np.cumsum(self.active)])
        step = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.codes = np.empty(len(codes), np.int64)
        self.codes[self.first[step] + np.repeat(rank, lengths)] = codes


class Model:
    """Start, transition and emission probabilities of the hidden states."""

    def __init__(self, shares: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.start = np.full(STATES, 1 / STATES)
        self.move = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
        emit = (shares + 1e-9) * rng.uniform(0.5, 1.5, (STATES, CLASSES))
        self.emit = emit / emit.sum(1, keepdims=True)

    def forward(self, s: _Sequences, keep: bool = False) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
        """Log10 probability of each sequence; with ``keep`` also the scaled states and scales of all tokens."""
        emit, total = np.ascontiguousarray(self.emit.T), np.zeros(len(s.order))
        states, scales = (np.empty((len(s.codes), STATES)), np.empty(len(s.codes))) if keep else (None, None)
        now = None
        for t, n in enumerate(s.active):
            part = slice(s.first[t], s.first[t] + n)
            now = (self.start if t == 0 else now[:n] @ self.move) * emit[s.codes[part]]
            scale = now.sum(1)
            now /= scale[:, None]
            total[:n] += np.log10(scale)
            if keep:
                states[part], scales[part] = now, scale
        out = np.empty_like(total)
        out[s.order] = total
        return out, states, scales

    def expected(self, s: _Sequences) -> np.ndarray:
        """Expected starts, transitions and emissions, in one row of numbers."""
        _, states, scales = self.forward(s, keep=True)
        emit, after = np.ascontiguousarray(self.emit.T), np.ones((len(s.order), STATES))
        moves, gamma = np.zeros((STATES, STATES)), np.empty_like(states)
        for t in range(len(s.active) - 1, -1, -1):
            n, part = s.active[t], slice(s.first[t], s.first[t + 1])
            gamma[part] = states[part] * after[:n]
            if t:
                came = emit[s.codes[part]] * after[:n] / scales[part][:, None]
                moves += states[s.first[t - 1] : s.first[t - 1] + n].T @ came
                after[:n] = came @ self.move.T
        emissions = np.array([np.bincount(s.codes, gamma[:, k], CLASSES) for k in range(STATES)])
        starts = gamma[: s.active[0]].sum(0) if len(s.active) else np.zeros(STATES)
        return np.concatenate([starts, (moves * self.move).ravel(), emissions.ravel()])

    def update(self, counts: np.ndarray) -> None:
        """New probabilities from expected counts, all slightly above zero."""
        start, move, emit = np.split(counts, [STATES, STATES + STATES**2])
        share = lambda x, least: (x + least) / (x + least).sum(-1, keepdims=True)
        self.start, self.move = share(start, 0.01), share(move.reshape(STATES, STATES), 0.01)
        self.emit = share(emit.reshape(STATES, CLASSES), 0.01)


def _sequences(batches: Iterator[pa.RecordBatch], stretch: int | None, size: int) -> Iterator[tuple[_Sequences, list[pa.RecordBatch]]]:
    held, n = [], 0
    def joined() -> _Sequences:
        codes = np.concatenate([np.frombuffer(x.as_buffer(), np.uint16) for b in held for x in b.column("codes")])
        lengths = np.concatenate([np.array(b.column("n_tokens")) for b in held])
        if stretch:
            parts = -(-lengths // stretch)
            last = np.cumsum(parts) - 1
            cut = np.full(parts.sum(), stretch)
            cut[last] = lengths - (parts - 1) * stretch
            lengths = cut
        return _Sequences(codes, lengths)
    for batch in slices(batches, "codes"):
        held.append(batch)
        n += sum(batch.column("n_tokens").to_pylist())
        if n >= size:
            yield joined(), held
            held, n = [], 0
    if held:
        yield joined(), held


def _train(coded: DataFrame, shares: np.ndarray) -> Model:
    model = Model(shares)
    for _ in range(ROUNDS):

        def gather(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            counts = sum(model.expected(s) for s, _ in _sequences(batches, STRETCH, 1 << 18))
            if not np.isscalar(counts):
                yield pa.record_batch([pa.array(np.arange(len(counts))), pa.array(np.rint(counts * UNIT).astype(np.int64))], ["at", "n"])

        counts = np.zeros(STATES + STATES**2 + STATES * CLASSES)
        for r in coded.select("codes", "n_tokens").mapInArrow(gather, "at long, n long").groupBy("at").agg(F.sum(F.col("n").cast("double")).alias("n")).collect():
            counts[r["at"]] = r.n / UNIT
        model.update(counts)
    return model


def score(docs: DataFrame, training: str | F.Column) -> DataFrame:
    """Log10 probability of every text under a model of those that ``training`` selects.

    Uses ``doc_id`` and ``text``.  Tokens are the words of a text, A-Z as a-z,
    and one end.  Returns for each row ``doc_id, held_out, n_tokens,
    n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (by smoothed counts of single tokens) and ``score`` (by
    the hidden Markov model).  A null text is an empty one: an end only.
    """
    spark = docs.sparkSession

    def save(df: DataFrame) -> DataFrame:
        return materialize(df, run_dir(spark, "hidden-markov"))

    training = F.expr(training) if isinstance(training, str) else training
    docs = docs.select("doc_id", "text", F.coalesce(~training, F.lit(True)).alias("held_out"))
    counts = save(docs.where("not held_out").select("text").mapInArrow(_count, "word long, ending long, n long")
                  .groupBy("word").agg(F.any_value("ending").alias("ending"), F.sum("n").alias("n")))
    n_texts = docs.where("not held_out").count()
    frequent = counts.orderBy(F.desc("n"), "word").limit(LEXICON).toArrow()
    words, endings, seen = (np.array(frequent.column(c)) for c in ("word", "ending", "n"))
    total, mass, kinds = n_texts, np.zeros(ENDINGS), np.zeros(ENDINGS)
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        total += r.n
        mass[r.ending], kinds[r.ending] = r.n, r.kinds
    base = np.log10(total + 0.5 * (int(kinds.sum()) + (n_texts > 0) + 1))
    np.subtract.at(mass, endings[:OWN], seen[:OWN])
    np.subtract.at(kinds, endings[:OWN], 1)
    shares = np.concatenate([seen[:OWN], np.zeros(max(0, OWN - len(seen))), mass, [n_texts]]) / max(1, total)
    within = np.log10(mass + 0.5 * (kinds + 1))
    order = np.argsort(words.view(np.uint64))
    keys, logs = np.append(words.view(np.uint64)[order], np.uint64(2**64 - 1)), np.append(np.log10(seen[order] + 0.5), 0)
    own = np.append(np.where(order < OWN, order, -1), -1)
    end_log = np.log10(n_texts + 0.5)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, h, ending = _words(batch)
            n, rows = np.diff(found.first), found.rows()
            at = np.searchsorted(keys[:-1], h)
            known = keys[at] == h
            mine = np.where(known, own[at], -1)
            codes = np.full(len(h) + len(n), END, np.uint16)
            codes[np.arange(len(h)) + rows] = np.where(mine >= 0, mine, OWN + ending)
            inner, add = mine < 0, lambda x: np.bincount(rows, x, len(n))
            logged = np.where(known, logs[at], 0)
            cuts = pa.array((2 * (found.first + np.arange(len(n) + 1))).astype(np.int32))
            rare = np.concatenate([[0], np.cumsum(~known)])[found.first].astype(np.int32)
            yield pa.record_batch(
                [batch.column("row"), batch.column("doc_id").cast(pa.int64()), batch.column("held_out"), pa.array(n + 1),
                 pa.array(add(known).astype(np.int64) + int(n_texts > 0)), pa.array(add(logged) + end_log - (n + 1) * base),
                 pa.array(add(np.where(inner, logged - within[ending], 0))),
                 pa.Array.from_buffers(pa.binary(), len(n), [None, cuts.buffers()[1], pa.py_buffer(codes.tobytes())]),
                 pa.ListArray.from_arrays(pa.array(rare), pa.array(h[~known].view(np.int64)))],
                ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "inner", "codes", "rare"])

    coded = save(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        encode, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, inner double, codes binary, rare array<long>"))
    model = _train(coded.where("not held_out"), shares)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s, held in _sequences(batches, None, HELD):
            rows = pa.Table.from_batches(held).drop_columns(["codes"])
            yield from rows.append_column("hidden", pa.array(model.forward(s)[0])).combine_chunks().to_batches()

    kept = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "inner"]
    scored = coded.select(*kept, "codes").mapInArrow(
        run, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, inner double, hidden double")
    rare = (coded.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"), F.count("n").alias("more")))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base_score") + logs).alias("base_score"), (F.col("hidden") + F.col("inner") + logs).alias("score"))
