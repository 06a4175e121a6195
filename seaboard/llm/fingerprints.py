"""I-Match fingerprints: hashes of a document's telling terms.

Terms that stand in a middling share of all documents form the lexicon;
commoner ones tell nothing, rarer ones are often slips.  A fingerprint has
one hash for each of 80 random subsets of the lexicon, each over the sorted
distinct terms that the document has in it.  An edit leaves a hash alone
unless it touches one of its terms.  Subsets come in five densities, so that
short and very long documents both find some that hold few of their terms.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seaboard.llm.words import SLICE, Words, buffers, mix, slices
from seaboard.session import materialize, run_dir

LEAST_SHARE, MOST_SHARE = 0.0005, 0.05
"""Shares of documents between which a term is in the lexicon.

The lexicon has at most (distinct terms of a mean document) / LEAST_SHARE
terms, whatever the number of documents, so every task can hold it.
"""

DENSITIES = (2, 4, 6, 8, 10)
"""A subset takes one lexicon term in 2**density."""

EACH = 16
"""Subsets of each density."""

TELLING = 6
"""Fewest subsets with terms for which a density is compared."""

HELD = 1 << 21
PART_BYTES = 8_000_000
"""Text in one task that edits documents, on average."""

_U = np.uint64
_SPREAD = np.random.default_rng(5).integers(0, 1 << 63, len(DENSITIES) * EACH, dtype=np.uint64) * _U(2) + _U(1)
_OUT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_EDGES = "part int, first_id long, first_text string, last_id long, last_text string"


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct terms of each text, one text after the other, and where each text's begin."""
    words = Words(*buffers(texts))
    h = words.hashes(lower=True)
    parts = [np.unique(h[i:j]) for i, j in zip(words.first[:-1], words.first[1:], strict=True)]
    return np.concatenate([np.empty(0, np.uint64), *parts]), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each term stands."""
    terms, n = np.empty(0, np.uint64), np.empty(0, np.int64)
    held, size = [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        every = np.concatenate([terms, *held])
        unique, at = np.unique(every, return_inverse=True)
        return unique, np.bincount(at, np.concatenate([n, np.ones(len(every) - len(n))]), len(unique)).astype(np.int64)

    for batch in slices(batches):
        held.append(_terms(batch.column("text"))[0])
        size += len(held[-1])
        if size > HELD:
            terms, n = merged()
            held, size = [], 0
            if len(terms) > HELD:
                yield pa.record_batch([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])
                terms, n = terms[:0], n[:0]
    terms, n = merged()
    yield pa.record_batch([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])


def lexicon(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the terms of middling document frequency."""
    counts = docs.select("text").mapInArrow(_spread, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    n = docs.count()
    kept = counts.where((F.col("n") >= LEAST_SHARE * n) & (F.col("n") <= max(1.0, MOST_SHARE * n))).select("term").toArrow()
    return np.sort(np.array(kept.column("term"), np.int64).view(np.uint64))


def fingerprints(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """A row of 12-bit hashes for each text, 0 where a subset has none of its terms.

    A text without any lexicon term gets a hash of all its bytes throughout.
    """
    found, first = _terms(texts)
    if len(terms):
        kept = terms[np.minimum(np.searchsorted(terms, found), len(terms) - 1)] == found
    else:
        kept = np.zeros(len(found), bool)
    first = np.concatenate([[0], np.cumsum(kept)])[first]
    found, out = found[kept], np.zeros((len(texts), len(_SPREAD)), np.int64)
    for k, factor in enumerate(_SPREAD):
        dealt = mix(found * factor)
        at = np.flatnonzero(dealt >> _U(64 - DENSITIES[k // EACH]) == 0)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(dealt[at]), dtype=np.uint64)])
        places = np.searchsorted(at, first)
        value = (mix(sums[places[1:]] - sums[places[:-1]]) % _U((1 << 12) - 1)).astype(np.int64) + 1
        out[:, k] = np.where(np.diff(places) > 0, value, 0)
    for i in np.flatnonzero(out.sum(1) == 0):
        out[i] = int.from_bytes(hashlib.sha256((texts[i].as_py() or "").encode()).digest()[:4]) % ((1 << 12) - 1) + 1
    return out


def written(prints: np.ndarray) -> list[str]:
    """Fingerprints as text, two characters for each subset."""
    bits = (prints[:, :, None] >> np.arange(11, -1, -1)) & 1
    return [base64.b64encode(x.tobytes()).decode() for x in np.packbits(bits.reshape(len(prints), -1).astype(np.uint8), axis=1)]


def likeness(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How alike fingerprints are, row by row, from 0 to 1.

    The share of equal hashes among subsets in which either has terms, for
    the density where that is largest; densities with few such subsets count
    only together.
    """
    some, same = (x > 0) | (y > 0), (x > 0) & (x == y)
    by = lambda z: z.reshape(len(z), len(DENSITIES), EACH).sum(2)
    n, equal = by(some), by(same)
    best = np.where(n >= TELLING, equal / np.maximum(1, n), 0).max(1, initial=0)
    return np.where((n >= TELLING).any(1), best, equal.sum(1) / np.maximum(1, n.sum(1)))


def _edited(text: str, following: str) -> str:
    """The text with its last third replaced by the beginning of the following one."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


def _compared(ids: list, texts: list[str], terms: np.ndarray) -> pa.RecordBatch:
    """Results of all texts but the last, each with the one after it."""
    edited = [_edited(a, b) for a, b in zip(texts[:-1], texts[1:], strict=True)]
    own, new = fingerprints(pa.array(texts, pa.string()), terms), fingerprints(pa.array(edited, pa.string()), terms)
    return pa.record_batch(
        [pa.array(ids[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
         pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()), pa.array(written(own[:-1]), pa.string()),
         pa.array(written(new), pa.string()), pa.array(likeness(own[:-1], new)), pa.array(likeness(own[:-1], own[1:]))],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one, as they all cross the network once."""
    for batch in slices(batches):
        texts = [x.encode() for x in batch.column("text").to_pylist()]
        packed = [pa.compress(x, codec="zstd", asbytes=True) if x else b"" for x in texts]
        yield pa.record_batch([batch.column("doc_id"), batch.column("turn"), pa.array([len(x) for x in texts], pa.int64()), pa.array(packed, pa.binary())],
                              ["doc_id", "turn", "size", "packed"])


def _unpacked(batch: pa.RecordBatch) -> list[str]:
    rows = zip(batch.column("size").to_pylist(), batch.column("packed").to_pylist(), strict=True)
    return [pa.decompress(x, decompressed_size=n, codec="zstd", asbytes=True).decode() if n else "" for n, x in rows]


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of an edited copy of each, to see how they bear edits.

    The edit replaces the last third of a text by the beginning of the next
    document's, by descending ``doc_id`` (null last, equal ones by text); the
    last is followed by the first.  Returns for each row ``doc_id``,
    ``n_chars``, ``edited_sha256``, both fingerprints and their likeness, and
    the likeness to the next document's.  A null text is an empty one.
    """
    terms = lexicon(docs)
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    by = [F.desc_nulls_last("doc_id"), "turn"]
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("turn"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = dealt.mapInArrow(_packed, "doc_id long, turn long, size long, packed binary")
    dealt = dealt.repartitionByRange(1 + size // PART_BYTES, *by).sortWithinPartitions(*by)
    names = [x.split()[0] for x in f"{_OUT}, {_EDGES}".split(", ")]

    def rows(part: pa.RecordBatch) -> pa.RecordBatch:
        types = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "double": pa.float64()}
        wanted = [x.split() for x in f"{_OUT}, {_EDGES}".split(", ")]
        return pa.record_batch([part.column(n) if n in part.schema.names else pa.nulls(part.num_rows, types[t]) for n, t in wanted], names)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, ids, texts = None, [], []
        for batch in slices(batches, "packed", SLICE // 2):
            ids, texts = ids[-1:] + batch.column("doc_id").to_pylist(), texts[-1:] + _unpacked(batch)
            first = first or (ids[0], texts[0])
            yield rows(_compared(ids, texts, terms))
        if first:
            edge = [TaskContext.get().partitionId(), *first, ids[-1], texts[-1]]
            yield rows(pa.record_batch([pa.array([x], t) for x, t in zip(edge, (pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.string()), strict=True)],
                                       [x.split()[0] for x in _EDGES.split(", ")]))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                yield _compared([x["last_id"], None], [x["last_text"], x["next_text"]], terms)

    done = materialize(dealt.mapInArrow(walk, f"{_OUT}, {_EDGES}"), run_dir(docs.sparkSession, "fingerprints"))
    order = Window.orderBy("part")  # one row for each task
    edges = done.where("part is not null").select(
        "last_id", "last_text", F.coalesce(F.lead("first_text").over(order), F.first("first_text").over(order)).alias("next_text"))
    return done.where("part is null").select(*names[:7]).union(edges.mapInArrow(join, _OUT))
