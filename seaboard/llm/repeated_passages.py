"""Remove passages that stood in the corpus before.

Every window of 20 consecutive words gets a Rabin-Karp hash.  A window is
removed if the same words start earlier: in a document with a smaller id, or
before in the same one.  Windows that overlap merge into one removed passage.

Each scanning task first settles the repeats among its own windows, so a
passage that stands in a third of all documents leaves the task once.  What
remains is dealt out by hash, as packed arrays, to find the first place of
each window; the places to remove then go to the groups of documents that
hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaboard.llm.words import Words, buffers, runs, slices

WINDOW = 20
HELD = 1 << 21
"""Windows that a scanning task gathers before it passes them on."""

BUCKET_BYTES = 16_000_000
"""Text whose windows meet in one bucket, on average."""

GROUP_BYTES = 4_000_000
"""Text in one group of documents, on average."""

_LAST = np.iinfo(np.int64).max
_PACKED = pa.schema([("bucket", pa.int64()), ("n", pa.int64()), ("hashes", pa.binary()), ("docs", pa.binary()), ("places", pa.binary())])
_REMOVED = pa.schema([("part", pa.int64()), ("n", pa.int64()), ("docs", pa.binary()), ("places", pa.binary())])
_OUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def _pack(values: np.ndarray) -> bytes:
    """Steps between values, all their first bytes before all their second ones, compressed."""
    steps = np.diff(values, prepend=np.int64(0)).astype(np.int64)
    return pa.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def _mark(n_words: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Tells texts apart that share an id; stands above the position in a place."""
    return ((n_words * 31 + n_bytes) & 0x7FFF).astype(np.int64) << 40


def _later(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of places sorted by document: the first of each hash, and those whose hash stood before."""
    order = np.argsort(hashes, kind="stable")
    h = hashes[order]
    new = np.concatenate([[True], h[1:] != h[:-1]])
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(h)), 0))]
    other = (docs[order] != docs[first]) | (places[order] != places[first])
    return np.sort(order[new]), np.sort(order[other])


def _windows(n_buckets: int):
    def packed(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
        if not (np.diff(docs) >= 0).all():
            order = np.lexsort((places, docs))
            hashes, docs, places = hashes[order], docs[order], places[order]
        first, later = _later(hashes, docs, places)
        bucket = ((hashes[first] >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        first, bucket = first[order], bucket[order]
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=n_buckets))
        rows = []
        for i, j in zip(cuts[:-1], cuts[1:], strict=True):
            at = first[i:j]
            low = hashes[at].view(np.uint8).reshape(-1, 8)[:, :7]
            rows.append((int(bucket[i]), j - i, low.tobytes(), _pack(docs[at]), _pack(places[at])))
        for at in np.array_split(later, len(later) // HELD + 1) if len(later) else []:
            rows.append((int(docs[at[0]] % n_buckets), len(at), None, _pack(docs[at]), _pack(places[at])))
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), _PACKED.types, strict=True)], schema=_PACKED)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in slices(batches):
            data, offsets = buffers(batch.column("text"))
            words = Words(data, offsets)
            h, rows = runs(words.hashes(), WINDOW), words.rows()
            at = np.flatnonzero(rows[: len(h)] == rows[WINDOW - 1 :]) if len(h) else np.empty(0, np.int64)
            if not len(at):
                continue
            ids = np.array(batch.column("doc_id").cast(pa.int64()).fill_null(_LAST))
            mark = _mark(np.diff(words.first), np.diff(offsets))
            held.append((h[at], ids[rows[at]], mark[rows[at]] + at - words.first[rows[at]]))
            n += len(at)
            if n >= HELD:
                yield packed(*(np.concatenate(x) for x in zip(*held, strict=True)))
                held, n = [], 0
        if held:
            yield packed(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return scan


def _repeats(n_parts: int):
    """Of one bucket's windows, the places whose words stood before, by group of documents."""

    def repeats(table: pa.Table) -> pa.Table:
        firsts, docs, places = [], [], []
        for n, h, d, p in zip(*(table.column(c).to_pylist() for c in ("n", "hashes", "docs", "places")), strict=True):
            if h is None:
                docs.append(_unpack(d, n))
                places.append(_unpack(p, n))
            else:
                low = np.zeros((n, 8), np.uint8)
                low[:, :7] = np.frombuffer(h, np.uint8).reshape(n, 7)
                firsts.append((low.view(np.uint64).ravel(), _unpack(d, n), _unpack(p, n)))
        if firsts:
            h, d, p = (np.concatenate(x) for x in zip(*firsts, strict=True))
            order = np.argsort(h, kind="stable")
            same = h[order][1:] == h[order][:-1]
            shared = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
            shared = shared[np.lexsort((p[shared], d[shared]))]
            if len(shared):
                _, later = _later(h[shared], d[shared], p[shared])
                docs.append(d[shared][later])
                places.append(p[shared][later])
        rows = []
        if docs:
            d, p = np.concatenate(docs), np.concatenate(places)
            part = d % n_parts
            order = np.lexsort((p, d, part))
            d, p, part = d[order], p[order], part[order]
            cuts = np.flatnonzero(np.diff(part, prepend=-1, append=n_parts))
            rows = [(int(part[i]), j - i, _pack(d[i:j]), _pack(p[i:j])) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.table([pa.array(x, t) for x, t in zip(columns, _REMOVED.types, strict=True)], schema=_REMOVED)

    return repeats


def _cut(texts: pa.Table, removed: pa.Table) -> pa.Table:
    """The texts of one group without the words of removed windows."""
    docs = [_unpack(d, n) for n, d in zip(removed.column("n").to_pylist(), removed.column("docs").to_pylist(), strict=True)]
    places = [_unpack(p, n) for n, p in zip(removed.column("n").to_pylist(), removed.column("places").to_pylist(), strict=True)]
    docs, places = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (docs, places))
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    rows = []
    for doc, text in zip(texts.column("doc_id").cast(pa.int64()).to_pylist(), texts.column("text").cast(pa.binary()), strict=True):
        text = text.as_py() or b""
        words = text.split()
        n_words, n_gone = len(words), 0
        i, j = np.searchsorted(docs, _LAST if doc is None else doc, "left"), np.searchsorted(docs, _LAST if doc is None else doc, "right")
        mark = int(_mark(np.int64(n_words), np.int64(len(text))))
        starts = places[i:j] - mark
        starts = starts[(starts >= 0) & (starts < n_words)]
        if len(starts):
            edge = np.zeros(n_words + 1, np.int64)
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + WINDOW, -1)
            keep = np.cumsum(edge)[:-1] == 0
            n_gone = n_words - int(keep.sum())
            words = compress(words, keep.tolist())
        rows.append((doc, n_words, n_gone, b" ".join(words).decode()))
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.table([pa.array(x, t) for x, t in zip(columns, _OUT.types, strict=True)], schema=_OUT)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the words of passages that stood before.

    Uses ``doc_id`` and ``text``.  Returns for each row ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the kept words joined by one
    space.  A null text has no words; texts of fewer than 20 words stay whole.
    Rows without ``doc_id`` come after all others.  Equal rows are one
    document: neither is taken for a repeat of the other.
    """
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets, n_parts = 1 + size // BUCKET_BYTES, 1 + size // GROUP_BYTES
    packed = docs.select("doc_id", "text").mapInArrow(_windows(n_buckets), "bucket long, n long, hashes binary, docs binary, places binary")
    removed = packed.groupBy("bucket").applyInArrow(_repeats(n_parts), "part long, n long, docs binary, places binary")
    texts = docs.select("doc_id", "text", F.pmod(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_LAST))), F.lit(n_parts)).alias("part"))
    return (texts.groupBy("part").cogroup(removed.groupBy("part"))
            .applyInArrow(_cut, "doc_id long, n_words long, n_removed long, text string"))
