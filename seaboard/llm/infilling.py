"""Documents rearranged for training on filling in the middle.

A text is cut into tokens, and two random places part it into prefix, middle
and suffix, which are put into another order behind markers.  The work is a
secondary sort: each document's output leaves its task in pieces of bounded
size, keyed by the document and the position in the output; pieces are
repartitioned by document, sorted by position within the partitions, and
streamed into digests and, if wanted, joined to texts.  The restored text is
made from the output alone: the markers in the stream tell where its pieces
belong, the same partitions are sorted again, and the pieces are streamed once
more.  So no task holds a long text as a whole after it was cut, unless texts
are asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaboard.llm.words import buffers, slices

MARKERS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
RESTORED = ("prefix", "middle", "suffix")
PLAIN = 10
"""Percentage of texts that stay as they are."""

SUFFIX_FIRST = 20
"""Percentage of the others that begin with the suffix."""

PIECE = 1 << 14
"""Most bytes in a piece."""

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True
_ABOUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
_HEAD = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])
_PIECES = pa.schema([("row", pa.int64()), ("at", pa.int64()), ("piece", pa.binary()), *_HEAD])


def _position(marks: np.ndarray, k: int) -> int:
    """Index of the mark number ``k`` from 0, or the length if there are not so many."""
    for i in range(0, len(marks), 1 << 16):
        part = marks[i : i + (1 << 16)]
        n = int(np.count_nonzero(part))
        if k < n:
            return i + int(np.flatnonzero(part)[k])
        k -= n
    return len(marks)


def _chunks(part: np.ndarray, lead: bytes = b"") -> Iterator[bytes]:
    """The bytes of a part behind its marker, in pieces."""
    yield lead + part[:PIECE].tobytes()
    for i in range(PIECE, len(part), PIECE):
        yield part[i : i + PIECE].tobytes()


def _cut(seed: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def document(doc_id: int | None, text: np.ndarray, tokens: np.ndarray, points: np.ndarray) -> tuple[tuple, Iterator[bytes]]:
        n = int(np.count_nonzero(tokens))
        drawn = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]
        whole = text.tobytes()
        if not n or h[2] % 100 >= 100 - PLAIN or any(m in whole for m in MARKERS.values()):
            return (doc_id, n, "plain", None, None), _chunks(text)
        a, b = (_position(tokens, k) for k in sorted(x % (n + 1) for x in h[:2]))
        part = {"prefix": text[:a], "middle": text[a:b], "suffix": text[b:]}
        form = "spm" if h[3] % 100 < SUFFIX_FIRST else "psm"
        chars = (int(np.count_nonzero(points[:a])), int(np.count_nonzero(points[a:b])))
        return (doc_id, n, form, *chars), (c for name in ORDERS[form] for c in _chunks(part[name], MARKERS[name]))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, first = buffers(batch.column("text"))
            letters, points = _LETTERS[data], (data & 0xC0) != 0x80
            tokens = points & ~letters
            tokens |= letters & ~np.concatenate([[False], letters[:-1]])
            begins = first[:-1][np.diff(first) > 0]
            tokens[begins] = True
            rows, size = [], 0
            for row, doc_id, i, j in zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), first[:-1], first[1:], strict=True):
                head, parts = document(doc_id, data[i:j], tokens[i:j], points[i:j])
                for at, piece in enumerate(parts):
                    rows.append((row, at, piece, *(head if at == 0 else [None] * len(head))))
                    size += len(piece)
                    if size > 1 << 22:
                        yield _batch(rows, _PIECES)
                        rows, size = [], 0
            yield _batch(rows, _PIECES)

    return pieces


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


_SENT = pa.schema([("row", pa.int64()), ("at", pa.int64()), ("piece", pa.binary()), *_HEAD, ("output_sha256", pa.string())])
_DONE = pa.schema([*_HEAD, ("output_sha256", pa.string()), ("restored_sha256", pa.string()), ("output", pa.string()), ("restored", pa.string())])


def _send_back(texts: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Digest each document's output, and give its pieces the places that they have in the restored text.

    The digest travels in the row with place -1, before the pieces; with
    ``texts`` that row also holds the output.
    """
    place = {MARKERS[name]: k << 40 for k, name in enumerate(RESTORED)}

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, now, about, digest, kept, to = [], 0, None, (), None, [], 0
        for row, _, piece, *head in _rows(batches):
            if row != now:
                if now is not None:
                    out.append((now, -1, b"".join(kept) if texts else None, *about, digest.hexdigest()))
                now, about, digest, kept, to = row, head, sha256(), [], 0
            digest.update(piece)
            if texts:
                kept.append(piece)
            size += len(piece) * (1 + texts)
            if about[2] != "plain" and piece[:3] in place:
                to, piece = place[piece[:3]], piece[3:]
            out.append((row, to, piece, *[None] * (len(_HEAD) + 1)))
            to += 1
            if size > 1 << 22:
                yield _batch(out, _SENT)
                out, size = [], 0
        if now is not None:
            out.append((now, -1, b"".join(kept) if texts else None, *about, digest.hexdigest()))
        yield _batch(out, _SENT)

    return pieces


def _restore(texts: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Digest each document's pieces in their restored order."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, head, digest, output, kept = [], 0, None, None, None, []

        def done() -> tuple:
            return (*head, digest.hexdigest(), output.decode() if texts else None, b"".join(kept).decode() if texts else None)

        for _, at, piece, *about in _rows(batches):
            if at < 0:
                if head is not None:
                    out.append(done())
                    size += 1 + sum(map(len, kept))
                    if size > 1 << 22 or len(out) > 10_000:
                        yield _batch(out, _DONE)
                        out, size = [], 0
                head, digest, output, kept = about, sha256(), piece, []
                continue
            digest.update(piece)
            if texts:
                kept.append(piece)
        if head is not None:
            out.append(done())
        yield _batch(out, _DONE)

    return documents


def fill_in_middle(docs: DataFrame, texts: bool = True, seed: str = "1") -> DataFrame:
    """Each document with two random cuts and its parts in training order.

    Uses the columns ``doc_id`` and ``text`` and ignores others.  Tokens are
    runs of ASCII letters and single other characters; ``n`` counts them.
    ``form`` is ``psm`` (``<P>`` prefix ``<S>`` suffix ``<M>`` middle), ``spm``
    (``<S>`` suffix ``<P>`` prefix ``<M>`` middle) or ``plain``: unchanged, as
    are empty texts, texts that hold a marker, and some at random.  A null
    text counts as empty.  Cuts and form depend on ``seed`` and ``doc_id``
    alone; rows that share a ``doc_id``, or have none, are all returned.
    ``prefix_chars`` and ``middle_chars`` are null for plain texts.
    ``output_sha256`` and ``restored_sha256`` are digests of the output and of
    the text restored from it.  With ``texts``, the columns ``output`` and
    ``restored`` hold both.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = rows.mapInArrow(_cut(seed), f"row long, at long, piece binary, {_ABOUT}")
    sent = (pieces.repartition("row").sortWithinPartitions("row", "at")
            .mapInArrow(_send_back(texts), f"row long, at long, piece binary, {_ABOUT}, output_sha256 string"))
    out = sent.sortWithinPartitions("row", "at").mapInArrow(_restore(texts), f"{_ABOUT}, output_sha256 string, restored_sha256 string, output string, restored string")
    return out if texts else out.drop("output", "restored")
