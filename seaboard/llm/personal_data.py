"""Personal data in texts: fixed patterns, and a learnt tagger for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and phone
numbers in their usual forms.  A character tagger learns from labelled spans
what such data look like in context and adds spans in other forms, such as
phone numbers without a country code.  Texts are tagged in windows of 96
characters that overlap by half; each character takes its tag from the
window in whose middle it stands, so spans run on across windows.  All these
kinds of data hold a digit or an @, so windows without one are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaboard.llm.sampling import sample
from seaboard.llm.tagger import Tagger, encode
from seaboard.llm.words import buffers, slices

KINDS = ("email", "ip", "card", "phone")
CORE, AROUND = 48, 24
"""Characters of a window that keep its tags, and those on either side."""

TRAINING_ROWS = 800
"""Most texts from which labelled windows are taken."""

EXAMPLES = 6
"""Most labelled windows from one text."""

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@]")

Span = tuple[int, int, int]
"""Start, number of the kind, end (exclusive), in code points."""


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def _luhn(digits: list[int]) -> bool:
    return (sum(digits[-1::-2]) + sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])) % 10 == 0


def by_pattern(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost first within each kind, without overlap within a kind."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            end = m.end()
            found.append((start, 0, end))
        at = text.find("@", at + 1)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _windows(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and characters of the windows that hold a digit or an @."""
    signs = np.flatnonzero(((points >= 48) & (points < 58)) | (points == 64))
    core = np.unique(np.concatenate([(signs - AROUND) // CORE, (signs + AROUND) // CORE]))
    core = core[(core >= 0) & (core * CORE < len(points))]
    padded = np.concatenate([np.full(AROUND, -1), points.astype(np.int64), np.full(CORE + AROUND, -1)])
    return core, np.lib.stride_tricks.sliding_window_view(padded, CORE + 2 * AROUND)[core * CORE]


def _plausible(kind: int, text: str) -> bool:
    n = len(digits := _digits(text))
    return (bool(re.fullmatch(r"[^\s@]+ ?@ ?[^\s@]+", text)), False, 13 <= n <= 19 and _luhn(digits), 7 <= n <= 15)[kind]


def _learnt(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text."""
    parts = [_windows(np.frombuffer(t.encode("utf-32-le"), np.uint32)) for t in texts]
    tags = tagger.tag(encode(np.concatenate([w for _, w in parts])))[:, AROUND : AROUND + CORE]
    out, at = [], 0
    for text, (core, _) in zip(texts, parts, strict=True):
        mine = tags[at : at + len(core)].ravel()
        places = (core[:, None] * CORE + np.arange(CORE)).ravel()
        at += len(core)
        some = mine > 0
        mine, places, spans = mine[some].tolist(), places[some].tolist(), []
        for tag, place in zip(mine, places, strict=True):
            kind = (tag - 1) // 2
            if spans and tag % 2 == 0 and spans[-1][1] == kind and spans[-1][2] == place:
                spans[-1] = (spans[-1][0], kind, place + 1)
            else:
                spans.append((place, kind, place + 1))
        out.append([s for s in spans if _plausible(s[1], text[s[0] : s[2]])])
    return out


def _examples(text: str, rng: np.random.Generator) -> list[tuple[str, str]]:
    """Windows around labelled spans and numbers of other kinds, some rewritten, with a tag for each character.

    Phone numbers also occur without a country code or with other signs
    between their digits, so some are rewritten that way.
    """
    out = []
    spans = [s for s in by_pattern(text) if s[2] - s[0] <= CORE]
    others = [(m.start(), -1, m.end()) for m in re.finditer(r"\w*[0-9@]\w*", text) if not any(a < m.end() and m.start() < b for a, _, b in spans)]
    for start, kind, end in spans + others[:4]:
        left, span, right = text[max(0, start - 72) : start], text[start:end], text[end : end + 72]
        if kind == 3 and rng.random() < 0.6:
            digits = "".join(map(str, _digits(span)))[-10:]
            sign = rng.choice(["-", ".", " "])
            span = rng.choice([sign.join((digits[:3], digits[3:6], digits[6:])), f"({digits[:3]}) {digits[3:6]}-{digits[6:]}"])
        if kind < 0 and rng.random() < 0.5:
            span = rng.choice(["{}", "{}.{}", "{}-{}-{}", "{},{}", "{}:{}"]).format(*rng.integers(0, 3000, 3))
        tags = chr(2 * kind + 49) + chr(2 * kind + 50) * (len(span) - 1) if kind >= 0 else "0" * len(span)
        whole, marks = left + span + right, ["0"] * (len(left) + len(span) + len(right))
        marks[len(left) : len(left) + len(span)] = tags
        for a, k, b in by_pattern(left) + [(a + len(left) + len(span), k, b + len(left) + len(span)) for a, k, b in by_pattern(right)]:
            marks[a:b] = chr(2 * k + 49) + chr(2 * k + 50) * (b - a - 1)
        size = CORE + 2 * AROUND
        shift = max(0, min(len(whole) - size, len(left) + len(span) // 2 - int(rng.integers(AROUND, size - AROUND))))
        out.append((whole[shift : shift + size], "".join(marks[shift : shift + size])))
    return out


def _example_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=1 << 22):
        rows = []
        for doc, text in zip(batch.column("doc_id").cast(pa.int64()).to_pylist(), batch.column("text").to_pylist(), strict=True):
            rows += [(doc, *x) for x in _examples(text, np.random.default_rng((doc or 0) % (1 << 63)))[:EXAMPLES]]
        yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string()))], ["doc_id", "text", "tags"])


def train(docs: DataFrame) -> Tagger:
    """Fit the tagger to spans labelled by the patterns, on at most ``TRAINING_ROWS`` texts with a digit or an @.

    To learn from other labels, fit a ``Tagger`` to windows and tags of your own.
    """
    some = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]"))
    rows = sorted(sample(some, TRAINING_ROWS).mapInArrow(_example_rows, "doc_id long, text string, tags string").collect(), key=lambda r: (r.doc_id or 0, r.text, r.tags))
    tagger, size = Tagger(len(KINDS)), CORE + 2 * AROUND
    if not rows:
        return tagger
    windows, tags = np.full((len(rows), size), -1, np.int64), np.zeros((len(rows), size), np.int64)
    for i, r in enumerate(rows):
        windows[i, : len(r.text)] = [ord(c) for c in r.text]
        tags[i, : len(r.tags)] = [ord(c) - 48 for c in r.tags]
    return tagger.fit(encode(windows), tags)


def _found(texts: pa.Array, tagger: Tagger) -> dict[int, tuple[str, list[tuple[int, int, int, bool]]]]:
    """For each text that has a digit or an @: the text and its spans, each with whether it was learnt."""
    data, offsets = buffers(texts)
    signs = np.flatnonzero(((data >= 48) & (data < 58)) | (data == 64))
    rows = np.unique(np.searchsorted(offsets, signs, "right") - 1).tolist()
    if not rows:
        return {}
    found = {}
    strings = [texts[i].as_py() for i in rows]
    for i, text, learnt in zip(rows, strings, _learnt(strings, tagger), strict=True):
        fixed = by_pattern(text)
        taken = sorted((a, b) for a, _, b in fixed)
        starts = np.array([a for a, _ in taken] or [len(text) + 1])
        reach = np.maximum.accumulate(np.array([b for _, b in taken] or [len(text) + 1]))
        free = []
        for a, k, b in learnt:
            before = int(np.searchsorted(starts, b)) - 1  # the last fixed span that begins before this one ends
            if before < 0 or reach[before] <= a:
                free.append((a, k, b, True))
        found[i] = text, sorted([(*s, False) for s in fixed] + free)
    return found


def find(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind, start, end, learnt``) of every row of ``docs``.

    Positions count code points, the end is exclusive; spans are ordered by
    start, then by kind as in ``KINDS``.  A null text has none.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("learnt", pa.bool_())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 22):
            found = _found(batch.column("text"), tagger)
            spans = [[{"kind": KINDS[k], "start": a, "end": b, "learnt": new} for a, k, b, new in found[i][1]] if i in found else [] for i in range(batch.num_rows)]
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, spans array<struct<kind string, start long, end long, learnt boolean>>")


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as in ``[email]``.

    Spans that overlap are replaced as one, by the kind of the first.  All
    other columns and all rows stay as they are.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 22):
            place, texts = batch.schema.get_field_index("text"), batch.column("text")
            found = {i: x for i, x in _found(texts, tagger).items() if x[1]}
            if found:
                new = texts.to_pylist()
                for i, (text, spans) in found.items():
                    parts, end = [], 0
                    for a, k, b, _ in spans:
                        if a >= end:
                            parts += [text[end:a], f"[{KINDS[k]}]"]
                        end = max(end, b)
                    new[i] = "".join([*parts, text[end:]])
                batch = batch.set_column(place, batch.schema.field(place), pa.array(new, texts.type))
            yield batch

    return docs.mapInArrow(rows, docs.schema)
