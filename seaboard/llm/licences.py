"""Licence notices in texts, found by conditional compression and confirmed by their wording.

Known notices are the usual headers and short forms of each licence, and the
blocks of its full text.  A passage is compressed by itself and with each
notice as a raw dictionary; the more of its bytes a notice saves, the better it
explains the passage.  Notices are tried in this order, and the first one whose
wording agrees is reported: few words may differ, and none that names the
licence.  Some run of such a notice's words then stands in the text unchanged,
so notices without one are not compressed; all others are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from importlib.resources import files

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from seaboard.llm.words import slices

# Headers as they stand in works, by SPDX identifier.
_HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
_GNU = "{} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}Public License as published by the Free Software Foundation, {}version {} of the License"
_HEADERS += [(f"{name}-{version}", _GNU.format(work, sign, kind, either, version))
             for name, kind, versions in (("GPL", "General ", ("2.0", "3.0")), ("LGPL", "Lesser General ", ("2.1", "3.0")), ("LGPL", "Library General ", ("2.0",)), ("AGPL", "Affero General ", ("3.0",)))
             for version in versions for work, sign in (("This program", ":"), ("This library", ";")) for either in ("either ", "")]

# Names that short forms give to each licence; "version" and "v" before a number are not needed.
_NAMES = {
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License", "Apache Software License 2.0"],
    "MIT": ["MIT License", "Expat License"],
    "ISC": ["ISC License"],
    "0BSD": ["0BSD License", "Zero-Clause BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause License"],
    "BSL-1.0": ["Boost Software License 1.0"],
    "Zlib": ["zlib License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "EUPL-1.2": ["European Union Public Licence 1.2", "EUPL 1.2"],
    "MPL-1.1": ["Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "OFL-1.1": ["SIL Open Font License 1.1"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero 1.0", "Creative Commons CC0 1.0 Universal License"],
    "GFDL-1.2": ["GNU Free Documentation License 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License 1.3"],
}
for _name, _long, _versions in (("GPL", "General Public License", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser General Public License", ("2.0", "2.1", "3.0")), ("AGPL", "Affero General Public License", ("3.0",))):
    for _v in _versions:
        _s = _v.removesuffix(".0")
        _NAMES[f"{_name}-{_v}"] = [f"GNU {_long} {_v}", f"{_long} {_v}", f"GNU {_name} {_v}", f"{_name} {_v}", f"{_name}v{_s}", f"GNU {_name}v{_s}", f"{_name}-{_v}"]
for _terms, _long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _port = "International" if _v == "4.0" else "Unported"
        _NAMES[f"CC-{_terms}-{_v}"] = [f"CC {_terms} {_v}", f"CC-{_terms} {_v}", f"CC-{_terms}-{_v}", f"Creative Commons {_long} {_v} {_port} License", f"Creative Commons {_long} {_v} License", f"Creative Commons {_long} {_v}"]

NOTICES = _HEADERS + [(licence, form.format(name)) for licence, names in _NAMES.items() for name in names for form in (
    "Licensed under {}.", "This work is licensed under {}.", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.", "This work is licensed under a {}.",
    "Licensed under the terms of the {}.")]
"""Headers and short forms by SPDX identifier."""

LABELS = [(licence, form.format(name)) for licence, names in _NAMES.items() for name in dict.fromkeys(x for n in names for x in (n, n.removesuffix(" License"))) for form in (
    "License: {}", "Licensed under {}", "Released under {}", "is {} licensed", "is {}-licensed")]
"""Shorter forms by SPDX identifier, in which no word may differ."""

CUE = r"licen[cs]e|permission|redistribut|public domain|released under|waived|creative commons|gpl|eupl|cc0|cc.by|\bmpl"
"""A text with a notice holds one of these, in any case; others are not compared."""

BLOCK = 60
"""Most words in a block of a full text."""

DIFFERENT = 0.15
"""Most words that differ, as a share of the notice's; in notices of four words and more, one may always differ."""

SAVED = 0.2
"""Least share of a passage's compressed size that its notice saves."""

_WORD = re.compile(r"[\w.-]*\w")
_BREAK = re.compile(r":|[.;!?](?=\s)")
_CUE = re.compile(CUE, re.IGNORECASE)
_SPDX = re.compile(r"SPDX-License-Identifier:")
_TERM = re.compile(r"[ \t]*([()]|[A-Za-z0-9][\w.+-]*)")
_NAMING = frozenset("""0bsd affero agpl apache artistic attribution boost bsd cc cc0 commons creative documentation eclipse epl eupl expat font gfdl gnu gpl isc lesser
    lgpl library mit modified mozilla mpl new simplified sil unlicense zero zlib by nc nd sa""".split())


def _plain(word: str) -> str:
    """A word in lower case; a version without ``v`` before and ``.0`` after it."""
    word = word.lower()
    return re.sub(r"(\.0)+$", "", word.lstrip("v")) if re.fullmatch(r"v?\.?\d+(\.\d+)*", word) else word


def _words(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    found = [(_plain(m[0]), m.span()) for m in _WORD.finditer(text)]
    found = [x for x in found if x[0] not in ("version", "v")]
    return [w for w, _ in found], [at for _, at in found]


def _spelled(word: str) -> str:
    return word.replace("licence", "license")


class _Notice:
    """Words of a notice, those that name the licence and its version, and the licences that have it."""

    def __init__(self, words: list[str], block: bool, label: str | None = None):
        self.words, self.block, self.licences = words, block, []
        self.text = " ".join(words)
        self.breaks = None if label is None else _BREAK.findall(label)
        self.allowed = max(int(DIFFERENT * len(words)), len(words) > 3) if label is None else 0
        self.short = not block and self.allowed < 2
        self.names = {_spelled(w) for w in words if self.naming(w)}

    def naming(self, word: str) -> bool:
        if self.block:
            return word in _NAMING
        return any(c.isdigit() for c in word) or not _NAMING.isdisjoint(word.split("-")) or word.startswith(("attribution", "gpl", "lgpl", "agpl")) or (self.short and _spelled(word) == "license")

    def place(self, words: list[str], at: int) -> tuple[int, int, int] | None:
        """Fewest words that differ from ``words`` around ``at``, and where the passage starts and ends."""
        mine, n, most = self.words, len(self.words), self.allowed
        if at >= 0 and words[at : at + n] == mine:
            return 0, at, at + n
        low = max(0, at - most)
        there = words[low : at + n + most]
        if not most or not self.names <= set(map(_spelled, there)):
            return None
        never = most + 1
        fixed = [never if self.naming(w) else 1 for w in there]
        row = [(0, -j) for j in range(len(there) + 1)]  # words that differ, and minus the start
        for word in mine:
            gone = never if self.naming(word) else 1
            new = [(row[0][0] + gone, row[0][1])]
            for j, other in enumerate(there):
                cost = 0 if word == other else 1 if _spelled(word) == _spelled(other) else max(gone, fixed[j])
                swap, drop, more = row[j], row[j + 1], new[j]
                best = (swap[0] + cost, swap[1])
                if drop[0] + gone < best[0]:
                    best = (drop[0] + gone, drop[1])
                if more[0] + fixed[j] < best[0]:
                    best = (more[0] + fixed[j], more[1])
                new.append(best)
            row = new
            if min(row)[0] > most:
                return None
        different, end = min((x[0], -j) for j, x in enumerate(row))
        return (different, low - row[-end][1], low - end) if -end > -row[-end][1] else None


def full_texts() -> list[tuple[str, str]]:
    """Full texts that come with the package, by SPDX identifier."""
    found = sorted((f for f in files("seaboard.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in found]


class Known:
    """Notices, full texts and labels to look for, each with its licence's identifier.

    Labels are notices in which no word may differ; sentences and colons end where theirs do.
    """

    def __init__(self, notices: Iterable[tuple[str, str]], texts: Iterable[tuple[str, str]] = (), labels: Iterable[tuple[str, str]] = ()):
        found: dict[tuple, _Notice] = {}
        texts = list(texts)
        self.sizes = {licence: len(text) for licence, text in texts}
        parts = [(licence, _words(text)[0], False, None) for licence, text in notices]
        for licence, text in texts:
            for paragraph in re.split(r"\n\s*\n|\n(?=\s*(?:\d+\.|\*|\([a-z]\))\s)", text):
                words = _words(paragraph)[0]
                if len(words) >= 8 and (words[0] != "copyright" or "permitted" in words):  # others are headings and names of holders
                    n = -(-len(words) // BLOCK)
                    parts += [(licence, words[len(words) * i // n : len(words) * (i + 1) // n], True, None) for i in range(n)]
        parts += [(licence, _words(text)[0], False, text) for licence, text in labels]
        for licence, words, block, label in parts:
            notice = found.setdefault(tuple(words), _Notice(words, block, label))
            if licence not in notice.licences:
                notice.licences.append(licence)
        self.notices = list(found.values())
        self.runs: dict[int, dict[tuple, list[tuple[int, int]]]] = defaultdict(dict)
        for k, notice in enumerate(self.notices):
            n, pieces = len(notice.words), notice.allowed + 1
            for i in range(pieces):
                a, b = n * i // pieces, n * (i + 1) // pieces
                self.runs[b - a].setdefault(tuple(notice.words[a:b]), []).append((k, a))


@cache
def usual() -> Known:
    """Headers, short forms and full texts that come with the package."""
    return Known(NOTICES, full_texts(), LABELS)


def _compressor(known: str) -> zstandard.ZstdCompressor:
    if not known:
        return zstandard.ZstdCompressor(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(known.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))


_kept_compressor = lru_cache(maxsize=8192)(_compressor)


def _size(passage: str, notice: str = "") -> int:
    """Compressed size of a passage if the notice is known."""
    return len(_kept_compressor(notice).compress(passage.encode()))


def _saved(passage: str, notice: str) -> float:
    size = _size(passage)
    return (size - _size(passage, notice)) / size


@lru_cache(maxsize=8192)
def _bounds(passage: str) -> tuple[int, int]:
    """Compressed size of a passage if nothing is known, and if the passage itself is."""
    return _size(passage), len(_compressor(passage).compress(passage.encode()))


def _explained(passage: str, notice: str) -> float:
    """Bytes that the notice saves in the compressed passage, as a share of those that the passage itself would save."""
    most, least = _bounds(passage)
    return (most - _size(passage, notice)) / max(1, most - least)


def _candidates(words: list[str], known: Known) -> list[tuple[float, int, int, int]]:
    """Notices that may stand in a text, as minus the share explained, minus the length, number and place, in the order in which they are tried."""
    found = {(k, j - a) for size, runs in known.runs.items() for j, run in enumerate(zip(*(words[i:] for i in range(size)), strict=False)) for k, a in runs.get(run, ())}
    ranked = []
    for k, at in found:
        notice = known.notices[k]
        n = len(notice.words)
        ranked.append((-_explained(" ".join(words[max(0, at) : at + n]), notice.text), -n, k, at))
    return sorted(ranked)


def _identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Licences of SPDX lines; "only" and "or later" are left out of their names."""
    for line in _SPDX.finditer(text):
        start, at, before = line.start(), line.end(), "OR"
        while m := _TERM.match(text, at):
            at = m.end()
            if m[1] in "()":
                continue
            if before not in ("AND", "OR", "WITH") and m[1] not in ("AND", "OR", "WITH"):
                break
            if before in ("AND", "OR"):
                name = m[1].rstrip(".")
                yield re.sub(r"(-only|-or-later|\+)$", "", name), m.start(1) if start is None else start, m.start(1) + len(name)
                start = None
            before = m[1]


def notices(text: str, known: Known | None = None) -> list[dict]:
    """Notices in ``text``: licence, start and end in code points, words that differ, and share of bytes saved.

    Where the wording of several agrees with one place, that which explains it
    best stays, the longer one if equal.  Neighbouring blocks of a full text are
    one notice.
    """
    if not _CUE.search(text):
        return []
    known = known or usual()
    words, places = _words(text)
    out = [{"licences": [name], "start": a, "end": b, "different": 0, "saved": _saved(text[a:b], f"SPDX-License-Identifier: {name}"), "block": False} for name, a, b in _identifiers(text)]
    taken = bytearray(len(text))
    for x in out:
        taken[x["start"] : x["end"]] = b"\1" * (x["end"] - x["start"])
    for _, _, k, at in _candidates(words, known):
        notice = known.notices[k]
        if b"\0" not in taken[places[max(0, at)][0] : places[min(at + len(notice.words), len(words)) - 1][1]] or not (place := notice.place(words, at)):
            continue
        different, first, last = place
        start, end = places[first][0], places[last - 1][1]
        if any(taken[start:end]) or notice.breaks not in (None, _BREAK.findall(text, start, end)):
            continue
        if (saved := _saved(" ".join(words[first:last]), notice.text)) >= SAVED:
            taken[start:end] = b"\1" * (end - start)
            out.append({"licences": notice.licences, "start": start, "end": end, "different": different, "saved": saved, "block": notice.block})
    joined: list[dict] = []
    for x in sorted(out, key=lambda x: x["start"]):
        # Related licences share passages, so a small part of another text between two of the same belongs to it.
        for back in (1, 2):
            last = joined[-back] if len(joined) >= back else None
            both = [name for name in last["licences"] if name in x["licences"]] if last and (last["block"] or x["block"]) else []
            part = back == 1 or both and 2 * (joined[-1]["end"] - joined[-1]["start"]) < known.sizes.get(joined[-1]["licences"][0], 0)
            if both and part and len(_WORD.findall(text, last["end"], x["start"])) <= (BLOCK if back == 1 else 4 * BLOCK):
                parts = [*joined[-back:], x]
                sizes = [y["end"] - y["start"] for y in parts]
                joined[-back:] = [{"licences": sorted(both, key=lambda name: known.sizes.get(name, 0)), "start": last["start"], "end": x["end"], "block": True,
                                   "different": sum(y["different"] for y in parts), "saved": sum(y["saved"] * n for y, n in zip(parts, sizes, strict=True)) / sum(sizes)}]
                break
        else:
            joined.append(x)
    return [{"license": x["licences"][0], **{k: x[k] for k in ("start", "end", "different", "saved")}} for x in joined]


def scan(docs: DataFrame, known: Known | None = None) -> DataFrame:
    """``doc_id`` and ``notices`` of every row of ``docs``; a null or empty text has none.

    ``known`` holds the notices to look for, the usual ones if it is not given.
    """
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("different", pa.int64()), ("saved", pa.float64())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            some = pc.fill_null(pc.match_substring_regex(texts, CUE, ignore_case=True), False).to_pylist()
            found = [notices(texts[i].as_py(), known) if x else [] for i, x in enumerate(some)]
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(found, kind)], ["doc_id", "notices"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, notices array<struct<license string, start long, end long, different long, saved double>>")
