"""Trained operators, by accuracy on held-out made-up texts and by plain recomputation."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seaboard.llm import fingerprints, hidden_markov, language, licences, quality
from tests.llm.rows import SCHEMA, frame, odd_texts, prose


def test_language_of_held_out_texts(spark):
    kinds = ["en", "de"] * 60
    texts = [prose(i, 40, k) for i, k in enumerate(kinds)]
    net = language.train(frame(spark, texts[:80], lang=dict(enumerate(kinds))))
    got = [r.lang_pred for r in language.identify(frame(spark, texts), net).orderBy("doc_id").collect()]
    assert sum(a == b for a, b in zip(got[80:], kinds[80:], strict=True)) >= 38
    odd = language.identify(frame(spark, odd_texts()).withColumn("lang_pred", F.lit(7)), net).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True] * 3 + [False] * 9 and all(0 <= r.lang_score <= 1 and r.extra == "kept" for r in odd)
    assert language.identify(frame(spark, ["a"]), language.train(spark.createDataFrame([], SCHEMA))).first().lang_pred == "und"


def test_rare_languages_are_learnt(spark):
    rare = ["da", "fi", "is", "mt", "sq", "sw"]
    texts = [prose(i, 3) for i in range(9000)] + [prose(i, 30, "de") for i in range(len(rare))]
    langs = dict(enumerate(["en"] * 9000 + rare))
    assert language.train(frame(spark, texts, lang=langs)).languages == sorted(["en", *rare])


def test_corpus_without_labelled_languages_keeps_texts_with_letters(spark):
    texts = [prose(1, 20), None, "", "12 + 3", "é", "日本"]
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, frame(spark, texts), "").collect()) == [0, 4, 5]


@pytest.mark.parametrize("labelled", [300, 600])
def test_quality_of_held_out_texts(spark, labelled):
    """Half of the texts or all of them have a label."""
    texts = [prose(i, 60) if i % 3 else prose(i, 60).upper().replace(" ", "!! ") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(labelled)], "doc_id long, quality int")
    scorer = quality.train(frame(spark, texts), labels)
    got = [r.score for r in quality.rate(frame(spark, texts), scorer).orderBy("doc_id").collect()][300:]
    good, bad = [s for i, s in enumerate(got) if i % 3], [s for i, s in enumerate(got) if i % 3 == 0]
    assert sum(g > b for g in good for b in bad) > 0.95 * len(good) * len(bad)
    assert all(0 <= r.score <= 1 for r in quality.rate(frame(spark, odd_texts()), scorer).collect())


def test_likelihood_counts_and_model(spark):
    texts = odd_texts() + [prose(i, 80, "de" if i % 2 else "en") for i in range(60)]
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    seen = Counter(w for i, x in enumerate(tokens) if i % 5 != 1 for w in x)
    total, old = sum(seen.values()), hidden_markov.LEXICON
    hidden_markov.LEXICON = 50  # most words then take the way through the joined table
    try:
        got = hidden_markov.score(frame(spark, texts), "doc_id % 5 <> 1").orderBy("doc_id").collect()
    finally:
        hidden_markov.LEXICON = old
    for r, x in zip(got, tokens, strict=True):
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in x)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(x), sum(w in seen for w in x), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_forward_recursion_sums_over_all_paths():
    import numpy as np

    model = hidden_markov.Model(np.full(hidden_markov.CLASSES, 1 / hidden_markov.CLASSES))
    codes = np.array([3, 9, 3, 5, 7, 1])
    got, _, _ = model.forward(hidden_markov._Sequences(codes, np.array([2, 1, 3])))
    for value, part in zip(got, ([3, 9], [3], [5, 7, 1]), strict=True):
        state = model.start * model.emit[:, part[0]]
        for c in part[1:]:
            state = state @ model.move * model.emit[:, c]
        assert math.isclose(value, math.log10(state.sum()), rel_tol=1e-9)


def test_fingerprints_bear_edits(spark):
    texts = odd_texts() + [" ".join(f"w{(37 * i + k * k) % 4001}" for k in range(200)) for i in range(80)]
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(frame(spark, texts)).collect()}
    whole = [t or "" for t in texts]
    for i, text in enumerate(whole):
        n = len(text) // 3
        edited = text[: len(text) - n] + whole[i - 1][:n]  # the next one by descending id; the first comes after the last
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert got[i].fingerprint == got[whole.index(text)].fingerprint
    assert sum(got[i].near_edited > got[i].near_next for i in range(13, len(texts))) > 60


def test_licence_notices():
    text = "Some work. Licensed under the Apache Licence, Version 2.0. More words, no license at all.\nReleased under the MIT License."
    assert [(x["license"], x["different"]) for x in licences.notices(text)] == [("Apache-2.0", 1), ("MIT", 0)]
    assert licences.notices("My fishing license has expired.") == [] == licences.notices("")
    for name, notice in licences.NOTICES + licences.LABELS:
        assert [x["license"] for x in licences.notices(f"before {notice} after")] == [name]


def test_notices_in_a_row_are_all_found():
    text = "This work is licensed under the GNU General Public License, version 3. Licensed under the Apache License, Version 2.0. Released under the MIT License."
    assert [x["license"] for x in licences.notices(text)] == ["GPL-3.0", "Apache-2.0", "MIT"]


@pytest.mark.parametrize(("text", "expected"), [
    ("Licensed under the MIT License.", ["MIT"]),
    ("Available under the BSD 3-Clause License", ["BSD-3-Clause"]),
    ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
     "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.", ["GPL-3.0"]),
    ("This work is licensed under CC BY-ND 4.0.", ["CC-BY-ND-4.0"]),
    ("Released under CC0 1.0.", ["CC0-1.0"]),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted", ["ISC"]),
    ("// SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR MIT)\nint x;", ["GPL-2.0", "MIT"]),
    ("Licensed under the Apache License, Version 1.7.", []),
    ("He got his driver license under the new law.", []),
    ("License: MIT", ["MIT"]),
    ('"license": "Apache-2.0",', ["Apache-2.0"]),
    ("This project is MIT licensed.", ["MIT"]),
    ("The code is licensed under Apache 2.0, the texts are not.", ["Apache-2.0"]),
    ("He lost his license. MIT students found it.", []),
    ("The server with this license runs under Apache 2.0.", []),
])
def test_usual_forms_of_licences(text, expected):
    assert [x["license"] for x in licences.notices(text)] == expected


def test_full_texts_are_one_notice_each():
    for name, text in licences.full_texts():
        found = licences.notices(f"before\n\n{text}\n\nafter")
        assert [x["license"] for x in found] == [name] and found[0]["end"] - found[0]["start"] > 0.85 * len(text)


def test_compression_chooses_among_notices(monkeypatch):
    """One word differs from either made-up notice; compression tells which is nearer, and without it nothing is found."""
    notices = [(name, f"Permission is granted to copy this {name} for teaching and research") for name in ("photograph", "handbook")]
    for known in (licences.Known(notices), licences.Known(notices[::-1])):
        for word, name in (("handbooks", "handbook"), ("photographs", "photograph")):
            assert [(x["license"], x["different"]) for x in licences.notices(notices[0][1].replace("photograph", word), known)] == [(name, 1)]
    monkeypatch.setattr(licences, "_size", lambda passage, notice="": len(passage))
    assert licences.notices(notices[0][1], known) == []


def test_notices_can_be_given(spark):
    known = licences.Known([("House-1.0", "Only for use within the house, by permission.")])
    docs = frame(spark, ["Only for use within this house, by permission.", "Released under the MIT License.", None])
    assert [[x.license for x in r.notices] for r in licences.scan(docs, known).orderBy("doc_id").collect()] == [["House-1.0"], [], []]
