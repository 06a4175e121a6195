"""Operators with exact results, against plain versions over small made-up tables."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seaboard.llm import contamination, mixture, near_duplicates, personal_data, repeated_passages
from seaboard.llm.tagger import Tagger
from seaboard.operators.components import components
from tests.llm.rows import SCHEMA, frame, odd_texts, prose


def _varied(seed: int) -> list[str | None]:
    rng, texts = random.Random(seed), odd_texts()
    for k in range(12):
        words = prose(100 + k, rng.randint(20, 150)).split()
        for _ in range(5):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(999)}"
            texts.append(" ".join(copy))
    return texts


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3), (60, 2)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(8, 60)} | {60: 2}


@pytest.mark.parametrize("similarity", [80, 85])
def test_near_duplicates_match_all_pairs(spark, similarity):
    texts = _varied(1)
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and 100 * len(x & y) >= similarity * len(x | y):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    got = near_duplicates.near_duplicates(frame(spark, texts), similarity).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in got] == [(len(s), r, r == i) for i, (s, r) in enumerate(zip(sets, root, strict=True))]


def test_large_group_of_unlike_copies(spark, monkeypatch):
    """Copies of one text with edits of their own: most pairs are a little less alike than the bound, and only some are linked."""
    rng, words, texts = random.Random(9), prose(9, 120).split(), []
    for _ in range(150):
        copy = list(words)
        for at in rng.sample(range(120), rng.choice([1, 2, 3, 3, 4, 4])):
            copy[at] = f"edit{rng.randrange(60)}"
        texts.append(" ".join(copy))
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    root = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if 100 * len(x & y) >= 80 * len(x | y):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    assert 10 < len(set(root)) < 140
    got = near_duplicates.near_duplicates(frame(spark, texts), 80).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == root


def test_common_shingles_are_those_of_the_sets():
    rng = random.Random(10)
    sets = [sorted(rng.sample(range(900), rng.randint(1, 700))) for _ in range(25)] + [[5000], [0]]
    arrays = [np.array(s, np.uint64) for s in sets]
    got = near_duplicates.common_shingles(arrays[:9], arrays[4:])
    assert got.tolist() == [[len(set(x) & set(y)) for y in sets[4:]] for x in sets[:9]]


def test_corpus_keeps_one_of_lightly_edited_copies(spark):
    words = prose(7, 104).split()
    edited = [*words[:50], "edited", *words[51:80], "twice", *words[81:]]  # 90 of 110 shingles are common: 82%
    docs = frame(spark, [" ".join(words), " ".join(edited), prose(8, 104)])
    assert sorted(r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()) == [0, 2]
    assert near_duplicates.drop_near_duplicates(docs, 85).count() == 3


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, prose(5, 40), None, None, 1, "a"), (1, prose(5, 40), None, None, 1, "a"), (None, prose(5, 40), None, None, 1, "b"), (2, None, None, None, 0, "c")]
    got = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.extra for r in got.collect()) == ["a", "b", "c"]


def test_different_texts_under_one_id_stay(spark):
    rows = [(1, prose(5, 40), 8), (1, prose(6, 40), 9), (2, prose(6, 40), 8), (2, prose(5, 40), 9), (3, prose(7, 40), 8)]
    got = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, _turn int"))
    assert sorted((r.doc_id, r.text) for r in got.collect()) == sorted((r[0], r[1]) for r in (rows[0], rows[1], rows[4]))
    assert got.columns == ["doc_id", "text", "_turn"]


def test_repeated_passages_match_a_plain_pass(spark):
    texts, seen, expected = _varied(2), set(), []
    for t in texts:
        w = (t or "").encode().split()
        gone = set()
        for i in range(len(w) - 19):
            key = tuple(w[i : i + 20])
            gone |= set(range(i, i + 20)) if key in seen else set()
            seen.add(key)
        expected.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    got = repeated_passages.remove_repeats(frame(spark, texts).orderBy(F.rand(1))).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.text) for r in got] == expected


def test_contamination_matches_a_plain_search(spark):
    items = [(1, prose(50, 30)), (2, prose(51, 13)), (3, "zebra Quagga"), (4, ""), (5, None), (1, prose(50, 30)), (10, "lone")]
    words = prose(60, 80).split()
    texts = odd_texts() + [" ".join(words[:40]) + " " + prose(50, 30)[3:] + " end", prose(51, 13).upper(), "a ZEBRA, quagga! and lone", " ".join(words), prose(51, 12)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i : i + 13])].add(item)
    expected = []
    for t in texts:
        w, hit, found = split(t), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(w[i : i + size])]
        expected.append((len(w), len(hit), sorted(map(str, found))))
    got = contamination.contamination(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in got] == expected


def test_bit_map_follows_the_benchmark():
    least, greatest = contamination.BITS
    assert [contamination.map_size(n) for n in (0, 1000, least // 16, 10**6, 10**9)] == [least, least, 2 * least, 1 << 24, greatest]


def test_patterns_match_their_plain_forms():
    plain = [re.compile(x) for x in (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")]
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices([*"1.@ -+a(", "22", "255", "b.c", "256", "é"], k=rng.randint(0, 16)))
        expected = {(m.start(), 0, m.end()) for m in plain[0].finditer(text)}
        expected |= {(m.start(), 1, m.end()) for m in plain[1].finditer(text) if all(int(p) < 256 for p in m[0].split("."))}
        assert {s for s in personal_data.by_pattern(text) if s[1] < 2} == expected


def test_personal_data_are_replaced_and_all_else_stays(spark):
    # The address, card number and phone number are made up for this test.
    texts = [*odd_texts(), "é write to jo.do@mail.example.com or +1 (555) 555-0100, card 4111 1111 1111 1111; 10.0.0.1"]
    docs, tagger = frame(spark, texts), Tagger(len(personal_data.KINDS))
    got = [r.text for r in personal_data.redact(docs, tagger).orderBy("doc_id").collect()]
    assert got[:-1] == texts[:-1]
    found = personal_data.find(docs, tagger).orderBy("doc_id").collect()[-1].spans
    assert [(s.kind, texts[-1][s.start : s.end]) for s in found if not s.learnt] == [
        ("email", "jo.do@mail.example.com"), ("phone", "+1 (555) 555-0100"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1")]


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "B", "é", None]), int(rng.paretovariate(1.2) * 20)) for i in range(3000)] + [(9000, "empty", 0), (9001, "small", 10)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = mixture.source_targets(sizes)
    goal = {r.source: r for r in targets.collect()}
    assert abs(sum(r.target for r in goal.values()) - sum(r[2] for r in rows)) < 1
    assert goal["small"].target == 30 and goal["empty"].target == 0
    taken = mixture.copies(sizes, targets).collect()
    assert len(taken) == len(rows) and {r.copies for r in taken} <= {0, 1, 2, 3}
    for source, r in goal.items():
        assert abs(sum(x.copies * x["size"] for x in taken if x.source == source) - r.target) <= 0.01 * r.target + 20
    assert sorted(mixture.copies(sizes.orderBy(F.rand(2)), targets).collect()) == sorted(taken)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert contamination.contamination(none, items).count() == 0
    assert personal_data.find(none, personal_data.train(none)).count() == 0
    sizes = none.select("doc_id", "source", mixture.word_count().alias("size"))
    assert mixture.copies(sizes, mixture.source_targets(sizes)).count() == 0


def test_stages_bear_clashing_columns_and_missing_ids(spark, tmp_path):
    passage = prose(50, 30)
    texts = [passage, prose(1, 400), f"{passage} {prose(2, 20)}", prose(3, 50)]
    rows = [(None, texts[0], "a", 7, 8), (5, texts[1], "a", 7, 8), (5, texts[2], None, 7, 8), (None, texts[3], "b", 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, copy int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    stored = spark.read.parquet(str(tmp_path / "documents.parquet"))
    clean = corpus_pipeline.without_benchmarks(spark, stored, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == sorted([texts[1], texts[3]]) and clean.columns == docs.columns
    mixed = corpus_pipeline.mixed(spark, stored.where("text is not null"), str(tmp_path)).collect()
    assert {r.copies for r in mixed} == {7} and {r.copy for r in mixed} <= {1, 2, 3}
