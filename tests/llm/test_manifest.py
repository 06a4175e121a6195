"""Proofs of membership against a plain tree over small made-up rows."""

from __future__ import annotations

import os
from collections import defaultdict
from functools import partial
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from seaboard.llm import manifest, queries
from tests.llm.rows import SCHEMA, odd_texts, prose


def _digest(*values) -> str:
    parts = [b"-" if v is None else str(v).encode() for v in values]
    return sha256(b"".join(p if v is None else b"%d:%s" % (len(p), p) for v, p in zip(values, parts, strict=True))).hexdigest()


def _joined(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _tree(level: list[str]) -> list[list[str]]:
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([_joined(levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def _way(levels: list[list[str]], i: int) -> list[tuple[list[str], list[str]]]:
    way = []
    for level in levels[:-1]:
        start = i - i % 3
        way.append((level[start:i], level[i + 1 : start + 3]))
        i //= 3
    return way


def _expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        groups[row[3]].append(row)
    leaf = lambda r, text: _digest(r[0], r[3], r[2], r[4], text)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: _tree([leaf(r, r[1]) for r in groups[name]]) for name in names}
    top, out = _tree([trees[name][-1][0] for name in names]), []
    for k, name in enumerate(names):
        for i, row in enumerate(groups[name]):
            way = _way(trees[name], i) + _way(top, k)
            lost = row[1] is not None and crc32(str(row[0]).encode()) % 2 == 0
            node = leaf(row, row[1].replace("\n", "") if lost else row[1])
            for before, after in way:
                node = _joined([*before, node, *after])
            out.append((row[0], trees[name][0][i], trees[name][-1][0], top[-1][0], _joined([s for run in way for side in run for s in side]), node, node == top[-1][0]))
    return sorted(out)


def _rows(n: int, sources: list) -> list[tuple]:
    texts = odd_texts()
    return [(i * 7 - 5, texts[i] if i < len(texts) else prose(i, 5) + "\n" * (i % 3), [None, "en"][i % 2], sources[i * i % len(sources)], i if i % 5 else None, "") for i in range(n)]


@pytest.mark.parametrize("span", [3, 27])
@pytest.mark.parametrize("sources", [["a"], ["a", "a", "B", None, "é", "", "-"], list(map(str, range(97)))])
def test_proofs_match_a_plain_tree(spark, tmp_path, monkeypatch, span, sources):
    monkeypatch.setattr(manifest, "prove", partial(manifest.prove, span=span))
    rows = _rows(100, sources)
    spark.createDataFrame(rows, SCHEMA).repartition(6).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert sorted(map(tuple, queries.dataset_manifest(spark, str(tmp_path)).collect())) == _expected(rows)


def test_other_columns_stay_and_empty_tables_have_no_root(spark):
    x, y = _digest("x"), _digest("y")
    rows = spark.createDataFrame([(1, x, "k", 5, "old"), (1, y, None, 6, "old")], "at long, leaf string, key string, rank long, root string")
    got = {r.rank: r for r in manifest.prove(rows, group="key", order="at").collect()}
    assert set(got) == {5, 6} and got[5].root == got[6].root == _joined([y, x])
    assert manifest.prove(rows.limit(0), group="key", order="at").count() == 0
    one = manifest.prove(rows.where("rank = 5"), group="key", order="at").first()
    assert (one.subroot, one.root, one.before, one.after) == (x, x, [], [])


def test_digests_are_joined_without_their_length(spark):
    """Values of a row stand behind their number of bytes, the digests of a run directly after each other."""
    leaves = [sha256(x).hexdigest() for x in (b"1:11:a--0:", b"1:21:a--0:", b"1:31:a--0:", b"1:41:a--0:")]
    rows = spark.createDataFrame([(i, "a", None, "") for i in (1, 2, 3, 4)], "doc_id long, source string, lang string, text string")
    rows = rows.withColumn("leaf", manifest.digest(*[F.col(c) for c in ("doc_id", "source", "lang")], F.lit(None), F.col("text")))
    got = manifest.prove(rows).withColumn("proof", manifest.proof_digest()).orderBy("doc_id").collect()
    three, one = (sha256("".join(x).encode()).hexdigest() for x in (leaves[:3], leaves[3:]))
    assert [r.leaf for r in got] == leaves and {r.root for r in got} == {sha256((three + one).encode()).hexdigest()}
    assert [r.proof for r in got[1::2]] == [sha256(x.encode()).hexdigest() for x in (leaves[0] + leaves[2] + one, three)]
