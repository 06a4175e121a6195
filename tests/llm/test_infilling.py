"""Rearranged documents against plain string work, and their round trip."""

from __future__ import annotations

import os
import re
from hashlib import sha256

from seaboard.llm import infilling, queries
from tests.llm.rows import SCHEMA, frame, odd_texts, prose


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _plain_version(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n, drawn = len(tokens), _digest(f"1:{doc_id}")
    h = [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, n, form, len(prefix), len(middle), output, text


def _texts() -> list[str | None]:
    cut = ["a <P> b", "x<M>", "<S", "S>é<", "\n\n", "日本語 text 𝄞 mixed", "é" * 50_000, "<<P", prose(9, 20_000, "de")]
    return odd_texts() + cut * 3 + [prose(k, k % 90) for k in range(200)]


def test_output_and_round_trip(spark):
    got = infilling.fill_in_middle(frame(spark, _texts()).repartition(7)).collect()
    columns = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "restored")
    expected = [_plain_version(i, t) for i, t in enumerate(_texts())]
    assert sorted(tuple(r[c] for c in columns) for r in got) == sorted(expected)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_digests_of_the_stored_table(spark, tmp_path):
    frame(spark, _texts()).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    got = queries.infilling_forms(spark, str(tmp_path)).collect()
    expected = [(*r[:5], _digest(r[5]), _digest(r[6])) for r in (_plain_version(i, t) for i, t in enumerate(_texts()))]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_repeated_and_missing_ids(spark):
    rows = [(3, prose(1, 30), None, None, 0, ""), (3, prose(2, 30), None, None, 0, ""), (None, prose(3, 30), None, None, 0, ""), (None, None, None, None, 0, "")]
    got = infilling.fill_in_middle(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.restored for r in got) == sorted(r[1] or "" for r in rows)
    assert infilling.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
