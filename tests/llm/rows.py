"""Small made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, extra string"
SYLLABLES = {"en": "the and ing er tion ha re on at ed".split(), "de": "der ung sch ein ich keit zu auf für ge".split()}


def prose(seed: int, n: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, unusual and very long texts, and repeated ones."""
    long = prose(1, 30_000)
    return [None, "", " \t\n", "one", "One", "a b c d", "\x1f   é", "x" * 100_000, long, long, prose(2, 60), prose(2, 60)]


def frame(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", {}).get(i), columns.get("source", {}).get(i), len(t or ""), "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
