"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before kept: those in a known
language, one of each group of near-duplicates, those without benchmark
passages; then personal data are replaced, and the sources are mixed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaboard.llm import contamination, language, mixture, near_duplicates, personal_data
from seaboard.session import materialize, run_dir

LEAST_LANGUAGE_SCORE = 0.5
"""A document stays if its language is at least this probable."""

LEAST_SIMILARITY = 80
"""Documents that are alike to this many percent are near-duplicates; lightly edited reposts often are no closer."""


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters whose language is told apart; all with letters if no language is labelled."""
    net = language.train(docs)
    if not net.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, net)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs, LEAST_SIMILARITY)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than one word in twenty stands in a benchmark passage.

    Rows are told apart by their place in the saved table, so that rows
    without ``doc_id``, or with the same one, are judged each by itself.
    """
    benchmark = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    placed = docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row"))
    found = contamination.contaminated(contamination.contamination(placed.select(F.col("row").alias("doc_id"), "doc.text"), benchmark))
    return placed.join(found.where("contaminated").select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    clean = personal_data.redact(docs, personal_data.train(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, numbered in ``copy``, which replaces a column of that name."""
    sizes = materialize(docs.select("doc_id", "source", mixture.word_count().alias("size")), run_dir(spark, "mixture"))
    taken = (mixture.copies(sizes, mixture.source_targets(sizes)).where("copies > 0")
             .groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")))
    rows = docs.select("doc_id", F.struct(*[c for c in docs.columns if c.lower() != "copy"]).alias("doc")).alias("d")
    return (rows.join(taken.alias("t"), F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")))
            .select("doc.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")))


STAGES = [
    ("language", known_language),
    ("near-duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("mixture", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is saved."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), run_dir(spark, "corpus"))
    return docs
