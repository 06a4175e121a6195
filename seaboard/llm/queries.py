"""The corpus operators applied to stored tables, each as a job of ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaboard.llm import contamination, fingerprints, hidden_markov, infilling, language, licences, manifest, mixture, near_duplicates, near_vectors, personal_data, quality, repeated_passages
from seaboard.llm.sampling import fold
from seaboard.session import materialize, run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix by source weights takes from each document."""
    docs = _table(spark, root, "documents")
    sizes = materialize(docs.select("doc_id", "source", mixture.word_count().alias("size")), run_dir(spark, "mixture"))
    targets = mixture.source_targets(sizes)
    taken = mixture.copies(sizes, targets).join(targets.withColumnRenamed("source", "from"), F.col("source").eqNullSafe(F.col("from")))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Component of near-duplicates of each document."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), similarity=85)


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words that repeat an earlier passage, counted, and a digest of the text that is kept."""
    kept = repeated_passages.remove_repeats(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in each document."""
    found = contamination.contaminated(contamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learnt outside a held-out quarter."""
    docs, held_out = _table(spark, root, "documents"), fold("doc_id", 4) == 2
    scorer = quality.train(docs.where(~held_out), _table(spark, root, "labels").where(~held_out))
    return quality.rate(docs, scorer).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learnt outside a held-out quarter."""
    docs, held_out = _table(spark, root, "documents"), fold("doc_id", 4) == 2
    found = language.identify(docs.select("doc_id", "text"), language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in each document: counts and a digest of those by pattern, and a list of all."""
    docs = _table(spark, root, "documents")
    found = personal_data.find(docs, personal_data.train(docs)).withColumn("fixed", F.expr("filter(spans, s -> not s.learnt)"))
    listed = "concat_ws(',', transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)))"
    counts = [F.expr(f"size(filter(fixed, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(F.expr(listed.format("fixed")), 256).alias("base_sha256"), F.expr(listed.format("spans")).alias("spans"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each document under a language model learnt outside a held-out fifth."""
    return hidden_markov.score(_table(spark, root, "documents"), fold("doc_id", 5) != 1)


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document, of an edited copy, and how alike they are."""
    return fingerprints.edited_fingerprints(_table(spark, root, "documents"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in each document."""
    found = licences.scan(_table(spark, root, "documents"))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), F.array_distinct("notices.license").alias("licenses"), "notices")


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of each embedding."""
    return near_vectors.near_vectors(_table(spark, root, "embeddings"))


def infilling_forms(spark: SparkSession, root: str) -> DataFrame:
    """Each document rearranged for filling in the middle: its form, and digests of the output and of the restored text."""
    return infilling.fill_in_middle(_table(spark, root, "documents"), texts=False)


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Digests that prove each document's place in the dataset, and whether a copy that may have lost its line breaks still passes."""
    docs = _table(spark, root, "documents")
    head = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    received = F.when(damaged, manifest.digest(*head, F.replace("text", F.lit("\n"), F.lit(""))))
    leaves = materialize(docs.select("doc_id", "source", manifest.digest(*head, F.col("text")).alias("leaf"), received.alias("received")), run_dir(spark, "manifest"))
    return (manifest.prove(leaves)
            .select("doc_id", "leaf", "subroot", "root", manifest.proof_digest().alias("proof_sha256"),
                    manifest.folded(F.coalesce("received", "leaf")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
