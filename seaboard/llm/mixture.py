"""Mix sources to target numbers of words by entropy balancing.

Each document gets a rate, the number of times that the mix should take it.
Among all rates that meet the targets, those nearest to one (in relative
entropy over words) are exponential tilts ``exp(lambda)`` with one ``lambda``
for each constrained group that the document is in.  They solve a convex
dual problem, here by Newton steps: Spark sums the tilted words of each
group, and every group moves its own ``lambda``.  With several constrained
columns the steps go round the columns.  Rates are then rounded to whole
copies so that each source's words stay next to its target.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seaboard.session import materialize, run_dir

MOST = 3
"""Most copies of a document."""

TOLERANCE = 1e-6
"""Relative distance from its target at which a group rests."""

ROUNDS = 100
CROWD = 20_000
"""Documents that are rounded together, on average."""

_COPIES = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("size", pa.int64()), ("copies", pa.int64())])


def word_count(text: str = "text") -> F.Column:
    """Number of words parted by spaces or the characters 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share the corpus's words among its sources by weights 1, 2, 3, 1, 2, 3, ...

    ``sizes`` has ``source`` and ``size``.  Sources are taken in code point
    order, null last.  No target exceeds ``MOST`` times its source's words;
    what is above is shared among the others by weight, until none is above.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
               .withColumn("weight", (rank - 1) % 3 + 1))
    sources = materialize(sources, run_dir(sizes.sparkSession, "mixture"))
    top, level, full = MOST * F.col("source_size"), 0.0, -1
    while True:  # sources that reach their limit at one level of words for each unit of weight do so at a higher one
        above = top <= level * F.col("weight")
        r = sources.agg(F.sum("source_size").alias("all"), F.sum(F.when(above, top)).alias("fixed"), F.count_if(above).alias("n"),
                        F.sum(F.when(~above, F.col("weight"))).alias("weight")).first()
        if r.n == full or not r.weight:
            break
        full, level = r.n, (r["all"] - (r.fixed or 0)) / r.weight
    return sources.withColumn("target", F.least(top.cast("double"), level * F.col("weight"))).drop("weight")


def balance(sizes: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Rates that bring the words of groups to their targets.

    ``sizes`` has ``size`` and the columns that ``targets`` names; the table
    for a column has that column and ``target``.  Returns the distinct
    combinations of these columns with ``rate``.
    """
    spark, columns = sizes.sparkSession, list(targets)

    def save(df: DataFrame) -> DataFrame:
        return materialize(df, run_dir(spark, "mixture"))

    cells = save(sizes.groupBy(*columns).agg(F.sum("size").alias("size")).withColumn("tilt", F.lit(0.0)))
    for _ in range(ROUNDS):
        furthest = 0.0
        for column in columns:
            goal = targets[column].select(F.col(column).alias("group"), "target")
            tilted = cells.groupBy(F.col(column).alias("key")).agg(F.sum(F.col("size") * F.exp("tilt")).alias("words"))
            steps = save(tilted.join(goal, F.col("key").eqNullSafe(F.col("group"))).where("words > 0")
                         .withColumn("step", (F.col("target") - F.col("words")) / F.col("words")))
            furthest = max(furthest, steps.agg(F.max(F.abs("step"))).first()[0] or 0.0)
            cells = (cells.join(steps.select("key", "step"), F.col(column).eqNullSafe(F.col("key")), "left")
                     .withColumn("tilt", F.col("tilt") + F.coalesce(F.least("step", F.lit(1.0)), F.lit(0.0))).drop("key", "step"))
            cells = save(cells)
        if furthest < TOLERANCE:
            break
    return cells.select(*columns, F.exp("tilt").alias("rate"))


def _round(table: pa.Table) -> pa.Table:
    """Whole copies, from the longest document to the shortest; each takes over the words still missing."""
    size, rate, ids = (np.array(table.column(c).fill_null(0)) for c in ("size", "rate", "doc_id"))
    order, missing = np.lexsort((ids, -size)), 0.0
    copies = np.floor(np.minimum(rate, MOST) + 1e-5).astype(np.int64)
    for i in order:
        rest = max(0.0, min(rate[i], MOST) - copies[i])
        if rest > 1e-5:
            missing += rest * size[i]
            if missing >= size[i] / 2:
                copies[i] += 1
                missing -= size[i]
    return table.select(_COPIES.names[:3]).append_column("copies", pa.array(copies)).cast(_COPIES)


def copies(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """How often the mix takes each document of ``sizes`` (``doc_id, source, size``).

    ``targets`` comes from ``source_targets``.  Returns the rows
    of ``sizes`` with ``copies`` (0 to ``MOST``).  A source's
    documents are rounded in groups dealt by a hash of ``doc_id``, more of
    them for a larger source; results are the same in every run.
    """
    rates = balance(sizes, {"source": targets})
    plan = targets.select(F.col("source").alias("from"), (1 + F.col("n_docs") / CROWD).cast("long").alias("crowds"))
    plan = plan.join(rates, F.col("from").eqNullSafe(F.col("source"))).drop("source")
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("from")))
            .withColumn("crowd", F.pmod(F.xxhash64("doc_id"), F.col("crowds")))
            .select("crowd", "doc_id", "source", "size", "rate").groupBy("source", "crowd")
            .applyInArrow(_round, "doc_id long, source string, size long, copies long"))
