"""A manifest of a dataset: a tree of digests, and for each row the proof that it belongs to the root.

Every row has a digest, its leaf.  The leaves of a group stand in order; each
three successive nodes become the digest of their digests, joined as they
are, until one is left, and the groups' roots give the dataset's root in the
same way.  A proof holds the other nodes of each run on the way up, so that a
row can be checked against the root without reading any other.

The tree is kept as records from a digest to its children.  It is built and
read in blocks of ``span`` successive nodes with all that stands above them up
to one node; a block's root is a node of the next, much smaller, round.  Proofs
are found from the top down: a request starts at the root, takes the child that
the digits of its rank name, collects the children that it passes by, and turns
these segments round at the end.  Requests of a block share the way down to it.
No step holds more than a few blocks, however many rows a group has.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seaboard.session import materialize, run_dir

RUN = 3
SPAN = RUN**7
"""Nodes in a block: a power of ``RUN``."""


def digest(*values: Column) -> Column:
    """SHA-256 of values as text, each behind its number of bytes; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column) -> Column:
    """Root that a leaf and the proof in the columns ``before`` and ``after`` lead to."""
    return F.aggregate(F.arrays_zip("before", "after"), leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest() -> Column:
    """Digest of all nodes of a proof, from the leaf's run up to the root's, in order."""
    return F.sha2(F.array_join(F.transform(F.arrays_zip("before", "after"), lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _levels(n: int, span: int) -> int:
    """Levels above a block's nodes, of ``n`` in their round."""
    levels, size = 0, 1
    while size < min(n, span):
        levels, size = levels + 1, size * RUN
    return levels


def _ranked(rows: DataFrame, *order: str) -> tuple[DataFrame, int, int]:
    """Rows with their ``rank`` within ``key`` and the number ``n`` of rows there; how many there are in all, and at most in a key.

    Rows are sorted across partitions; a row's place in its partition and the
    counts of the partitions before give its rank.
    """
    placed = rows.repartitionByRange("key", *order).sortWithinPartitions("key", *order).withColumn("at", F.monotonically_increasing_id())
    placed = materialize(placed, run_dir(rows.sparkSession, "manifest")).withColumn("part", F.shiftright("at", 33))
    inside = Window.partitionBy("key")
    spans = (placed.groupBy("key", "part").agg(F.min("at").alias("first"), F.count("*").alias("here"))
             .select("key", "part", "first", F.sum("here").over(inside).alias("n"),
                     F.coalesce(F.sum("here").over(inside.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier")))
    ranked = placed.join(spans, ["key", "part"]).withColumn("rank", F.expr("at - first + earlier")).drop("at", "part", "first", "earlier")
    most = spans.agg(F.max("n")).first()[0] or 0
    return ranked, placed.count(), most


def _packed(nodes: DataFrame, block: Column, packs: int) -> DataFrame:
    """Blocks dealt to so many groups, about one for each full block, so that small blocks share one."""
    return nodes.withColumn("pack", F.pmod(F.xxhash64("key", block), F.lit(packs)))


_RECORDS = "key string, rank long, n long, node string, children array<string>"
_RECORD_TYPES = pa.schema([("key", pa.string()), ("rank", pa.int64()), ("n", pa.int64()), ("node", pa.string()), ("children", pa.list_(pa.string()))])


def _climb(span: int) -> Callable[[pa.Table], pa.Table]:
    """Records of the blocks of some nodes, and without children each block's root as a node of the next round."""

    def rows(nodes: pa.Table) -> pa.Table:
        out = []
        listed = zip(*(c.to_pylist() for c in nodes.select(["key", "rank", "n", "node"]).sort_by([("key", "ascending"), ("rank", "ascending")]).columns), strict=True)
        for (key, block, n), run in groupby(listed, lambda r: (r[0], r[1] // span, r[2])):
            level = [r[3] for r in run]
            for _ in range(_levels(n, span)):
                runs = [level[i : i + RUN] for i in range(0, len(level), RUN)]
                level = [sha256("".join(r).encode()).hexdigest() for r in runs]
                out += [(key, block, n, node, children) for node, children in zip(level, runs, strict=True)]
            out.append((key, block, -(-n // span), level[0], None))
        return pa.table([pa.array(c, t.type) for c, t in zip(zip(*out, strict=True), _RECORD_TYPES, strict=True)], schema=_RECORD_TYPES)

    return rows


def _descend(span: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Requests with their proofs; ``records`` hold their blocks' children, and the proof of each block's root."""

    def rows(requests: pa.Table, records: pa.Table) -> pa.Table:
        children, roots = {}, {}
        for key, block, node, below, before, after, top in zip(*(records.column(c).to_pylist() for c in ("key", "rank", "node", "children", "before", "after", "top")), strict=True):
            if below is None:
                roots[key, block] = node, before, after, top
            else:
                children[node] = below
        befores, afters, tops = [], [], []
        for key, rank, n, leaf in zip(*(requests.column(c).to_pylist() for c in ("key", "rank", "n", "node")), strict=True):
            node, above_before, above_after, top = roots[key, rank // span]
            before, after = [], []
            for level in reversed(range(_levels(n, span))):
                run, digit = children[node], rank // RUN**level % RUN
                before.append("".join(run[:digit]))
                after.append("".join(run[digit + 1 :]))
                node = run[digit]
            if node != leaf:
                raise ValueError(f"the records lead to {node} instead of {leaf}")
            befores.append(before[::-1] + above_before)
            afters.append(after[::-1] + above_after)
            tops.append(top)
        lists = pa.list_(pa.string())
        return requests.drop_columns(["pack"]).append_column("before", pa.array(befores, lists)).append_column("after", pa.array(afters, lists)).append_column("top", pa.array(tops, pa.string()))

    return rows


def _build(leaves: DataFrame, total: int, most: int, span: int) -> tuple[DataFrame, list[tuple[DataFrame, DataFrame, int]]]:
    """Root of each key, and for each round its nodes, its saved records and the number of nodes."""
    rounds, nodes = [], leaves
    while most > 1:
        packed = _packed(nodes.select("key", "rank", "n", "node"), F.expr(f"rank div {span}"), total // span + 1)
        records = materialize(packed.groupBy("pack").applyInArrow(_climb(span), _RECORDS), run_dir(leaves.sparkSession, "manifest"))
        rounds.append((nodes, records.where("children is not null"), total))
        nodes = records.where("children is null").drop("children")
        total, most = nodes.count(), -(-most // span)
    return nodes, rounds


def _proofs(tops: DataFrame, rounds: list[tuple[DataFrame, DataFrame, int]], span: int) -> DataFrame:
    """Nodes of the first round with their proofs, from ``tops``: the roots with what stands above them."""
    found = tops
    for nodes, records, total in reversed(rounds):
        above = found.select("key", "rank", "node", "before", "after", "top")
        right = _packed(records.drop("n").unionByName(above, allowMissingColumns=True), F.col("rank"), total // span + 1)
        left = _packed(nodes, F.expr(f"rank div {span}"), total // span + 1)
        schema = ", ".join(f"`{c}` {t}" for c, t in nodes.dtypes) + ", before array<string>, after array<string>, top string"
        found = left.groupBy("pack").cogroup(right.groupBy("pack")).applyInArrow(_descend(span), schema)
    return found


def prove(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id", span: int = SPAN) -> DataFrame:
    """``rows`` with the roots above them and the proof of each.

    ``leaf`` is the column with each row's SHA-256 digest in hexadecimal.
    Leaves of a ``group`` stand in the order of ``order``, nulls first, and
    equal ones in that of their digests.  Groups stand in the order of their
    names' bytes, the null group first.  Adds ``subroot`` (of the group), ``root`` and, from the leaf
    upwards, ``before`` and ``after``: the nodes that stand on either side of
    the way in each run, joined.  Columns of
    these names are replaced.  A table without rows has no root and gives none.
    """
    spark, no_nodes = rows.sparkSession, F.array().cast("array<string>")
    name = F.col(group).cast("string")
    keyed = rows.select(F.coalesce(F.concat(F.lit("="), name), F.lit("-")).alias("key"), F.col(order).alias("place"), F.col(leaf).alias("node"), F.struct(*rows.columns).alias("row"))
    leaves, total, most = _ranked(keyed, "place", "node")
    subroots, below = _build(leaves.drop("place"), total, most, span)

    groups = subroots.select(F.lit("").alias("key"), F.col("key").alias("place"), "node")
    tops, n_groups, _ = _ranked(groups, "place")
    roots, above = _build(tops, n_groups, n_groups, span)
    first = roots.first()
    start = roots.withColumns({"before": no_nodes, "after": no_nodes, "top": F.col("node")})
    proven = _proofs(start, above, span).select(F.col("place").alias("key"), F.lit(0).cast("long").alias("rank"), "node", "before", "after", F.col("node").alias("top"))
    if below:
        found = _proofs(materialize(proven, run_dir(spark, "manifest")), below, span)
    else:
        found = leaves.join(proven.drop("rank", "node"), "key")
    kept = [F.col(f"row.`{c}`") for c in rows.columns if c not in ("subroot", "root", "before", "after")]
    return found.select(*kept, F.col("top").alias("subroot"), F.lit(first["node"] if first else None).cast("string").alias("root"), "before", "after")
