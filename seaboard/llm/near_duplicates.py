"""Groups of near-duplicate documents, found by min-max hashing.

A document is its set of distinct five-word shingles.  Under each random
permutation of the shingle hashes both the smallest and the largest value
are kept, so 128 permutations give 256 signature values.  Several values form
a band, as many as the similarity bound allows; documents that agree in a
band are candidates and are confirmed on their full sets.  Two documents at
the bound miss each other in all bands with a probability below one in a
million.

Documents with equal sets are collapsed first.  Within a bucket, each member
is then compared with the bucket's first member only, so a large group of
copies costs one comparison for each member.  Where a bucket's members are
still in different components, all buckets that share members form a cluster,
and its members are compared block by block: a task counts the common shingles
of two blocks at once and reports only which components it found linked.  So
no pair of documents is ever a row of a table, and no link between different
components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaboard.llm.words import Words, buffers, mix, runs, slices
from seaboard.operators.components import components
from seaboard.session import materialize, run_dir

SHINGLE = 5
PERMUTATIONS = 128
BANDED = 192
"""Signature values that are dealt to bands."""

SIMILARITY = 85
"""Least similarity of linked documents, in percent, unless another is given."""

MISSED = 1e-6
"""Bound on the share of pairs at the least similarity that the bands miss."""

BLOCK, BLOCK_SHINGLES = 1024, 1 << 20
"""Most documents of a cluster, and shingles in them, that are compared at once with as many others; roughly, as they are dealt by a hash."""

COLUMNS = 512

_U = np.uint64
_rng = np.random.default_rng(2)
_FLIP = _rng.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)
_SPREAD = _rng.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * _U(2) + _U(1)

_SIGNATURES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                         ("bands", pa.list_(pa.int64()))])
_SETS = pa.schema([("doc_id", pa.int64()), ("shingles", pa.binary())])


def _bands(similarity: int) -> tuple[int, int]:
    """Number of bands and of values in each, as many values as find all but ``MISSED`` of the pairs at the bound."""
    for size in range(BANDED, 0, -1):
        if (1 - (similarity / 100) ** size) ** (BANDED // size) < MISSED:
            return BANDED // size, size
    raise ValueError(f"documents that are {similarity}% alike can't be found by {BANDED} values")


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, and where each text's begin; a short text is one shingle."""
    words = Words(*buffers(texts))
    h, first = words.hashes(lower=True), words.first
    n = np.diff(first)
    full = np.zeros(len(h), np.uint64)
    full[: max(0, len(h) - SHINGLE + 1)] = runs(h, SHINGLE)
    for k in range(1, SHINGLE):
        at = first[:-1][n == k]
        full[at] = runs(h, k)[at]
    count = np.where(n >= SHINGLE, n - SHINGLE + 1, np.minimum(n, 1))
    keep = np.arange(len(h)) - np.repeat(first[:-1], n) < np.repeat(count, n)
    return full[keep], np.concatenate([[0], np.cumsum(count)])


def _sets(texts: pa.Array) -> list[np.ndarray]:
    hashes, first = _shingles(texts)
    out = []
    for i, j in zip(first[:-1], first[1:], strict=True):
        s = np.sort(hashes[i:j])
        out.append(s[np.concatenate([[True], s[1:] != s[:-1]])] if j > i else s)
    return out


def _lists(rows: np.ndarray) -> pa.Array:
    n, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(rows.view(np.int64).ravel()))


def _signatures(similarity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    n_bands, in_band = _bands(similarity)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = _sets(batch.column("text"))
            n = np.array([len(s) for s in sets], np.int64)
            some = n > 0
            bands = np.zeros((len(sets), n_bands), np.uint64)
            sums = np.zeros((2, len(sets)), np.uint64)
            if some.any():
                values = np.concatenate(sets)
                first = (np.cumsum(n) - n)[some]
                sums[0, some] = np.add.reduceat(values, first)
                sums[1, some] = np.add.reduceat(mix(values), first)
                for k in range(n_bands * in_band):
                    if k % 2 == 0:
                        dealt = (values ^ _FLIP[k // 2]) * _SPREAD[k // 2]
                    value = (np.maximum if k % 2 else np.minimum).reduceat(dealt, first)
                    bands[some, k // in_band] = mix(bands[some, k // in_band] + value + _U(k))
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(n), pa.array(sums[0].view(np.int64)),
                                   pa.array(sums[1].view(np.int64)), _lists(bands)], schema=_SIGNATURES)

    return rows


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array([s.tobytes() for s in _sets(batch.column("text"))])],
                              schema=_SETS)


def _confirmed(similarity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs whose full sets are similar enough; equal neighbours in ``b`` are decoded once."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                p, q = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([p, q]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= similarity * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows


def _links(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .select("a", "b", "set_a", "set_b").mapInArrow(_confirmed(similarity), "a long, b long"))


def common_shingles(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """Number of values that each set of ``x`` has in common with each of ``y``.

    Values are the columns of a table of zeros and ones.  Those that first
    turn up in the same set stand together, so that a product of a few
    columns needs only the rows of the sets that hold them.
    """
    sets = [*x, *y]
    values = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, row = values[order], row[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    n = np.diff(np.append(np.flatnonzero(new), len(values)))
    shared = np.repeat(n > 1, n)
    place = np.empty(int((n > 1).sum()), np.int64)
    place[np.argsort(row[new][n > 1], kind="stable")] = np.arange(len(place))
    row, column = row[shared], place[np.cumsum(new[shared]) - 1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(x), len(y)), np.float32)
    for i in range(0, len(place), COLUMNS):
        here = slice(*np.searchsorted(column, [i, i + COLUMNS]))
        held, at = np.unique(row[here], return_inverse=True)
        table = np.zeros((len(held), COLUMNS), np.float32)
        table[at, column[here] - i] = 1
        first = int(np.searchsorted(held, len(x)))
        out[np.ix_(held[:first], held[first:] - len(x))] += table[:first] @ table[first:].T
    return out


def _joined(similarity: int) -> Callable[[pa.Table], pa.Table]:
    """Components that are linked by documents of two blocks, each with the smallest one that it hangs together with."""

    def links(rows: pa.Table) -> pa.Table:
        asks, root = rows.column("asks").to_numpy(), rows.column("root").to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows.column("shingles")]
        roots, root = np.unique(root, return_inverse=True)
        x, y = np.flatnonzero(asks), np.flatnonzero(~asks)
        label = np.arange(len(roots))
        if len(x) and len(y):
            size = np.array([len(s) for s in sets], np.float64)
            common = common_shingles([sets[i] for i in x], [sets[i] for i in y]).astype(np.float64)
            i, j = np.nonzero(100 * common >= similarity * (size[x][:, None] + size[y] - common))
            a, b = np.divmod(np.unique(root[x[i]] * len(roots) + root[y[j]]), len(roots))
            while True:
                least, before = np.minimum(label[a], label[b]), label.copy()
                np.minimum.at(label, a, least)
                np.minimum.at(label, b, least)
                if (label == before).all():
                    break
        moved = label != np.arange(len(roots))
        return pa.table({"a": roots[moved], "b": roots[label[moved]]})

    return links


def _across(rest: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links between the components of documents that share buckets; ``rest`` has ``id``, ``center`` and ``root``.

    The largest component of a cluster is only compared with the others.
    """
    clusters = components(rest.select(F.col("id").alias("a"), F.col("center").alias("b"))).select(F.col("node").alias("id"), F.col("root").alias("cluster"))
    clusters = clusters.union(clusters.select("cluster", "cluster").distinct())
    member = rest.select("id", "root", "n_shingles").distinct().join(clusters, "id")
    parts = member.groupBy("cluster", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    blocks = lambda n, size: F.ceil(F.greatest(n / BLOCK, size / BLOCK_SHINGLES))
    main = F.max_by(F.struct("root", "n", "size"), F.struct("n", "root")).alias("main")
    dealt = (parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.sum("size").alias("size"), main)
             .select("cluster", F.col("main.root").alias("main"), blocks(F.col("n"), F.col("size")).alias("all"),
                     blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("others")).where("others > 0"))
    held = member.join(dealt, "cluster").join(sets.withColumnRenamed("doc_id", "id"), "id")
    side = lambda rows, asks, own, other: (
        rows.withColumn(own, F.pmod(F.xxhash64("id"), "others" if asks else "all")).withColumn(other, F.explode(F.expr(f"sequence(0, {'all' if asks else 'others'} - 1)")))
        .select("cluster", "i", "j", F.lit(asks).alias("asks"), "root", "shingles"))
    both = side(held.where("root <> main"), True, "i", "j").union(side(held, False, "j", "i"))
    return both.groupBy("cluster", "i", "j").applyInArrow(_joined(similarity), "a long, b long")


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Component of near-duplicates for each row of ``docs``; ``similarity`` percent link two documents.

    Uses the columns ``doc_id`` and ``text`` and ignores others.  Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    that the document is linked with, over any number of links, or its own)
    and ``kept`` (it is that document).  A null, empty or blank text has no
    shingles and no links.  Rows with equal texts are linked, also when
    their ``doc_id`` is the same.  A row without ``doc_id`` takes no part: its
    component is null and it is kept.
    """
    spark = docs.sparkSession

    def save(df: DataFrame) -> DataFrame:
        return materialize(df, run_dir(spark, "near-duplicates"))

    texts = docs.select("doc_id", "text")
    signed = save(texts.mapInArrow(_signatures(similarity), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    same = ["n_shingles", "set_a", "set_b"]
    unique = (signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
              .agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands")))
    member = unique.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = member.groupBy("bucket").agg(F.min("id").alias("center"), F.count("*").alias("n")).where("n > 1").drop("n")
    member = save(member.join(buckets, "bucket"))

    candidates = member.select(F.col("id").alias("doc_id")).distinct()
    sets = save(texts.join(candidates, "doc_id", "left_semi").mapInArrow(_set_rows, "doc_id long, shingles binary")
                .dropDuplicates(["doc_id"]))
    near = save(_links(member.where("id <> center").select(F.col("id").alias("a"), F.col("center").alias("b")).distinct(), sets, similarity))

    roots = components(near)
    labelled = member.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = labelled.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("bucket")
    rest = save(labelled.join(mixed, "bucket").select("id", "center", "root", "n_shingles").distinct())
    roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(_across(rest, sets, similarity)))

    classes = unique.select(*same, "id").join(roots.withColumnRenamed("node", "id"), "id", "left")
    return (signed.drop("bands").join(classes, same, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with the smallest ``doc_id``.

    Rows that share a ``doc_id`` are told apart by their texts: different
    texts stay, of equal ones one does.  Rows without an id all stay.
    """
    named = docs.where("doc_id is not null")
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        found = near_duplicates(docs, similarity)
        return docs.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    order = ["doc_id", F.xxhash64("text")]
    rows = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    number = F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id()).alias("row")
    rows = materialize(rows.select(number, F.struct(*docs.columns).alias("doc")), run_dir(docs.sparkSession, "near-duplicates"))
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), similarity)
    return rows.join(found.where("not kept").select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")
