"""Groups of near-equal embeddings, found by lattice hashing.

Vectors are turned at random and cut into parts of eight numbers, and each
part is rounded to the nearest point of the E8 lattice.  The lattice points of
a few parts make a key; each of several tables has keys of its own.  A vector
also takes the keys that it gets when one part moves to its second nearest
point, so that close vectors on two sides of a cell's border still meet.

The number of parts in a key follows from the number of vectors, so that few
unrelated vectors share one, and the number of tables from the least cosine,
so that pairs at that bound meet with probability ``FOUND``.  Vectors with a
common key are compared with the first of them, then those that are still in
different groups with each other; sign sketches rule out most pairs before any
vector is fetched.  As linked vectors end up in one group, links are counted
afterwards by comparing the vectors of each group, block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import acos, ceil, comb, log, log1p, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaboard.llm.words import mix
from seaboard.operators.components import components
from seaboard.session import materialize, run_dir

SIMILARITY = 0.9
"""Least cosine of linked vectors."""

FOUND = 0.9
"""Share of the pairs at the least cosine that meet in a table; closer pairs are found more often."""

PART = 8
SKETCH = 128
TRIALS = 20_000
STEP = 1024
"""Vectors whose keys a task computes at once."""

BLOCK = 2048
"""Vectors of a group that are compared with as many others at once."""

_U = np.uint64
_SPREAD = np.random.default_rng(8).integers(0, 1 << 63, PART, dtype=np.uint64) * _U(2) + _U(1)


@lru_cache(maxsize=64)
def _directions(size: int, n: int, seed: int) -> np.ndarray:
    """``n`` random unit vectors; each ``size`` successive ones are at right angles."""
    rng = np.random.default_rng([seed, size])
    return np.concatenate([np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(ceil(n / size))])[:n]


def _integral(x: np.ndarray) -> np.ndarray:
    """Nearest whole numbers with an even sum."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(1) % 2)
    at = np.abs(off[odd]).argmax(1)
    near[odd, at] += np.where(off[odd, at] >= 0, 1, -1)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """Nearest point of the E8 lattice for each row of eight numbers."""
    whole, half = _integral(x), _integral(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


def next_point(x: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Of the 240 neighbours of each row's lattice point, that nearest to the row."""
    off = x - point
    size, sign = np.abs(off), np.where(off < 0, -1.0, 1.0)
    rows = np.arange(len(x))
    two = np.zeros_like(x)
    top = np.argsort(size, 1)
    for k in (-1, -2):
        two[rows, top[:, k]] = sign[rows, top[:, k]]
    eight = sign / 2
    odd = np.flatnonzero((sign < 0).sum(1) % 2)
    eight[odd, top[odd, 0]] *= -1
    return point + np.where(((off * two).sum(1) >= (off * eight).sum(1))[:, None], two, eight)


def _keys(x: np.ndarray, parts: int, tables: int) -> np.ndarray:
    """Keys of unit vectors: for each table that of the nearest cell and, for each part, that of the next."""
    size = x.shape[1]
    n = parts * tables
    scale = size**0.5 / 2
    shift = np.random.default_rng(9).uniform(size=(n, PART))
    turned = (x @ _directions(max(size, PART), n * PART, 1)[:, :size].T).reshape(len(x), n, PART) * scale + shift
    code = lambda point: (point * 2).astype(np.int64).view(np.uint64) @ _SPREAD
    keys = np.empty((len(x), tables, parts + 1), np.uint64)
    for t in range(tables):
        home, moved = [], []
        for k in range(t * parts, (t + 1) * parts):
            part = np.ascontiguousarray(turned[:, k])
            point = nearest_point(part)
            salt = _U(k * 1_000_003 + size)
            home.append(mix(code(point) + salt))
            moved.append(mix(code(next_point(part, point)) + salt) - home[-1])
        whole = sum(home[1:], home[0])
        keys[:, t] = np.stack([whole, *(whole + m for m in moved)], 1)
    return mix(keys.reshape(len(x), -1))


@lru_cache(maxsize=64)
def tables(size: int, vectors: int, similarity: float) -> tuple[int, int]:
    """Parts in a key, and number of tables, for so many vectors of a size; both found by trials on random vectors."""
    rng = np.random.default_rng(7)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    x = unit(rng.normal(size=(TRIALS, size)))
    if size == 1:
        return 1, 1
    met = np.unique(_keys(x, 1, 1)[:, 0], return_counts=True)[1]
    shared = max(1e-9, float((met * (met - 1.0)).sum()) / TRIALS**2)
    parts = max(1, ceil(log(vectors + 1) / -log(min(shared, 0.5))))
    y = rng.normal(size=x.shape)
    y = similarity * x + (1 - similarity**2) ** 0.5 * unit(y - (x * y).sum(1, keepdims=True) * x)
    a, b = _keys(x, parts, 1), _keys(y, parts, 1)
    found = float((a[:, :, None] == b[:, None, :]).any((1, 2)).mean())
    return parts, max(1, ceil(log(1 - FOUND) / log1p(-min(max(found, 1 / TRIALS), 0.999))))


def _apart(similarity: float) -> int:
    """Most sketch bits in which linked vectors differ, but for one pair in a million at the bound."""
    differs, beyond, most = acos(similarity) / pi, 0.0, SKETCH
    while most and (beyond := beyond + comb(SKETCH, most) * differs**most * (1 - differs) ** (SKETCH - most)) < 1e-6:
        most -= 1
    return most


def _units(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors of the lists in a column, for each length of list."""
    n = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat, first = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64), np.cumsum(n) - n
    for size in np.unique(n):
        at = np.flatnonzero(n == size)
        x = flat[first[at][:, None] + np.arange(size)]
        x = x / np.abs(x).max(1, keepdims=True)
        yield at, x / np.linalg.norm(x, axis=1, keepdims=True)


def _signed(vectors: int, similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, STEP) for b in batches for i in range(0, b.num_rows, STEP)):
            keys, sketch = [None] * batch.num_rows, np.zeros((batch.num_rows, 2), np.int64)
            for at, x in _units(batch.column("embedding")):
                size = x.shape[1]
                bits = x @ _directions(size, SKETCH, 2).T > 0
                sketch[at] = np.packbits(bits, axis=1).view(np.int64)
                for i, k in zip(at, _keys(x, *tables(size, vectors, similarity)).view(np.int64), strict=True):
                    keys[i] = np.unique(k)
            yield pa.record_batch([*batch.columns, pa.array(sketch[:, 0]), pa.array(sketch[:, 1]), pa.array(keys, pa.list_(pa.int64()))],
                                  names=[*batch.schema.names, "s1", "s2", "keys"])

    return rows


def _confirmed(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs whose vectors have the least cosine."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [{x.shape[1]: (at, x) for at, x in _units(batch.column(c))} for c in ("x", "y")]
            keep = np.zeros(batch.num_rows, bool)
            for size, (at, x) in sides[0].items():
                other, y = sides[1].get(size, (at[:0], x[:0]))
                both, i, j = np.intersect1d(at, other, return_indices=True)
                keep[both] = np.einsum("ij,ij->i", x[i], y[j]) >= similarity
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return rows


def _counted(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Links of the vectors of two blocks of a group (or of one) with each other."""

    def links(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        own, copies = rows.column("own").to_numpy(), rows.column("copies").to_numpy()
        low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
        n = np.zeros(rows.num_rows, np.int64)
        for at, x in _units(rows.column("embedding").combine_chunks()):
            a, b = np.flatnonzero(own[at] == low), np.flatnonzero(own[at] == high)
            near = x[a] @ x[b].T >= similarity
            if low == high:
                np.fill_diagonal(near, False)
            else:
                n[at[b]] += near.T @ copies[at[a]]
            n[at[a]] += near @ copies[at[b]]
        return rows.select(["v1", "v2"]).append_column("links", pa.array(n))

    return links


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links and group of each row of ``vectors``, by the cosine of ``embedding``.

    Uses the columns ``vec_id`` and ``embedding`` and ignores others.  Returns
    ``vec_id``, ``n_links`` (other rows whose vectors have at least the cosine
    ``similarity`` with this one), ``component_id`` (the smallest ``vec_id``
    reachable by links, its own included) and ``kept`` (it is that vector).
    Vectors that are null, empty, zero or hold null or non-finite numbers link
    with nothing, nor do vectors of different length.  A row without
    ``vec_id`` takes no part: its component is null and it is kept.
    """
    spark = vectors.sparkSession

    def save(df: DataFrame) -> DataFrame:
        return materialize(df, run_dir(spark, "near-vectors"))

    sound = "vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    value = [F.xxhash64("embedding").alias("v1"), F.xxhash64(F.lit(1), "embedding").alias("v2")]
    usable = F.coalesce(F.expr(sound), F.lit(False))
    rows = save(vectors.select("vec_id", F.when(usable, value[0]).alias("v1"), F.when(usable, value[1]).alias("v2")))

    distinct = (vectors.where(usable).select("vec_id", "embedding", *value).groupBy("v1", "v2")
                .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")))
    schema = ", ".join(f"{c} {t}" for c, t in distinct.dtypes) + ", s1 long, s2 long, keys array<long>"
    unique = save(distinct.mapInArrow(_signed(rows.count(), similarity), schema))

    member = unique.select("id", "s1", "s2", F.explode("keys").alias("cell"))
    first = F.min(F.struct("id", "s1", "s2")).alias("first")
    member = save(member.join(member.groupBy("cell").agg(first, F.count("*").alias("n")).where("n > 1").drop("n"), "cell"))
    alike = f"bit_count({{0}}s1 ^ {{1}}s1) + bit_count({{0}}s2 ^ {{1}}s2) <= {_apart(similarity)}"

    def links(pairs: DataFrame) -> DataFrame:
        x, y = (unique.select(F.col("id").alias(k), F.col("embedding").alias(v)) for k, v in (("a", "x"), ("b", "y")))
        return pairs.distinct().join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_confirmed(similarity), "a long, b long")

    near = save(links(member.where("id <> first.id and " + alike.format("", "first.")).select(F.col("id").alias("a"), F.col("first.id").alias("b"))))
    roots = components(near)
    labelled = member.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = (labelled.groupBy("cell").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                          F.min(F.when(F.col("id") == F.col("first.id"), F.col("root"))).alias("main"))
             .where("low <> high").select("cell", "main"))
    rest = save(labelled.join(mixed, "cell"))
    x, y = rest.where("root <> main").alias("x"), rest.where("id <> first.id").alias("y")
    pairs = (x.join(y, (F.col("x.cell") == F.col("y.cell")) & (F.col("x.root") != F.col("y.root")) & F.expr(alike.format("x.", "y.")))
             .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")))
    roots = save(components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links(pairs))))

    groups = roots.union(roots.select("root", "root").distinct())
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = (unique.select("v1", "v2", "copies", "embedding", F.col("id").alias("node")).join(groups, "node").join(blocks, "root")
             .withColumn("own", F.pmod(F.xxhash64("v1", "v2"), "blocks")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("v1", "v2", "copies", "embedding", "root", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    counted = (dealt.groupBy("root", "low", "high").applyInArrow(_counted(similarity), "v1 long, v2 long, links long")
               .groupBy("v1", "v2").agg(F.sum("links").alias("links")))

    found = (unique.select("v1", "v2", "copies", "id").join(roots.withColumnRenamed("node", "id"), "id", "left").join(counted, ["v1", "v2"], "left")
             .select("v1", "v2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("group")))
    return (rows.join(found, ["v1", "v2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("group", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
