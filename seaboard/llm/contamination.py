"""Benchmark passages inside documents, by a prefix-filtered join of shingles.

A benchmark item is cut into windows of 13 words (a shorter item is one
window) and each window into five-word shingles (or one shorter shingle).  A
window can only occur in a document that holds its rarest shingle, so only
that one, the window's prefix, is joined; its place in the window bounds
where the window can start.  A candidate counts if all the window's
shingles stand there in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seaboard.llm.words import ALPHANUMERIC, Words, buffers, runs, slices
from seaboard.session import materialize, run_dir

WINDOW = 13
SHINGLE = 5
REACH = WINDOW - SHINGLE
"""Shingles kept on either side of a hit."""

BITS = 1 << 22, 1 << 29
"""Least and greatest size of the bit map of benchmark shingles that each task gets: from 512 KB to 64 MB."""

EACH = 16
"""Bits for each distinct shingle between these sizes.  A fuller map lets more words through to the join, but loses none."""

_WINDOWS = pa.schema([("item_id", pa.int64()), ("n_words", pa.int32()), ("shingles", pa.list_(pa.int64())), ("bytes", pa.binary())])
_HITS = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()), ("pos", pa.int32()),
                   ("shingle", pa.int64()), ("around", pa.binary())])


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words(*buffers(batch.column("text")), ALPHANUMERIC)
        h, out = words.hashes(lower=True), []
        for item, i, j in zip(batch.column("item_id").cast(pa.int64()).to_pylist(), words.first[:-1], words.first[1:], strict=True):
            m = min(WINDOW, j - i)
            shingles = runs(h[i:j], min(SHINGLE, m)).view(np.int64) if m else []
            n = m - min(SHINGLE, m) + 1
            out += [(item, m, shingles[k : k + n]) for k in range(len(shingles) - n + 1)]
        yield pa.record_batch([pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.int32()),
                               pa.array([x[2] for x in out], pa.list_(pa.int64())),
                               pa.array([x[2].tobytes() for x in out], pa.binary())], schema=_WINDOWS)


def _scan(bits: np.ndarray, lengths: dict[int, int]):
    """Number of words of each text, and a row for each shingle that the benchmark may hold.

    ``lengths`` has, for each length of shingles, the fewest that a window has of them.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(*buffers(batch.column("text")), ALPHANUMERIC)
            h, first, rows = words.hashes(lower=True), words.first, words.rows()
            ids = [batch.column("row"), batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(first))]
            none = [pa.nulls(len(ids[0]), t) for t in (pa.int32(), pa.int64(), pa.binary())]
            yield pa.record_batch([*ids, *none], schema=_HITS)
            for k, least in lengths.items():
                s = runs(h, k)
                inside = rows[: len(s)] == rows[k - 1 :]
                hit = inside & ((bits[(s >> np.uint64(6)) % np.uint64(len(bits))] >> (s & np.uint64(63))) & np.uint64(1)).astype(bool)
                at = np.flatnonzero(hit)
                if least > 1 and len(at):  # a window's shingles stand in a row
                    new = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(rows[at]) > 0)])
                    run = np.cumsum(new) - 1
                    at = at[np.bincount(run)[run] >= least]
                if not len(at):
                    continue
                near = at[:, None] + np.arange(-REACH, REACH + 1)
                ok = (near >= 0) & (near < len(s))
                near = np.where(ok, near, 0)
                values = np.where(ok & inside[near] & (rows[near] == rows[at][:, None]), s[near], np.uint64(0))
                width = 8 * (2 * REACH + 1)
                around = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer((np.arange(len(at) + 1) * width).astype(np.int32)),
                                                                      pa.py_buffer(values.tobytes())])
                yield pa.record_batch([x.take(pa.array(rows[at])) for x in ids]
                                      + [pa.array((at - first[rows[at]]).astype(np.int32)), pa.array(s[at].view(np.int64)), around], schema=_HITS)

    return scan


def map_size(shingles: int) -> int:
    """Bits of the map for so many distinct shingles, a power of two."""
    return min(max(BITS[0], 1 << (EACH * shingles).bit_length()), BITS[1])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the benchmark items in each row of ``docs``.

    Uses ``doc_id, text`` of the documents and ``item_id, text`` of the
    benchmark.  Words are runs of ASCII letters and digits and of any
    characters beyond ASCII; A-Z count as a-z.  Returns for each document
    row, repeated ones too, ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any occurrence of a window) and ``items`` (ids of the items found, sorted
    as strings).  A null text has no words; an item without words is never
    found; words of an item without id count as hit, but it is not listed.
    """
    spark = docs.sparkSession

    def save(df: DataFrame) -> DataFrame:
        return materialize(df, run_dir(spark, "contamination"))

    windows = save(benchmark.select("item_id", "text").mapInArrow(_item_windows, "item_id long, n_words int, shingles array<long>, bytes binary")
                   .distinct())
    lengths = {r.k: r.n for r in windows.groupBy(F.least("n_words", F.lit(SHINGLE)).alias("k")).agg(F.min(F.size("shingles")).alias("n")).collect()}
    shingles = windows.select(F.explode("shingles").alias("s"))
    size = map_size(shingles.agg(F.approx_count_distinct("s")).first()[0])
    place = F.pmod(F.shiftrightunsigned("s", 6), F.lit(size // 64))
    filled = shingles.groupBy(place.alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(s & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.int64)
    bits[filled["at"].to_numpy()] = filled["bits"].to_numpy()

    scanned = save(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
                   .mapInArrow(_scan(bits.view(np.uint64), lengths), "row long, doc_id long, n_words long, pos int, shingle long, around binary"))
    hits = scanned.where("pos is not null").select("row", "pos", "shingle", "around")

    common = hits.groupBy("shingle").agg(F.count("*").alias("n"))
    prefix = (windows.select("item_id", "n_words", "bytes", F.posexplode("shingles").alias("offset", "shingle")).join(common, "shingle")
              .groupBy("item_id", "n_words", "bytes").agg(F.min(F.struct("n", "shingle", "offset")).alias("rarest"))
              .select("item_id", "n_words", "bytes", "rarest.shingle", "rarest.offset"))
    found = (hits.join(prefix, "shingle")
             .where(F.expr(f"substring(around, ({REACH} - offset) * 8 + 1, length(bytes)) = bytes"))
             .select("row", "item_id", (F.col("pos") - F.col("offset")).alias("start"), (F.col("pos") - F.col("offset") + F.col("n_words")).alias("end")))

    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = (found.select("row", "start", "end").distinct()
               .withColumn("from", F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
               .groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit")))
    items = found.groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return (scanned.where("pos is null").select("row", "doc_id", "n_words").join(covered.join(items, "row"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contaminated(found: DataFrame) -> DataFrame:
    """Add ``contaminated``: at least one word in twenty is a hit."""
    return found.withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))
