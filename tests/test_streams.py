"""Streaming jobs over several arriving files, stopped and restarted from their
checkpoints, end with the same rows as the batch jobs over the whole table."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from seaboard.plans import detail_pages, details, listings, positions, vessel_info
from seaboard.streaming import jobs


def stage(root: str, name: str, folder: str, order: str, parts: int, start: int, stop: int,
          repeat_first: int = 0) -> None:
    """Write slices ``start..stop`` of table ``name`` (sorted by ``order``) as separate files."""
    table = pq.read_table(os.path.join(root, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, [(order, "ascending")]))
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        piece = table.slice(i * step, step)
        if repeat_first and i == parts - 1:
            piece = pa.concat_tables([piece, table.slice(0, repeat_first)])
        pq.write_table(piece, os.path.join(folder, f"{name}-{i:02d}.parquet"))


def rows(df, order):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


def run_in_two_parts(tmp_path, sf, name, order, job, repeat_first=0):
    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    stage(sf, name, src, order, 3, 0, 2)
    job(out=out, source=src, files_per_trigger=1)
    stage(sf, name, src, order, 3, 2, 3, repeat_first=repeat_first)
    return job(out=out, source=src, files_per_trigger=1)


def test_zone_snapshot_stream_restarts_to_the_batch_result(spark, sf, tmp_path):
    got = run_in_two_parts(tmp_path, sf, "position_lines", "received_at",
                           lambda **kw: jobs.zone_snapshot_stream(spark, sf, **kw), repeat_first=5)
    assert rows(got, None) == rows(positions.zone_snapshot(spark, sf), None)


def test_first_arrivals_and_hourly_counts_stream(spark, sf, tmp_path):
    snap = positions.zone_snapshot(spark, sf)
    arrivals = run_in_two_parts(tmp_path / "a", sf, "position_lines", "received_at",
                                lambda **kw: jobs.zone_first_arrivals_stream(spark, sf, **kw))
    expected = (snap.groupBy("zone_id", "zone", "mmsi")
                .agg(F.min(F.struct("reported_at", "line_id")).alias("f"))
                .select("zone_id", "zone", "mmsi", "f.reported_at", "f.line_id"))
    assert rows(arrivals, None) == rows(expected, None)
    hourly = run_in_two_parts(tmp_path / "h", sf, "position_lines", "received_at",
                              lambda **kw: jobs.zone_hourly_counts_stream(spark, sf, **kw))
    expected = (snap.groupBy("zone_id", "zone", F.window("reported_at", "1 hour").start.alias("w"))
                .agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("mmsi").alias("vessels")))
    assert rows(hourly, None) == rows(expected, None)


def test_latest_details_stream(spark, sf, tmp_path):
    got = run_in_two_parts(tmp_path, sf, "detail_rows", "seq",
                           lambda **kw: jobs.latest_details_stream(spark, sf, **kw))
    assert rows(got, None) == rows(details.latest_per_imo(spark, sf), None)


def test_vessel_info_stream(spark, sf, tmp_path):
    got = run_in_two_parts(tmp_path, sf, "vessel_info", "received_at",
                           lambda **kw: jobs.vessel_info_stream(spark, sf, **kw))
    assert rows(got, None) == rows(vessel_info.parse_vessel_info(spark, sf), None)


def test_listing_pages_stream(spark, sf, tmp_path):
    got = run_in_two_parts(tmp_path, sf, "listing_pages", "fetched_at",
                           lambda **kw: jobs.listing_pages_stream(spark, sf, **kw))
    assert rows(got, None) == rows(listings.build_registry(spark, sf, out=str(tmp_path / "batch")), None)


def test_replayed_detail_batch_changes_nothing(spark, sf, tmp_path):
    table = str(tmp_path / "t")
    first = details.merge_detail_batch(spark, sf, cutoff=None, table=table)
    again = details.merge_detail_batch(spark, sf, cutoff=None, table=table)
    assert rows(first, None) == rows(again, None) == rows(details.latest_per_imo(spark, sf), None)


def test_keyed_commit_skips_a_half_written_version(spark, tmp_path):
    from seaboard.sources.snapshots import commit_keyed, read_keyed

    table = str(tmp_path / "keyed")
    df = spark.createDataFrame([(1, "a")], "k bigint, v string")
    commit_keyed(df, table, batch_id=0)
    os.makedirs(os.path.join(table, "v0000000002-b1"))  # left without _SUCCESS, as by a failed commit
    commit_keyed(spark.createDataFrame([(2, "b")], "k bigint, v string"), table, batch_id=1)
    assert [tuple(r) for r in read_keyed(spark, table, df.schema).collect()] == [(2, "b")]


def test_listing_pages_stream_in_reverse_arrival_order(spark, sf, tmp_path):
    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    table = pq.read_table(os.path.join(sf, "listing_pages.parquet"))
    table = table.take(pc.sort_indices(table, [("fetched_at", "descending")]))
    os.makedirs(src)
    step = -(-table.num_rows // 3)
    for i in range(3):
        pq.write_table(table.slice(i * step, step), os.path.join(src, f"listing_pages-{i:02d}.parquet"))
    got = jobs.listing_pages_stream(spark, sf, out=out, source=src, files_per_trigger=1)
    assert rows(got, None) == rows(listings.build_registry(spark, sf, out=str(tmp_path / "batch")), None)


def late_file(sf, name, folder, parts=15):
    """The table in its stored order, in ``parts`` files, with the second of them still to come."""
    table = pq.read_table(os.path.join(sf, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    os.makedirs(folder)
    pieces = [table.slice(i * step, step) for i in range(parts)]
    for i, piece in enumerate(pieces):
        if i != 1:
            pq.write_table(piece, os.path.join(folder, f"{name}-{i:02d}.parquet"))
    return lambda: pq.write_table(pieces[1], os.path.join(folder, f"{name}-99.parquet"))


def test_deliveries_after_an_outage_are_kept(spark, sf, tmp_path):
    hourly = (positions.zone_snapshot(spark, sf).groupBy("zone_id", "zone", F.window("reported_at", "1 hour").start)
              .agg(F.count(F.lit(1)), F.count_distinct("mmsi")))
    for name, job, expected in [
        ("position_lines", jobs.zone_snapshot_stream, positions.zone_snapshot(spark, sf)),
        ("position_lines", jobs.zone_hourly_counts_stream, hourly),
        ("vessel_info", jobs.vessel_info_stream, vessel_info.parse_vessel_info(spark, sf)),
    ]:
        folder = str(tmp_path / job.__name__)
        land = late_file(sf, name, folder + "/landing")
        job(spark, sf, out=folder + "/out", source=folder + "/landing", files_per_trigger=5)
        land()
        got = job(spark, sf, out=folder + "/out", source=folder + "/landing", files_per_trigger=5)
        assert rows(got, None) == rows(expected, None), job.__name__


def test_streams_over_an_empty_folder(spark, sf, tmp_path):
    os.makedirs(tmp_path / "landing")
    for job in (jobs.zone_snapshot_stream, jobs.zone_hourly_counts_stream, jobs.vessel_info_stream, jobs.listing_pages_stream):
        assert job(spark, sf, out=str(tmp_path / job.__name__), source=str(tmp_path / "landing")).count() == 0


def test_appended_and_replaced_partitions(spark, tmp_path):
    from seaboard.sources.snapshots import append_new, read_partitions, read_replaced, replace_partitions

    def frame(*values):
        return spark.createDataFrame([(*v, v[0]) for v in values], "k bigint, day int, at bigint")

    path = str(tmp_path / "appended")
    append_new(frame((1, 1), (2, 2), (2, 2)), path, ["k"], "day", 0, "at")
    for _ in range(2):  # the second time is a replay
        new = append_new(frame((1, 1), (3, 1), (4, None)), path, ["k"], "day", 1, "at")
        assert sorted(r.k for r in new.collect()) == [3, 4]
    assert sorted(r.k for r in read_partitions(spark, path, frame().schema).collect()) == [1, 2, 3, 4]

    path = str(tmp_path / "replaced")
    replace_partitions(frame((1, 1), (2, 2)), path, "day", [1, 2])
    replace_partitions(frame((5, 3)), path, "day", [1, 3])
    assert sorted(tuple(r) for r in read_replaced(spark, path, frame().schema).collect()) == [(2, 2, 2), (5, 3, 5)]


def test_refetched_listing_page_replaces_rows_and_leaves_the_queue(spark, sf, tmp_path):
    table = pq.read_table(os.path.join(sf, "listing_pages.parquet"))
    ok = {r.page_id for r in listings.listing_rows(spark, sf).select("page_id").distinct().collect()}
    full = next(r for r in table.to_pylist() if r["page_id"] in ok)
    later = full["fetched_at"].replace(year=full["fetched_at"].year + 1)
    head, _, rest = full["html"].partition("<tbody>")
    bare = head + "<tbody></tbody>" + rest.partition("</tbody>")[2]  # made up: the same page without results
    failed = full | {"page_id": -2, "url": full["url"] + "0", "html": "<html></html>"}
    repaired = failed | {"page_id": -3, "html": full["html"], "fetched_at": later}
    out, landing = str(tmp_path / "out"), tmp_path / "landing"
    landing.mkdir()

    def arrive(number, *fetches):
        pq.write_table(pa.Table.from_pylist(list(fetches), schema=table.schema), landing / f"listing_pages-{number}.parquet")
        return jobs.listing_pages_stream(spark, sf, out=out, source=str(landing)), jobs.refetch_queue_of(spark, out)

    got, queue = arrive(1, full, failed)
    assert got.count() > 0 and [r.url for r in queue.collect()] == [failed["url"]]
    got, queue = arrive(2, full | {"page_id": -1, "html": bare, "fetched_at": later}, repaired)
    assert full["url"] not in {r.url for r in queue.collect()} and failed["url"] not in {r.url for r in queue.collect()}
    batch = tmp_path / "batch"
    batch.mkdir()
    pq.write_table(pa.concat_tables([pq.read_table(landing / f"listing_pages-{i}.parquet") for i in (1, 2)]),
                   batch / "listing_pages.parquet")
    assert rows(got, None) == rows(listings.build_registry(spark, str(batch), out=str(tmp_path / "rows")), None)


def test_a_keyed_table_costs_what_its_batches_bring(spark, tmp_path):
    from seaboard.sources.runs import RunWriter, read_runs

    path, most = str(tmp_path / "table"), lambda a, b: a.union(b).groupBy("k").agg(F.max("v").alias("v"))
    batches = [{k: (k * 7 + n) % 50 for k in ([*range(4000)] if n == 0 else range(n, n + 40))} for n in range(12)]
    writer, expected, written = RunWriter(path, most), {}, []
    for n, batch in enumerate(batches):
        rows = spark.createDataFrame(list(batch.items()), "k long, v long").coalesce(1)
        before = set(os.listdir(path)) if n else set()
        writer.add(rows, n)
        writer.add(rows, n)  # a replay
        written.append(sum(f.stat().st_size for run in set(os.listdir(path)) - before for f in (tmp_path / "table" / run).iterdir()))
        expected = {k: max(expected.get(k, 0), batch.get(k, 0)) for k in expected | batch}
        if n == 5:
            os.makedirs(os.path.join(path, "r0-99-ab"))  # left without _SUCCESS, as by a failed merge
            writer = RunWriter(path, most)  # as after a restart
    assert dict(map(tuple, read_runs(spark, path, rows.schema, most).collect())) == expected
    assert max(written[1:]) < written[0] / 2


def test_enriched_registry_stream_parses_each_page_once(spark, sf, tmp_path):
    expected = rows(detail_pages.enrich_registry(spark, sf), None)
    got = run_in_two_parts(tmp_path, sf, "detail_pages", "fetched_at",
                           lambda **kw: jobs.enriched_registry_stream(spark, sf, **kw), repeat_first=5)
    assert rows(got, None) == expected
    saved = spark.read.parquet(str(tmp_path / "out" / "extracted"))
    assert saved.count() == saved.select("page_id").distinct().count() == spark.read.parquet(f"{sf}/detail_pages.parquet").select("page_id").distinct().count()


def test_enriched_registry_stream_keeps_the_later_fetch(spark, sf, tmp_path):
    """Fetches arrive latest first, and repeated rows with nulls."""
    src, odd = str(tmp_path / "landing"), os.path.join(os.path.dirname(sf), "odd")
    table = pq.read_table(f"{odd}/detail_pages.parquet")
    table = table.take(pc.sort_indices(table, [("fetched_at", "descending")]))
    os.makedirs(src)
    for i in range(2):
        pq.write_table(table.slice(i * (table.num_rows // 2), table.num_rows), f"{src}/detail_pages-{i}.parquet")
    got = jobs.enriched_registry_stream(spark, odd, str(tmp_path / "out"), src, files_per_trigger=1)
    assert rows(got, None) == rows(detail_pages.enrich_registry(spark, odd), None)


def test_kept_pages_are_not_parsed_again(spark, sf, tmp_path):
    kept = str(tmp_path / "kept")
    pages = spark.read.parquet(f"{sf}/detail_pages.parquet")
    some = detail_pages.extracted_once(pages.where("page_id % 2 = 0"), kept).count()
    found = rows(detail_pages.extracted_detail_pages(spark, sf, kept=kept), None)
    assert some < len(found) and found == rows(detail_pages.extracted_detail_pages(spark, sf), None)
    # Pages without their text would give no attributes if they were parsed.
    assert rows(detail_pages.extracted_once(pages.withColumn("html", F.lit("")), kept), None) == found
