"""Streams over log files arriving in several batches, stopped and restarted."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shop_analytics.plans import analytics, publish, reports
from shop_analytics.sources import warehouse as wh
from shop_analytics.sources.log_lines import judge_lines, quarantined_lines, valid_events
from shop_analytics.sources.tables import LOG_LINES_SCHEMA, SHOP_LOG_SCHEMA, read_log_lines, read_shop_log
from shop_analytics.streaming import carts, ingest, lateness
from shop_analytics.streaming import reports as sr
from shop_analytics.streaming.core import read_stream
from shop_analytics.streaming.publish import publish_stream


def split_table(data_dir: str, table: str, key: str, folder: str) -> list[str]:
    """Writes one Parquet file per key value, with increasing modification times."""
    data = pq.read_table(f"{data_dir}/{table}.parquet")
    keys = sorted(v for v in set(data.column(key).to_pylist()) if v is not None)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, k in enumerate(keys):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(data.filter(pc.equal(data.column(key), k)), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def arrivals(tmp_path_factory, data_root):
    """The odd shop_log split per source file, in two arrival waves."""
    base = tmp_path_factory.mktemp("arrivals")
    all_files = split_table(f"{data_root}/odd", "shop_log", "source_file", str(base / "all"))
    return base, all_files


def stage(base, all_files, n: int, name: str) -> str:
    """A fresh landing folder holding the first ``n`` files."""
    folder = base / name
    folder.mkdir(exist_ok=True)
    for src in all_files[:n]:
        dst = folder / os.path.basename(src)
        if not dst.exists():
            os.link(src, dst)
    return str(folder)


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize(
    "stream_build,batch_build,keys",
    [
        (sr.event_count_stream, lambda log: reports.event_count(log, sort=False), sr.EVENT_COUNT_KEYS),
        (sr.product_count_stream, lambda log: reports.product_count(log, sort=False), sr.PRODUCT_COUNT_KEYS),
        (sr.event_count_stream, lambda log: reports.event_count(log, sort=False), None),
    ],
)
def test_report_stream_survives_restart(spark, data_root, arrivals, scratch, stream_build, batch_build, keys):
    base, files = arrivals
    folder = stage(base, files, 10, f"land-{stream_build.__name__}-{bool(keys)}")
    out, ck = f"{scratch}/report", f"{scratch}/ck"

    def run_once():
        stream = read_stream(spark, folder, SHOP_LOG_SCHEMA, max_files_per_trigger=3)
        if keys:
            sr.maintain_dated_report(stream_build(stream), keys, out, ck)
        else:
            sr.maintain_report(stream_build(stream), out, ck)

    for _ in range(2):
        run_once()
        stage(base, files, len(files), os.path.basename(folder))
    run_once()
    expected = batch_build(read_shop_log(spark, f"{data_root}/odd"))
    assert same(spark.read.parquet(out).select(*expected.columns), expected)


def test_time_window_stream_matches_batch_windows(spark, data_root, arrivals, scratch):
    from pyspark.sql import functions as F

    base, files = arrivals
    folder = stage(base, files, len(files), "land-windows")
    stream = read_stream(spark, folder, SHOP_LOG_SCHEMA, max_files_per_trigger=7)
    sr.maintain_report(sr.time_window_stream(stream), f"{scratch}/w", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/w")
    log = read_shop_log(spark, f"{data_root}/odd").where(F.col("event_timestamp").isNotNull())
    assert got.agg(F.sum("total_event_count")).collect()[0][0] == log.count()
    starts = {r.window_start.hour for r in got.collect()}
    assert starts <= {0, 6, 12, 18}


def test_daily_users_count_each_user_once_across_batches(spark, data_root, arrivals, scratch):
    base, files = arrivals
    folder = stage(base, files, 12, "land-users")
    for _ in range(2):
        events = read_stream(spark, folder, SHOP_LOG_SCHEMA, max_files_per_trigger=4)
        users = read_stream(spark, folder, SHOP_LOG_SCHEMA, max_files_per_trigger=4)
        sr.maintain_report(sr.daily_event_stream(events), f"{scratch}/e", f"{scratch}/cke")
        sr.maintain_report(sr.daily_user_stream(users), f"{scratch}/u", f"{scratch}/cku")
        stage(base, files, len(files), "land-users")
    got = sr.daily_active_users_table(spark, f"{scratch}/e", f"{scratch}/u")
    assert same(got, analytics.daily_active_users(read_shop_log(spark, f"{data_root}/odd")))


def test_publish_stream_ends_equal_to_backfill(spark, data_root, arrivals, scratch):
    import uuid

    base, files = arrivals
    folder = stage(base, files, 9, "land-publish")
    db = f"db_{uuid.uuid4().hex[:10]}"
    for _ in range(2):
        stream = read_stream(spark, folder, SHOP_LOG_SCHEMA, max_files_per_trigger=5)
        tables = publish_stream(spark, stream, f"{scratch}/landing", db, f"{scratch}/t", f"{scratch}/ck")
        stage(base, files, len(files), "land-publish")
    other = f"db_{uuid.uuid4().hex[:10]}"
    publish.backfill(spark, read_shop_log(spark, f"{data_root}/odd"), other, f"{scratch}/b")
    for name in wh.REPORT_COLUMNS:
        assert same(spark.table(tables[name]), spark.table(wh.qualified(other, name)))


def test_line_ingest_stream_covers_every_line_once(spark, data_root, scratch, tmp_path):
    folder = str(tmp_path / "lines")
    split_table(f"{data_root}/odd", "log_lines", "file_name", folder)
    events, quarantine = f"{scratch}/events", f"{scratch}/quarantine"
    stream = read_stream(spark, folder, LOG_LINES_SCHEMA, max_files_per_trigger=5)
    ingest.ingest_stream(stream, events, quarantine, f"{scratch}/ck")
    judged = judge_lines(read_log_lines(spark, f"{data_root}/odd"))
    assert same(ingest.read_ingested(spark, events), valid_events(judged))
    assert same(ingest.read_quarantine(spark, quarantine), quarantined_lines(judged))


def test_late_events_go_to_the_side_output(spark, data_root, arrivals, scratch):
    import datetime as dt

    base, files = arrivals
    folder = stage(base, files, len(files), "land-late")
    allowance = 86400
    stream = read_stream(spark, folder, SHOP_LOG_SCHEMA, max_files_per_trigger=1)
    lateness.windows_with_lateness(spark, stream, f"{scratch}/out", f"{scratch}/ck", allowance)
    windows = lateness.window_counts(spark, f"{scratch}/out", allowance)
    late = lateness.late_events(spark, f"{scratch}/out")

    # Plain-Python statement: each file is one batch, judged by the largest
    # event time of the files before it.
    expected_late, counted, seen_max = 0, 0, None
    for path in files:
        times = [t for t in pq.read_table(path).column("event_timestamp").to_pylist()]
        wm = None if seen_max is None else seen_max - allowance
        for t in times:
            if t is None:
                expected_late += 1
                continue
            s = int(t.replace(tzinfo=dt.timezone.utc).timestamp()) if t.tzinfo is None else int(t.timestamp())
            end = s - s % 21600 + 21600
            if wm is not None and end <= wm:
                expected_late += 1
            else:
                counted += 1
        stamps = [int((t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t).timestamp()) for t in times if t]
        if stamps:
            seen_max = max([seen_max or stamps[0]] + stamps)
    assert late.count() == expected_late
    assert windows.agg({"total_event_count": "sum"}).collect()[0][0] == counted
    assert late.where("late_reason = 'window_closed'").count() > 0


def test_streams_read_a_table_of_part_files(spark, data_root, scratch):
    from shop_analytics import streaming_jobs
    from shop_analytics.sources.tables import read_log_lines, read_shop_log

    read_shop_log(spark, f"{data_root}/odd").repartition(3).write.parquet(f"{scratch}/shop_log.parquet")
    read_log_lines(spark, f"{data_root}/odd").repartition(3).write.parquet(f"{scratch}/log_lines.parquet")
    for job in ("streaming_event_count", "streaming_product_count", "streaming_time_events",
                "streaming_daily_active_users", "streaming_daily_publish", "streaming_log_ingest"):
        parts, single = (getattr(streaming_jobs, job)(spark, d) for d in (scratch, f"{data_root}/odd"))
        assert parts.count() == single.count() > 0
        assert parts.exceptAll(single).count() == 0


def test_upsert_survives_a_stop_while_it_replaces_partitions(spark, scratch, monkeypatch):
    import shutil

    from shop_analytics.streaming import core

    path, schema = f"{scratch}/report", "day string, kind string, n long"
    sink = core.partition_upsert_sink(path, ["day", "kind"], "day")
    sink(spark.createDataFrame([("d1", "a", 1), ("d1", "b", 1), ("d2", "a", 1)], schema), 0)
    batch = spark.createDataFrame([("d1", "a", 5)], schema)

    def stop(rows, path, partition):
        shutil.rmtree(f"{path}/day=d1")  # the test's own folder, as a stopped overwrite leaves it
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(core, "_write_partitions", stop)
        sink(batch, 1)
    sink(batch, 1)
    stored = spark.read.schema(schema).parquet(path)
    assert sorted(map(tuple, stored.select("day", "kind", "n").collect())) == [("d1", "a", 5), ("d1", "b", 1), ("d2", "a", 1)]


def test_open_carts_are_withdrawn_by_late_purchases(spark, scratch):
    """Made-up events in three waves; the second wave's purchases belong to carts of the first."""
    from tests.helpers import events_df, ts

    def arrive(name, rows):
        events_df(spark, rows, with_source=True).coalesce(1).write.parquet(f"{scratch}/waves/{name}")

    def reported():
        carts.open_carts_stream(spark, read_stream(spark, f"{scratch}/waves/*", SHOP_LOG_SCHEMA), f"{scratch}/out")
        return sorted(tuple(r) for r in carts.read_open_carts(spark, f"{scratch}/out").collect())

    late = ("a", "cart", "2025-05-01 23:30:00", "p", "0", "f")
    arrive("first", [late, late, ("a", "cart", "2025-05-01 08:00:00", "q", "0", "f"), ("b", "purchase", "2025-05-03 09:00:00", "p", "1", "f")])
    q = ("a", "q", ts("2025-05-01 08:00:00"), 1)
    assert reported() == [q, ("a", "p", ts("2025-05-01 23:30:00"), 2)][::-1]
    arrive("second", [("a", "purchase", "2025-05-02 00:30:00", "p", "1", "f"), ("b", "cart", "2025-05-03 08:00:00", "p", "0", "f"),
                      ("a", "purchase", "2025-05-01 09:00:01", "q", "1", "f")])
    assert reported() == [q] and reported() == [q]
    arrive("third", [("a", "purchase", "2025-05-01 08:00:00", "q", "1", "f"), ("c", None, None, None, None, "f")])
    assert reported() == []


def test_batches_without_carts_change_nothing(spark, scratch, monkeypatch):
    """Made-up batches; only the second one has a cart. Each is used once, so none is cached."""
    from tests.helpers import events_df, ts

    sink = carts.open_carts_sink(spark, f"{scratch}/landing", f"{scratch}/carts")
    monkeypatch.delattr(type(spark.range(0)), "persist")
    view, cart = (("a", kind, "2025-05-01 08:00:00", "p", "0") for kind in ("view", "cart"))
    for batch_id, rows in enumerate([[view], [view, cart, cart], [], [view, (None, "cart", "2025-05-01 08:00:00", "p", "0")]]):
        sink(events_df(spark, rows), batch_id)
    assert [tuple(r) for r in carts.read_open_carts(spark, scratch).collect()] == [("a", "p", ts("2025-05-01 08:00:00"), 2)]


def test_open_carts_do_not_depend_on_arrival(spark, data_root, arrivals, scratch):
    from tests.compare import assert_same_rows
    from shop_analytics.plans.behavior_sql import CARTS_OPEN_AFTER_AN_HOUR

    base, files = arrivals
    for n in (9, len(files)):
        folder = stage(base, files, n, "land-carts")
        stream = read_stream(spark, folder, SHOP_LOG_SCHEMA, max_files_per_trigger=7)
        carts.open_carts_stream(spark, stream, f"{scratch}/out")
    assert_same_rows(carts.read_open_carts(spark, f"{scratch}/out"), f"{data_root}/odd", CARTS_OPEN_AFTER_AN_HOUR)
