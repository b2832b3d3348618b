"""Publishing report partitions: replace one day, leave the others alone."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from shop_analytics.plans import publish
from shop_analytics.sources import warehouse as wh
from shop_analytics.sources.tables import read_shop_log
from tests.helpers import events_df

DAY_A, DAY_B = dt.date(2024, 3, 1), dt.date(2024, 3, 2)

# Events made up for the test.
DAY_A_ROWS = [
    ("u01", "view", "2024-03-01 00:00:00", "prod_00", "0", "log_2024-03-01.csv"),
    ("u02", "purchase", "2024-03-01 05:59:59", "prod_00", "2399", "log_2024-03-01.csv"),
    ("u03", "return", "2024-03-01 18:00:00", "prod_02", "-3699", "log_2024-03-01.csv"),
]
DAY_B_ROWS = [
    ("u04", "cart", "2024-03-02 06:00:00", "prod_01", "0", "log_2024-03-02.csv"),
    ("u05", "purchase", "2024-02-29 11:00:00", "prod_01", "1499", "log_2024-03-02.csv"),
]


@pytest.fixture()
def place(scratch):
    return f"db_{uuid.uuid4().hex[:10]}", scratch


def table_rows(spark, database, table, day):
    t = spark.table(wh.qualified(database, table)).where(F.col("dt") == F.lit(day.isoformat()).cast("date"))
    return sorted(map(str, (tuple(r) for r in t.collect())))


def refresh(spark, rows, day, database, root):
    return publish.refresh_day(spark, events_df(spark, rows, with_source=True), database, root, day)


def test_rerun_keeps_one_copy(spark, place):
    database, root = place
    refresh(spark, DAY_A_ROWS, DAY_A, database, root)
    first = {t: table_rows(spark, database, t, DAY_A) for t in wh.REPORT_COLUMNS}
    summary = refresh(spark, DAY_A_ROWS, DAY_A, database, root)
    assert {t: table_rows(spark, database, t, DAY_A) for t in wh.REPORT_COLUMNS} == first
    assert {r.table_name: r.event_total for r in summary.collect()} == dict.fromkeys(wh.REPORT_COLUMNS, 3)
    assert {r.revenue_total for r in summary.collect()} == {-1300}


def test_replacing_a_day_leaves_other_days(spark, place):
    database, root = place
    refresh(spark, DAY_A_ROWS, DAY_A, database, root)
    refresh(spark, DAY_B_ROWS, DAY_B, database, root)
    before_b = {t: table_rows(spark, database, t, DAY_B) for t in wh.REPORT_COLUMNS}
    refresh(spark, DAY_A_ROWS[:1], DAY_A, database, root)
    assert {t: table_rows(spark, database, t, DAY_B) for t in wh.REPORT_COLUMNS} == before_b
    a = spark.table(wh.qualified(database, "event_count")).where("dt = DATE'2024-03-01'")
    assert [(r.type_of_event, r.count_of_event) for r in a.collect()] == [("view", 1)]


def test_empty_day_clears_only_that_day(spark, place):
    database, root = place
    refresh(spark, DAY_A_ROWS, DAY_A, database, root)
    refresh(spark, DAY_B_ROWS, DAY_B, database, root)
    tables = dict(zip(wh.REPORT_COLUMNS, wh.ensure_tables(spark, database, root, create=False)))
    empty = events_df(spark, [], with_source=True)
    for name, table in tables.items():
        wh.replace_partition(spark, publish.REPORTS[name](empty, sort=False), table, DAY_A)
    assert all(table_rows(spark, database, t, DAY_A) == [] for t in wh.REPORT_COLUMNS)
    assert all(table_rows(spark, database, t, DAY_B) != [] for t in wh.REPORT_COLUMNS)


def test_missing_day_fails_and_changes_nothing(spark, place):
    database, root = place
    refresh(spark, DAY_A_ROWS, DAY_A, database, root)
    before = {t: table_rows(spark, database, t, DAY_A) for t in wh.REPORT_COLUMNS}
    log = events_df(spark, DAY_A_ROWS, with_source=True)
    with pytest.raises(FileNotFoundError, match="2024-03-05"):
        publish.refresh_day(spark, publish.source_day_rows(log, "2024-03-05"), database, root, "2024-03-05")
    assert {t: table_rows(spark, database, t, DAY_A) for t in wh.REPORT_COLUMNS} == before


def test_missing_tables_are_named_together(spark, place):
    database, root = place
    wh.ensure_tables(spark, database, root, tables=["event_count"])
    with pytest.raises(LookupError) as err:
        wh.ensure_tables(spark, database, root, create=False)
    assert "product_count" in str(err.value) and "time_events" in str(err.value)


def test_backfill_matches_day_by_day_refresh_and_is_idempotent(spark, place, scratch):
    database, root = place
    log = events_df(spark, DAY_A_ROWS + DAY_B_ROWS, with_source=True)
    summary = sorted(map(tuple, publish.backfill(spark, log, database, root).collect()))
    again = sorted(map(tuple, publish.backfill(spark, log, database, root).collect()))
    assert summary == again
    other = f"db_{uuid.uuid4().hex[:10]}"
    for day in (DAY_B, DAY_A):
        publish.refresh_day(spark, publish.source_day_rows(log, day), other, f"{scratch}/other", day)
    for t in wh.REPORT_COLUMNS:
        for day in (DAY_A, DAY_B):
            assert table_rows(spark, database, t, day) == table_rows(spark, other, t, day)


def test_history_reads_only_days_in_range(spark, place):
    database, root = place
    log = events_df(spark, DAY_A_ROWS + DAY_B_ROWS, with_source=True)
    publish.backfill(spark, log, database, root)
    table = wh.qualified(database, "event_count")
    ranged = wh.read_report(spark, table, DAY_B, None)
    assert {r.dt for r in ranged.collect()} == {DAY_B}
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan
    assert wh.read_report(spark, table, "2024-04-01", "2024-04-30").count() == 0


def test_new_session_reattaches_existing_folders(spark, place):
    database, root = place
    log = events_df(spark, DAY_A_ROWS + DAY_B_ROWS, with_source=True)
    publish.backfill(spark, log, database, root)
    other = f"db_{uuid.uuid4().hex[:10]}"
    wh.ensure_tables(spark, other, root)
    listed = {r.dt for r in wh.list_partitions(spark, wh.qualified(other, "product_count")).collect()}
    assert listed == {DAY_A, DAY_B}


def test_republish_replaces_named_days_only(spark, place, scratch):
    database, root = place
    log = events_df(spark, DAY_A_ROWS + DAY_A_ROWS + DAY_B_ROWS, with_source=True)
    publish.backfill(spark, log, database, root, reports=("event_count",))
    before_b = table_rows(spark, database, "event_count", DAY_B)
    publish.republish_days(spark, log.dropDuplicates(), [DAY_A], database, root, f"{scratch}/staging")
    a = spark.table(wh.qualified(database, "event_count")).where("dt = DATE'2024-03-01'")
    assert {r.count_of_event for r in a.collect()} == {1}
    assert table_rows(spark, database, "event_count", DAY_B) == before_b


def test_shared_aggregate_staging_is_removed(spark, place):
    import os

    from shop_analytics.sources.storage import shared_dir

    database, root = place
    base = shared_dir(spark).replace("file:", "")
    def staged():
        folder = f"{base}/shop-analytics"
        return sorted(n for n in os.listdir(folder) if n.startswith("shared-aggregate")) if os.path.isdir(folder) else []
    before = staged()
    log = events_df(spark, DAY_A_ROWS + DAY_B_ROWS, with_source=True)
    publish.backfill(spark, log, database, root)
    assert staged() == before


def _write_log(folder, day, amounts):
    """A made-up daily log with one purchase per amount."""
    lines = [f"u{i},purchase,{day} 10:00:00,p1,{a}" for i, a in enumerate(amounts)]
    header = "user_id,type_of_event,event_timestamp,product_id,product_revenue"
    with open(f"{folder}/log_{day}.csv", "w") as file:
        file.write("\n".join([header, *lines]) + "\n")


def test_daily_run_replaces_only_its_day(spark, scratch):
    logs, database = tempfile.mkdtemp(prefix="logs-", dir=scratch), "daily_run_test"
    _write_log(logs, "2025-05-01", [1, 2, 3])
    _write_log(logs, "2025-05-02", [4])
    for day in ("2025-05-01", "2025-05-02"):
        publish.run_day(spark, logs, database, f"{scratch}/tables", day)
    _write_log(logs, "2025-05-01", [7])
    publish.run_day(spark, logs, database, f"{scratch}/tables", "2025-05-01")
    rows = spark.table(wh.qualified(database, "event_count")).select("dt", "count_of_event", "event_revenue").collect()
    assert sorted((str(r[0]), r[1], int(r[2])) for r in rows) == [("2025-05-01", 1, 7), ("2025-05-02", 1, 4)]
    with pytest.raises(FileNotFoundError):
        publish.run_day(spark, logs, database, f"{scratch}/tables", "2025-05-03")


def test_reports_in_a_folder_are_replaced_whole(spark, data_root, scratch):
    log = read_shop_log(spark, f"{data_root}/odd")
    day = log.where("source_file = 'log_2025-05-14.csv'")
    publish.write_reports(log, f"{scratch}/reports")
    publish.write_reports(day, f"{scratch}/reports")
    stored = spark.read.parquet(f"{scratch}/reports/event_count")
    assert stored.agg({"count_of_event": "sum"}).collect()[0][0] == day.count()


def test_consistency_check_finds_a_broken_report(spark, data_root, monkeypatch):
    from shop_analytics import jobs
    whole = publish.time_events
    monkeypatch.setattr(publish, "time_events", lambda events, **more: whole(events.where("product_id IS NOT NULL"), **more))
    with pytest.raises(ValueError, match="disagree"):
        jobs.report_consistency_check(spark, f"{data_root}/odd")


def test_days_are_replaced_apart_and_in_few_files(spark, scratch):
    database = f"reports_{uuid.uuid4().hex[:12]}"
    table = wh.ensure_tables(spark, database, scratch, tables=["event_count"])[0]
    rows = spark.range(0, 4000, 1, 16).selectExpr(
        "DATE'2025-05-01' AS event_date", "'view' AS type_of_event", "id AS count_of_event",
        "CAST(0 AS DECIMAL(22,2)) AS event_revenue", "date_add(DATE'2025-05-01', CAST(id % 4 AS INT)) AS dt",
    )
    wh.replace_partitions(spark, rows, table)
    wh.replace_partitions(spark, rows.where("dt = DATE'2025-05-02' AND count_of_event < 100"), table)
    counts = {str(r.dt): r["count"] for r in spark.table(table).groupBy("dt").count().collect()}
    assert counts == {"2025-05-01": 1000, "2025-05-02": 25, "2025-05-03": 1000, "2025-05-04": 1000}
    assert spark.table(table).select("_metadata.file_path").distinct().count() == 4
