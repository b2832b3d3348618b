"""Daily CSV logs on storage: export in time order and read back exactly."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shop_analytics.sources.csv_log import read_day, read_events, write_daily_logs
from shop_analytics.sources.log_lines import read_log_text
from shop_analytics.sources.tables import read_shop_log
from tests.helpers import events_df

# Made-up events for the test, with awkward text: commas, quotes, spaces,
# upper case, a NULL in every column and an empty string.
ODD_ROWS = [
    ("u1", "view", "2025-05-14 10:00:00", "prod_1", "0", "log_2025-05-14.csv"),
    ("u,2", ' say "hi"', "2025-05-14 09:00:00", "prod_2 ", "12.50", "log_2025-05-14.csv"),
    (None, None, None, None, None, "log_2025-05-14.csv"),
    ("U3", "RETURN ", "2025-05-12 23:59:59", "", "-3.00", "log_2025-05-14.csv"),
    ("u4", "purchase", "2025-05-15 00:00:00", "prod_1", "2399", "log_2025-05-15.csv"),
    ("u4", "purchase", "2025-05-15 00:00:00", "prod_1", "2399", "log_2025-05-15.csv"),
]


def five(row):
    return tuple(None if v == "" else v for v in row[:5])


def test_round_trip_keeps_every_row(spark, scratch):
    events = events_df(spark, ODD_ROWS, with_source=True)
    root = f"{scratch}/logs"
    written = {r.file_name: r.row_count for r in write_daily_logs(events, root).collect()}
    assert written == {"log_2025-05-14.csv": 4, "log_2025-05-15.csv": 2}
    assert sorted(n for n in os.listdir(root) if not n.startswith((".", "_"))) == ["log_2025-05-14.csv", "log_2025-05-15.csv"]
    back = read_events(spark, root)
    assert sorted(map(str, (tuple(r) for r in back.collect()))) == sorted(
        map(str, (five(tuple(r)) + (r[5],) for r in events.collect()))
    )


def test_files_have_header_and_time_order(spark, scratch):
    events = events_df(spark, ODD_ROWS, with_source=True)
    root = f"{scratch}/logs"
    write_daily_logs(events, root)
    lines = read_log_text(spark, f"{root}/log_2025-05-14.csv")
    text = [r.line for r in lines.orderBy("file_name", "line_no").collect()]
    assert text[0] == "user_id,type_of_event,event_timestamp,product_id,product_revenue"
    stamps = [fields[2] for fields in csv.reader(text[1:])]
    assert stamps[0] == "" and stamps[1:] == sorted(stamps[1:])
    assert "2025-05-12 23:59:59" in stamps and all(len(s) in (0, 19) for s in stamps)


def test_stored_log_round_trip(spark, data_root, scratch):
    log = read_shop_log(spark, f"{data_root}/odd")
    root = f"{scratch}/logs"
    write_daily_logs(log, root)
    back = read_events(spark, root)
    normal = log.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" and c != "source_file"
                          else F.col(c) for c, t in log.dtypes])
    assert back.count() == log.count()
    assert back.exceptAll(normal).count() == 0 and normal.exceptAll(back).count() == 0


def test_read_day_picks_files_by_name(spark, scratch):
    events = events_df(spark, ODD_ROWS, with_source=True)
    root = f"{scratch}/logs"
    write_daily_logs(events, root)
    day = read_day(spark, root, dt.date(2025, 5, 15))
    assert day.count() == 2 and {r.source_file for r in day.collect()} == {"log_2025-05-15.csv"}
    with pytest.raises(FileNotFoundError, match="2025-05-16"):
        read_day(spark, root, "2025-05-16")


def test_export_and_read_stay_in_utc_whatever_the_session_zone(spark, scratch):
    events = events_df(spark, ODD_ROWS, with_source=True)
    expected = sorted(map(str, (tuple(r) for r in read_events(spark, _export(spark, events, f"{scratch}/utc")).collect())))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        root = _export(spark, events, f"{scratch}/ny")
        text = [r.line for r in read_log_text(spark, f"{root}/log_2025-05-15.csv").collect()]
        assert any("2025-05-15 00:00:00" in line for line in text)
        back = sorted(map(str, (tuple(r) for r in read_events(spark, root).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert back == expected


def _export(spark, events, root):
    write_daily_logs(events, root)
    return root


def test_one_file_per_source_file_or_parts_for_large_days(spark, scratch):
    events = events_df(spark, ODD_ROWS, with_source=True)
    single = f"{scratch}/single"
    write_daily_logs(events, single)
    assert all(os.path.isfile(f"{single}/{n}") for n in ("log_2025-05-14.csv", "log_2025-05-15.csv"))
    parts = f"{scratch}/parts"
    write_daily_logs(events.repartition(3), parts, single_file=False)
    assert all(os.path.isdir(f"{parts}/{n}") for n in ("log_2025-05-14.csv", "log_2025-05-15.csv"))
    assert sorted(map(str, (tuple(r) for r in read_events(spark, single).collect()))) == sorted(
        map(str, (tuple(r) for r in read_events(spark, parts).collect()))
    )


def test_logs_are_named_by_their_file_or_folder(spark, scratch):
    """Made-up files in folders of all kinds."""
    names = {
        "log_1.csv": "log_1.csv", "log_2/part-0.csv": "log_2", "log_3/log_4.csv": "log_3", "log_5/deep/part-0.csv": "part-0.csv",
        "old_log_6.csv": "log_6.csv", "old_log_7/x.csv": "log_7", "log_/x.csv": "x.csv", "plain.csv": "plain.csv", "log_8 ä.csv": None,
    }
    for name in names:
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8") as f:
            f.write(f"header\n{name}\n")
    got = {r.user_id: r.source_file for r in read_events(spark, f"{scratch}/in").collect()}
    assert got.pop("log_8 ä.csv").startswith("log_8") and got == {k: v for k, v in names.items() if v}


def test_the_header_is_the_first_line_by_position(spark, scratch):
    """Made-up log: an unusual header first, the usual header text again among the data."""
    line = "u1,view,2025-05-14 10:00:00,prod_1,0"
    usual = "user_id,type_of_event,event_timestamp,product_id,product_revenue"
    path = f"{scratch}/log_2025-05-14.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(["user,type,time,product,amount", line, "", usual, ' "a", b' + "x" * 100_000 + ",,,"]) + "\n")
    got = read_events(spark, path).collect()
    assert [r.type_of_event for r in got][:2] == ["view", "type_of_event"]
    assert len(got) == 3 and got[1].event_timestamp is None


def test_a_large_day_is_sorted_by_several_tasks_into_one_file(spark, scratch):
    """Made-up log: one day with nearly all rows, in no order."""
    rows = spark.range(20_000).select(
        F.concat(F.lit("u"), "id").alias("user_id"),
        F.lit("view").alias("type_of_event"),
        F.when(F.col("id") % 1000 > 0, F.timestamp_seconds(1_747_180_800 + F.col("id") * 7919 % 86_400)).alias("event_timestamp"),
        F.lit("prod_1").alias("product_id"),
        F.lit(0).cast("decimal(12,2)").alias("product_revenue"),
        F.when(F.col("id") < 19_990, "log_2025-05-14.csv").otherwise("log_2025-05-15.csv").alias("source_file"),
    )
    parts = f"{scratch}/parts"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_daily_logs(rows, parts, single_file=False)
        written = {r.file_name: r.row_count for r in write_daily_logs(rows, f"{scratch}/logs").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([n for n in os.listdir(f"{parts}/log_2025-05-14.csv") if n.startswith("part-")]) > 4
    assert written == {"log_2025-05-14.csv": 19_990, "log_2025-05-15.csv": 10}
    with open(f"{scratch}/logs/log_2025-05-14.csv", encoding="utf-8") as f:
        header, *lines = f.read().splitlines()
    stamps = [line.split(",")[2] for line in lines]
    assert header.startswith("user_id,") and len(lines) == 19_990 and stamps == sorted(stamps) and stamps[0] == ""
