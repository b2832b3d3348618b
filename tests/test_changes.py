"""Publishing only the days whose log files changed."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from shop_analytics.functions.log_format import LOG_HEADER
from shop_analytics.plans import changes
from shop_analytics.sources import warehouse as wh

FIRST, SECOND, THIRD = (dt.date(2024, 3, d) for d in (1, 2, 3))


class Shop:
    """A log folder and the tables kept in line with it. All log lines are made up for the tests."""

    def __init__(self, spark, folder):
        self.spark, self.logs, self.tables, self.record = spark, f"{folder}/logs", f"{folder}/tables", f"{folder}/record"
        self.database = f"db_{uuid.uuid4().hex[:10]}"
        os.mkdir(self.logs)

    def write(self, day, part, *types):
        lines = [LOG_HEADER, *(f"u{i},{t},{day} 10:00:0{i},p1,5" for i, t in enumerate(types))]
        with open(f"{self.logs}/log_{day}_{part}.csv", "w") as out:
            out.write("\n".join(lines) + "\n")

    def run(self):
        return changes.publish_changed_days(self.spark, self.logs, self.database, self.tables, self.record)

    def rows(self, table="event_count"):
        found = self.spark.table(wh.qualified(self.database, table)).collect()
        return sorted((r.dt, r[1] if table == "event_count" else r[0], r[2]) for r in found)

    def runs(self):
        return dict(changes.publishing_runs(self.spark, self.record).collect())


@pytest.fixture()
def shop(spark, scratch):
    made = Shop(spark, scratch)
    made.write(FIRST, "001", "view", "view")
    made.write(FIRST, "002", "cart")
    made.write(SECOND, "001", "purchase")
    return made


def test_only_changed_days_are_published(shop):
    assert shop.run() == [FIRST, SECOND]
    assert shop.rows() == [(FIRST, "cart", 1), (FIRST, "view", 2), (SECOND, "purchase", 1)]
    assert shop.run() == []

    shop.write(FIRST, "002", "cart", "cart")
    shop.write(THIRD, "001", "return")
    assert shop.run() == [FIRST, THIRD]
    assert shop.rows() == [(FIRST, "cart", 2), (FIRST, "view", 2), (SECOND, "purchase", 1), (THIRD, "return", 1)]
    assert shop.runs() == {FIRST: 2, SECOND: 1, THIRD: 2}
    assert shop.run() == []


def test_files_written_again_unchanged_publish_nothing(shop):
    shop.run()
    os.utime(f"{shop.logs}/log_{SECOND}_001.csv", (1, 1))
    assert shop.run() == [] and shop.runs() == {FIRST: 1, SECOND: 1}
    shop.write(SECOND, "001", "purchasf")  # as long as before
    assert shop.run() == [SECOND] and shop.rows()[-1] == (SECOND, "purchasf", 1)


def test_days_without_files_lose_their_partitions(shop):
    shop.run()
    os.remove(f"{shop.logs}/log_{SECOND}_001.csv")
    assert shop.run() == [SECOND]
    for table in wh.REPORT_COLUMNS:
        name = wh.qualified(shop.database, table)
        assert [r.dt for r in wh.list_partitions(shop.spark, name).collect()] == [FIRST]
        assert {r.dt for r in shop.spark.table(name).select("dt").collect()} == {FIRST}
    assert shop.run() == []
    shop.write(SECOND, "001", "purchase")
    assert shop.run() == [SECOND] and shop.rows()[-1] == (SECOND, "purchase", 1)


def test_a_day_of_headers_alone_has_no_partition(shop):
    shop.run()
    shop.write(SECOND, "001")
    assert shop.run() == [SECOND] and {r[0] for r in shop.rows()} == {FIRST}
    assert shop.run() == []


def test_the_next_run_completes_a_stopped_one(shop, monkeypatch):
    shop.run()
    shop.write(FIRST, "001", "cart")
    os.remove(f"{shop.logs}/log_{SECOND}_001.csv")
    replace = wh.replace_partitions

    def stop_at_second_table(spark, report, table):
        if "product_count" in table:
            raise OSError("stopped")
        replace(spark, report, table)

    monkeypatch.setattr(wh, "replace_partitions", stop_at_second_table)
    with pytest.raises(OSError, match="stopped"):
        shop.run()
    monkeypatch.undo()
    # Even if the files are as they were before the stopped run, its half-written days are put right.
    shop.write(FIRST, "001", "view", "view")
    shop.write(SECOND, "001", "purchase")
    assert shop.run() == [FIRST, SECOND]
    assert shop.rows() == [(FIRST, "cart", 1), (FIRST, "view", 2), (SECOND, "purchase", 1)]
    assert shop.run() == []


def test_a_missing_log_folder_changes_nothing(shop):
    shop.run()
    before, shop.logs = shop.rows(), f"{shop.logs}-elsewhere"
    with pytest.raises(FileNotFoundError):
        shop.run()
    assert shop.rows() == before
    os.mkdir(shop.logs)
    assert shop.run() == [FIRST, SECOND] and shop.rows() == []
