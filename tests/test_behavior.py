"""Visits, open carts, recommendations and file arrivals on small cases worked by hand."""

from __future__ import annotations

import numpy as np
import pytest
from shop_analytics.plans import arrivals
from shop_analytics.sources.tables import ARRIVALS_SCHEMA, CATALOG_SCHEMA
from tests.helpers import events_df, money, ts


def catalog_df(spark, prices):
    rows = [(p, f"Product {p}", None, money(price), ts("2025-01-01")) for p, price in prices.items()]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def test_arrival_lags_count_from_the_end_of_the_day(spark):
    rows = [
        ("log_2025-05-01.csv", ts("2025-05-02 01:30:00")),
        ("log_2025-05-01_007.csv", ts("2025-05-01 23:00:00")),
        ("log_2025-05-01_008.csv", None),
        ("log_2025-05-02.csv", None),
        ("log_2025-02-30.csv", ts("2025-05-02 01:30:00")),
        ("log_2025-05-01_.csv", ts("2025-05-02 01:30:00")),
        ("log_2025-05-01.csv\n", ts("2025-05-02 01:30:00")),
    ]
    got = arrivals.daily_file_arrival_lag(spark.createDataFrame(rows, ARRIVALS_SCHEMA)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == [("2025-05-01", 3, 2, -1.0, 1.5), ("2025-05-02", 1, 0, None, None)]


def test_event_dates_grow_with_each_arrival(spark):
    files = {"log_1.csv": ts("2025-05-02 01:00:00"), "log_2.csv": ts("2025-05-03 01:00:00")}
    rows = [
        ("a", "purchase", "2025-05-01 10:00:00", "p", "5", "log_1.csv"),
        ("a", "view", "2025-05-01 10:00:00", "p", None, "log_1.csv"),
        ("a", "return", "2025-05-01 10:00:00", "p", "-2", "log_2.csv"),
        ("a", "view", "2025-05-01 10:00:00", "p", None, "log_3.csv"),
    ]
    got = arrivals.event_date_revisions(
        events_df(spark, rows, with_source=True), spark.createDataFrame(list(files.items()), ARRIVALS_SCHEMA)
    ).orderBy("events_so_far").collect()
    assert [tuple(r)[1:] for r in got] == [
        (files["log_1.csv"], 2, money("5.00"), 2, money("5.00"), 0.5),
        (files["log_2.csv"], 1, money("-2.00"), 3, money("3.00"), 0.75),
        (None, 1, None, 4, money("3.00"), pytest.approx(1.0)),
    ]
