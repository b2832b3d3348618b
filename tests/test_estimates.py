"""Estimates within their stated error bounds; the synthetic source's laws."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shop_analytics.operators.dated import with_event_date
from shop_analytics.plans import analytics
from shop_analytics.sources.tables import read_shop_log
from tests.helpers import events_df


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(spark, data_root, request):
    return read_shop_log(spark, f"{data_root}/{request.param}")


def test_distinct_users_estimate_within_bounds(log):
    exact = {r.event_date: r for r in analytics.daily_active_users(log).collect()}
    for r in analytics.approx_daily_active_users(log).collect():
        n = exact[r.event_date].active_users
        assert r.events == exact[r.event_date].events
        bound = 2 if n < 25 else 0.08 * n
        assert r.approx_active_users >= 0 and abs(r.approx_active_users - n) <= bound


def test_distinct_viewers_estimate_within_bounds(log):
    exact = {(r.product_id, r.event_date): r for r in analytics.product_user_impressions(log).collect()}
    got = analytics.approx_product_user_impressions(log).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r.product_id, r.event_date)]
        assert r.impressions == e.impressions and r.approx_viewers <= r.impressions
        assert abs(r.approx_viewers - e.viewers) <= (2 if e.viewers < 25 else 0.08 * e.viewers)


def test_hot_products_meet_share_bounds(log):
    dated = log.withColumn("event_date", F.to_date(F.col("event_timestamp"))).where(
        "event_date IS NOT NULL AND product_id IS NOT NULL"
    )
    counts = {(r.event_date, r.product_id): r["count"] for r in dated.groupBy("event_date", "product_id").count().collect()}
    totals = {}
    for (d, _), n in counts.items():
        totals[d] = totals.get(d, 0) + n
    listed = {(r.event_date, r.product_id): r.approx_events for r in analytics.approx_hot_products(log).collect()}
    for key, n in counts.items():
        share = n / totals[key[0]]
        if share >= 0.01:
            assert key in listed
        if share < 0.005:
            assert key not in listed
    for key, est in listed.items():
        assert abs(est - counts[key]) <= 0.001 * totals[key[0]]


def test_purchase_quantiles_within_one_percent_of_rank(log):
    purchases = log.where("type_of_event = 'purchase' AND product_revenue IS NOT NULL AND event_timestamp IS NOT NULL")
    amounts = {}
    for r in purchases.select(F.to_date("event_timestamp").alias("d"), "product_revenue").collect():
        amounts.setdefault(r.d, []).append(r.product_revenue)
    for r in analytics.approx_purchase_value_quantiles(log).collect():
        values = sorted(amounts[r.event_date])
        n = len(values)
        assert r.purchases == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert v in values and lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_forecast_covers_each_type_for_the_horizon(log):
    got = analytics.event_volume_forecast(log, horizon_days=7)
    per_type = {r.type_of_event: r["count"] for r in got.groupBy("type_of_event").count().collect()}
    assert set(per_type.values()) == {7}
    assert got.where("forecast_events < 0").count() == 0


def test_forecast_beats_the_flat_mean_on_a_held_out_week(spark, data_root):
    """Learns from the files of three weeks as delivered, late events included."""
    log = read_shop_log(spark, f"{data_root}/sf0.1").where(F.col("type_of_event").isin("view", "cart", "purchase", "return"))
    train = log.where("source_file <= 'log_2025-05-21.csv'")
    by_day = with_event_date(log).groupBy("type_of_event", "event_date").count()
    held_out = by_day.where("event_date BETWEEN DATE'2025-05-22' AND DATE'2025-05-28'")
    actual = {(r.type_of_event, r.event_date): r["count"] for r in held_out.collect()}
    forecast = {
        (r.type_of_event, r.forecast_date): r.forecast_events
        for r in analytics.event_volume_forecast(train, horizon_days=7).collect()
    }
    assert set(forecast) == set(actual)
    means = {r.type_of_event: r["count"] / 21 for r in train.groupBy("type_of_event").count().collect()}
    total = sum(actual.values())
    forecast_error = sum(abs(forecast[k] - v) for k, v in actual.items()) / total
    mean_error = sum(abs(means[k[0]] - v) for k, v in actual.items()) / total
    assert forecast_error < mean_error and forecast_error < 0.1


def test_forecast_ignores_edge_days_and_counts_absent_days_as_zero(spark):
    rows = []
    for d in range(1, 15):  # two weeks of ten views a day, refunds on one day only
        name = f"log_2025-05-{d:02d}.csv"
        rows += [("u", "view", f"2025-05-{d:02d} 10:00:00", "p", "0", name)] * 10
        rows += [("u", None, f"2025-05-{d:02d} 10:00:00", "p", "2", name)] * 3
    rows += [("u", "refund", "2025-05-03 10:00:00", "p", "7", "log_2025-05-03.csv")] * 14
    rows += [("u", "view", "2025-04-29 10:00:00", "p", "0", "log_2025-05-01.csv")]
    rows += [("u", "view", "2025-05-15 00:10:00", "p", "0", "log_2025-05-14.csv")]
    got = analytics.event_volume_forecast(events_df(spark, rows, with_source=True), horizon_days=3).collect()
    assert {str(r.forecast_date) for r in got} == {"2025-05-15", "2025-05-16", "2025-05-17"}
    assert len(got) == 9 and {r.history_days for r in got} == {14}
    assert all(abs(r.forecast_events - 10) < 1e-6 for r in got if r.type_of_event == "view")
    assert all(abs(r.forecast_events - 3) < 1e-6 and r.forecast_revenue == 6 for r in got if r.type_of_event is None)
    assert all(r.forecast_events < 8 for r in got if r.type_of_event == "refund")



def test_discovered_type_columns_count_every_stored_type(spark, data_root):
    from collections import Counter

    from shop_analytics.functions import utc_date
    from shop_analytics.plans import reports

    log = read_shop_log(spark, f"{data_root}/odd")
    report = reports.product_count(log, event_types=None)
    type_columns = report.columns[1:report.columns.index("event_date")]
    rows = log.select("product_id", utc_date("event_timestamp").alias("d"), "type_of_event").collect()
    expected = Counter((r.product_id, r.d, r.type_of_event) for r in rows)
    types = reports.discover_types(log)
    assert set(types) == {r.type_of_event for r in rows} and len(type_columns) == len(types)
    checked = 0
    for row in report.collect():
        values = tuple(row)
        for i, stored in enumerate(types, start=1):
            assert values[i] == expected.get((row.product_id, row.event_date, stored), 0)
            checked += 1
    assert checked == report.count() * len(type_columns)


def test_daily_user_estimates_do_not_depend_on_partitioning(spark, data_root):
    log = read_shop_log(spark, f"{data_root}/sf0.01")
    one = sorted(map(str, analytics.approx_daily_active_users(log.repartition(1)).collect()))
    many = sorted(map(str, analytics.approx_daily_active_users(log.repartition(13, "user_id")).collect()))
    assert one == many


def test_row_keyed_sample_does_not_depend_on_partitioning(spark, data_root):
    from shop_analytics import jobs

    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        small_splits = sorted(map(str, jobs.sampled_event_count(spark, f"{data_root}/sf0.01").collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    default_splits = sorted(map(str, jobs.sampled_event_count(spark, f"{data_root}/sf0.01").collect()))
    assert small_splits == default_splits
    log = read_shop_log(spark, f"{data_root}/sf0.01")
    kept = sum(r.sampled_rows for r in jobs.sampled_event_count(spark, f"{data_root}/sf0.01").collect())
    n = log.count()
    assert abs(kept - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99)
