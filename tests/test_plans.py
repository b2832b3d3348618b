"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from shop_analytics.operators.dedup import drop_exact_copies
from shop_analytics.plans import analytics, reports
from shop_analytics.sources.log_lines import parse_log_lines, select_day
from shop_analytics.sources.tables import read_log_lines, read_shop_log


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def log(spark, data_root):
    return read_shop_log(spark, f"{data_root}/sf0.01")


@pytest.mark.parametrize("build", [reports.event_count, reports.product_count, reports.time_events])
def test_day_reports_are_one_scan_one_aggregate_no_join_no_python(log, build):
    p = plan(build(log))
    assert p.count("FileScan parquet") == 1
    assert "Join" not in p and "EvalPython" not in p and "ArrowEvalPython" not in p
    assert p.count("HashAggregate") == 2


def test_reports_read_only_needed_columns(log):
    p = plan(reports.event_count(log))
    assert "ReadSchema: struct<type_of_event:string,event_timestamp:timestamp,product_revenue:decimal(12,2)>" in p


def test_day_selection_is_pushed_into_the_scan(spark, data_root):
    lines = read_log_lines(spark, f"{data_root}/sf0.01")
    p = plan(parse_log_lines(select_day(lines, "2025-05-14")))
    assert "StringStartsWith(file_name,log_2025-05-14)" in p


def test_top_k_limits_each_task_before_the_shuffle(log):
    p = plan(analytics.top_products_by_revenue(log))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_batch_scope_does_not_join(log):
    p = plan(reports.product_count(log, scope="batch"))
    assert "Join" not in p and "Window" in p


@pytest.mark.parametrize(
    "build",
    [
        lambda log: reports.product_count(log, scope="batch"),
        analytics.weekday_interval_profile,
        analytics.event_volume_forecast,
    ],
)
def test_whole_log_profiles_scan_the_log_once(log, build):
    assert plan(build(log)).count("FileScan parquet") == 1


@pytest.mark.parametrize("build", [drop_exact_copies])
def test_copies_are_combined_after_the_only_shuffle(log, build):
    """Before it, a task would keep nearly all rows of its input split in memory."""
    p = plan(build(log))
    assert p.count("Exchange") == 1 and "Aggregate" not in p[p.index("Exchange") :]
