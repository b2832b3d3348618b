"""Returns, prices, baskets and funnels on small cases worked by hand, and against plain versions."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from shop_analytics import jobs
from tests.compare import duckdb_rows


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("table_set", ["sf0.1", "odd"])
def test_users_of_any_range_are_close(spark, data_root, table_set):
    data_dir = f"{data_root}/{table_set}"
    exact = """
        WITH a AS (SELECT DISTINCT user_id AS u, CAST(timezone('UTC', event_timestamp) AS DATE) AS d FROM shop_log
                   WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
             r AS (SELECT f.d AS first_date, l.d AS last_date FROM (SELECT DISTINCT d FROM a) f, (SELECT DISTINCT d FROM a) l WHERE f.d <= l.d),
             n AS (SELECT first_date, last_date, u, bool_or(d = first_date) AND bool_or(d > first_date) AS back
                   FROM r JOIN a ON d BETWEEN first_date AND last_date GROUP BY ALL)
        SELECT first_date, last_date, count(*), count(*) FILTER (WHERE back) FROM n GROUP BY ALL"""
    want = {r[:2]: r[2:] for r in duckdb_rows(data_dir, exact)[1]}
    got = {(r.first_date, r.last_date): (r.active_users, r.returning_users) for r in jobs.active_users_any_range(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for key, (active, returning) in want.items():
        assert abs(got[key][0] - active) <= max(2, 0.08 * active)
        assert abs(got[key][1] - returning) <= max(2, 0.03 * active)
