"""Every exactly defined job matches its DuckDB statement on clean and odd data."""

from __future__ import annotations

import pytest

from shop_analytics import jobs
from shop_analytics.expected_sql import expected_sql
from tests.compare import assert_same_rows

try:
    from shop_analytics import streaming_jobs
except ImportError:
    streaming_jobs = None


def job(name):
    if hasattr(jobs, name):
        return getattr(jobs, name)
    return getattr(streaming_jobs, name)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(expected_sql()))
def test_job_matches_sql(spark, data_root, name, table_set):
    data_dir = f"{data_root}/{table_set}"
    assert_same_rows(job(name)(spark, data_dir), data_dir, expected_sql()[name])
