"""Daily analytics over online-shop event logs, built on Spark DataFrames.

The package turns raw shop event logs (view, cart, purchase and return events)
into daily reports of activity and net revenue, publishes them as
date-partitioned Parquet tables, and offers audits, approximate analytics and
streaming versions of the reports.

Layout:

* ``functions``  - column expressions: UTC calendar fields, six-hour labels,
  event-type counters, the CSV log line grammar.
* ``sources``    - readers and writers: shop tables, raw log lines, CSV logs,
  the published report warehouse, the synthetic event source.
* ``operators``  - reusable table operators: aggregates, lookups, sorts,
  de-duplication, top-k.
* ``plans``      - the reports and analyses a user runs, as DataFrame plans.
* ``streaming``  - Structured Streaming versions of reports and ingest.
* ``jobs``       - runnable jobs taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
