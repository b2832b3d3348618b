"""Incremental ingest of log files: exactly once, across stops."""

from __future__ import annotations

from pyspark.sql import functions as F

from shop_analytics.sources import ingest
from shop_analytics.sources.log_lines import parse_log_lines
from shop_analytics.sources.tables import read_log_lines


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_runs_in_arrival_order_with_a_stop(spark, data_root, scratch):
    lines = read_log_lines(spark, f"{data_root}/odd")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    table, manifest = f"{scratch}/events", f"{scratch}/manifest"
    first, second = files[:10], files[:20]
    arrived = lines.where(lines.file_name.isin(*first))
    assert ingest.ingest_new_files(spark, arrived, table, manifest) == len(first)
    # A run that stops after writing its rows but before marking its files done.
    later = lines.where(lines.file_name.isin(*second))
    stopped = later.select("file_name").distinct().where(~later.file_name.isin(*first))
    ingest.write_run(later, stopped, table, ingest.next_run(spark, manifest))
    assert ingest.done_files(spark, manifest).count() == len(first)
    assert ingest.ingest_new_files(spark, later, table, manifest) == len(second) - len(first)
    assert ingest.ingest_new_files(spark, lines, table, manifest) == len(files) - len(second)
    assert ingest.ingest_new_files(spark, lines, table, manifest) == 0
    assert sorted(r.file_name for r in ingest.done_files(spark, manifest).collect()) == files
    assert same_rows(ingest.read_typed_table(spark, table), parse_log_lines(lines))
    per_run = ingest.done_files(spark, manifest).groupBy("run").agg(F.count_distinct("_metadata.file_path").alias("n"))
    assert {r.n for r in per_run.collect()} == {1}
