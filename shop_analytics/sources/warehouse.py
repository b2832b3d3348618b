"""Published report tables: date-partitioned Parquet tables in the catalog.

Each report is an external table ``USING parquet PARTITIONED BY (dt)`` laid out
as ``<root>/<table>/dt=YYYY-MM-DD/``. A day is published by a static
``INSERT OVERWRITE ... PARTITION (dt = ...)``, which replaces exactly that
partition (and empties it when the new report is empty) and leaves every
other day alone, so rerunning a day is idempotent.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shop_analytics.sources.storage import hadoop_fs

# Column definitions of the three published reports (the partition column
# ``dt`` is added to each).
REPORT_COLUMNS = {
    "event_count": (
        "event_date DATE, type_of_event STRING, count_of_event BIGINT, event_revenue DECIMAL(22,2)"
    ),
    "product_count": (
        "product_id STRING, cart BIGINT, purchase BIGINT, `return` BIGINT, view BIGINT, "
        "event_date DATE, product_event_count BIGINT, total_product_revenue DECIMAL(22,2), "
        "product_price DECIMAL(12,2)"
    ),
    "time_events": (
        "time_interval STRING, cart BIGINT, purchase BIGINT, `return` BIGINT, view BIGINT, "
        "event_date DATE, total_event_count BIGINT, revenue_by_time_interval DECIMAL(22,2)"
    ),
}

# Per report: the column that counts events and the column that sums revenue.
REPORT_TOTALS = {
    "event_count": ("count_of_event", "event_revenue"),
    "product_count": ("product_event_count", "total_product_revenue"),
    "time_events": ("total_event_count", "revenue_by_time_interval"),
}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    return f"{_quote(database)}.{_quote(table)}"


def ensure_tables(
    spark: SparkSession,
    database: str,
    root: str,
    create: bool = True,
    tables: Iterable[str] = tuple(REPORT_COLUMNS),
) -> list[str]:
    """Makes sure the report tables exist; returns their qualified names.

    With ``create=True`` missing tables are created over ``root/<table>``, and
    a table created over folders that already hold days picks them up. With
    ``create=False`` nothing is created and one error names every missing
    table.
    """
    names = list(tables)
    if not create:
        missing = [t for t in names if not spark.catalog.tableExists(f"{database}.{t}")]
        if missing:
            raise LookupError(f"missing report tables in {database}: {', '.join(missing)}")
        return [qualified(database, t) for t in names]
    base = root.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{base}/_database'")
    for t in names:
        name = qualified(database, t)
        if spark.catalog.tableExists(f"{database}.{t}"):
            continue
        location = f"{base}/{t}"
        spark.sql(
            f"CREATE TABLE {name} ({REPORT_COLUMNS[t]}, dt DATE) USING parquet "
            f"PARTITIONED BY (dt) LOCATION '{location}'"
        )
        fs, hpath = hadoop_fs(spark, location)
        if fs.exists(hpath):
            sync_partitions(spark, name)
    return [qualified(database, t) for t in names]


def _columns(spark: SparkSession, table: str) -> list[str]:
    return [f.name for f in spark.table(table).schema.fields if f.name != "dt"]


def replace_partition(spark: SparkSession, report: DataFrame, table: str, day: dt.date | str) -> None:
    """Replaces partition ``dt = day`` of ``table`` with ``report``.

    Static partition overwrite: the day is cleared even if the report is
    empty, other days are untouched, and the new partition is registered in
    the catalog. Columns bind by name through an explicit select.
    """
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    cols = _columns(spark, table)
    view = f"replace_{uuid.uuid4().hex[:12]}"
    report.select(*cols).createOrReplaceTempView(view)
    try:
        select_list = ", ".join(_quote(c) for c in cols)
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (dt = DATE'{d.isoformat()}') "
            f"SELECT {select_list} FROM {_quote(view)}"
        )
    finally:
        spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(table)


def replace_partitions(spark: SparkSession, report: DataFrame, table: str) -> None:
    """Replaces every partition named by the ``dt`` column of ``report``.

    One dynamic partition overwrite writes all days in a single job; days
    absent from ``report`` are untouched. Rows are first brought together by
    day, so a day becomes few files however many tasks computed it, while a
    large day is still split.
    """
    by_day = report.select(*_columns(spark, table), "dt").hint("rebalance", F.col("dt"))
    # Catalog tables take the overwrite mode from the session only.
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        by_day.write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(key, before)
    spark.catalog.refreshTable(table)


def drop_partition(spark: SparkSession, table: str, day: dt.date) -> None:
    """Takes one day out of the table: its rows first, as an external table keeps the files of a dropped partition."""
    replace_partition(spark, spark.createDataFrame([], spark.table(table).schema), table, day)
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (dt = DATE'{day.isoformat()}')")
    spark.catalog.refreshTable(table)


def sync_partitions(spark: SparkSession, table: str) -> None:
    """Registers new ``dt=`` folders and drops partitions whose folder is gone."""
    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """The table's registered partitions as ``dt`` dates."""
    shown = spark.sql(f"SHOW PARTITIONS {table}")
    return shown.select(F.to_date(F.regexp_extract("partition", r"^dt=(.*)$", 1)).alias("dt"))


def read_report(
    spark: SparkSession,
    table: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Rows of a published report with ``start <= dt <= end``.

    Either bound may be omitted. The bounds are partition filters, so only
    the partitions in range are listed and read.
    """
    report = spark.table(table)
    if start is not None:
        report = report.where(F.col("dt") >= F.lit(str(start)).cast("date"))
    if end is not None:
        report = report.where(F.col("dt") <= F.lit(str(end)).cast("date"))
    return report


def publish_summary(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Per published table and day: rows, event total and revenue total.

    ``tables`` maps report names to qualified table names.
    """
    parts = []
    for report, table in tables.items():
        events_col, revenue_col = REPORT_TOTALS[report]
        parts.append(
            spark.table(table)
            .groupBy("dt")
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.sum(events_col).cast("bigint").alias("event_total"),
                F.sum(revenue_col).cast("decimal(38,2)").alias("revenue_total"),
            )
            .select(F.lit(report).alias("table_name"), "dt", "row_count", "event_total", "revenue_total")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
