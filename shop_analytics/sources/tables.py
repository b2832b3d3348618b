"""Schemas and readers of the shop's stored tables.

A data folder holds one Parquet dataset per table, ``<name>.parquet``:

* ``shop_log``        - one row per received event, typed with the five log
  fields plus ``source_file``, the daily file that delivered it;
* ``log_lines``       - the raw text of the daily CSV files, one row per line;
* ``product_catalog`` - one row per product with name, category and price;
* ``log_arrivals``    - one row per log file received, with its arrival time.

Readers declare their schemas instead of inferring them, so a missing or
retyped column fails at once rather than deep inside a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("type_of_event", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_revenue", T.DecimalType(12, 2)),
    ]
)

SHOP_LOG_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("source_file", T.StringType())])

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DecimalType(12, 2)),
        T.StructField("listed_at", T.TimestampType()),
    ]
)

ARRIVALS_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("arrived_at", T.TimestampType())]
)

SHOP_LOG_COLUMNS = tuple(f.name for f in SHOP_LOG_SCHEMA.fields)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_shop_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed event log, one row per received event."""
    return read_table(spark, data_dir, "shop_log", SHOP_LOG_SCHEMA)


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the daily CSV log files."""
    return read_table(spark, data_dir, "log_lines", LOG_LINES_SCHEMA)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalog, one row per product."""
    return read_table(spark, data_dir, "product_catalog", CATALOG_SCHEMA)


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival times of the log files, one row per file."""
    return read_table(spark, data_dir, "log_arrivals", ARRIVALS_SCHEMA)
