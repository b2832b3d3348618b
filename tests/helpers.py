"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import types as T

from shop_analytics.sources.tables import EVENT_SCHEMA, LOG_LINES_SCHEMA, SHOP_LOG_SCHEMA


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def money(text: str | None):
    return None if text in (None, "") else decimal.Decimal(text)


def events_df(spark, rows, with_source: bool = False):
    """Events from tuples (user, type, 'YYYY-MM-DD HH:MM:SS', product, amount[, source])."""
    out = []
    for r in rows:
        base = (r[0], r[1], ts(r[2]), r[3], money(r[4]))
        out.append(base + ((r[5],) if with_source else ()))
    return spark.createDataFrame(out, SHOP_LOG_SCHEMA if with_source else EVENT_SCHEMA)


def lines_df(spark, files: dict[str, str]):
    """Log-line records of in-memory CSV texts, one entry per file name."""
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, LOG_LINES_SCHEMA)


def parse_csv_rows(text: str, types: list):
    """Golden CSV rows (header skipped) converted with the given per-column casts."""
    out = []
    for line in text.strip().split("\n")[1:]:
        cells = line.split(",")
        out.append(tuple(None if c == "" else cast(c) for c, cast in zip(cells, types)))
    return out


def as_date(text: str):
    return dt.date.fromisoformat(text)


def schema_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
