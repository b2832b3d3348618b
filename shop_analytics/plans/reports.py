"""The three daily reports: ``event_count``, ``product_count``, ``time_events``.

Every report counts every input row once, repeats included; event types are
compared exactly as stored, so ``VIEW`` is not ``view``.

``product_count`` and ``time_events`` come in two scopes:

* ``day`` (default): one aggregate per (key, event date) that counts each
  type with ``count_if``. One shuffle, no join, and one stable schema.
* ``batch``: the literal form of the original job, where the type counts are
  taken over the whole batch and repeated on every date of the key. It is
  computed from the same per-date aggregate with a window sum per key,
  instead of joining two separately shuffled aggregates.

``extra_keys`` adds leading grouping columns (such as the publication day
``dt``), so many days are reported in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shop_analytics.functions import EVENT_TYPES
from shop_analytics.operators.dated import with_event_date, with_time_interval
from shop_analytics.operators.sorts import order_by_key, order_by_revenue

EVENT_COUNT_COLUMNS = ("event_date", "type_of_event", "count_of_event", "event_revenue")
PRODUCT_COUNT_COLUMNS = (
    "product_id",
    *EVENT_TYPES,
    "event_date",
    "product_event_count",
    "total_product_revenue",
    "product_price",
)
TIME_EVENTS_COLUMNS = (
    "time_interval",
    *EVENT_TYPES,
    "event_date",
    "total_event_count",
    "revenue_by_time_interval",
)


def _rows() -> Column:
    return F.count(F.lit(1))


def type_totals(events: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Event count and net revenue per (date, type)."""
    return with_event_date(events).groupBy(*extra_keys, "event_date", "type_of_event").agg(
        _rows().alias("count_of_event"),
        F.sum("product_revenue").alias("event_revenue"),
    )


def event_count(events: DataFrame, extra_keys: Sequence[str] = (), sort: bool = True) -> DataFrame:
    """Daily volume and net revenue by event type.

    Ordered newest date first, then by revenue descending, then by type.
    """
    report = type_totals(events, extra_keys).select(*extra_keys, *EVENT_COUNT_COLUMNS)
    return order_by_revenue(report) if sort else report


def discover_types(events: DataFrame) -> list[str | None]:
    """Distinct event types of the data, sorted, NULL last if present.

    The list is the event vocabulary, not the data. Each type becomes a
    column, so the report's schema holds them all in any case.
    """
    found = [r[0] for r in events.select("type_of_event").distinct().collect()]
    named = sorted(t for t in found if t is not None)
    return named + ([None] if None in found else [])


def _type_counts(types: Sequence[str | None]) -> list[Column]:
    """One ``count_if`` per type, under positional names ``_type0``, ``_type1``...

    Types are data values and may differ only in case, which Spark column
    names do not tell apart; the final names are given positionally.
    """
    out = []
    for i, t in enumerate(types):
        test = F.col("type_of_event").isNull() if t is None else (F.col("type_of_event") == F.lit(t))
        out.append(F.count_if(test).alias(f"_type{i}"))
    return out


def _type_names(types: Sequence[str | None], others: Sequence[str]) -> list[str]:
    """A column name per type: the type itself, ``null`` for NULL.

    Column names ignore case, so a name that an earlier type or one of the
    report's ``others`` has taken gets the first free suffix of ``_2``, ``_3``...
    """
    taken, names = {c.lower() for c in others}, []
    for t in types:
        base = name = "null" if t is None else t
        number = 2
        while name.lower() in taken:
            name, number = f"{base}_{number}", number + 1
        taken.add(name.lower())
        names.append(name)
    return names


def product_count(
    events: DataFrame,
    event_types: Sequence[str | None] | None = EVENT_TYPES,
    scope: str = "day",
    extra_keys: Sequence[str] = (),
    sort: bool = True,
) -> DataFrame:
    """Per product and date: counts of each type, events, net revenue, observed price.

    ``product_price`` is the largest ``product_revenue`` of the group: 0 on a
    day without purchases, negative when only returns carry amounts.
    ``event_types=None`` makes one count column per type found in the data.
    """
    types = discover_types(events) if event_types is None else list(event_types)
    slots = [f"_type{i}" for i in range(len(types))]
    per_day = with_event_date(events).groupBy(*extra_keys, "product_id", "event_date").agg(
        *_type_counts(types),
        _rows().alias("product_event_count"),
        F.sum("product_revenue").alias("total_product_revenue"),
        F.max("product_revenue").alias("product_price"),
    )
    totals = ["event_date", "product_event_count", "total_product_revenue", "product_price"]
    columns = [*extra_keys, "product_id", *slots, *totals]
    if scope == "day":
        report = per_day.select(*columns)
    elif scope == "batch":
        report = _batch_scope(per_day, [*extra_keys, "product_id"], slots, totals,
                              unmatched_null_key="product_id").select(*columns)
    else:
        raise ValueError(f"scope must be 'day' or 'batch', not {scope!r}")
    if sort:
        report = order_by_key(report, *extra_keys, "product_id", "event_date")
    return report.toDF(*extra_keys, "product_id", *_type_names(types, [*extra_keys, "product_id", *totals]), *totals)


def time_events(
    events: DataFrame,
    event_types: Sequence[str | None] | None = EVENT_TYPES,
    scope: str = "day",
    extra_keys: Sequence[str] = (),
    sort: bool = True,
) -> DataFrame:
    """Per six-hour interval and date: counts of each type, events and net revenue.

    A NULL timestamp is labelled ``18:00 to 23:59`` with a NULL date, so such
    rows stay apart from real evenings.
    """
    types = discover_types(events) if event_types is None else list(event_types)
    slots = [f"_type{i}" for i in range(len(types))]
    per_day = with_time_interval(with_event_date(events)).groupBy(
        *extra_keys, "time_interval", "event_date"
    ).agg(
        *_type_counts(types),
        _rows().alias("total_event_count"),
        F.sum("product_revenue").alias("revenue_by_time_interval"),
    )
    totals = ["event_date", "total_event_count", "revenue_by_time_interval"]
    columns = [*extra_keys, "time_interval", *slots, *totals]
    if scope == "day":
        report = per_day.select(*columns)
    elif scope == "batch":
        report = _batch_scope(per_day, [*extra_keys, "time_interval"], slots, totals).select(*columns)
    else:
        raise ValueError(f"scope must be 'day' or 'batch', not {scope!r}")
    if sort:
        report = order_by_key(report, *extra_keys, "time_interval", "event_date")
    return report.toDF(*extra_keys, "time_interval", *_type_names(types, [*extra_keys, "time_interval", *totals]), *totals)


def _batch_scope(
    per_day: DataFrame,
    key: list[str],
    count_names: list[str],
    day_columns: list[str],
    unmatched_null_key: str | None = None,
) -> DataFrame:
    """Whole-batch type counts per key, repeated on each of the key's dates.

    The original job joined whole-batch counts to per-date totals on the key;
    a NULL key never matches there, so it keeps one row with NULL date and
    totals. Here the batch counts are a window sum over the per-date rows of
    the key, which gives the same rows without a second shuffle of the log.
    """
    w = Window.partitionBy(*key)
    counts = [F.sum(c).over(w).alias(c) for c in count_names]
    if unmatched_null_key is None:
        return per_day.select(*key, *counts, *day_columns)
    matched = F.col(unmatched_null_key).isNotNull()
    spread = per_day.select(
        *key, *counts, *day_columns, F.row_number().over(w.orderBy("event_date")).alias("_row")
    )
    return spread.where(matched | (F.col("_row") == 1)).select(
        *key, *count_names, *[F.when(matched, F.col(c)).alias(c) for c in day_columns]
    )


# How partial reports of the same groups combine: grouping columns, columns
# that add up, and columns that take the largest value.
REPORT_MERGE = {
    "event_count": (("event_date", "type_of_event"), ("count_of_event", "event_revenue"), ()),
    "product_count": (
        ("product_id", "event_date"),
        (*EVENT_TYPES, "product_event_count", "total_product_revenue"),
        ("product_price",),
    ),
    "time_events": (
        ("time_interval", "event_date"),
        (*EVENT_TYPES, "total_event_count", "revenue_by_time_interval"),
        (),
    ),
}
REPORT_COLUMNS = {
    "event_count": EVENT_COUNT_COLUMNS,
    "product_count": PRODUCT_COUNT_COLUMNS,
    "time_events": TIME_EVENTS_COLUMNS,
}


def merge_partial_reports(name: str, partials: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Combines partial reports of disjoint row sets into the report of their union.

    Counts and sums add up and the observed price takes the largest value;
    all report aggregates combine this way, so merging is exact.
    """
    keys, sums, maxes = REPORT_MERGE[name]
    types = dict(partials.dtypes)
    merged = partials.groupBy(*extra_keys, *keys).agg(
        *[F.sum(c).cast(types[c]).alias(c) for c in sums],
        *[F.max(c).alias(c) for c in maxes],
    )
    return merged.select(*extra_keys, *REPORT_COLUMNS[name])


def fine_aggregate(events: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Rows, revenue and largest amount per (product, date, interval, type).

    Every report groups by a subset of these keys with counts, sums and a
    maximum, so all three reports can be rolled up from this one aggregate:
    one scan and one shuffle of the log instead of three.
    """
    dated = with_time_interval(with_event_date(events))
    return dated.groupBy(*extra_keys, "product_id", "event_date", "time_interval", "type_of_event").agg(
        _rows().alias("n"),
        F.sum("product_revenue").alias("revenue"),
        F.max("product_revenue").alias("max_revenue"),
    )


def reports_from_fine(fine: DataFrame, extra_keys: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The three day-scope reports rolled up from ``fine_aggregate``."""
    n = F.col("n")

    def typed(word: str) -> Column:
        return F.sum(F.when(F.col("type_of_event") == F.lit(word), n).otherwise(F.lit(0))).cast("bigint").alias(word)

    revenue = F.sum("revenue").cast("decimal(22,2)")
    rows = F.sum(n).cast("bigint")
    event_count = fine.groupBy(*extra_keys, "event_date", "type_of_event").agg(
        rows.alias("count_of_event"), revenue.alias("event_revenue")
    )
    product = fine.groupBy(*extra_keys, "product_id", "event_date").agg(
        *[typed(t) for t in EVENT_TYPES],
        rows.alias("product_event_count"),
        revenue.alias("total_product_revenue"),
        F.max("max_revenue").alias("product_price"),
    )
    interval = fine.groupBy(*extra_keys, "time_interval", "event_date").agg(
        *[typed(t) for t in EVENT_TYPES],
        rows.alias("total_event_count"),
        revenue.alias("revenue_by_time_interval"),
    )
    return {
        "event_count": event_count.select(*extra_keys, *EVENT_COUNT_COLUMNS),
        "product_count": product.select(*extra_keys, *PRODUCT_COUNT_COLUMNS),
        "time_events": interval.select(*extra_keys, *TIME_EVENTS_COLUMNS),
    }
