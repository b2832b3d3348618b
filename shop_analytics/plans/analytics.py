"""Analyses of shop activity over the event log.

All of them aggregate with built-in expressions only. Where a report needs
distinct users, rows are first combined per (group, user) - a map-side
combined aggregate, so one very active account adds at most one partial row
per task - and then counted per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shop_analytics.functions import count_type, is_type, iso_weekday, week_start
from shop_analytics.operators.dated import with_event_date, with_event_hour, with_time_interval
from shop_analytics.operators.topk import top_k
from shop_analytics.plans.audits import file_day


def _rows() -> Column:
    return F.count(F.lit(1))


def daily_net_revenue(events: DataFrame) -> DataFrame:
    """Per date: events, purchase revenue, return revenue and net revenue."""
    rev = F.col("product_revenue")
    return with_event_date(events).groupBy("event_date").agg(
        _rows().alias("event_count"),
        F.sum(F.when(is_type("purchase"), rev)).alias("purchase_revenue"),
        F.sum(F.when(is_type("return"), rev)).alias("return_revenue"),
        F.sum(rev).alias("net_revenue"),
    )


def product_return_rate(events: DataFrame) -> DataFrame:
    """Per product over all dates: purchases, returns and returns per purchase."""
    counts = events.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        count_type("purchase").alias("purchases"),
        count_type("return").alias("returns"),
    )
    rate = F.when(F.col("purchases") > 0, F.col("returns") / F.col("purchases"))
    return counts.withColumn("return_rate", rate.cast("double"))


def product_conversion_funnel(events: DataFrame) -> DataFrame:
    """Per product and date: views, carts, purchases and their rates to views."""
    steps = with_event_date(events).where(F.col("type_of_event").isin("view", "cart", "purchase"))
    counts = steps.groupBy("product_id", "event_date").agg(
        count_type("view").alias("views"),
        count_type("cart").alias("carts"),
        count_type("purchase").alias("purchases"),
    )
    views = F.col("views")
    return counts.select(
        "product_id",
        "event_date",
        "views",
        "carts",
        "purchases",
        F.when(views > 0, F.col("carts") / views).cast("double").alias("cart_rate"),
        F.when(views > 0, F.col("purchases") / views).cast("double").alias("purchase_rate"),
    )


def category_daily_revenue(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per date and catalog category: events and net revenue.

    Events are combined per (product, date) before the catalog join, so the
    join sees one row per product and day.
    """
    per_product = with_event_date(events).groupBy("product_id", "event_date").agg(
        _rows().alias("n"), F.sum("product_revenue").alias("revenue")
    )
    categories = catalog.select("product_id", "category")
    joined = per_product.join(categories, on="product_id", how="left")
    return joined.groupBy("event_date", "category").agg(
        F.sum("n").alias("event_count"),
        F.sum("revenue").cast("decimal(22,2)").alias("net_revenue"),
    )


def hourly_activity_profile(events: DataFrame) -> DataFrame:
    """Per UTC hour of day over all dates: type counts, events, net revenue."""
    return with_event_hour(events).groupBy("event_hour").agg(
        count_type("view").alias("view"),
        count_type("cart").alias("cart"),
        count_type("purchase").alias("purchase"),
        count_type("return").alias("return"),
        _rows().alias("event_count"),
        F.sum("product_revenue").alias("net_revenue"),
    )


def product_interval_matrix(events: DataFrame) -> DataFrame:
    """Per product, date and six-hour interval: events and net revenue."""
    return with_time_interval(with_event_date(events)).groupBy(
        "product_id", "event_date", "time_interval"
    ).agg(_rows().alias("event_count"), F.sum("product_revenue").alias("net_revenue"))


def top_products_by_revenue(events: DataFrame, k: int = 10) -> DataFrame:
    """Per date, the ``k`` products with the highest net revenue.

    Ties go to the smaller product id; products without any amount that day
    are not ranked.
    """
    dated = with_event_date(events).where(
        F.col("event_date").isNotNull() & F.col("product_id").isNotNull()
    )
    revenue = dated.groupBy("event_date", "product_id").agg(
        F.sum("product_revenue").alias("net_revenue")
    ).where(F.col("net_revenue").isNotNull())
    ranked = top_k(
        revenue,
        ["event_date"],
        [F.col("net_revenue").desc(), F.col("product_id").asc()],
        k,
    )
    return ranked.select("event_date", "rank", "product_id", "net_revenue")


def weekly_event_rollup(events: DataFrame) -> DataFrame:
    """Per week (Monday start) and event type: events and net revenue."""
    weekly = with_event_date(events).withColumn("week_start", week_start("event_date"))
    return weekly.groupBy("week_start", "type_of_event").agg(
        _rows().alias("count_of_event"), F.sum("product_revenue").alias("event_revenue")
    )


def event_count_day_change(events: DataFrame) -> DataFrame:
    """Per date and type: count, the count of the calendar day before, change.

    The previous row of the type is used only when it is exactly one day
    earlier, so gaps are not bridged.
    """
    counts = with_event_date(events).where(F.col("event_date").isNotNull()).groupBy(
        "event_date", "type_of_event"
    ).agg(_rows().alias("count_of_event"))
    w = Window.partitionBy("type_of_event").orderBy("event_date")
    prev_date = F.lag("event_date").over(w)
    prev_count = F.lag("count_of_event").over(w)
    previous = F.when(prev_date == F.date_sub(F.col("event_date"), 1), prev_count)
    with_prev = counts.withColumn("previous_count", previous)
    return with_prev.select(
        "event_date",
        "type_of_event",
        "count_of_event",
        "previous_count",
        (F.col("count_of_event") - F.col("previous_count")).alias("change"),
    )


def product_revenue_running_total(events: DataFrame) -> DataFrame:
    """Per product and date: the day's net revenue and the running total so far."""
    dated = with_event_date(events).where(
        F.col("product_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    daily = dated.groupBy("product_id", "event_date").agg(
        F.coalesce(F.sum("product_revenue"), F.lit(0).cast("decimal(22,2)")).alias("daily_revenue")
    )
    w = Window.partitionBy("product_id").orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("running_revenue", F.sum("daily_revenue").over(w))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per date: events, distinct users and distinct buying users."""
    per_user = with_event_date(events).groupBy("event_date", "user_id").agg(
        _rows().alias("n"), count_type("purchase").alias("purchases")
    )
    return per_user.groupBy("event_date").agg(
        F.sum("n").alias("events"),
        F.count("user_id").alias("active_users"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("purchases") > 0)).alias("buyers"),
    )


def user_daily_activity(events: DataFrame) -> DataFrame:
    """Per user and date: type counts and net revenue; NULL users left out."""
    users = with_event_date(events).where(F.col("user_id").isNotNull())
    return users.groupBy("user_id", "event_date").agg(
        _rows().alias("events"),
        count_type("view").alias("views"),
        count_type("cart").alias("carts"),
        count_type("purchase").alias("purchases"),
        count_type("return").alias("returns"),
        F.sum("product_revenue").alias("net_revenue"),
    )


def product_user_impressions(events: DataFrame) -> DataFrame:
    """Per product and date: view events and distinct viewers."""
    views = with_event_date(events).where(is_type("view"))
    per_user = views.groupBy("product_id", "event_date", "user_id").agg(_rows().alias("n"))
    return per_user.groupBy("product_id", "event_date").agg(
        F.sum("n").alias("impressions"), F.count("user_id").alias("viewers")
    )


def interval_event_share(events: DataFrame) -> DataFrame:
    """Per date and six-hour interval: events, the day's events and the share."""
    timed = with_time_interval(with_event_date(events.where(F.col("event_timestamp").isNotNull())))
    counts = timed.groupBy("event_date", "time_interval").agg(_rows().alias("events"))
    day = F.sum("events").over(Window.partitionBy("event_date"))
    with_day = counts.withColumn("day_events", day)
    return with_day.withColumn("event_share", (F.col("events") / F.col("day_events")).cast("double"))


def weekday_interval_profile(events: DataFrame) -> DataFrame:
    """Average events per day for each ISO weekday and six-hour interval."""
    timed = with_time_interval(with_event_date(events.where(F.col("event_timestamp").isNotNull())))
    per_day = timed.groupBy("event_date", "time_interval").agg(_rows().alias("n")).withColumn(
        "weekday", iso_weekday("event_date")
    )
    # A weekday's dates are counted over the daily totals: each date once, at its first interval.
    first_of_date = F.row_number().over(Window.partitionBy("weekday", "event_date").orderBy("time_interval")) == 1
    slots = per_day.withColumn("first", first_of_date).groupBy("weekday", "time_interval").agg(
        F.sum("n").alias("events"), F.count_if("first").alias("dates")
    )
    return slots.withColumn("days", F.sum("dates").over(Window.partitionBy("weekday"))).select(
        "weekday",
        "time_interval",
        "events",
        "days",
        (F.col("events") / F.col("days")).cast("double").alias("avg_events"),
    )


def event_count_rollup(events: DataFrame) -> DataFrame:
    """Counts and revenue per (date, type), with date subtotals and a grand total.

    ``level`` is ``type``, ``date`` or ``all``, which tells a subtotal from a
    group whose date or type is itself NULL. Subtotals are made from the totals
    per date and type, not from the log's rows.
    """
    totals = with_event_date(events).groupBy("event_date", "type_of_event").agg(
        _rows().alias("n"), F.sum("product_revenue").alias("revenue")
    )
    rolled = totals.rollup("event_date", "type_of_event").agg(
        F.sum("n").alias("count_of_event"),
        F.sum("revenue").cast("decimal(22,2)").alias("event_revenue"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "type").when(F.col("gid") == 1, "date").otherwise("all")
    return rolled.select(
        level.alias("level"), "event_date", "type_of_event", "count_of_event", "event_revenue"
    )


def distinct_estimate(column: str, lg_k: int = 12) -> Column:
    """Aggregate: HyperLogLog estimate of the distinct non-NULL values of a column.

    A DataSketches HLL sketch with ``2**lg_k`` buckets: its relative standard
    error is about ``1.04 / sqrt(2**lg_k)`` (1.6% at the default), its memory
    is bounded by the bucket count whatever the group's size, and small groups
    stay in a compact list mode that is practically exact - the right sketch
    for very many small groups. Its estimate can change slightly with how
    rows are split into partial sketches.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: exact events and a fixed-memory estimate of distinct users.

    HyperLogLog++ keeps only register maxima, so the estimate is the same for
    the same input however it is partitioned; ``rsd`` is its relative
    standard error, and each date's sketch has a fixed size set by it.
    """
    return with_event_date(events).groupBy("event_date").agg(
        _rows().alias("events"),
        F.approx_count_distinct("user_id", rsd).alias("approx_active_users"),
    )


def approx_product_user_impressions(events: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per product and date: exact view events and estimated distinct viewers.

    The estimate never exceeds the view rows that carry a user.
    """
    views = with_event_date(events).where(is_type("view"))
    agg = views.groupBy("product_id", "event_date").agg(
        _rows().alias("impressions"),
        F.count("user_id").alias("rows_with_user"),
        distinct_estimate("user_id", lg_k).alias("estimate"),
    )
    return agg.select(
        "product_id",
        "event_date",
        "impressions",
        F.least(F.col("estimate"), F.col("rows_with_user")).alias("approx_viewers"),
    )


def approx_hot_products(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Per date, the products holding at least ``share`` of the date's events.

    Counts per (date, product) are exact hash aggregates, combined map-side,
    so a hot product costs no more than a cold one; the day totals are a
    second aggregate of one row per date.
    """
    dated = with_event_date(events).where(
        F.col("event_date").isNotNull() & F.col("product_id").isNotNull()
    )
    per_product = dated.groupBy("event_date", "product_id").agg(_rows().alias("approx_events"))
    per_day = per_product.groupBy("event_date").agg(F.sum("approx_events").alias("day_events"))
    joined = per_product.join(per_day, on="event_date", how="inner")
    return joined.where(F.col("approx_events") >= F.col("day_events") * F.lit(share)).select(
        "event_date", "product_id", "approx_events"
    )


def bernoulli_sample(rows: DataFrame, fraction: float, seed: int, row_key: Sequence[str]) -> DataFrame:
    """Each row kept independently with probability ``fraction``.

    The draw is a hash of the seed and the row's key columns (such as a file
    name and the row's index in it), so the same seed keeps the same rows
    however the input is split into tasks.
    """
    scale = 1 << 53
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in row_key]), F.lit(scale)) / F.lit(float(scale))
    return rows.where(u < F.lit(fraction))


def file_row_key(scan: DataFrame) -> tuple[DataFrame, list[str]]:
    """A Parquet scan with a stable row identity: file name and row index in the file."""
    keyed = scan.withColumn("_row_file", F.col("_metadata.file_path")).withColumn(
        "_row_index", F.col("_metadata.row_index")
    )
    return keyed, ["_row_file", "_row_index"]


def sampled_event_count(
    events: DataFrame, fraction: float = 0.01, seed: int = 7, row_key: Sequence[str] | None = None
) -> DataFrame:
    """The event_count report estimated from a seeded Bernoulli row sample.

    Each row is kept independently with probability ``fraction``; counts and
    revenue are scaled up by ``1 / fraction``. With ``row_key`` (see
    ``file_row_key``) the sample depends only on the seed and the rows;
    without it, ``DataFrame.sample`` is used, which repeats for the same seed
    over the same input splits.
    """
    if row_key:
        sample = bernoulli_sample(events, fraction, seed, row_key)
    else:
        sample = events.sample(withReplacement=False, fraction=fraction, seed=seed)
    agg = with_event_date(sample).groupBy("event_date", "type_of_event").agg(
        _rows().alias("sampled_rows"), F.sum("product_revenue").alias("revenue")
    )
    return agg.select(
        "event_date",
        "type_of_event",
        "sampled_rows",
        (F.col("sampled_rows") / F.lit(fraction)).cast("double").alias("estimated_count"),
        (F.col("revenue").cast("double") / F.lit(fraction)).alias("estimated_revenue"),
    )


def approx_purchase_value_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per date: purchases and approximate median, 90th and 99th percentile amounts.

    The percentile sketch keeps a rank error of at most ``1 / accuracy`` of
    the date's purchases, in memory bounded by ``accuracy``.
    """
    purchases = with_event_date(events).where(
        is_type("purchase") & F.col("product_revenue").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    agg = purchases.groupBy("event_date").agg(
        _rows().alias("purchases"),
        F.percentile_approx("product_revenue", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "event_date",
        "purchases",
        *[F.col("q")[i].cast("decimal(12,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def event_volume_forecast(events: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Forecast daily events and net revenue per event type for the next days.

    The history runs from the first to the last day that a daily log file
    names, as only those days were delivered; dates outside it hold a few late
    or early events. A day without events of a type counts as 0. Each type is
    fitted with a least-squares line over the day number plus a weekday effect
    (the mean residual per ISO weekday). All types are forecast for the same
    ``horizon_days`` days after the history; counts never fall below zero.

    The log is read once; all else works on one row per (type, day). Without
    file names of days, the history spans all event dates.
    """
    daily = with_event_date(events).groupBy("type_of_event", "event_date").agg(
        _rows().alias("events"),
        F.coalesce(F.sum("product_revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.min(file_day("source_file")).alias("first_file"),
        F.max(file_day("source_file")).alias("last_file"),
    )
    everything = Window.partitionBy(F.lit(0))
    spanned = daily.select(
        "*",
        F.coalesce(F.min("first_file").over(everything), F.min("event_date").over(everything)).alias("first_day"),
        F.coalesce(F.max("last_file").over(everything), F.max("event_date").over(everything)).alias("last_day"),
    )
    dated = F.when(F.col("event_date").isNotNull(), F.struct("event_date", F.struct("events", "revenue")))
    day = F.col("day")
    in_history = day <= F.col("last_day")
    days = (
        spanned.groupBy("type_of_event", "first_day", "last_day")
        .agg(F.map_from_entries(F.collect_list(dated)).alias("by_date"))
        .select("*", F.explode(F.sequence("first_day", F.date_add("last_day", horizon_days))).alias("day"))
        .select(
            "type_of_event",
            day,
            "last_day",
            F.unix_date(day).cast("double").alias("x"),
            iso_weekday("day").alias("weekday"),
            *[
                F.when(in_history, F.coalesce(F.col("by_date")[day][c].cast("double"), F.lit(0.0))).alias(c)
                for c in ("events", "revenue")
            ],
        )
    )
    of_type = Window.partitionBy("type_of_event")
    of_weekday = Window.partitionBy("type_of_event", "weekday")

    def fitted(c: str) -> Column:
        # A single day of history has no slope: the forecast is its mean.
        slope = F.coalesce(F.regr_slope(c, "x").over(of_type), F.lit(0.0))
        mean_x = F.avg(F.when(F.col(c).isNotNull(), F.col("x"))).over(of_type)
        return F.avg(c).over(of_type) + slope * (F.col("x") - mean_x)

    lines = days.select("*", *[fitted(c).alias(f"{c}_line") for c in ("events", "revenue")])

    def forecast(c: str) -> Column:
        weekday_effect = F.avg(F.col(c) - F.col(f"{c}_line")).over(of_weekday)
        return F.col(f"{c}_line") + F.coalesce(weekday_effect, F.lit(0.0))

    return lines.select(
        "type_of_event",
        day.alias("forecast_date"),
        F.datediff("day", "last_day").alias("days_ahead"),
        F.greatest(forecast("events"), F.lit(0.0)).alias("forecast_events"),
        F.round(forecast("revenue"), 2).alias("forecast_revenue"),
        F.count("events").over(of_type).alias("history_days"),
    ).where(F.col("days_ahead") > 0)


def user_cohort_retention(events: DataFrame) -> DataFrame:
    """Users of each first-activity date still active some days later.

    A user's cohort is the first UTC date with any of their events. For each
    cohort and day offset, ``active_users`` counts the cohort's users with an
    event on cohort date + offset, and ``retention_rate`` divides that by the
    cohort's size. Events are first reduced to distinct (user, date) pairs
    map-side, so a very active account adds one row per day, and the first
    date is a window minimum over those pairs, not a join.
    """
    days = with_event_date(events).where(
        F.col("user_id").isNotNull() & F.col("event_date").isNotNull()
    ).select("user_id", "event_date").distinct()
    first = F.min("event_date").over(Window.partitionBy("user_id"))
    with_cohort = days.withColumn("cohort_date", first)
    counts = with_cohort.groupBy(
        "cohort_date", F.datediff("event_date", "cohort_date").alias("day_offset")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("day_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    sized = counts.withColumn("cohort_users", size)
    return sized.select(
        "cohort_date",
        "day_offset",
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).cast("double").alias("retention_rate"),
    )
