"""Runnable jobs: each takes a session and a data folder and returns its result.

The data folder holds the shop's tables as ``<name>.parquet`` (see
``shop_analytics.sources.tables``). Jobs that publish or write tables do so
below a fresh folder of the session's shared checkpoint folder and return
what they wrote, read back. Every job reads whole tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shop_analytics.operators import aggregates
from shop_analytics.operators.dated import interval_events, with_event_date
from shop_analytics.operators.dedup import drop_exact_copies
from shop_analytics.operators.lookup import with_price
from shop_analytics.operators.sorts import order_by_key, order_by_revenue
from shop_analytics.plans import analytics, arrivals, audience, audits, behavior, customers, publish, purchases, reports
from shop_analytics.sources import erasure, ingest, log_lines, warehouse
from shop_analytics.sources.csv_log import write_daily_logs
from shop_analytics.sources.storage import run_dir
from shop_analytics.sources.synthetic import synth_events
from shop_analytics.sources.tables import (
    read_arrivals,
    read_catalog,
    read_log_lines,
    read_shop_log,
)

# Day refreshed by the daily job when run over the stored tables.
REFRESH_DAY = dt.date(2025, 5, 14)
# Days republished from de-duplicated input by the correction job.
CORRECTED_DAYS = (dt.date(2025, 5, 10), dt.date(2025, 5, 11), dt.date(2025, 5, 12))
# Range of days read back from the published history.
HISTORY_START = dt.date(2025, 5, 8)
HISTORY_END = dt.date(2025, 5, 14)
# First day of the week whose purchases are predicted.
PREDICTED_WEEK = dt.date(2025, 5, 22)


def _database() -> str:
    return f"shop_reports_{uuid.uuid4().hex[:12]}"


def write_report(report: DataFrame, path: str) -> None:
    """Writes a report as Parquet, replacing whatever the folder held."""
    report.write.mode("overwrite").parquet(path)


# --- the three reports -------------------------------------------------------


def event_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily event count and net revenue per event type, written as Parquet."""
    path = f"{run_dir(spark, 'event_count')}/event_count"
    write_report(reports.event_count(read_shop_log(spark, data_dir)), path)
    return order_by_revenue(spark.read.parquet(path))


def product_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-product type counts, events, net revenue and price, as Parquet."""
    path = f"{run_dir(spark, 'product_count')}/product_count"
    write_report(reports.product_count(read_shop_log(spark, data_dir)), path)
    return order_by_key(spark.read.parquet(path), "product_id", "event_date")


def time_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-interval type counts, events and net revenue, as Parquet."""
    path = f"{run_dir(spark, 'time_events')}/time_events"
    write_report(reports.time_events(read_shop_log(spark, data_dir)), path)
    return order_by_key(spark.read.parquet(path), "time_interval", "event_date")


def product_count_batch_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product report in its literal whole-batch form."""
    return reports.product_count(read_shop_log(spark, data_dir), scope="batch")


def time_events_batch_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interval report in its literal whole-batch form."""
    return reports.time_events(read_shop_log(spark, data_dir), scope="batch")


def product_count_discovered_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product report with one count column per event type found in the log."""
    return reports.product_count(read_shop_log(spark, data_dir), event_types=None)


def product_count_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily product report with catalog name, category and list price."""
    report = reports.product_count(read_shop_log(spark, data_dir), sort=False)
    info = read_catalog(spark, data_dir).select("product_id", "product_name", "category", "list_price")
    return order_by_key(report.join(info, on="product_id", how="left"), "product_id", "event_date")


# --- report parts -------------------------------------------------------------


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, net revenue and observed price per product and date."""
    return aggregates.product_totals(read_shop_log(spark, data_dir))


def interval_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and net revenue per six-hour interval and date."""
    return aggregates.interval_totals(read_shop_log(spark, data_dir))


def product_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each event type per product over the whole log."""
    return aggregates.type_counts(read_shop_log(spark, data_dir), "product_id")


def interval_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each event type per six-hour interval over the whole log."""
    return aggregates.type_counts(read_shop_log(spark, data_dir), "time_interval")


def interval_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log narrowed to interval, date, type and revenue."""
    return interval_events(read_shop_log(spark, data_dir))


def priced_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its catalog price and the revenue that price books."""
    return with_price(read_shop_log(spark, data_dir), read_catalog(spark, data_dir))


# --- analyses ---------------------------------------------------------------


def daily_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: events, purchase revenue, return revenue and net revenue."""
    return analytics.daily_net_revenue(read_shop_log(spark, data_dir))


def product_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product over all dates: purchases, returns and returns per purchase."""
    return analytics.product_return_rate(read_shop_log(spark, data_dir))


def product_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and date: views, carts, purchases and their rates to views."""
    return analytics.product_conversion_funnel(read_shop_log(spark, data_dir))


def category_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and catalog category: events and net revenue."""
    return analytics.category_daily_revenue(read_shop_log(spark, data_dir), read_catalog(spark, data_dir))


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of day over all dates: type counts, events, net revenue."""
    return analytics.hourly_activity_profile(read_shop_log(spark, data_dir))


def product_interval_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, date and six-hour interval: events and net revenue."""
    return analytics.product_interval_matrix(read_shop_log(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the ``k`` products with the highest net revenue."""
    return analytics.top_products_by_revenue(read_shop_log(spark, data_dir), k=10)


def weekly_event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week (Monday start) and event type: events and net revenue."""
    return analytics.weekly_event_rollup(read_shop_log(spark, data_dir))


def event_count_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and type: count, the count of the calendar day before, change."""
    return analytics.event_count_day_change(read_shop_log(spark, data_dir))


def product_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and date: the day's net revenue and the running total so far."""
    return analytics.product_revenue_running_total(read_shop_log(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: events, distinct users and distinct buying users."""
    return analytics.daily_active_users(read_shop_log(spark, data_dir))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each first-activity date still active some days later."""
    return analytics.user_cohort_retention(read_shop_log(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits with length, events, products, purchases and revenue."""
    return behavior.user_sessions(read_shop_log(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products left in users' carts, with the catalog price at stake."""
    return behavior.abandoned_carts(read_shop_log(spark, data_dir), read_catalog(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten catalog products to offer each user next."""
    return behavior.product_recommendations(read_shop_log(spark, data_dir), read_catalog(spark, data_dir))


def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers scored by how recently and often they bought and by their net revenue."""
    return customers.buyer_value_scores(read_shop_log(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each user is to buy something in the coming week."""
    return customers.purchase_propensity(read_shop_log(spark, data_dir), PREDICTED_WEEK)


def return_purchase_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each return with the purchase it undoes, first in, first out."""
    return purchases.return_purchase_matching(read_shop_log(spark, data_dir))


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price periods of each product with their events, from events written with the price in force."""
    log, root = read_shop_log(spark, data_dir), run_dir(spark, "price_periods")
    purchases.price_changes(log).write.parquet(f"{root}/periods")
    priced = purchases.with_price_in_force(log, spark.read.parquet(f"{root}/periods"))
    priced.write.parquet(f"{root}/events")
    return purchases.product_price_periods(spark.read.parquet(f"{root}/events"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share five baskets or more, with support and lift."""
    path = f"{run_dir(spark, 'baskets')}/items"
    purchases.purchase_baskets(read_shop_log(spark, data_dir)).write.parquet(path)
    return purchases.products_bought_together(spark.read.parquet(path))


def ordered_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and date: users who viewed, then carted, then bought it."""
    return purchases.ordered_purchase_funnel(read_shop_log(spark, data_dir))


def view_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue credited to the days on which users viewed the product before."""
    return purchases.view_purchase_attribution(read_shop_log(spark, data_dir))


def active_users_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated active and returning users of every range of days, from one stored sketch per day."""
    path = f"{run_dir(spark, 'user_sketches')}/days"
    audience.daily_user_sketches(read_shop_log(spark, data_dir)).write.parquet(path)
    return audience.active_users_any_range(spark.read.parquet(path))


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour of the log days, marked if it had far more or fewer events than usual."""
    return audience.unusual_hours(read_shop_log(spark, data_dir))


def daily_file_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from each day's end to the arrival of its log files."""
    return arrivals.daily_file_arrival_lag(read_arrivals(spark, data_dir))


def event_date_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each event date's count and revenue grew as log files arrived."""
    return arrivals.event_date_revisions(read_shop_log(spark, data_dir), read_arrivals(spark, data_dir))


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and date: type counts and net revenue; NULL users left out."""
    return analytics.user_daily_activity(read_shop_log(spark, data_dir))


def product_user_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and date: view events and distinct viewers."""
    return analytics.product_user_impressions(read_shop_log(spark, data_dir))


def interval_event_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and six-hour interval: events, the day's events and the share."""
    return analytics.interval_event_share(read_shop_log(spark, data_dir))


def weekday_interval_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average events per day for each ISO weekday and six-hour interval."""
    return analytics.weekday_interval_profile(read_shop_log(spark, data_dir))


def event_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and revenue per (date, type), with date subtotals and a grand total."""
    return analytics.event_count_rollup(read_shop_log(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: exact events and an estimate of distinct users in fixed memory."""
    return analytics.approx_daily_active_users(read_shop_log(spark, data_dir))


def approx_product_user_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and date: exact view events and estimated distinct viewers."""
    return analytics.approx_product_user_impressions(read_shop_log(spark, data_dir))


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the products holding at least ``share`` of the date's events."""
    return analytics.approx_hot_products(read_shop_log(spark, data_dir), share=0.01)


def sampled_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event_count report estimated from a seeded Bernoulli row sample."""
    keyed, row_key = analytics.file_row_key(read_shop_log(spark, data_dir))
    return analytics.sampled_event_count(keyed, fraction=0.01, seed=7, row_key=row_key)


def approx_purchase_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: purchases and approximate median, 90th and 99th percentile amounts."""
    return analytics.approx_purchase_value_quantiles(read_shop_log(spark, data_dir))


def event_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily events and net revenue per event type for the next days."""
    return analytics.event_volume_forecast(read_shop_log(spark, data_dir), horizon_days=7)


# --- audits -------------------------------------------------------------------


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows, undated rows, and rows dated before or after its day."""
    return audits.late_event_audit(read_shop_log(spark, data_dir))


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows occurring more than once, with their number of copies."""
    return audits.duplicate_event_audit(read_shop_log(spark, data_dir))


def unknown_product_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids of the log missing from the catalog, with counts and time range."""
    return audits.unknown_product_audit(read_shop_log(spark, data_dir), read_catalog(spark, data_dir))


def event_type_vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored event type, its count, and what it stands for."""
    return audits.event_type_vocabulary_audit(read_shop_log(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded purchase and return revenue against catalog prices, per product and date."""
    return audits.revenue_reconciliation(read_shop_log(spark, data_dir), read_catalog(spark, data_dir))


def catalog_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with the list price of its product, NULL when unknown or unpriced."""
    return audits.catalog_price_lookup(read_shop_log(spark, data_dir), read_catalog(spark, data_dir))


def inactive_catalog_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog products with no event at all; ids must match exactly."""
    return audits.inactive_catalog_products(read_shop_log(spark, data_dir), read_catalog(spark, data_dir))


def report_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date, the three reports' totals; fails if any date disagrees."""
    log = read_shop_log(spark, data_dir)
    path = f"{run_dir(spark, 'consistency')}/report_consistency"
    publish.report_consistency(log).write.mode("overwrite").parquet(path)
    return publish.check_consistency(spark.read.parquet(path))


# --- raw logs -----------------------------------------------------------------


def log_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines parsed into typed events, written as a Parquet table."""
    path = f"{run_dir(spark, 'log_csv_ingest')}/events"
    log_lines.write_typed_events(log_lines.parse_log_lines(read_log_lines(spark, data_dir)), path)
    return log_lines.read_typed_events(spark, path)


def log_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines written as typed events, bad lines to a quarantine table."""
    root = run_dir(spark, "log_line_quarantine")
    judged = log_lines.judge_lines(read_log_lines(spark, data_dir))
    staged = f"{root}/judged"
    judged.write.mode("overwrite").parquet(staged)
    judged = spark.read.parquet(staged)
    log_lines.write_typed_events(log_lines.valid_events(judged), f"{root}/events")
    log_lines.quarantined_lines(judged).write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def log_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: line kinds, bad and repeated data lines, span of event times."""
    return log_lines.file_profile(read_log_lines(spark, data_dir))


def daily_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of the log files of one day, chosen by file name."""
    day_lines = log_lines.select_day(read_log_lines(spark, data_dir), REFRESH_DAY)
    return log_lines.parse_log_lines(day_lines)


def incremental_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingests all log files not yet done; a second run finds nothing new."""
    root = run_dir(spark, "incremental_ingest")
    table, manifest = f"{root}/events", f"{root}/manifest"
    lines = read_log_lines(spark, data_dir)
    ingest.ingest_new_files(spark, lines, table, manifest)
    if ingest.ingest_new_files(spark, lines, table, manifest):
        raise RuntimeError("a repeated ingest run found files that were already done")
    return ingest.read_typed_table(spark, table)


def log_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the event log with exact repeated rows kept once, as Parquet."""
    path = f"{run_dir(spark, 'dedup')}/shop_log"
    drop_exact_copies(read_shop_log(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the log and removes its first user by id, rewriting only the files that hold them."""
    log, path = read_shop_log(spark, data_dir), f"{run_dir(spark, 'stored_log')}/shop_log"
    erasure.store_log(log, path)
    user_id = log.agg(F.min("user_id")).first()[0]
    if user_id is not None:
        erasure.erase_user(spark, path, user_id)
    return erasure.read_stored_log(spark, path)


def log_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log as one headed CSV log per source file, rows in time order."""
    root = f"{run_dir(spark, 'csv_export')}/logs"
    return write_daily_logs(read_shop_log(spark, data_dir), root)


def log_data_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with its event date, registered as the SQL view ``log_data``."""
    with_event_date(read_shop_log(spark, data_dir)).createOrReplaceTempView("log_data")
    return spark.sql("SELECT * FROM log_data")


def synthetic_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One million seeded events of 2025-05-01 over the priced catalog."""
    return synth_events(spark, 1_000_000, dt.date(2025, 5, 1), read_catalog(spark, data_dir), seed=42)


# --- publishing -----------------------------------------------------------------


def daily_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes one day's partition in the three published report tables."""
    root = run_dir(spark, "warehouse")
    day_rows = publish.source_day_rows(read_shop_log(spark, data_dir), REFRESH_DAY)
    return publish.refresh_day(spark, day_rows, _database(), root, REFRESH_DAY)


def report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes every source day of the log into the three report tables."""
    root = run_dir(spark, "warehouse")
    return publish.backfill(spark, read_shop_log(spark, data_dir), _database(), root)


def report_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published event_count rows of a range of days, reading only those days."""
    root, database = run_dir(spark, "warehouse"), _database()
    publish.backfill(spark, read_shop_log(spark, data_dir), database, root, reports=("event_count",))
    table = warehouse.qualified(database, "event_count")
    history = warehouse.read_report(spark, table, HISTORY_START, HISTORY_END)
    return history.select(*reports.EVENT_COUNT_COLUMNS, "dt")


def report_partition_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes event_count, then republishes some days from de-duplicated input."""
    root, database = run_dir(spark, "warehouse"), _database()
    log = read_shop_log(spark, data_dir)
    publish.backfill(spark, log, database, root, reports=("event_count",))
    days = list(CORRECTED_DAYS)
    corrected = drop_exact_copies(
        log.where(F.col("source_file").isin(*[f"log_{d.isoformat()}.csv" for d in days]))
    )
    publish.republish_days(spark, corrected, days, database, root, f"{root}/_staging")
    table = spark.table(warehouse.qualified(database, "event_count"))
    return table.select("dt", *reports.EVENT_COUNT_COLUMNS)
