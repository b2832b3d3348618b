"""DuckDB SQL stating the result of each exactly defined job, keyed by job name.

Each statement runs over the stored tables registered as DuckDB views under
their names (``shop_log``, ``log_lines``, ``product_catalog``, ``log_arrivals``). Jobs whose
result is an estimate, a forecast or a sample have no entry; their tests
check error bounds instead.
"""

from __future__ import annotations

from shop_analytics.plans import analytics_sql as a
from shop_analytics.plans import arrivals_sql as v
from shop_analytics.plans import audience_sql as d
from shop_analytics.plans import audits_sql as u
from shop_analytics.plans import behavior_sql as b
from shop_analytics.plans import customers_sql as c
from shop_analytics.plans import purchases_sql as p
from shop_analytics.plans import reports_sql as r
from shop_analytics.sources import erasure_sql as e
from shop_analytics.sources import log_lines_sql as ll


def expected_sql() -> dict[str, str]:
    return {
        "event_count_report": r.EVENT_COUNT_REPORT,
        "product_count_report": r.PRODUCT_COUNT_REPORT,
        "time_events_report": r.TIME_EVENTS_REPORT,
        "product_count_batch_scope": r.PRODUCT_COUNT_BATCH_SCOPE,
        "time_events_batch_scope": r.TIME_EVENTS_BATCH_SCOPE,
        "product_count_with_catalog": r.PRODUCT_COUNT_WITH_CATALOG,
        "report_consistency_check": r.REPORT_CONSISTENCY_CHECK,
        "daily_report_refresh": r.DAILY_REPORT_REFRESH,
        "report_backfill": r.REPORT_BACKFILL,
        "report_history_query": r.REPORT_HISTORY_QUERY,
        "report_partition_replace": r.REPORT_PARTITION_REPLACE,
        "product_totals": r.PRODUCT_TOTALS,
        "interval_totals": r.INTERVAL_TOTALS,
        "product_pivot": r.PRODUCT_PIVOT,
        "interval_pivot": r.INTERVAL_PIVOT,
        "interval_projection": r.INTERVAL_PROJECTION,
        "priced_events": r.PRICED_EVENTS,
        "daily_net_revenue": a.DAILY_NET_REVENUE,
        "product_return_rate": a.PRODUCT_RETURN_RATE,
        "product_conversion_funnel": a.PRODUCT_CONVERSION_FUNNEL,
        "category_daily_revenue": a.CATEGORY_DAILY_REVENUE,
        "hourly_activity_profile": a.HOURLY_ACTIVITY_PROFILE,
        "product_interval_matrix": a.PRODUCT_INTERVAL_MATRIX,
        "top_products_by_revenue": a.TOP_PRODUCTS_BY_REVENUE,
        "weekly_event_rollup": a.WEEKLY_EVENT_ROLLUP,
        "event_count_day_change": a.EVENT_COUNT_DAY_CHANGE,
        "product_revenue_running_total": a.PRODUCT_REVENUE_RUNNING_TOTAL,
        "daily_active_users": a.DAILY_ACTIVE_USERS,
        "user_daily_activity": a.USER_DAILY_ACTIVITY,
        "user_cohort_retention": a.USER_COHORT_RETENTION,
        "product_user_impressions": a.PRODUCT_USER_IMPRESSIONS,
        "interval_event_share": a.INTERVAL_EVENT_SHARE,
        "weekday_interval_profile": a.WEEKDAY_INTERVAL_PROFILE,
        "event_count_rollup": a.EVENT_COUNT_ROLLUP,
        "user_sessions": b.USER_SESSIONS,
        "abandoned_carts": b.ABANDONED_CARTS,
        "buyer_value_scores": c.BUYER_VALUE_SCORES,
        "return_purchase_matching": p.RETURN_PURCHASE_MATCHING,
        "product_price_periods": p.PRODUCT_PRICE_PERIODS,
        "products_bought_together": p.PRODUCTS_BOUGHT_TOGETHER,
        "ordered_purchase_funnel": p.ORDERED_PURCHASE_FUNNEL,
        "view_purchase_attribution": p.VIEW_PURCHASE_ATTRIBUTION,
        "user_erasure": e.USER_ERASURE,
        "unusual_hours": d.UNUSUAL_HOURS,
        "daily_file_arrival_lag": v.DAILY_FILE_ARRIVAL_LAG,
        "event_date_revisions": v.EVENT_DATE_REVISIONS,
        "late_event_audit": u.LATE_EVENT_AUDIT,
        "duplicate_event_audit": u.DUPLICATE_EVENT_AUDIT,
        "unknown_product_audit": u.UNKNOWN_PRODUCT_AUDIT,
        "event_type_vocabulary_audit": u.EVENT_TYPE_VOCABULARY_AUDIT,
        "revenue_reconciliation": u.REVENUE_RECONCILIATION,
        "catalog_price_lookup": u.CATALOG_PRICE_LOOKUP,
        "inactive_catalog_products": u.INACTIVE_CATALOG_PRODUCTS,
        "log_exact_dedup": u.LOG_EXACT_DEDUP,
        "log_data_sql_view": u.LOG_DATA_SQL_VIEW,
        "log_csv_export": u.LOG_CSV_EXPORT,
        "log_csv_ingest": ll.LOG_CSV_INGEST,
        "log_line_quarantine": ll.LOG_LINE_QUARANTINE,
        "log_file_profile": ll.LOG_FILE_PROFILE,
        "daily_log_scan": ll.DAILY_LOG_SCAN,
        "incremental_log_ingest": ll.LOG_CSV_INGEST,
        "streaming_event_count": r.EVENT_COUNT_REPORT,
        "streaming_product_count": r.PRODUCT_COUNT_REPORT,
        "streaming_time_events": r.STREAMING_TIME_EVENTS,
        "streaming_daily_active_users": a.DAILY_ACTIVE_USERS,
        "streaming_daily_publish": r.REPORT_BACKFILL,
        "streaming_open_carts": b.CARTS_OPEN_AFTER_AN_HOUR,
        "streaming_log_ingest": ll.VALID_LOG_EVENTS,
    }
