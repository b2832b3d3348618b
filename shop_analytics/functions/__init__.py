"""Column expressions shared by every report."""

from shop_analytics.functions.calendar import (
    INTERVAL_LABELS,
    iso_weekday,
    time_interval,
    utc_date,
    utc_hour,
    week_start,
)
from shop_analytics.functions.events import (
    EVENT_TYPES,
    count_type,
    is_type,
    normalized_type,
    signed_revenue,
)

__all__ = [
    "EVENT_TYPES",
    "INTERVAL_LABELS",
    "count_type",
    "is_type",
    "iso_weekday",
    "normalized_type",
    "signed_revenue",
    "time_interval",
    "utc_date",
    "utc_hour",
    "week_start",
]
