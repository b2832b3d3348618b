"""Event-type vocabulary and revenue rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four event types of the shop, in the column order of the reports
# (alphabetical, as a pivot lays them out).
EVENT_TYPES = ("cart", "purchase", "return", "view")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_type(word: str, event_type: str | Column = "type_of_event") -> Column:
    """True when the stored type equals ``word`` exactly (case and spaces count)."""
    return _col(event_type) == F.lit(word)


def count_type(word: str, event_type: str | Column = "type_of_event") -> Column:
    """Aggregate: rows whose type is exactly ``word``; 0, never NULL, when none."""
    return F.count_if(is_type(word, event_type))


def normalized_type(event_type: str | Column = "type_of_event") -> Column:
    """Trimmed, lower-cased type when that is one of the four types, else NULL."""
    cleaned = F.lower(F.regexp_replace(_col(event_type), r"^\s+|\s+$", ""))
    return F.when(cleaned.isin(*EVENT_TYPES), cleaned)


def signed_revenue(event_type: str | Column, price: str | Column) -> Column:
    """Revenue an event books at a given price.

    A return books minus the price, a view or a cart books 0, and every other
    type (a purchase, or anything unrecognised) books the price.
    """
    t = _col(event_type)
    p = _col(price).cast("decimal(12,2)")
    return (
        F.when(t == F.lit("return"), -p)
        .when(t.isin("view", "cart"), F.lit(0).cast("decimal(12,2)"))
        .otherwise(p)
        .cast("decimal(12,2)")
    )
