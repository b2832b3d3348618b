"""Joining events to the product catalog.

The catalog grows with the shop, so how it is joined is left to Spark, which
ships it to every task only while its bytes are below the session's threshold
and otherwise shuffles both sides and splits hot products. Callers
pre-aggregate events before joining whenever the report allows, so the join
sees one row per group, not per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach_catalog(
    events: DataFrame,
    catalog: DataFrame,
    columns: tuple[str, ...] = ("list_price",),
) -> DataFrame:
    """Left-joins catalog ``columns`` on exactly equal ``product_id``.

    Case and spaces count, NULL ids match nothing, and since the catalog
    holds one row per product no event is repeated or lost.
    """
    return events.join(catalog.select("product_id", *columns), on="product_id", how="left")


def with_price(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events with ``list_price`` and the revenue that price books for the event type."""
    from shop_analytics.functions import signed_revenue

    priced = attach_catalog(events, catalog, ("list_price",))
    return priced.select(
        *events.columns, "list_price", signed_revenue("type_of_event", "list_price").alias("priced_revenue")
    )
