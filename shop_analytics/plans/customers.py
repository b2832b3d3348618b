"""What each customer is worth, and who is likely to buy next."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shop_analytics.functions import count_type, is_type
from shop_analytics.operators.ranks import rank_bounds, rank_score
from shop_analytics.sources.storage import stored

#: Scores run from 1 to this number.
SCORES = 5
#: Days in which a purchase is predicted.
AHEAD = 7
#: Days of past behaviour that a prediction looks at, most recent week first.
LOOK_BACK = (7, 14)
SECONDS_PER_DAY = 86400


def buyer_value_scores(events: DataFrame, scores: int = SCORES) -> DataFrame:
    """Every buyer rated by last purchase, number of purchases and net revenue.

    A buyer is a user with a purchase. Net revenue counts all of the user's rows, so
    returns lower it. Each score says how many fifths of the buyers have a lower value:
    buyers with equal values score alike, and 5 is best. A missing value is the lowest.
    """
    bought_at = F.when(is_type("purchase"), F.col("event_timestamp"))
    buyers = stored(
        events.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.max(bought_at).alias("last_purchase_at"),
            count_type("purchase").alias("purchases"),
            F.sum("product_revenue").cast("decimal(22,2)").alias("net_revenue"),
        )
        .where("purchases > 0")
        .withColumn("recency", F.unix_micros("last_purchase_at")),
        "buyers",
    )
    rated = {"recency_score": "recency", "frequency_score": "purchases", "revenue_score": "net_revenue"}
    bounds = rank_bounds(buyers, list(rated.values()), scores)
    ratings = {name: rank_score(column, bounds.get(column, [])) for name, column in rated.items()}
    return buyers.withColumns(ratings).drop("recency")


def _activity(end: int, name: str) -> dict[str, Column]:
    """Aggregates of a user's rows before ``end``: all, and events and purchases of the last days."""
    at = F.unix_seconds("event_timestamp")
    found = {f"{name}_known": F.count_if(at < end)}
    for days in LOOK_BACK:
        recent = (at < end) & (at >= end - days * SECONDS_PER_DAY)
        found[f"{name}_events_{days}"] = F.count_if(recent)
        found[f"{name}_purchases_{days}"] = F.count_if(recent & is_type("purchase"))
    return found


def _buys_from(start: int) -> Column:
    at = F.unix_seconds("event_timestamp")
    return F.count_if(is_type("purchase") & (at >= start) & (at < start + AHEAD * SECONDS_PER_DAY)) > 0


def _signals(name: str) -> dict[str, Column]:
    """Counts on a logarithmic scale in steps of a quarter, so that few combinations occur."""
    counts = [f"{kind}_{days}" for days in LOOK_BACK for kind in ("events", "purchases")]
    return {c: F.round(4 * F.log2(1 + F.col(f"{name}_{c}"))) / 4 for c in counts}


def purchase_propensity(events: DataFrame, start: dt.date | str) -> DataFrame:
    """How likely each user is to buy in the week from ``start`` (00:00 UTC), and who did.

    A logistic model learns from the week before ``start``: who bought in it, given what
    they had done by its beginning. So nothing from ``start`` on touches a probability.

    Users are combined by their signals before training. The table of combinations is
    small however many users there are, and trains in one task in a fixed order, so the same
    log always gives the same probabilities. Half a buyer and half a non-buyer are added to it,
    which lets a log without any history, or without any purchase, be scored too.
    """
    day = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    now = (day - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY
    then = now - AHEAD * SECONDS_PER_DAY
    measures = {**_activity(now, "now"), **_activity(then, "then"), "bought": _buys_from(now), "bought_before": _buys_from(then)}
    users = stored(
        events.where("user_id IS NOT NULL AND event_timestamp IS NOT NULL")
        .groupBy("user_id")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .where("now_known > 0"),
        "user-activity",
    )
    signals = _signals("then")
    label = F.col("bought_before").cast("double").alias("label")
    seen = users.where("then_known > 0").select(*[s.alias(c) for c, s in signals.items()], label)
    combined = seen.groupBy(*signals, "label").agg(F.count("*").cast("double").alias("weight"))
    neutral = users.sparkSession.range(2).select(
        *[F.lit(0.0).alias(c) for c in signals], F.col("id").cast("double").alias("label"), F.lit(0.5).alias("weight")
    )
    training = combined.union(neutral).repartition(1).sortWithinPartitions(*signals, "label", "weight")
    model = LogisticRegression(weightCol="weight", regParam=0.001).fit(
        VectorAssembler(inputCols=list(signals), outputCol="features").transform(training)
    )
    weights = zip(_signals("now").values(), model.coefficients.toArray())
    log_odds = sum((signal * float(w) for signal, w in weights), F.lit(float(model.intercept)))
    return users.select("user_id", (1 / (1 + F.exp(-log_odds))).alias("probability"), "bought")
