"""Buyers' scores on a small case worked by hand, and how well purchases are predicted."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shop_analytics.operators.ranks import rank_bounds
from shop_analytics.plans import customers
from shop_analytics.sources.tables import read_shop_log
from tests.helpers import events_df, money, ts


def test_buyers_are_rated_in_fifths_with_equal_scores_for_equal_values(spark):
    rows = [(f"u{i}", "purchase", f"2025-05-0{i} 10:00:00", "p", f"{10 * i}") for i in range(1, 5)]
    rows += [
        ("u5", "purchase", None, "p", None),
        ("u4", "purchase", "2025-05-01 10:00:00", "p", "5"),
        ("u4", "return", "2025-05-09 10:00:00", "p", "-40"),
        ("u6", "view", "2025-05-01 10:00:00", "p", "0"),
        ("u7", "PURCHASE", "2025-05-01 10:00:00", "p", "9"),
        (None, "purchase", "2025-05-01 10:00:00", "p", "9"),
    ]
    got = customers.buyer_value_scores(events_df(spark, rows)).orderBy("user_id").collect()
    assert [tuple(r) for r in got] == [
        ("u1", ts("2025-05-01 10:00:00"), 1, money("10.00"), 2, 1, 3),
        ("u2", ts("2025-05-02 10:00:00"), 1, money("20.00"), 3, 1, 4),
        ("u3", ts("2025-05-03 10:00:00"), 1, money("30.00"), 4, 1, 5),
        ("u4", ts("2025-05-04 10:00:00"), 2, money("5.00"), 5, 5, 2),
        ("u5", None, 1, None, 1, 1, 1),
    ]


@pytest.mark.parametrize("parts", [2, 5, 7])
def test_bounds_equal_those_of_a_plain_sort(spark, parts):
    values = [None] * 9 + [i * i % 23 for i in range(80)]
    rows = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "a long, b long").repartition(6)
    in_order = sorted(values, key=lambda v: (v is not None, v or 0))
    n = len(values)
    bounds = rank_bounds(rows, ["a", "b"], parts)
    assert bounds["a"] == [in_order[-(-k * n // parts) - 1] for k in range(1, parts)]
    assert bounds["b"] == [-(-k * n // parts) - 1 for k in range(1, parts)]


def test_purchases_are_foreseen_from_earlier_behaviour_alone(spark, data_root):
    log = read_shop_log(spark, f"{data_root}/sf0.01")
    scored = customers.purchase_propensity(log, "2025-05-22").withColumn("happened", F.col("bought").cast("int"))
    share, error = scored.agg(F.avg("happened"), F.avg((F.col("probability") - F.col("happened")) ** 2)).first()
    assert error <= 0.6 * share * (1 - share)

    past = log.where("event_timestamp < TIMESTAMP'2025-05-22 00:00:00'").repartition(5)
    without_future = customers.purchase_propensity(past, "2025-05-22")
    assert without_future.where("bought").isEmpty()
    assert dict(without_future.select("user_id", "probability").collect()) == dict(
        scored.select("user_id", "probability").collect()
    )


def test_users_without_any_history_get_even_odds(spark):
    rows = [("a", "view", "2025-05-21 10:00:00", "p", "0"), ("b", "purchase", "2025-05-22 00:00:00", "p", "1")]
    got = customers.purchase_propensity(events_df(spark, rows), "2025-05-22").collect()
    assert [(r.user_id, round(r.probability, 6), r.bought) for r in got] == [("a", 0.5, False)]
    assert customers.purchase_propensity(events_df(spark, []), "2025-05-22").collect() == []
