"""The recommended session settings."""

from __future__ import annotations

from shop_analytics.session import RECOMMENDED_CONFIG, build_session


def test_session_carries_the_recommended_settings(spark):
    keys = ["spark.sql.shuffle.partitions", *RECOMMENDED_CONFIG]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        session = build_session(shuffle_partitions=12)
        assert session.conf.get("spark.sql.shuffle.partitions") == "12"
        for key in ("spark.sql.adaptive.enabled", "spark.sql.session.timeZone", "spark.sql.files.maxPartitionBytes"):
            assert session.conf.get(key).lower() in (RECOMMENDED_CONFIG[key].lower(), str(256 * 1024 * 1024) + "b")
    finally:
        for key, value in before.items():
            if spark.conf.isModifiable(key):
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
