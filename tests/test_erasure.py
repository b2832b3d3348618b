"""Removing users from the stored log."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shop_analytics.sources import erasure
from shop_analytics.sources.tables import read_shop_log


def contents(folder):
    return {n: os.stat(f"{folder}/{n}").st_mtime_ns for n in os.listdir(folder) if n.endswith(".parquet")}


@pytest.fixture()
def stored(spark, data_root, scratch):
    log = read_shop_log(spark, f"{data_root}/sf0.01")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        erasure.store_log(log, f"{scratch}/log")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return log, f"{scratch}/log"


def test_only_files_of_the_user_are_rewritten(spark, stored):
    log, path = stored
    before = contents(path)
    user = log.groupBy("user_id").count().where("user_id IS NOT NULL").orderBy("count", "user_id").first()[0]
    assert erasure.erase_user(spark, path, user.upper()) == 1
    after = contents(path)
    assert len(before) > 4 and before.keys() == after.keys() and sum(before[n] != after[n] for n in before) == 1
    left = log.where(~F.lower("user_id").eqNullSafe(user.lower()))
    kept = erasure.read_stored_log(spark, path)
    assert kept.count() == left.count() < log.count() and kept.exceptAll(left).count() == 0
    assert erasure.erase_user(spark, path, user) == 0 and erasure.erase_user(spark, path, "nobody") == 0
    assert contents(path) == after


def test_a_stopped_run_can_be_repeated(spark, stored, monkeypatch):
    """The most active user fills several files; the run stops after the first one."""
    log, path = stored
    user = log.groupBy("user_id").count().where("user_id IS NOT NULL").orderBy(F.desc("count")).first()[0]
    replace, done = erasure._replace, []

    def stop(spark, file, rewritten):
        if done:
            raise OSError("stopped")
        done.append(replace(spark, file, rewritten))

    held = len(erasure.files_of_user(spark, path, user))
    if held > 1:
        monkeypatch.setattr(erasure, "_replace", stop)
        with pytest.raises(OSError, match="stopped"):
            erasure.erase_user(spark, path, user)
        monkeypatch.undo()
        held -= 1
    assert erasure.erase_user(spark, path, user) == held
    left = log.where(~F.lower("user_id").eqNullSafe(user.lower()))
    kept = erasure.read_stored_log(spark, path)
    assert kept.count() == left.count() and left.exceptAll(kept).count() == 0
