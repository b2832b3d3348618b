"""The command-line runner."""

from __future__ import annotations

from shop_analytics.__main__ import available_jobs, main


def test_lists_every_job_with_a_description(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(available_jobs()) >= 60
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_runs_a_job_into_parquet(spark, data_root, scratch):
    out = f"{scratch}/weekly"
    assert main(["weekly_event_rollup", f"{data_root}/sf0.001", "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["week_start", "type_of_event", "count_of_event", "event_revenue"]
    assert written.agg({"count_of_event": "sum"}).collect()[0][0] == spark.read.parquet(
        f"{data_root}/sf0.001/shop_log.parquet"
    ).count()


def test_publishes_changed_days_once(spark, scratch, capsys):
    # A log made up for the test.
    with open(f"{scratch}/log_2024-03-01.csv", "w") as log:
        log.write("user_id,type_of_event,event_timestamp,product_id,product_revenue\nu1,view,2024-03-01 10:00:00,p1,0\n")
    command = ["run-changes", scratch, f"cli_{scratch[-8:].lower()}", f"{scratch}/tables"]
    assert main(command) == 0 and capsys.readouterr().out.split() == ["2024-03-01"]
    assert main(command) == 0 and capsys.readouterr().out == ""
