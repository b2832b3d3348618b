"""Command line: run one job over a data folder.

    python -m shop_analytics JOB DATA_DIR [--output PATH] [--show N]
    python -m shop_analytics --list

The job's result is written as Parquet to ``--output`` if given, otherwise
its first rows are printed. Publishing jobs write their tables below the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shop_analytics import jobs, streaming_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params == ["spark", "data_dir"]:
                found[name] = fn
    return found


def run_day(argv: list[str]) -> int:
    """Publishes one day's CSV logs into lasting report tables."""
    parser = argparse.ArgumentParser(prog="python -m shop_analytics run-day", description=run_day.__doc__)
    parser.add_argument("log_folder", help="folder of log_YYYY-MM-DD*.csv files")
    parser.add_argument("database", help="database of the report tables, created if missing")
    parser.add_argument("table_folder", help="folder that keeps the tables' files")
    parser.add_argument("--day", help="YYYY-MM-DD, yesterday by default")
    args = parser.parse_args(argv)

    from shop_analytics.plans.publish import run_day as publish_day
    from shop_analytics.session import build_session

    spark = build_session("shop-analytics-run-day")
    publish_day(spark, args.log_folder, args.database, args.table_folder, args.day).show(truncate=False)
    return 0


def run_changes(argv: list[str]) -> int:
    """Publishes every day whose CSV logs have come, gone or changed since the last run."""
    parser = argparse.ArgumentParser(prog="python -m shop_analytics run-changes", description=run_changes.__doc__)
    parser.add_argument("log_folder", help="folder of log_YYYY-MM-DD*.csv files")
    parser.add_argument("database", help="database of the report tables, created if missing")
    parser.add_argument("table_folder", help="folder that keeps the tables' files and the record of published logs")
    args = parser.parse_args(argv)

    from shop_analytics.plans.changes import publish_changed_days
    from shop_analytics.session import build_session

    spark = build_session("shop-analytics-run-changes")
    record = f"{args.table_folder.rstrip('/')}/_published_logs"
    for day in publish_changed_days(spark, args.log_folder, args.database, args.table_folder, record):
        print(day.isoformat())
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["run-day"]:
        return run_day(argv[1:])
    if argv[:1] == ["run-changes"]:
        return run_changes(argv[1:])
    parser = argparse.ArgumentParser(prog="python -m shop_analytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")

    from shop_analytics.session import build_session

    spark = build_session(f"shop-analytics-{args.job}")
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
