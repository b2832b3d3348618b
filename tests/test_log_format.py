"""The log line grammar, checked against a plain-Python statement of its rules."""

from __future__ import annotations

import datetime as dt
import decimal
import itertools
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shop_analytics.functions import log_format as lf
from shop_analytics.sources.log_lines import file_profile, judge_lines, parse_log_lines, quarantined_lines, valid_events
from tests.helpers import lines_df

TS_RE = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})")
AMOUNT_RE = re.compile(r"-?\d+(\.\d{1,2})?")


def py_timestamp(text):
    if text is None or not TS_RE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def py_amount(text):
    if text is None or not AMOUNT_RE.fullmatch(text):
        return None
    value = decimal.Decimal(text).quantize(decimal.Decimal("0.01"))
    return value if abs(value) < decimal.Decimal("1e10") else None


def render(field: str) -> str:
    if any(c in field for c in ',"') or field.startswith(" "):
        return '"' + field.replace('"', '""') + '"'
    return field


def py_expected(fields: list[str]):
    """What one data line of these fields parses to, and why it is bad (or None)."""
    values = [None if f == "" else f for f in fields] + [None] * 5
    ts_text, amount_text = values[2], values[4]
    reason = None
    if len(fields) != 5:
        reason = "field_count"
    elif ts_text is not None and py_timestamp(ts_text) is None:
        reason = "bad_timestamp"
    elif amount_text is not None and py_amount(amount_text) is None:
        reason = "bad_amount"
    typed = (values[0], values[1], py_timestamp(ts_text), values[3], py_amount(amount_text))
    return typed, reason


# Field values made up for the test, valid and deliberately corrupted.
TIMESTAMPS = st.sampled_from(
    ["2025-05-03 10:11:12", "2025-02-30 10:00:00", "2025-05-03T10:11:12Z", "05/03/2025 10:11",
     "2025-05-03 10:11:12.250", "2024-02-29 23:59:59", "2025-05-03 24:00:00", "", "not-a-time"]
)
AMOUNTS = st.sampled_from(
    ["0", "2399", "-1499", "12.5", "12.34", "12.345", "1e3", "1,299.00", "", "oops", "N/A",
     "9999999999.99", "99999999999", "-0.01", "007"]
)
TEXT = st.text(alphabet='abcXYZ ,"-_0123456789', max_size=12)


@st.composite
def data_lines(draw):
    fields = [draw(TEXT), draw(st.sampled_from(["view", "cart", "VIEW", " purchase", "return ", "wishlist", ""])),
              draw(TIMESTAMPS), draw(TEXT), draw(AMOUNTS)]
    n = draw(st.sampled_from([5, 5, 5, 4, 6, 3]))
    fields = (fields + [draw(TEXT)])[:n]
    cr = draw(st.booleans())
    line = ",".join(render(f) for f in fields)
    if not line.strip():
        fields, line = ["x"] + fields[1:], ",".join(render(f) for f in ["x"] + fields[1:])
    return fields, line + ("\r" if cr else "")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(data_lines(), min_size=1, max_size=30))
def test_lines_parse_as_the_rules_say(spark, cases):
    header = "user_id,type_of_event,event_timestamp,product_id,product_revenue"
    text = "\n".join([header] + [line for _, line in cases])
    lines = lines_df(spark, {"log_2025-05-03_000.csv": text})
    judged = {r.line_no: r for r in judge_lines(lines).collect()}
    for i, (fields, _) in enumerate(cases, start=2):
        typed, reason = py_expected(fields)
        got = judged[i]
        assert (got.user_id, got.type_of_event, got.event_timestamp, got.product_id, got.product_revenue) == typed
        assert got.reason == reason


def test_headers_blank_lines_and_coverage(spark):
    # Lines made up for the test, with deliberately corrupted fields.
    text = "\n".join([
        "﻿user_id,type_of_event,event_timestamp,product_id,product_revenue",
        "u1,view,2025-05-03 10:11:12,prod_1,0",
        "",
        "   ",
        "\r",
        "u1,view,2025-05-03 10:11:12,prod_1,0",
        "u2,cart,2025-05-03 10:11:13,prod_1,0,0",
        'u3,purchase,2025-05-03 10:11:14,"prod_2",1e3',
        "u4,return,not-a-time,prod_2,oops",
    ])
    lines = lines_df(spark, {"log_2025-05-03_000.csv": text})
    parsed = parse_log_lines(lines)
    assert parsed.count() == 5
    judged = judge_lines(lines)
    bad = {r.line_no: r.reason for r in quarantined_lines(judged).collect()}
    assert bad == {7: "field_count", 8: "bad_amount", 9: "bad_timestamp"}
    good = {r.line_no for r in valid_events(judged).collect()}
    assert good | set(bad) == {r.line_no for r in parsed.collect()} and not good & set(bad)
    (profile,) = file_profile(lines).collect()
    assert (profile.lines, profile.header_lines, profile.blank_lines, profile.data_lines) == (9, 1, 3, 5)
    assert (profile.bad_lines, profile.repeated_lines) == (3, 1)
    assert profile.first_event == dt.datetime(2025, 5, 3, 10, 11, 12)
    assert profile.last_event == dt.datetime(2025, 5, 3, 10, 11, 14)


def test_quoted_fields_lose_quotes(spark):
    text = "h\n" + '"u,1","say ""hi""",2025-05-03 10:11:12,"",""'
    (row,) = parse_log_lines(lines_df(spark, {"f.csv": text})).collect()
    assert (row.user_id, row.type_of_event, row.product_id, row.product_revenue) == ("u,1", 'say "hi"', None, None)


def test_day_selection_by_file_name(spark):
    import pytest

    from shop_analytics.sources.log_lines import select_day

    header = "user_id,type_of_event,event_timestamp,product_id,product_revenue\n"
    lines = lines_df(spark, {
        "log_2025-05-14_000.csv": header + "u,view,2025-05-12 10:00:00,p,0",
        "log_2025-05-14_001.csv": header + "u,view,2025-05-14 10:00:00,p,0",
        "log_2025-05-15_000.csv": header + "u,view,2025-05-14 23:00:00,p,0",
    })
    chosen = parse_log_lines(select_day(lines, "2025-05-14"))
    assert sorted(r.file_name for r in chosen.collect()) == ["log_2025-05-14_000.csv", "log_2025-05-14_001.csv"]
    with pytest.raises(FileNotFoundError, match="2025-05-20"):
        select_day(lines, dt.date(2025, 5, 20))


def test_typed_events_are_stored_by_file_day(spark, scratch):
    from shop_analytics.sources.log_lines import read_typed_events, write_typed_events

    header = "user_id,type_of_event,event_timestamp,product_id,product_revenue\n"
    lines = lines_df(spark, {
        "log_2025-05-14_000.csv": header + "u,view,2025-05-12 10:00:00,p,0",
        "log_2025-05-15_000.csv": header + "u,cart,2025-05-15 10:00:00,p,0",
        "other.csv": header + "u,cart,2025-05-15 11:00:00,p,0",
    })
    path = f"{scratch}/typed"
    write_typed_events(parse_log_lines(lines), path)
    day = read_typed_events(spark, path, "2025-05-14")
    assert [r.file_name for r in day.collect()] == ["log_2025-05-14_000.csv"]
    assert "PartitionFilters: [isnotnull(dt" in day._jdf.queryExecution().executedPlan().toString()
    assert read_typed_events(spark, path).count() == 3


def test_second_sixty_is_no_time(spark):
    row = spark.range(1).select(lf.parse_timestamp(F.lit("2025-05-03 10:11:60")).alias("t")).first()
    assert row.t is None


def test_only_one_trailing_carriage_return_is_dropped(spark):
    row = spark.range(1).select(lf.parse_amount(lf.strip_line(F.lit("0\r\r"))).alias("a")).first()
    assert row.a is None


def test_very_long_quoted_field(spark):
    field = "a,b" * 40_000  # made-up text, far longer than any log field
    line = F.lit(f'u1,"{field}",2025-05-03 10:11:12,"say ""hi""",1')
    fields = spark.range(1).select(lf.split_fields(line).alias("f"))
    row = fields.select(F.size("f").alias("n"), lf.field_value("f", 1).alias("long"), lf.field_value("f", 3).alias("said")).first()
    assert (row.n, row.long, row.said) == (5, field, 'say "hi"')


def test_blank_lines_are_those_of_white_space(spark):
    """Every short line of white space, line breaks of all kinds and a few other characters."""
    signs = [" ", "\t", "\r", "\n", "\u0085", "\u2028", "\u00a0", "a", '"']
    lines = [("".join(line),) for length in range(5) for line in itertools.product(signs, repeat=length)]
    df = spark.createDataFrame([*lines, (None,)], "line string")
    stripped_first = lf.strip_line("line").rlike(r"^\s*$")
    assert df.where(~lf.is_blank("line").eqNullSafe(stripped_first)).count() == 0
    assert df.where(lf.is_blank("line")).count() > 300


def test_lines_are_not_rewritten_to_find_blank_ones(spark):
    plan = spark.range(1).select(F.uuid().alias("line")).where(~lf.is_blank("line"))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan
