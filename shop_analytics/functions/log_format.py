"""The grammar of one line of a daily CSV event log.

A log file has a header line and then one event per line with five
comma-separated fields: ``user_id, type_of_event, event_timestamp,
product_id, product_revenue``. These expressions split and type a line
entirely inside Spark, so raw logs are parsed in parallel without Python.

Rules:

* a trailing carriage return is dropped; a line that is then empty or only
  white space is blank;
* fields split at commas outside double quotes; a quoted field loses its
  quotes and a doubled quote inside stands for one;
* fields bind by position; missing fields are NULL, extra ones are ignored,
  and an empty field is NULL;
* a timestamp is valid only as exactly ``YYYY-MM-DD HH:MM:SS`` naming a real
  UTC instant;
* an amount is valid only as an optional minus sign, digits and at most two
  decimals that fit ``decimal(12,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field names of a log line, in file order, and the header line that names them.
LOG_FIELDS = ("user_id", "type_of_event", "event_timestamp", "product_id", "product_revenue")
LOG_HEADER = ",".join(LOG_FIELDS)

# One field after its separating comma: a properly quoted field ending at a
# comma or the line end, otherwise everything up to the next comma. The line
# is split with a comma put in front, so every match consumes its comma and
# an empty first field is not skipped.
# Possessive repeats keep long quoted fields from filling the matcher's stack,
# and \z is the very end, where $ would also match before a last line break.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
QUOTED_PATTERN = r'^"(?:[^"]++|"")*+"\z'
TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"
AMOUNT_PATTERN = r"^-?\d+(\.\d{1,2})?\z"
# White space, where the line may also end in another kind of line break and a
# carriage return. The possessive repeats give up at a line's first other character.
BLANK_PATTERN = r"^\s*+[\u0085\u2028\u2029]?+\r?+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(line: str | Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def is_blank(line: str | Column) -> Column:
    """True for a line that is empty or only white space once stripped."""
    return _col(line).rlike(BLANK_PATTERN)


def split_fields(line: str | Column) -> Column:
    """Raw fields of a stripped line, quotes still in place, as array<string>."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(FIELD_PATTERN), 1)


def unquote(field: str | Column) -> Column:
    """A field's value: quotes removed, doubled quotes made single."""
    f = _col(field)
    inner = F.regexp_replace(F.regexp_extract(f, r'(?s)^"(.*)"\z', 1), '""', '"')
    return F.when(f.startswith('"') & f.rlike(QUOTED_PATTERN), inner).otherwise(f)


def field_value(fields: str | Column, position: int) -> Column:
    """Value of the field at a 0-based position: NULL when missing or empty."""
    raw = F.get(_col(fields), position)
    return F.nullif(unquote(raw), F.lit(""))


def parse_timestamp(text: str | Column) -> Column:
    """UTC timestamp of an exact ``YYYY-MM-DD HH:MM:SS`` text, else NULL.

    One pattern check, then fixed-position parts; an impossible date or time
    (Feb 30, hour 24) gives NULL.
    """
    t = _col(text)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    made = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2), F.lit("UTC")
    )
    return F.when(t.rlike(TIMESTAMP_PATTERN), made)


def parse_amount(text: str | Column) -> Column:
    """``decimal(12,2)`` of a signed amount with at most two decimals, else NULL."""
    t = _col(text)
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast("decimal(12,2)"))


# Names of the text columns holding each field's value before typing.
TEXT_COLUMNS = tuple(f"{name}_text" for name in LOG_FIELDS)


def field_texts(fields: str | Column) -> list[Column]:
    """Each field's value as text (quotes removed, empty as NULL), plus ``n_fields``."""
    f = _col(fields)
    return [F.size(f).alias("n_fields")] + [field_value(f, i).alias(TEXT_COLUMNS[i]) for i in range(len(LOG_FIELDS))]


def typed_from_texts() -> list[Column]:
    """The five typed event columns from the columns of ``field_texts``."""
    return [
        F.col(TEXT_COLUMNS[0]).alias("user_id"),
        F.col(TEXT_COLUMNS[1]).alias("type_of_event"),
        parse_timestamp(TEXT_COLUMNS[2]).alias("event_timestamp"),
        F.col(TEXT_COLUMNS[3]).alias("product_id"),
        parse_amount(TEXT_COLUMNS[4]).alias("product_revenue"),
    ]


def reason_from_typed() -> Column:
    """Why a data line must be quarantined, or NULL for a good line.

    Checked in order over the columns of ``field_texts`` and
    ``typed_from_texts``: a field count other than five (``field_count``), a
    non-empty timestamp that does not parse (``bad_timestamp``), a non-empty
    amount that does not parse (``bad_amount``). Empty fields and unknown
    event types do not make a line bad.
    """
    return (
        F.when(F.col("n_fields") != F.lit(len(LOG_FIELDS)), F.lit("field_count"))
        .when(F.col(TEXT_COLUMNS[2]).isNotNull() & F.col("event_timestamp").isNull(), F.lit("bad_timestamp"))
        .when(F.col(TEXT_COLUMNS[4]).isNotNull() & F.col("product_revenue").isNull(), F.lit("bad_amount"))
    )


def parse_stages(rows: DataFrame, fields: str, keep: list[str]) -> DataFrame:
    """Types the split lines of ``rows`` in stages, each expensive step once.

    Returns ``keep`` columns, the five typed fields, the field texts,
    ``n_fields`` and ``reason``. Each stage is its own projection: Spark does
    not merge projections when that would repeat a costly expression, so
    every field is unquoted once and every timestamp and amount parsed once.
    """
    texts = rows.select(*keep, *field_texts(fields))
    typed = texts.select(*keep, "n_fields", *TEXT_COLUMNS, *typed_from_texts())
    return typed.withColumn("reason", reason_from_typed())
