"""Lenient parsers for raw strings. Invalid input yields null instead of raising an error."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    current_timestamp,
    lit,
    nullif,
    regexp_replace,
    when,
)

from invoicemill.functions import utc

_BLANKS = r"[\x00-\x20\x7f]*"
_WITH_FRACTION = rf"\A{_BLANKS}([+-]?)(\d*)\.\d*{_BLANKS}\z"

_USUAL_TIME = r"\A\d{4}-\d\d-\d\d \d\d:\d\d\z"
_TEXT_AFTER_TIME = rf"\d[ T]\d+:[\d:.]++(?!{_BLANKS}\z)"
_BEFORE_BARE_TIME = rf"\A(?:T|{_BLANKS}(?=\d\d?:))"


def parse_text(raw: Column) -> Column:
    """Replace empty strings with null, leaving other values unchanged."""
    return nullif(raw, lit(""))


def parse_int(raw: Column) -> Column:
    """Parse a signed integer, truncating fractions. Exponents, suffixes and overflow yield null."""
    zero_padded_replacement = "$10$2"
    truncated = regexp_replace(raw, _WITH_FRACTION, zero_padded_replacement)
    return when(raw.contains("."), truncated).otherwise(raw).try_cast("int")


def parse_float(raw: Column) -> Column:
    """Parse a 32-bit float from decimal or scientific notation, NaN or Infinity."""
    return raw.try_cast("float")


def parse_double(raw: Column) -> Column:
    """Parse a 64-bit float from decimal or scientific notation, NaN or Infinity."""
    return raw.try_cast("double")


def parse_timestamp(raw: Column, run_time: utc.TimestampLike | None = None) -> Column:
    """Parse a year-month-day string with an optional time and time zone, defaulting to UTC.

    A missing month or day defaults to 1. Time-only values use the UTC date of `run_time`, or today
    if it is omitted. Slash-separated dates, invalid dates and times with a time zone but no
    seconds yield null.
    """

    def ensure_time_zone(text: Column) -> Column:
        utc_text = concat(text.try_cast("timestamp_ntz").cast("string"), lit("Z"))
        return when(text.rlike(_TEXT_AFTER_TIME), text).otherwise(utc_text)

    now = current_timestamp() if run_time is None else utc.as_timestamp(run_time)
    with_date = concat_ws(" ", utc.day(now), regexp_replace(raw, _BEFORE_BARE_TIME, ""))
    # Every branch has an explicit time zone, so the session time zone cannot affect the result.
    # The first branch is only a fast path for the format that nearly all rows use.
    with_zone = (
        when(raw.rlike(_USUAL_TIME), concat(raw, lit(":00Z")))
        .when(raw.rlike(_BEFORE_BARE_TIME), ensure_time_zone(with_date))
        .otherwise(ensure_time_zone(raw))
    )
    return with_zone.try_cast("timestamp_ltz")


def parse_label(raw: Column, meanings: Mapping[str, object]) -> Column:
    """Map a label to its value in `meanings`, or to null if there is no exact match."""
    return coalesce(*(when(raw == label, value) for label, value in meanings.items()))
