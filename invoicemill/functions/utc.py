"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    month,
    pmod,
    trunc,
    unix_seconds,
    year,
)

from invoicemill.functions import ColumnOrName

SECONDS_PER_DAY = 86_400
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

TimestampLike = datetime | Column


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def as_timestamp(timestamp: TimestampLike) -> Column:
    """Convert a datetime to a timestamp literal, returning an existing Column unchanged."""
    return lit(to_utc(timestamp)) if isinstance(timestamp, datetime) else timestamp


def day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return (pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / 3600).cast("int")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(day(timestamp), "month")


def year_and_month(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return a timestamp's UTC `year` and `month` columns, for use with `withColumns`."""
    date = day(timestamp)
    return {"year": year(date), "month": month(date)}
