"""UTC date and time helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_start(timestamp: str, period_micros: int) -> Column:
    """Truncate the timestamp to the start of its fixed-length period."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)))


def utc_date(timestamp: str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(
        (F.unix_micros(period_start(timestamp, DAY)) / DAY).cast("int")
    )


def utc_week(timestamp: str) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return F.trunc(utc_date(timestamp), "week")
