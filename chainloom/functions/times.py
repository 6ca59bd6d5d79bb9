"""UTC time buckets, computed from epoch seconds and independent of the session time zone."""

from datetime import UTC, date, datetime
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)


class Grain(Enum):
    """A fixed time bucket size, in seconds."""

    MINUTE = 60
    HOUR = 3600
    DAY = 86400

    def number(self, timestamp: Column | str) -> Column:
        """Return the index of the bucket containing ``timestamp``, counted from the epoch."""
        return F.floor(unix_seconds(timestamp) / self.value)

    def start(self, bucket_index: Column) -> Column:
        """Return the start timestamp of the bucket at ``bucket_index``."""
        return timestamp_seconds(bucket_index * self.value)

    def floor(self, timestamp: Column | str) -> Column:
        """Truncate ``timestamp`` to the start of its bucket."""
        return self.start(self.number(timestamp))

    def shift(self, timestamp: Column | str, n_buckets: Column | int) -> Column:
        """Truncate ``timestamp`` to the start of its bucket and offset it by ``n_buckets``."""
        return self.start(self.number(timestamp) + n_buckets)

    def ceil(self, timestamp: Column | str) -> Column:
        """Return the first bucket boundary at or after ``timestamp``."""
        return self.shift(timestamp_micros(unix_micros(timestamp) - 1), 1)


MINUTE = Grain.MINUTE
HOUR = Grain.HOUR
DAY = Grain.DAY


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(DAY.number(timestamp).cast("int"))


def midnight(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")


def hour_label(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH`` in UTC for use in row IDs."""
    hour = _pad_two_digits(pmod(HOUR.number(timestamp), lit(24)))
    return concat(utc_date(timestamp).cast("string"), lit("T"), hour)


def minute_label(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:00`` in UTC for use in row IDs."""
    minute = _pad_two_digits(pmod(MINUTE.number(timestamp), lit(60)))
    return concat(hour_label(timestamp), lit(":"), minute, lit(":00"))
