"""Helpers for UTC timestamps stored as ``timestamp_ntz``, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampType

_TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
_UNIX_EPOCH = datetime(1970, 1, 1)
_SECONDS_PER_DAY = 86_400


def timestamp_literal(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, or a typed null if ``value`` is None."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional ``T`` and fractional seconds; null if invalid."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def to_utc_timestamp_ntz(value: Column, data_type: DataType) -> Column:
    """Convert a string, date or either timestamp type to a ``timestamp_ntz`` in UTC."""
    if isinstance(data_type, StringType):
        return parse_timestamp(value)
    if isinstance(data_type, TimestampType):
        return F.timestamp_add(
            "MICROSECOND", F.unix_micros(value), timestamp_literal(_UNIX_EPOCH)
        )
    return value.cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    # The faster to_unix_timestamp rounds toward zero, so count pre-epoch values from year 1.
    seconds_since_min = (ts - timestamp_literal(datetime.min)).cast("long")
    pre_epoch_seconds = seconds_since_min - int(
        (_UNIX_EPOCH - datetime.min).total_seconds()
    )
    return F.when(ts < timestamp_literal(_UNIX_EPOCH), pre_epoch_seconds).otherwise(
        F.to_unix_timestamp(ts)
    )


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from ``start`` to ``end``, after flooring both to whole seconds."""
    return (epoch_seconds(end) - epoch_seconds(start)) / 60.0


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    return (end - start).cast("decimal(20,6)").cast("double") / _SECONDS_PER_DAY
