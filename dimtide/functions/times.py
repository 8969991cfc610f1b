"""Arithmetic on ``timestamp_ntz`` that does not depend on the session time zone.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone and
shift timestamps that fall in a DST gap. Subtraction and casts do not, so they are used here.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimtide.model import OPEN_END


def timestamp(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def open_end() -> Column:
    return timestamp(OPEN_END)


def to_microseconds(ts: Column) -> Column:
    """Convert a timestamp to microseconds since the start of year 1."""
    return ((ts - timestamp(datetime.min)).cast("decimal(18,6)") * 1_000_000).cast(
        "long"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Count the second boundaries from ``start`` to ``end``: 0.9 s to 1.1 s counts as one."""
    origin = timestamp(datetime.min)
    return (end - origin).cast("long") - (start - origin).cast("long")


def start_of_hour(ts: Column) -> Column:
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def to_utc(ts: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(ts), timestamp(datetime(1970, 1, 1))
    )


def format_timestamp(ts: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, for readers that cannot represent year 9999."""
    return F.overlay(F.lit("0000-00-00 00:00:00.000000"), ts.cast("string"), 1)
