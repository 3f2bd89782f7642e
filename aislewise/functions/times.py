"""Timestamps are stored as TIMESTAMP_NTZ in UTC. These conversions are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_literal(timestamp: datetime | None) -> Column:
    """Convert a naive UTC datetime to a TIMESTAMP_NTZ literal."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def from_instant(instant: Column) -> Column:
    """Convert a TIMESTAMP, such as a file's modification time, to TIMESTAMP_NTZ in UTC."""
    microsecond = F.expr("INTERVAL '0.000001' SECOND")
    return time_literal(datetime(1970, 1, 1)) + microsecond * F.unix_micros(instant)
