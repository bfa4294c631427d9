"""Date and time expressions for UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from __future__ import annotations

# now() is fixed when a query or micro-batch starts, while the JVM clock is read for every row.
ELAPSED_MS = """greatest(
    0D, double(java_method('java.lang.System', 'currentTimeMillis')) - unix_millis(now()))"""


def to_utc(timestamp: str) -> str:
    """Convert a timezone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return f"(TIMESTAMP_NTZ'1970-01-01' + unix_micros({timestamp}) * INTERVAL '0.000001' SECOND)"


def truncate_to_day(timestamp: str) -> str:
    """Truncate a timestamp to its date."""
    return f"CAST({timestamp} AS date)"


def truncate_to_week(timestamp: str) -> str:
    """Truncate a timestamp to the Monday of its week."""
    return f"trunc({truncate_to_day(timestamp)}, 'week')"


def truncate_to_window(timestamp: str, hours: str = "1") -> str:
    """Truncate a timestamp to the start of its tumbling window of length ``hours``. Windows reset at midnight."""
    start_hour = f"hour({timestamp}) - hour({timestamp}) % {hours}"
    return f"(CAST({truncate_to_day(timestamp)} AS timestamp_ntz) + make_dt_interval(0, {start_hour}))"


def epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to exact integer microseconds since the Unix epoch."""
    seconds = f"CAST({timestamp} - TIMESTAMP_NTZ'1970-01-01' AS decimal(20, 6))"
    return f"bigint({seconds} * 1000000)"
