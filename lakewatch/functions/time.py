"""Time conversions and text formats.

Calendar parts and text formats follow the session time zone; the jobs in
``lakewatch.plans`` pin it to UTC (``lakewatch.config.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z:
# the instants a calendar timestamp can hold.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to an instant, exactly (no floating point); NULL outside years 1 to 9999."""
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


def iso_utc_micros(ts: Column) -> Column:
    """ISO 8601 text with six fraction digits, e.g. ``2024-02-01T00:00:00.000000``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def date_text(year: Column, month: Column, day: Column) -> Column:
    """Zero-padded ``YYYY-MM-DD`` from calendar parts."""
    return F.format_string("%04d-%02d-%02d", year, month, day)


def lag_ms(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later`` (negative when ``later`` comes first)."""
    return F.unix_millis(later) - F.unix_millis(earlier)
