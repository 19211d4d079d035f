"""Time helpers over epoch-millisecond columns (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The largest distance from the epoch, in milliseconds, that a timestamp can hold (some 292,000 years).
MAX_TS_MS = (2 ** 63 - 1) // 1000


def ms_to_ts(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; null beyond what a timestamp can hold."""
    return F.when(ms.between(-MAX_TS_MS, MAX_TS_MS), F.timestamp_millis(ms))


def window_start_ms(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms).cast("bigint"))


def day_key(ms: Column) -> Column:
    """``yyyyMMdd`` of an epoch-millisecond time."""
    return F.date_format(ms_to_ts(ms), "yyyyMMdd")


def second_text(ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (24-hour clock) of an epoch-millisecond time."""
    return F.date_format(ms_to_ts(ms), "yyyy-MM-dd HH:mm:ss")


def milli_text(ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss:SSS`` of an epoch-millisecond time."""
    return F.date_format(ms_to_ts(ms), "yyyy-MM-dd HH:mm:ss:SSS")
