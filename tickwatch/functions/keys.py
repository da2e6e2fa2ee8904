"""Row keys and batch numbers derived from the record clock.

Dates and times are written in UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_SECONDS = 3


def utc_text(ts: Column, pattern: str) -> Column:
    """Format a TIMESTAMP as UTC wall-clock text."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def arrival_key(code: Column, ts: Column) -> Column:
    """``code + '_' + 'yyyy-MM-dd HH:mm:ss'`` of the arrival second (UTC, fraction dropped)."""
    return F.concat(code, F.lit("_"), utc_text(ts, "yyyy-MM-dd HH:mm:ss"))


def trade_key(code: Column, ts: Column, time: Column) -> Column:
    """``code + '_' + delivery date + ' ' + time``; null when a part is null."""
    return F.concat(code, F.lit("_"), utc_text(ts, "yyyy-MM-dd"), F.lit(" "), time)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP."""
    return F.to_date(utc_text(ts, "yyyy-MM-dd"))


def batch_id(ts: Column, seconds: int = BATCH_SECONDS) -> Column:
    """``floor(whole epoch seconds / seconds)``: the trigger interval a record falls in."""
    s = F.unix_seconds(ts)
    return ((s - F.pmod(s, F.lit(seconds))) / F.lit(seconds)).cast("bigint")


def batch_start(batch: Column, seconds: int = BATCH_SECONDS) -> Column:
    """Start instant of a batch, as a TIMESTAMP."""
    return F.timestamp_seconds(batch * F.lit(seconds))
