"""Time columns: localisation, epoch seconds, bucket starts and bar ids.

Stored times are ``TIMESTAMP_NTZ`` wall-clock values in the market's zone,
UTC+7.  Everything here is arithmetic on such values, so results never depend
on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The market's fixed offset from UTC, in hours (no daylight saving).
MARKET_UTC_OFFSET_HOURS = 7

# A Monday at midnight: minute, hour, day and week buckets all align on it.
_MONDAY_EPOCH = "TIMESTAMP_NTZ'1970-01-05 00:00:00'"
_UNIX_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

_BUCKET_MICROS = {
    "1m": 60_000_000,
    "5m": 5 * 60_000_000,
    "10m": 10 * 60_000_000,
    "15m": 15 * 60_000_000,
    "30m": 30 * 60_000_000,
    "60m": 3600_000_000,
    "1h": 3600_000_000,
}


def localize_utc_text(text: Column, offset_hours: int = MARKET_UTC_OFFSET_HOURS) -> Column:
    """Parse ISO UTC text (``2024-12-31T18:30:00.000Z``) into local wall-clock time.

    Any fraction of a second is accepted; text without a full date and time
    gives null.  The trailing ``Z`` marks UTC, so the parsed wall clock is UTC and
    the market offset is added to it.  Text with an explicit offset such as
    ``+07:00`` is first moved to UTC; both paths are independent of the
    session time zone.
    """
    trimmed = F.trim(text)
    clean = F.when(trimmed.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}"), trimmed)
    utc_wall = clean.try_cast("timestamp_ntz")
    has_offset = clean.rlike(r"[+-]\d{2}:?\d{2}$")
    instant_micros = F.unix_micros(clean.try_cast("timestamp"))
    from_offset = F.timestamp_add("MICROSECOND", instant_micros, F.expr(_UNIX_EPOCH))
    parsed = F.when(has_offset, from_offset).otherwise(utc_wall)
    return parsed + F.make_dt_interval(F.lit(0), F.lit(offset_hours))


def epoch_seconds_local(wall_clock: Column, offset_hours: int = MARKET_UTC_OFFSET_HOURS) -> Column:
    """Unix epoch seconds of a local wall-clock time read in the market's zone."""
    return F.timestamp_diff("SECOND", F.expr(_UNIX_EPOCH), wall_clock) - F.lit(offset_hours * 3600)


def bucket_start(date: Column, interval: str) -> Column:
    """Start of the bar bucket that holds ``date``.

    ``interval`` is one of ``1m 5m 10m 15m 30m 60m 1h`` (buckets counted from
    midnight), ``D`` (the day at 00:00), ``W`` (the Monday at 00:00) or ``M``
    (the first of the month at 00:00).
    """
    if interval in _BUCKET_MICROS:
        size = _BUCKET_MICROS[interval]
        micros = F.timestamp_diff("MICROSECOND", F.expr(_MONDAY_EPOCH), date)
        return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(size)), F.expr(_MONDAY_EPOCH))
    day = date.cast("date")
    if interval == "D":
        return day.cast("timestamp_ntz")
    if interval == "W":
        return F.trunc(day, "week").cast("timestamp_ntz")
    if interval == "M":
        return F.trunc(day, "month").cast("timestamp_ntz")
    raise ValueError(f"unknown bar interval {interval!r}")


def transaction_id(ticker: Column, date: Column) -> Column:
    """Ticker followed by the date as ``yyyyMMdd``; null when either is null."""
    return F.concat(ticker, F.date_format(date, "yyyyMMdd"))


def transaction_id_unpadded(ticker: Column, date: Column) -> Column:
    """Legacy id: ticker, then year, month and day without leading zeros.

    It is not unique: 2024-01-11 and 2024-11-01 both give ``2024111``.
    """
    return F.concat(
        ticker,
        F.year(date).cast("string"),
        F.month(date).cast("string"),
        F.dayofmonth(date).cast("string"),
    )
