"""Rolling bars up to coarser intervals.

Minute bars become 5-, 15- or 60-minute, daily, weekly or monthly bars; daily
bars become weekly or monthly bars.  The group key is (ticker, bucket), so
even a ticker holding a large share of all rows is split across buckets, and
the first/last picks are ``min_by``/``max_by`` aggregates that Spark combines
map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars import schemas
from marketbars.functions import bucket_start

INTERVALS = ("1m", "5m", "10m", "15m", "30m", "60m", "1h", "D", "W", "M")

# Other spellings of the same intervals: the price API's bare resolutions and
# its documented names.
INTERVAL_ALIASES = {
    "1": "1m", "5": "5m", "10": "10m", "15": "15m", "30": "30m", "60": "60m",
    "1H": "60m", "1D": "D", "1W": "W", "1M": "M",
}


def normalize_interval(interval: str) -> str:
    """The canonical name of a bar interval, accepting the API's spellings."""
    name = str(interval)
    if name in INTERVALS:
        return name
    if name in INTERVAL_ALIASES:
        return INTERVAL_ALIASES[name]
    raise ValueError(f"interval must be one of {INTERVALS} or {tuple(INTERVAL_ALIASES)}, not {interval!r}")


def _earliest(field: Callable[[str], Column]) -> Column:
    """The order in which bars are the first of their bucket; ``field`` gives a bar's columns."""
    volume, price = field("volume"), field("open")
    return F.struct(
        field("date").alias("date"),
        volume.isNull().alias("no_volume"),
        volume.alias("volume"),
        price.isNull().alias("no_open"),
        price.alias("open"),
    )


def ohlcv_aggregates() -> list:
    """The roll-up of a group of bars into one bar.

    Open is the earliest bar's (ties: smallest volume, then smallest open),
    close the latest bar's (ties: largest volume, then largest close), so an
    in-progress revision of a minute loses to its completed version.  A null
    volume or price never wins a tie.  High and low are the extremes of
    non-null values, volume the exact total.
    """
    return [
        F.min_by("open", _earliest(F.col)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.struct("date", "volume", "close")).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def ohlcv_of_bars(bars: Column) -> list[Column]:
    """The same roll-up of an array of distinct bars."""
    known = F.filter(bars["volume"], lambda volume: volume.isNotNull())
    total = F.aggregate(known, F.lit(0).cast("bigint"), lambda total, volume: total + volume)
    return [
        F.array_min(F.transform(bars, lambda bar: _earliest(bar.getField)))["open"].alias("open"),
        F.array_max(bars["high"]).alias("high"),
        F.array_min(bars["low"]).alias("low"),
        F.array_max(F.transform(bars, lambda bar: F.struct(bar["date"], bar["volume"], bar["close"].alias("close"))))["close"].alias("close"),
        F.when(F.size(known) > 0, total).alias("volume"),
    ]


def resample_bars(bars: DataFrame, interval: str, distinct: bool = True) -> DataFrame:
    """Roll ``bars`` up to ``interval`` buckets per ticker.

    Rows without a ticker or date are dropped; with ``distinct`` exact
    repeats count once.  ``date`` of the output is the bucket start: minute
    buckets count from midnight, ``W`` starts on Monday and ``M`` on the
    first of the month.
    """
    interval = normalize_interval(interval)
    rows = schemas.as_bars(bars).filter(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    if distinct:
        rows = rows.distinct()
    return (
        rows.groupBy("ticker", bucket_start(F.col("date"), interval).alias("bucket"))
        .agg(*ohlcv_aggregates())
        .select("ticker", "open", "high", "low", "close", "volume", F.col("bucket").alias("date"))
    )


def resample_sql(table: str, bucket_expr: str) -> str:
    """Reference SQL (DuckDB) for ``resample_bars`` with a bucket expression over ``date``."""
    return f"""
SELECT ticker,
       first(open ORDER BY date ASC, volume ASC NULLS LAST, open ASC NULLS LAST) AS open,
       max(high) AS high, min(low) AS low,
       first(close ORDER BY date DESC, volume DESC NULLS LAST, close DESC NULLS LAST) AS close,
       CAST(sum(volume) AS BIGINT) AS volume,
       bucket AS date
FROM (SELECT *, {bucket_expr} AS bucket
      FROM (SELECT DISTINCT ticker, open, high, low, close, volume, date FROM {table}) WHERE ticker IS NOT NULL AND date IS NOT NULL)
GROUP BY ticker, bucket
"""


RESAMPLE_INTRADAY_5M_SQL = resample_sql("intraday_bars", "time_bucket(INTERVAL 5 MINUTE, date)")
RESAMPLE_INTRADAY_15M_SQL = resample_sql("intraday_bars", "time_bucket(INTERVAL 15 MINUTE, date)")
RESAMPLE_INTRADAY_10M_SQL = resample_sql("intraday_bars", "time_bucket(INTERVAL 10 MINUTE, date)")
RESAMPLE_INTRADAY_30M_SQL = resample_sql("intraday_bars", "time_bucket(INTERVAL 30 MINUTE, date)")
RESAMPLE_INTRADAY_60M_SQL = resample_sql("intraday_bars", "date_trunc('hour', date)")
RESAMPLE_INTRADAY_DAILY_SQL = resample_sql("intraday_bars", "date_trunc('day', date)")
RESAMPLE_WEEKLY_SQL = resample_sql("daily_bars", "date_trunc('week', date)")
RESAMPLE_MONTHLY_SQL = resample_sql("daily_bars", "date_trunc('month', date)")

INTRADAY_SESSION_BARS_SQL = resample_sql(
    "(SELECT * FROM intraday_bars WHERE date IS NOT NULL AND isodow(date) <= 5 AND hour(date) IN (9, 10, 11, 13, 14))",
    "time_bucket(INTERVAL 5 MINUTE, date)",
)
