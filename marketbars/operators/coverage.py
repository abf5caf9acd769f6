"""How complete the stored bars are: volumes against each other, and missing trading days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KNOWN = "ticker IS NOT NULL AND date IS NOT NULL"


def volume_check(minute_bars: DataFrame, bars: DataFrame) -> DataFrame:
    """Volume gathered from minute bars against the daily bar, per ticker and day.

    A minute is stored again while its volume grows, so its largest volume
    counts.  Covers the tickers of the minute bars and the days from their
    first to their last, with a row wherever either table has one.
    """
    minutes = minute_bars.where(_KNOWN).groupBy("ticker", "date").agg(F.max("volume").alias("volume"))
    per_day = minutes.groupBy("ticker", F.col("date").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("minutes"), F.sum("volume").alias("minute_volume")
    )
    stored = minute_bars.where(_KNOWN).select("ticker", F.col("date").cast("date").alias("day"))
    first, last = stored.agg(F.min("day")).scalar(), stored.agg(F.max("day")).scalar()
    daily = (
        bars.where(_KNOWN)
        .withColumn("day", F.col("date").cast("date"))
        .where((F.col("day") >= first) & (F.col("day") <= last))
        .groupBy("ticker", "day")
        .agg(F.max("volume").alias("daily_volume"))
        .join(stored.select("ticker").distinct(), "ticker", "left_semi")
    )
    both = per_day.join(daily, ["ticker", "day"], "full")
    share = F.when(F.col("daily_volume") != 0, F.col("minute_volume") / F.col("daily_volume"))
    return both.select(
        "ticker", "day", F.coalesce("minutes", F.lit(0)).alias("minutes"), "minute_volume", "daily_volume", share.alias("coverage")
    )


def history_gaps(*batches: DataFrame, trading_days: DataFrame | None = None) -> DataFrame:
    """Runs of trading days without a bar inside each ticker's history: ticker, first_day, last_day, n_days.

    Trading days are those of ``trading_days`` (day) and all on which any ticker of the ``batches`` has a bar.
    Days are numbered in one task and sent to all others; there is one row per
    calendar day at most, however many bars there are.
    """
    keys = None
    for batch in batches:
        days = batch.where(_KNOWN).select("ticker", F.col("date").cast("date").alias("day"))
        keys = days if keys is None else keys.unionByName(days)
    keys = keys.distinct()
    in_time = Window.orderBy("day")
    open_days = keys.select("day") if trading_days is None else keys.select("day").unionByName(trading_days.select("day"))
    calendar = open_days.distinct().select(
        "day",
        F.row_number().over(in_time).alias("number"),
        F.lag("day").over(in_time).alias("day_before"),
        F.lead("day").over(in_time).alias("day_after"),
    )
    earlier = F.lag(F.struct("number", "day_after")).over(Window.partitionBy("ticker").orderBy("day"))
    return (
        keys.join(F.broadcast(calendar), "day")
        .withColumn("earlier", earlier)
        .where("number > earlier.number + 1")
        .select(
            "ticker",
            F.col("earlier.day_after").alias("first_day"),
            F.col("day_before").alias("last_day"),
            (F.col("number") - F.col("earlier.number") - 1).cast("bigint").alias("n_days"),
        )
    )


# Reference SQL (DuckDB).
VOLUME_CHECK_SQL = """
WITH minutes AS (
  SELECT ticker, date, max(volume) AS volume FROM intraday_bars
  WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), m AS (
  SELECT ticker, CAST(date AS DATE) AS day, count(*) AS minutes, CAST(sum(volume) AS BIGINT) AS minute_volume
  FROM minutes GROUP BY ALL
), d AS (
  SELECT ticker, CAST(date AS DATE) AS day, max(volume) AS daily_volume FROM daily_bars
  WHERE ticker IN (SELECT ticker FROM m)
    AND CAST(date AS DATE) BETWEEN (SELECT min(day) FROM m) AND (SELECT max(day) FROM m)
  GROUP BY ALL
)
SELECT ticker, day, coalesce(minutes, 0) AS minutes, minute_volume, daily_volume,
       CASE WHEN daily_volume <> 0 THEN minute_volume / daily_volume END AS coverage
FROM m FULL JOIN d USING (ticker, day)
"""


def history_gaps_sql(bars_sql: str, days_sql: str = "SELECT day FROM k") -> str:
    """Reference SQL (DuckDB) for the gaps in the bars that ``bars_sql`` returns, on the trading days of ``days_sql``."""
    return f"""
WITH k AS (SELECT DISTINCT ticker, CAST(date AS DATE) AS day FROM ({bars_sql}) WHERE ticker IS NOT NULL AND date IS NOT NULL),
calendar AS (SELECT DISTINCT day FROM ({days_sql})),
spans AS (SELECT ticker, min(day) AS first, max(day) AS last FROM k GROUP BY ticker),
missing AS (
  SELECT s.ticker, c.day, (SELECT max(k.day) FROM k WHERE k.ticker = s.ticker AND k.day < c.day) AS since
  FROM spans s JOIN calendar c ON c.day > s.first AND c.day < s.last
  WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.ticker = s.ticker AND k.day = c.day)
)
SELECT ticker, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days FROM missing GROUP BY ticker, since
"""
