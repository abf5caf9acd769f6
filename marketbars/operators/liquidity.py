"""Liquidity: who trades the most, who stopped trading, who barely trades.

These are the questions the saved liquidity views answer.  Each groups by
(year, ticker) or ticker, so map-side partial aggregation bounds the shuffle;
rankings then work on one row per group, never on raw bars.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import round2


def top_liquidity(bars: DataFrame, since: int = 2016, n: int = 30) -> DataFrame:
    """The ``n`` tickers with the most volume in each year from ``since``.

    Ranks are 1, 2, 3 without gaps; a null total ranks first, ties go by
    ticker (null last).  The year bound is written on ``date`` itself so that
    it reaches the Parquet scan.
    """
    start = dt.datetime(since, 1, 1)
    yearly = (
        bars.filter(F.col("date") >= F.lit(start).cast("timestamp_ntz"))
        .groupBy(F.year("date").alias("year"), "ticker")
        .agg(F.sum("volume").alias("volume"))
    )
    by_volume = Window.partitionBy("year").orderBy(
        F.col("volume").desc_nulls_first(), F.col("ticker").asc_nulls_last()
    )
    return (
        yearly.withColumn("rank", F.row_number().over(by_volume))
        .filter(F.col("rank") <= n)
        .select("year", "ticker", "rank", "volume")
    )


def top_liquidity_named(bars: DataFrame, companies: DataFrame, since: int = 2016, n: int = 30) -> DataFrame:
    """``top_liquidity`` with company names.

    Ranks are taken before the join, so a ranked ticker missing from the
    directory drops out and leaves a gap.  ``companies`` must hold one row per
    ticker; it is joined after ranking, when the ranked side is at most ``n``
    rows per year, and Spark broadcasts whichever side its size check allows.
    """
    ranked = top_liquidity(bars, since, n)
    names = companies.select("ticker", "company")
    return ranked.join(names, "ticker", "inner").select("rank", "year", "ticker", "company", "volume")


def inactive_tickers(bars: DataFrame) -> DataFrame:
    """Tickers whose last bar is not at the table's latest date, with that bar's date.

    No grace period: one day behind counts.  A ticker without any dated bar is
    not listed.
    """
    latest = bars.agg(F.max("date")).scalar()
    return (
        bars.groupBy("ticker")
        .agg(F.max("date").alias("date"))
        .filter(F.col("date").isNotNull() & (F.col("date") != latest))
    )


def illiquid_tickers(bars: DataFrame, days: int = 30, min_days: int = 20) -> DataFrame:
    """Tickers with at least ``min_days`` zero-volume bars within ``days`` of the latest date.

    The count is a plain count, not a run of consecutive days.
    """
    latest = bars.agg(F.max("date")).scalar()
    since = latest - F.make_dt_interval(F.lit(days))
    return (
        bars.filter((F.col("volume") == 0) & (F.col("date") >= since))
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("zero_volume_days"))
        .filter(F.col("zero_volume_days") >= min_days)
    )


def bad_companies_report(bars: DataFrame, days: int = 30, min_days: int = 10) -> DataFrame:
    """Inactive and illiquid tickers in one list with the reason.

    A ticker in both lists gives two rows.
    """
    inactive = inactive_tickers(bars).select(
        "ticker",
        F.lit("inactive").alias("reason"),
        F.col("date").alias("last_date"),
        F.lit(None).cast("bigint").alias("zero_volume_days"),
    )
    illiquid = illiquid_tickers(bars, days, min_days).select(
        "ticker",
        F.lit("illiquid").alias("reason"),
        F.lit(None).cast("timestamp_ntz").alias("last_date"),
        F.col("zero_volume_days").cast("bigint"),
    )
    return inactive.unionByName(illiquid)


def monthly_volume(bars: DataFrame) -> DataFrame:
    """Total volume per ticker and calendar month."""
    return bars.groupBy(
        "ticker", F.month("date").alias("month"), F.year("date").alias("year")
    ).agg(F.sum("volume").alias("volume"))


def monthly_volume_change(bars: DataFrame) -> DataFrame:
    """Percent change of each ticker's monthly volume from its previous observed month.

    A skipped month is not filled.  The change is 0 when there is no previous
    month or its volume was 0, and null when this month's volume is null.
    """
    months = monthly_volume(bars)
    order = Window.partitionBy("ticker").orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())
    lag = F.lag("volume").over(order)
    change = (F.col("volume") - F.col("lag")) / F.col("lag") * 100
    return months.withColumn("lag", lag).withColumn(
        "percentage_diff",
        F.when(F.col("lag").isNull() | (F.col("lag") == 0), F.lit(0.0)).otherwise(round2(change)),
    )


def _round2_sql(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(28,8)), 2) AS DOUBLE)"


_DISTINCT = "(SELECT DISTINCT ticker, open, high, low, close, volume, date FROM daily_bars)"

# Reference SQL (DuckDB) over the raw tables.
TOP_LIQUIDITY_SQL = f"""
SELECT year, ticker, CAST(rn AS INTEGER) AS rank, volume FROM (
  SELECT year, ticker, volume,
         row_number() OVER (PARTITION BY year ORDER BY volume DESC NULLS FIRST, ticker ASC NULLS LAST) AS rn
  FROM (SELECT CAST(year(date) AS INTEGER) AS year, ticker, CAST(sum(volume) AS BIGINT) AS volume
        FROM {_DISTINCT} WHERE year(date) >= 2016 GROUP BY 1, 2))
WHERE rn <= 30
"""

INACTIVE_TICKERS_SQL = f"""
SELECT ticker, max(date) AS date FROM {_DISTINCT} GROUP BY ticker
HAVING max(date) IS NOT NULL AND max(date) <> (SELECT max(date) FROM daily_bars)
"""


def illiquid_tickers_sql(days: int = 30, min_days: int = 20) -> str:
    """Reference SQL (DuckDB) for ``illiquid_tickers``."""
    return f"""
SELECT ticker, count(*) AS zero_volume_days FROM {_DISTINCT}
WHERE volume = 0 AND date >= (SELECT max(date) FROM daily_bars) - INTERVAL {days} DAY
GROUP BY ticker HAVING count(*) >= {min_days}
"""


ILLIQUID_TICKERS_SQL = illiquid_tickers_sql(30, 20)
ILLIQUID_TICKERS_10_SQL = illiquid_tickers_sql(30, 10)

BAD_COMPANIES_REPORT_SQL = f"""
SELECT ticker, 'inactive' AS reason, date AS last_date, CAST(NULL AS BIGINT) AS zero_volume_days
FROM ({INACTIVE_TICKERS_SQL})
UNION ALL
SELECT ticker, 'illiquid', CAST(NULL AS TIMESTAMP), zero_volume_days FROM ({ILLIQUID_TICKERS_10_SQL})
"""

MONTHLY_VOLUME_SQL = f"""
SELECT ticker, CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year,
       CAST(sum(volume) AS BIGINT) AS volume
FROM {_DISTINCT} GROUP BY 1, 2, 3
"""

MONTHLY_VOLUME_CHANGE_SQL = f"""
SELECT ticker, month, year, volume, lag,
       CASE WHEN lag IS NULL OR lag = 0 THEN 0.0
            ELSE {_round2_sql('(volume - lag) / lag * 100')} END AS percentage_diff
FROM (SELECT *, lag(volume) OVER (PARTITION BY ticker ORDER BY year ASC NULLS LAST, month ASC NULLS LAST) AS lag
      FROM ({MONTHLY_VOLUME_SQL}))
"""


def top_liquidity_named_sql(companies_sql: str) -> str:
    """Reference SQL (DuckDB) for ``top_liquidity_named`` given SQL for the company list."""
    return f"""
SELECT t.rank, t.year, t.ticker, c.company, t.volume
FROM ({TOP_LIQUIDITY_SQL}) t JOIN ({companies_sql}) c ON c.ticker = t.ticker
"""
