"""Per-ticker and whole-table statistics over clean daily bars.

All are grouped aggregations: Spark aggregates inside each map task first,
so only one partial row per group and task crosses the shuffle, whatever the
skew of a ticker.  Latest-date filters use a scalar subquery that is computed
once and pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import round2

_NEWEST_LAST = ["date", "close", "volume", "open", "high", "low"]


def dataset_profile(bars: DataFrame) -> DataFrame:
    """Row count, exact number of distinct non-null tickers, first and last date."""
    return bars.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ticker").alias("n_tickers"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def dataset_profile_approx(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``dataset_profile`` with an estimated ticker count, cheap enough for every load.

    The ticker count is a HyperLogLog++ sketch with relative standard
    deviation ``rsd``; sketches merge across tasks, so there is no shuffle of
    distinct values.  Counts and the date extent are exact.
    """
    return bars.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("ticker", rsd).alias("n_tickers"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def ticker_averages(bars: DataFrame) -> DataFrame:
    """Per ticker: means of the prices and volume to two decimals, and total volume."""
    return bars.groupBy("ticker").agg(
        round2(F.avg("open")).alias("avg_open"),
        round2(F.avg("high")).alias("avg_high"),
        round2(F.avg("low")).alias("avg_low"),
        round2(F.avg("close")).alias("avg_close"),
        round2(F.avg("volume")).alias("avg_volume"),
        F.sum("volume").alias("sum_volume"),
    )


def top_tickers(bars: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` tickers of ``ticker_averages`` with the largest total volume.

    A null total ranks first, ties go by ticker.  Spark keeps a top-``n`` per
    task and merges them, so no full sort happens.
    """
    return ticker_averages(bars).orderBy(
        F.col("sum_volume").desc_nulls_first(), F.col("ticker").asc_nulls_last()
    ).limit(n)


def close_volatility(bars: DataFrame) -> DataFrame:
    """Per ticker: min, mean and max close, and the sample standard deviation of close.

    Volatility is of the price, not of returns, and null with fewer than two
    closes.  Mean and volatility are rounded to two decimals.
    """
    return bars.groupBy("ticker").agg(
        F.min("close").alias("min_close"),
        round2(F.avg("close")).alias("avg_close"),
        F.max("close").alias("max_close"),
        round2(F.stddev_samp("close")).alias("volatility"),
    )


def yearly_volume(bars: DataFrame) -> DataFrame:
    """Mean (two decimals) and total volume per calendar year, over all tickers."""
    return bars.groupBy(F.year("date").alias("year")).agg(
        round2(F.avg("volume")).alias("avg_volume"), F.sum("volume").alias("sum_volume")
    )


def latest_close(bars: DataFrame) -> DataFrame:
    """Ticker and close of every bar on the whole table's latest date.

    The latest date is the table's, not each ticker's: a ticker without a bar
    on that date is absent.
    """
    latest = bars.agg(F.max("date")).scalar()
    return bars.filter(F.col("date") == latest).select("ticker", "close")


def price_summary(bars: DataFrame, limit: int | None = None) -> DataFrame:
    """``close_volatility`` joined to ``latest_close``: tickers trading on the latest date.

    With ``limit``, only the first rows by ticker are kept, as a bounded
    top-n rather than a full sort.
    """
    current = latest_close(bars).withColumnRenamed("close", "current_close")
    out = close_volatility(bars).join(current, "ticker", "inner")
    if limit is not None:
        out = out.orderBy(F.col("ticker").asc_nulls_last(), F.col("current_close").asc_nulls_last()).limit(limit)
    return out


def preview(bars: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` bars by ticker, date and then the values."""
    order = [F.col(c).asc_nulls_last() for c in ["ticker"] + _NEWEST_LAST]
    return bars.orderBy(*order).limit(n)


def recent_bars(bars: DataFrame, n: int = 15, ticker: str | None = None) -> DataFrame:
    """Each ticker's ``n`` latest bars (or one ``ticker``'s), newest first; a null date counts as newest.

    The row-number filter becomes a per-ticker top-``n`` that Spark applies
    before the shuffle as well as after it.
    """
    newest_first = Window.partitionBy("ticker").orderBy(*[F.col(c).desc_nulls_first() for c in _NEWEST_LAST])
    chosen = F.col("ticker").isNotNull() if ticker is None else F.col("ticker") == ticker
    return (
        bars.filter(chosen)
        .withColumn("_rn", F.row_number().over(newest_first))
        .filter(F.col("_rn") <= n)
        .drop("_rn")
    )


def _round2_sql(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(28,8)), 2) AS DOUBLE)"


_DISTINCT = "(SELECT DISTINCT ticker, open, high, low, close, volume, date FROM daily_bars)"

# Reference SQL (DuckDB) over the raw tables.
DATASET_PROFILE_SQL = f"""
SELECT count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers, min(date) AS first_date, max(date) AS last_date
FROM {_DISTINCT}
"""

TICKER_AVERAGES_SQL = f"""
SELECT ticker, {_round2_sql('avg(open)')} AS avg_open, {_round2_sql('avg(high)')} AS avg_high,
       {_round2_sql('avg(low)')} AS avg_low, {_round2_sql('avg(close)')} AS avg_close,
       {_round2_sql('avg(volume)')} AS avg_volume, CAST(sum(volume) AS BIGINT) AS sum_volume
FROM {_DISTINCT} GROUP BY ticker
"""

TOP_TICKERS_SQL = f"""
SELECT * FROM ({TICKER_AVERAGES_SQL}) ORDER BY sum_volume DESC NULLS FIRST, ticker ASC NULLS LAST LIMIT 10
"""

CLOSE_VOLATILITY_SQL = f"""
SELECT ticker, min(close) AS min_close, {_round2_sql('avg(close)')} AS avg_close, max(close) AS max_close,
       {_round2_sql('stddev_samp(close)')} AS volatility
FROM {_DISTINCT} GROUP BY ticker
"""

YEARLY_VOLUME_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, {_round2_sql('avg(volume)')} AS avg_volume,
       CAST(sum(volume) AS BIGINT) AS sum_volume
FROM {_DISTINCT} GROUP BY 1
"""

LATEST_CLOSE_SQL = f"""
SELECT ticker, close FROM {_DISTINCT} WHERE date = (SELECT max(date) FROM daily_bars)
"""

PRICE_SUMMARY_SQL = f"""
SELECT v.ticker, v.min_close, v.avg_close, v.max_close, v.volatility, l.close AS current_close
FROM ({CLOSE_VOLATILITY_SQL}) v JOIN ({LATEST_CLOSE_SQL}) l ON v.ticker = l.ticker
"""

PREVIEW_SQL = f"""
SELECT * FROM {_DISTINCT}
ORDER BY ticker NULLS LAST, date NULLS LAST, close NULLS LAST, volume NULLS LAST, open NULLS LAST,
         high NULLS LAST, low NULLS LAST
LIMIT 5
"""

RECENT_BARS_SQL = f"""
SELECT ticker, open, high, low, close, volume, date FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC NULLS FIRST, close DESC NULLS FIRST,
         volume DESC NULLS FIRST, open DESC NULLS FIRST, high DESC NULLS FIRST, low DESC NULLS FIRST) AS rn
  FROM {_DISTINCT} WHERE ticker IS NOT NULL)
WHERE rn <= 15
"""
