"""The daily load: one bar per company from landed daily answers into the clean table.

Each answer gives its first bar (an empty answer gives a placeholder with
only the ticker).  Placeholders and other rows without ticker or date are
rejected with a reason instead of being loaded; exact repeats collapse; bars
whose (ticker, date) the clean table already holds are skipped, so loading
the same answers twice stores them once.  High and low are bound by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars import schemas
from marketbars.operators import clean
from marketbars.sources import payloads


def daily_answer_bars(answers: DataFrame) -> DataFrame:
    """First bars (or placeholders) of usable daily-load answers, as bars."""
    daily = answers.filter(payloads.is_daily_load(F.col("url")))
    return schemas.as_bars(payloads.first_bar(daily).filter(F.col("ticker").isNotNull()))


def stored_keys(clean_table: DataFrame, batch: DataFrame) -> DataFrame:
    """(ticker, date) keys of ``clean_table`` that ``batch`` could collide with.

    Only the batch's date range is read: the bounds are scalar subqueries
    that reach the Parquet scan (and the year partitions of a clustered
    table), so a daily load never scans the whole history.
    """
    lo = batch.agg(F.min("date")).scalar()
    hi = batch.agg(F.max("date")).scalar()
    keys = clean_table.select("ticker", "date").filter((F.col("date") >= lo) & (F.col("date") <= hi))
    return keys.join(batch.select("ticker", "date").distinct(), ["ticker", "date"], "left_semi")


def new_daily_bars(bars: DataFrame, clean_table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split daily bars into (new bars with ids, rejected rows with reason)."""
    accepted, rejected = clean.split_rejects(bars)
    distinct = accepted.drop("transaction_id").distinct()
    fresh = distinct.join(stored_keys(clean_table, distinct), ["ticker", "date"], "left_anti")
    return clean.with_transaction_id(schemas.as_bars(fresh)), rejected


def daily_load_sql(clean_sql: str) -> str:
    """Reference SQL (DuckDB) for the bars a daily load adds, given the clean table's SQL."""
    daily = "(SELECT * FROM bar_responses WHERE url LIKE '%resolution=D%' AND url LIKE '%countBack=1%')"
    return f"""
WITH first AS (
  SELECT ticker, open, high, low, close, volume, date FROM ({payloads.first_bar_sql(daily)})
  WHERE ticker IS NOT NULL
), accepted AS (
  SELECT DISTINCT * FROM first WHERE ticker IS NOT NULL AND date IS NOT NULL
)
SELECT a.*, a.ticker || strftime(a.date, '%Y%m%d') AS transaction_id FROM accepted a
WHERE NOT EXISTS (SELECT 1 FROM ({clean_sql}) c WHERE c.ticker = a.ticker AND c.date = a.date)
"""


DAILY_LOAD_SQL = daily_load_sql("SELECT ticker, date FROM daily_bars")

UNION_BATCHES_SQL = f"""
SELECT ticker, open, high, low, close, volume, date, CAST(NULL AS VARCHAR) AS transaction_id FROM daily_bars
UNION ALL
SELECT ticker, open, high, low, close, volume, date, transaction_id FROM ({DAILY_LOAD_SQL})
"""
