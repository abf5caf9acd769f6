"""Cleaning the raw daily table: repeats, close fixes, ids and batch stacking.

The raw table is append-only, so it holds exact repeats (a halted ticker's
last bar stored again and again) and keys whose rows differ only because a
reload stored a wrong price.  Hand-entered fixes name a ticker, a date range
and the right close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars import schemas
from marketbars.functions import transaction_id, transaction_id_unpadded

BAR_COLUMNS = list(schemas.BAR_COLUMNS)


def dedup_bars(bars: DataFrame) -> DataFrame:
    """Distinct bars: rows are repeats only when all seven columns are equal.

    Rows that share a (ticker, date) key but differ in any value all survive.
    Spark removes repeats inside each map task before the shuffle, so a bar
    repeated millions of times costs one shuffled row per task.
    """
    return schemas.as_bars(bars).distinct()


def duplicate_keys(bars: DataFrame) -> DataFrame:
    """(ticker, date) keys that hold more than one row of ``bars``.

    Rows are counted by non-null ticker, so a null ticker is never reported;
    a null date forms its own group per ticker.
    """
    return (
        bars.groupBy("ticker", "date")
        .agg(F.count("ticker").alias("n"))
        .filter(F.col("n") > 1)
        .select("ticker", "date")
    )


def fix_overlaps(fixes: DataFrame) -> DataFrame:
    """``fixes`` with a boolean ``overlaps``: its range meets another fix of its ticker.

    Ranges are inclusive.  Sorted by start, a fix meets an earlier one when it
    starts before the latest earlier end, and a later one when the next start
    is before its own end; this needs one window per ticker instead of pairs.
    """
    ordered = Window.partitionBy("ticker").orderBy("start_date", "end_date")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max("end_date").over(earlier)
    next_start = F.lead("start_date").over(ordered)
    overlaps = F.coalesce(F.col("start_date") <= prev_end, F.lit(False)) | F.coalesce(
        next_start <= F.col("end_date"), F.lit(False)
    )
    return schemas.conform(fixes, schemas.PRICE_FIX).withColumn("overlaps", overlaps)


def applicable_fixes(fixes: DataFrame) -> DataFrame:
    """Fixes whose range meets no other fix of the same ticker."""
    return fix_overlaps(fixes).filter(~F.col("overlaps")).drop("overlaps")


def rejected_fixes(fixes: DataFrame) -> DataFrame:
    """Fixes that overlap another fix of the same ticker and are not applied."""
    return fix_overlaps(fixes).filter(F.col("overlaps")).drop("overlaps")


def _fix_side(fixes: DataFrame) -> DataFrame:
    return applicable_fixes(fixes).select(
        F.col("ticker").alias("fix_ticker"),
        F.col("start_date").alias("fix_start"),
        F.col("end_date").alias("fix_end"),
        F.col("close").alias("fix_close"),
    )


def _in_fix_range(bars: DataFrame, fix: DataFrame):
    return (
        (bars["ticker"] == fix["fix_ticker"])
        & (bars["date"] >= fix["fix_start"])
        & (bars["date"] <= fix["fix_end"])
    )


def bars_between(bars: DataFrame, ticker: str, start, end) -> DataFrame:
    """One ticker's bars with start <= date <= end, bounds inclusive timestamps.

    A bare date as ``end`` means its midnight, so a 07:00 bar on that day is
    outside.  Both bounds reach the Parquet scan.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return bars.filter((F.col("ticker") == ticker) & (F.col("date") >= lo) & (F.col("date") <= hi))


def ticker_range(bars: DataFrame, fixes: DataFrame) -> DataFrame:
    """The bars each fix covers: its ticker with start_date <= date <= end_date.

    Bounds are timestamps, so a 07:00 bar on a bare end date is outside.  A
    bar covered by two fixes appears once per fix.
    """
    fix = schemas.conform(fixes, schemas.PRICE_FIX).select(
        F.col("ticker").alias("fix_ticker"),
        F.col("start_date").alias("fix_start"),
        F.col("end_date").alias("fix_end"),
    )
    joined = bars.join(fix, _in_fix_range(bars, fix), "inner")
    return joined.select(
        *BAR_COLUMNS, F.col("fix_start").alias("start_date"), F.col("fix_end").alias("end_date")
    )


def delete_bad_bars(bars: DataFrame, fixes: DataFrame) -> DataFrame:
    """Drop bars that match an applicable fix's ticker, range and close.

    A null close or date never matches.  The fix table is small and is
    broadcast by Spark's size check; a bar table of any size streams past it.
    """
    fix = _fix_side(fixes)
    cond = _in_fix_range(bars, fix) & (bars["close"] == fix["fix_close"])
    return bars.join(fix, cond, "left_anti")


def update_close(bars: DataFrame, fixes: DataFrame) -> DataFrame:
    """Set close to the fix's close on every bar inside an applicable fix.

    Applicable fixes of one ticker never overlap, so each bar meets at most
    one and the output has one row per input row.
    """
    fix = _fix_side(fixes)
    joined = bars.join(fix, _in_fix_range(bars, fix), "left")
    return joined.select(
        *[F.coalesce("fix_close", "close").alias("close") if c == "close" else F.col(c) for c in BAR_COLUMNS]
    )


def apply_fixes(bars: DataFrame, fixes: DataFrame) -> DataFrame:
    """Delete, then update, in one pass over ``bars``.

    A bar inside an applicable fix is dropped when its close already equals
    the fix's close; every other bar inside the fix gets the fix's close.
    """
    fix = _fix_side(fixes)
    joined = bars.join(fix, _in_fix_range(bars, fix), "left")
    keep = ~F.coalesce(F.col("close") == F.col("fix_close"), F.lit(False))
    return joined.filter(keep).select(
        *[F.coalesce("fix_close", "close").alias("close") if c == "close" else F.col(c) for c in BAR_COLUMNS]
    )


def with_transaction_id(bars: DataFrame, padded: bool = True) -> DataFrame:
    """``bars`` plus ``transaction_id``: ticker and date (``yyyyMMdd`` when padded).

    A null ticker or date gives a null id.  The unpadded legacy form collides
    (2024-01-11 and 2024-11-01), so the id is never used as a key.
    """
    make = transaction_id if padded else transaction_id_unpadded
    return bars.withColumn("transaction_id", make(F.col("ticker"), F.col("date")))


def clean_bars(raw: DataFrame, fixes: DataFrame) -> DataFrame:
    """The clean daily table rebuilt from raw bars.

    Distinct rows, then applicable fixes (delete matching closes, set the
    rest), then ids.  Always rebuilding from raw makes a rerun give the same
    table, where fixing in place would delete corrected rows on the second run.
    """
    return with_transaction_id(apply_fixes(dedup_bars(raw), fixes))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Stack bar batches by column name, keeping every row.

    Batches may list columns in any order and may lack ``transaction_id``,
    which then is null.
    """
    if not batches:
        raise ValueError("union_batches needs at least one batch")
    aligned = [schemas.conform(b, schemas.CLEAN_BAR) for b in batches]
    out = aligned[0]
    for b in aligned[1:]:
        out = out.unionByName(b)
    return out


def split_rejects(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bars into (accepted with id, rejected with reason).

    A row without a ticker is rejected as ``null_ticker``; failing that, one
    without a date as ``null_date``.  Repeats are kept as they come.
    """
    reason = F.when(F.col("ticker").isNull(), F.lit("null_ticker")).when(
        F.col("date").isNull(), F.lit("null_date")
    )
    tagged = schemas.as_bars(bars).withColumn("reason", reason)
    accepted = with_transaction_id(tagged.filter(F.col("reason").isNull()).drop("reason"))
    rejected = tagged.filter(F.col("reason").isNotNull())
    return accepted, rejected


# Reference SQL (DuckDB) for the repairs, over the raw tables.
DEDUP_BARS_SQL = "SELECT DISTINCT ticker, open, high, low, close, volume, date FROM daily_bars"

DUPLICATE_KEYS_SQL = """
SELECT ticker, date FROM (SELECT DISTINCT ticker, open, high, low, close, volume, date FROM daily_bars)
GROUP BY ticker, date HAVING count(ticker) > 1
"""

_APPLIED_FIXES_SQL = """
applied AS (
  SELECT f.* FROM price_fixes f
  WHERE (SELECT count(*) FROM price_fixes h
         WHERE h.ticker = f.ticker AND h.start_date <= f.end_date AND f.start_date <= h.end_date) = 1
)"""

DELETE_BAD_BARS_SQL = f"""
WITH b AS (SELECT DISTINCT ticker, open, high, low, close, volume, date FROM daily_bars), {_APPLIED_FIXES_SQL}
SELECT ticker, open, high, low, close, volume, date FROM b
WHERE NOT EXISTS (
  SELECT 1 FROM applied a WHERE a.ticker = b.ticker AND b.date BETWEEN a.start_date AND a.end_date
    AND a.close = b.close)
"""

UPDATE_CLOSE_SQL = f"""
WITH b AS (SELECT DISTINCT ticker, open, high, low, close, volume, date FROM daily_bars), {_APPLIED_FIXES_SQL}
SELECT b.ticker, b.open, b.high, b.low, coalesce(a.close, b.close) AS close, b.volume, b.date
FROM b LEFT JOIN applied a ON a.ticker = b.ticker AND b.date BETWEEN a.start_date AND a.end_date
"""

TICKER_RANGE_SQL = """
SELECT b.ticker, b.open, b.high, b.low, b.close, b.volume, b.date, f.start_date, f.end_date
FROM (SELECT DISTINCT ticker, open, high, low, close, volume, date FROM daily_bars) b
JOIN price_fixes f ON f.ticker = b.ticker AND b.date BETWEEN f.start_date AND f.end_date
"""


def clean_history_sql(bars: str = "daily_bars") -> str:
    """Reference SQL (DuckDB) for the clean table rebuilt from the raw rows of ``bars``."""
    return f"""
WITH b AS (SELECT DISTINCT ticker, open, high, low, close, volume, date FROM {bars}), {_APPLIED_FIXES_SQL},
fixed AS (
  SELECT b.ticker, b.open, b.high, b.low, coalesce(a.close, b.close) AS close, b.volume, b.date
  FROM b LEFT JOIN applied a ON a.ticker = b.ticker AND b.date BETWEEN a.start_date AND a.end_date
  WHERE a.close IS NULL OR b.close IS NULL OR b.close <> a.close
)
SELECT *, ticker || strftime(date, '%Y%m%d') AS transaction_id FROM fixed
"""


CLEAN_HISTORY_SQL = clean_history_sql()

CLEAN_HISTORY_CONFLICTS_SQL = f"""
WITH b AS (SELECT DISTINCT ticker, open, high, low, close, volume, date FROM daily_bars), {_APPLIED_FIXES_SQL},
fixed AS (
  SELECT b.ticker, b.date
  FROM b LEFT JOIN applied a ON a.ticker = b.ticker AND b.date BETWEEN a.start_date AND a.end_date
  WHERE a.close IS NULL OR b.close IS NULL OR b.close <> a.close
)
SELECT ticker, date FROM fixed GROUP BY ticker, date HAVING count(ticker) > 1
"""

TRANSACTION_IDS_SQL = """
SELECT ticker, open, high, low, close, volume, date, ticker || strftime(date, '%Y%m%d') AS transaction_id
FROM daily_bars
"""

TRANSACTION_IDS_UNPADDED_SQL = """
SELECT ticker, open, high, low, close, volume, date,
       ticker || CAST(year(date) AS VARCHAR) || CAST(month(date) AS VARCHAR) || CAST(day(date) AS VARCHAR)
         AS transaction_id
FROM daily_bars
"""

LOAD_WITH_REJECTS_SQL = """
SELECT ticker, open, high, low, close, volume, date,
       CASE WHEN ticker IS NULL THEN 'null_ticker' ELSE 'null_date' END AS reason
FROM daily_bars WHERE ticker IS NULL OR date IS NULL
"""
